"""Null-safe comparison of tables as multisets of rows: duplicates matter, but row order does not."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.dedup import union_with_source


def count_rows_per_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct row with one occurrence count column per table. The tables must share a schema."""
    columns = next(iter(tables.values())).columns
    count_exprs = (F.count_if(F.col("_side") == name).alias(name) for name in tables)
    return union_with_source(tables, "_side").groupBy(*columns).agg(*count_exprs)


def count_differences(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows of `count_rows_per_table` whose counts differ. The result is empty if the tables are equal."""
    return count_rows_per_table(tables).where(F.least(*tables) != F.greatest(*tables))


def checksum(table: DataFrame) -> tuple:
    """Return the row count and the sum of the 64-bit row hashes, in one scan and without shuffling rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        *(expr for name in table.columns for expr in (F.isnull(name), F.col(name)))
    )
    return tuple(table.agg(F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first())
