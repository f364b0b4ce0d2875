"""Table unions and deduplication by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.grouping import count_by


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_distinct(*tables: DataFrame) -> DataFrame:
    """Union tables that have the same column names and deduplicate the rows in a single shuffle."""
    return union_all(tables).distinct()


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union named tables, storing each row's table name in ``source_col``. Missing columns are filled with nulls."""
    labelled = (
        table.select(F.lit(name).alias(source_col), "*")
        for name, table in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    alias: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in the column ``alias``.

    For limits of up to 1,000, Spark also applies the limit before the shuffle, so only the top rows of a
    hot key are shuffled from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(alias, row_number).where(F.col(alias) <= limit)


def dedup_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``. Null keys form one group.

    Ties are broken by the non-key columns from left to right (ascending, nulls last), so the result is deterministic
    regardless of partitioning. Each input partition is reduced to one row per key before the shuffle.
    """
    tie_breakers = [F.asc_nulls_last(name) for name in rows.columns if name not in keys]
    if not tie_breakers:
        return rows.distinct()
    return top_per_key(rows, keys, [*order_by, *tie_breakers], 1, "_place").drop(
        "_place"
    )


def newest_by_key(
    rows: DataFrame, keys: Sequence[str], clock: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, meaning the one with the greatest values in the ``clock`` columns."""
    return dedup_by_key(rows, keys, [F.desc(name) for name in clock])


def most_frequent_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent row per key, with its count as ``votes`` and the key's row count as ``total_rows``.

    Ties are broken by the non-key columns from left to right (ascending, nulls last).
    """
    value_cols = [name for name in rows.columns if name not in keys]
    sort_key = F.struct(
        (-F.col("votes")).alias("_minus_votes"),
        *(expr for name in value_cols for expr in (F.isnull(name), F.col(name)))
    )
    return (
        count_by(rows, rows.columns, "votes")
        .groupBy(*keys)
        .agg(
            F.min(sort_key).alias("_best"),
            F.max("votes").alias("votes"),
            F.sum("votes").alias("total_rows"),
        )
        .select(
            *keys,
            *(F.col("_best")[name].alias(name) for name in value_cols),
            "votes",
            "total_rows"
        )
    )
