"""Aggregations by key: counts, sums, means and lists."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName
from tablewright.functions.numbers import exact_mean
from tablewright.scratch import materialize

ROWS_PER_TASK = 500_000


def estimate_num_partitions(rows: DataFrame, row_weight: int = 1) -> int:
    """Estimate the partition count that bounds the work per task, counting each row as ``row_weight`` small rows.

    Intended for high-cardinality aggregations with about as many groups as rows. Without repartitioning first, Spark
    builds all those groups an extra time in the partial aggregation, whose tasks inherit any upstream skew. This
    triggers a count, so ``rows`` should be materialized.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(row_weight * rows.count() / ROWS_PER_TASK),
    )


def count_by(
    rows: DataFrame, keys: Sequence[ColumnOrName], alias: str = "count"
) -> DataFrame:
    """Count the rows per key."""
    return rows.groupBy(*keys).agg(F.count("*").alias(alias))


def count_rows(rows: DataFrame, alias: str = "count") -> DataFrame:
    """Return the row count as a single-row DataFrame, with 0 for empty input."""
    return rows.agg(F.count("*").alias(alias))


def sum_by(
    rows: DataFrame, keys: Sequence[ColumnOrName], values: Sequence[str]
) -> DataFrame:
    """Sum the ``values`` columns per key, keeping their names."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in values))


def mean_by(
    rows: DataFrame, keys: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Compute the exact mean of the non-null values per key, to nine decimal places."""
    return rows.groupBy(*keys).agg(
        exact_mean(F.sum(value_col), F.count(value_col)).alias(alias)
    )


def find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the keys that have more than ``max_rows`` rows, with the row count as ``group_rows``.

    The result is materialized eagerly so that Spark plans joins against it using its actual, small size.
    """
    return materialize(
        count_by(rows, keys, "group_rows").where(F.col("group_rows") > max_rows)
    )


def group_collect(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's rows, including duplicates, into an unordered ``records`` array with a ``record_count``.

    Each array must fit in a single row. Use `tablewright.sources.grouped_text` to write groups of any size.
    """
    record = F.struct(*(name for name in rows.columns if name not in keys))
    return rows.groupBy(*keys).agg(
        F.collect_list(record).alias("records"), F.count("*").alias("record_count")
    )
