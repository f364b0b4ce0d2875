"""Exact table and column statistics for data profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.operators.grouping import count_by


def _unpivot_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the non-key columns into rows of the keys, ``column_name`` and a string ``value``."""
    value_cols = [name for name in df.columns if name not in keys]
    string_df = df.select(*keys, *(F.col(name).cast("string") for name in value_cols))
    return string_df.unpivot(list(keys), value_cols, "column_name", "value")


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, blank and distinct counts, maximum length and top value frequency.

    All columns are profiled in one scan, and value counts are partially aggregated before the shuffle.
    """
    # Zero-count placeholders ensure that every column gets a row even if the table is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)), F.lit(None), F.lit(0)
    )
    value_counts = count_by(
        _unpivot_cells(df, []), ["column_name", "value"], "copies"
    ).union(placeholders)
    frequency = F.col("copies")
    return value_counts.groupBy("column_name").agg(
        _sum_or_zero(frequency).alias("row_count"),
        _sum_or_zero(F.when(F.isnull("value"), frequency)).alias("null_count"),
        _sum_or_zero(F.when(F.trim("value") == "", frequency)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
        F.max(F.when(F.isnotnull("value"), frequency).otherwise(0)).alias("top_count"),
    )


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count``, ``distinct_rows`` and ``null_cells``, for validating a table copy."""
    nulls_in_row = sum(F.isnull(name).cast("int") for name in df.columns)
    return count_by(df, df.columns, "_copies").agg(
        _sum_or_zero(F.col("_copies")).alias("row_count"),
        F.count("*").alias("distinct_rows"),
        _sum_or_zero(F.col("_copies") * nulls_in_row).alias("null_cells"),
    )


def conflicting_columns(df: DataFrame, key: str) -> DataFrame:
    """Find the (key, column) pairs with multiple distinct non-null values, counted in ``value_count``."""
    values = _unpivot_cells(df, [key]).where(all_not_null(key, "value")).distinct()
    return count_by(
        values, [F.col(key).alias("key_value"), "column_name"], "value_count"
    ).where("value_count > 1")
