"""Joins that tolerate heavy key skew on the left side.

The right side should have few rows per key. All joins are null-safe, so null keys match each other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_of

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys``, adding the lookup table's non-key columns.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions at runtime.
    That skew join optimization requires both sides to come directly from a shuffle, which is not true of a table
    just grouped by the join key. A null-safe comparison shuffles on its own derived keys, so the optimization
    still applies and the next aggregation does not inherit the skewed partition.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def shuffle_hash_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup` as a shuffle hash join, for a lookup table much smaller than ``df``.

    Each task holds its partition of ``lookup_df`` in memory and streams ``df`` without sorting or buffering it.
    """
    return lookup(df, lookup_df.hint("shuffle_hash"), keys, how)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return lookup(df, other.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return lookup(df, other.select(*keys), keys, "left_anti")


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame by scanning its rows."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0
