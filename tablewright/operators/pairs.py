"""Many-to-many joins for pair generation and co-occurrence reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.compare import count_rows_per_table
from tablewright.operators.dedup import top_per_key
from tablewright.operators.grouping import (
    count_by,
    find_oversized_groups,
    estimate_num_partitions,
    sum_by,
)
from tablewright.operators.joins import lookup, semi_join, anti_join
from tablewright.scratch import materialize
from tablewright.session import shuffle_partitions

BLOCK_SIZE = 512


def salted_join(
    left: DataFrame, right: DataFrame, key: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Inner join on a key that may be skewed on either or both sides. Both sides are read twice.

    Spark detects skew from input size, so it would compute a hot key's entire cross product in one task. Here the
    key's rows on each side are salted into blocks of about ``block_size``, and each pair of blocks (a tile) gets its
    own join key. Rows of other keys are not replicated.
    """
    key_counts = count_rows_per_table(
        {"_left_rows": left.select(key), "_right_rows": right.select(key)}
    )
    on_both_sides = F.least("_left_rows", "_right_rows") > 0
    hot_keys = materialize(
        key_counts.where(
            on_both_sides & (F.greatest("_left_rows", "_right_rows") > block_size)
        )
    )
    if hot_keys.isEmpty():
        return lookup(left, right, [key], "inner")

    # Tile types must match on both sides, including nullability, or the join adds a cast and another shuffle.
    tile_type = f"struct<key:{left.schema[key].dataType.simpleString()},left:bigint,right:bigint>"

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_blocks = {
            s: F.coalesce(F.ceil(F.col(f"{s}_rows") / block_size), F.lit(1))
            for s in (this_side, other_side)
        }
        return (
            lookup(df, hot_keys, [key])
            .withColumn(
                this_side, F.pmod(F.xxhash64(*df.columns), num_blocks[this_side])
            )
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), num_blocks[other_side] - 1))
            )
            .select(
                *df.columns,
                F.struct(key, "_left", "_right").cast(tile_type).alias("_tile"),
            )
            # An explicit partition count stops AQE from coalescing small partitions.
            .repartition(shuffle_partitions(df.sparkSession), "_tile")
        )

    joined = (
        add_salt(right, "_right", "_left")
        .drop(key)
        .join(add_salt(left, "_left", "_right").hint("merge"), "_tile")
    )
    return joined.select(*left.columns, *right.drop(key).columns)


def pairs_within(
    df: DataFrame, group_col: str, member_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all member pairs (``a`` < ``b``) within each group. Use when the result needs every pair."""
    sides = (df.select(group_col, F.col(member_col).alias(side)) for side in "ab")
    return salted_join(*sides, group_col, block_size).where("a < b").drop(group_col)


def co_occurrences(
    df: DataFrame,
    basket: str,
    item: str,
    min_support: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the item pairs (``a`` < ``b``) that share at least ``min_support`` baskets, with exact counts.

    ``df`` must be deduplicated and cheap to re-read. Pairing all items of an oversized basket is quadratic
    and unnecessary: a qualifying pair is still found if each item's ``min_support - 1`` largest baskets are
    excluded. Those baskets are skipped during candidate generation, then probed to complete the counts.
    """
    df = df.select(basket, item)
    oversized = find_oversized_groups(df, [basket], block_size)
    if oversized.isEmpty():
        partitioned = df.repartition(estimate_num_partitions(df), basket)
        baskets = partitioned.groupBy(basket).agg(F.collect_list(item).alias("_items"))
        pairs = (
            baskets.withColumn("a", F.explode("_items"))
            .select("a", F.explode("_items").alias("b"))
            .where("a < b")
        )
        return count_by(pairs, ["a", "b"], "shared").where(
            F.col("shared") >= min_support
        )

    oversized_rows = lookup(df, oversized, [basket], "inner")
    largest_first = [F.desc("group_rows"), F.asc(basket)]
    excluded = materialize(
        top_per_key(oversized_rows, [item], largest_first, min_support - 1).select(
            basket, item
        )
    )
    pruned = anti_join(df, excluded, [basket, item])
    candidates = materialize(
        count_by(pairs_within(pruned, basket, item, block_size), ["a", "b"], "shared")
    )

    def probe_excluded(side: str, other_side: str) -> DataFrame:
        probes = lookup(
            candidates.select("a", "b"), excluded.toDF(basket, side), [side], "inner"
        )
        return semi_join(
            probes,
            oversized_rows.withColumnRenamed(item, other_side),
            [basket, other_side],
        )

    uncounted = probe_excluded("a", "b").union(probe_excluded("b", "a")).distinct()
    counts = sum_by(
        candidates.union(uncounted.select("a", "b", F.lit(1))), ["a", "b"], ["shared"]
    )
    return counts.where(F.col("shared") >= min_support)
