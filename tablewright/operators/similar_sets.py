"""Exact set similarity join using Jaccard similarity.

Uses prefix filtering with a positional filter (Xiao, Wang, Lin and Yu, 2008). A signature combines several of a
set's rarest items rather than one, since with low item cardinality even the rarest is shared by many sets.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import integer_divide
from tablewright.operators.grouping import count_by, find_oversized_groups
from tablewright.operators.joins import lookup, anti_join
from tablewright.operators.pairs import pairs_within, salted_join
from tablewright.scratch import materialize

MAX_LISTED_ITEMS = 10_000
# (minimum size of the larger set in a pair, items per signature). Wide signatures are the
# most selective, but their number grows quickly with set size.
_SIGNATURE_WIDTHS = ((0, 4), (35, 2), (200, 1))


def similar_sets(
    df: DataFrame,
    key: str,
    item: str,
    min_similarity: float,
    min_size: int,
    max_array_size: int = MAX_LISTED_ITEMS,
) -> DataFrame:
    """Return the key pairs (``a`` < ``b``) whose item sets have a Jaccard ``similarity`` of ``min_similarity`` or more.

    ``df`` must be deduplicated. Sets with fewer than ``min_size`` items are ignored. Sets with more than
    ``max_array_size`` items are never collected into an array; a join and count finds the same pairs instead.
    """
    if not 0 < min_similarity <= 1 or min_size < 1:
        raise ValueError("min_similarity must be in (0, 1] and min_size at least 1")
    threshold = Fraction(str(min_similarity))
    large_sets = find_oversized_groups(
        df, [key], math.floor(threshold * max_array_size)
    )
    if large_sets.isEmpty():
        return _similar_small_sets(df, key, item, threshold, min_size)
    small_df = anti_join(
        df, large_sets.where(F.col("group_rows") > max_array_size), [key]
    )
    large_df = lookup(
        df, large_sets.where(F.col("group_rows") >= min_size), [key], "inner"
    )
    large_pairs = _similar_large_sets(
        materialize(large_df.select(item, key, "group_rows")), threshold, max_array_size
    )
    return _similar_small_sets(small_df, key, item, threshold, min_size).union(
        large_pairs
    )


def _similar_large_sets(
    df: DataFrame, threshold: Fraction, max_array_size: int
) -> DataFrame:
    """Find similar pairs whose larger set exceeds ``max_array_size``, given (item, key, set size) rows."""
    smaller, larger = (df.toDF("item", side, f"size_{side}") for side in "ab")
    joined = salted_join(
        smaller, larger.where(F.col("size_b") > max_array_size), "item"
    )
    ordered_pairs = joined.where("size_a < size_b OR size_a = size_b AND a < b")
    overlap = F.col("shared")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    return (
        count_by(ordered_pairs, ["a", "b", "size_a", "size_b"], "shared")
        .where(_meets_threshold(threshold, overlap, size_a, size_b))
        .select(
            F.least("a", "b"),
            F.greatest("a", "b"),
            overlap / (size_a + size_b - overlap),
        )
    )


def _similar_small_sets(
    df: DataFrame, key: str, item: str, threshold: Fraction, min_size: int
) -> DataFrame:
    """Deduplicate identical sets, find the similar pairs, then join the keys back."""
    keyed_sets = materialize(
        _collect_sets_rarest_first(df, key, item).where(F.size("items") >= min_size)
    )
    sets = materialize(keyed_sets.select("set_id", "items").distinct())

    candidates = _find_candidate_pairs(sets, threshold, min_size)
    for side in "ab":
        candidates = lookup(
            candidates,
            sets.toDF(f"set_{side}", f"items_{side}"),
            [f"set_{side}"],
            "inner",
        )
    overlap = F.col("shared")
    size_a = F.size("items_a")
    size_b = F.size("items_b")
    similar = (
        candidates.withColumn("shared", F.size(F.array_intersect("items_a", "items_b")))
        .where(_meets_threshold(threshold, overlap, size_a, size_b))
        .select(
            "set_a",
            "set_b",
            (overlap / (size_a + size_b - overlap)).alias("similarity"),
        )
    )

    keys_a, keys_b = (
        keyed_sets.select("set_id", key).toDF(f"set_{side}", side) for side in "ab"
    )
    similar = salted_join(
        materialize(lookup(keys_a, similar, ["set_a"], "inner")), keys_b, "set_b"
    )
    identical = pairs_within(keyed_sets, "set_id", key).withColumn(
        "similarity", F.lit(1.0)
    )
    return identical.union(
        similar.select(F.least("a", "b"), F.greatest("a", "b"), "similarity")
    )


def _meets_threshold(
    threshold: Fraction, overlap: Column, size_a: Column, size_b: Column
) -> Column:
    """Check whether two sets with the given overlap meet the Jaccard threshold, using integer arithmetic."""
    overlap = overlap.cast("bigint")
    return (
        overlap * threshold.denominator
        >= (size_a - overlap + size_b) * threshold.numerator
    )


def _collect_sets_rarest_first(df: DataFrame, key: str, item: str) -> DataFrame:
    with_frequency = lookup(df, count_by(df, [item], "owners"), [item], "inner")
    items = F.sort_array(F.collect_list(F.struct("owners", item)))[item]
    digest = F.unhex(F.sha2(F.to_json("items"), 256))
    return (
        with_frequency.groupBy(key)
        .agg(items.alias("items"))
        .withColumn("set_id", digest)
    )


def _find_candidate_pairs(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find the set pairs that share a signature and whose maximum possible overlap meets the threshold.

    The smaller set of a similar pair can have fewer unmatched items than the larger, so only some of its
    signatures are joined. This avoids pairing up large clusters of sets that overlap but fall below the threshold.
    """
    signatures = materialize(_prefix_signatures(sets, threshold, min_size))
    pruned_signatures = signatures.where(
        _meets_threshold(threshold, F.col("at_most"), F.col("size"), F.col("size"))
    )
    smaller, larger = (
        df.toDF("signature", f"set_{side}", f"size_{side}", f"at_most_{side}")
        for df, side in ((pruned_signatures, "a"), (signatures, "b"))
    )
    return (
        salted_join(smaller, larger.hint("merge"), "signature")
        .where("size_a < size_b OR size_a = size_b AND set_a < set_b")
        .where(
            _meets_threshold(
                threshold,
                F.least("at_most_a", "at_most_b"),
                F.col("size_a"),
                F.col("size_b"),
            )
        )
        .select("set_a", "set_b")
        .distinct()
    )


def _prefix_signatures(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Generate a signature for each combination of ``width`` items among a set's ``spare + width`` rarest.

    ``spare`` is the maximum number of its items that a similar set can lack, so the ``width`` rarest items
    shared by two similar sets form a signature of both. Items skipped by that combination are not shared,
    which gives ``at_most``, an upper bound on the overlap.
    """
    size = F.size("items").cast("bigint")
    width = F.col("width")
    max_missing = F.col("spare")
    upper_bounds = [lower_bound for lower_bound, _ in _SIGNATURE_WIDTHS[1:]] + [
        math.inf
    ]
    widths: list[Column] = []
    for (lower_bound, num_items), upper_bound in zip(
        _SIGNATURE_WIDTHS, upper_bounds, strict=True
    ):
        min_overlap = math.ceil(threshold * max(lower_bound, min_size))
        widths.append(
            F.when(
                (size >= min_overlap) & (size < upper_bound),
                min(num_items, min_overlap),
            )
        )

    max_distance = 1 - threshold
    combinations = sets.select(
        "*",
        F.explode(F.array(*widths)).alias("width"),
        integer_divide(size * max_distance.numerator, max_distance.denominator)
        .cast("int")
        .alias("spare"),
        F.lit(-1).alias("index"),
        F.lit(0).cast("bigint").alias("signature"),
    ).where(width.isNotNull())
    for step in range(max(num_items for _, num_items in _SIGNATURE_WIDTHS)):
        indexes = F.when(
            width > step, F.sequence(F.col("index") + 1, max_missing + step)
        ).otherwise(F.array("index"))
        combinations = combinations.withColumn("index", F.explode(indexes))
        combinations = combinations.withColumn(
            "signature", F.xxhash64("signature", F.get("items", "index"))
        )
    num_skipped = F.col("index") + 1 - width
    return combinations.select(
        "signature", "set_id", size.alias("size"), (size - num_skipped).alias("at_most")
    )
