"""Frequent itemset mining."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.dedup import union_all
from tablewright.operators.grouping import count_by, sum_by
from tablewright.operators.joins import semi_join
from tablewright.scratch import materialize


def frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    *,
    min_share: float,
    min_baskets: int,
    max_size: int,
) -> DataFrame:
    """Return the frequent itemsets of up to ``max_size`` items: sorted ``items`` and their support count, ``baskets``.

    ``df`` must be deduplicated and cheap to rescan. Each pass extends only the frequent itemsets by one item.
    Infrequent items are pruned before baskets are built, which caps basket size at the mean basket size
    divided by ``min_share``, and identical baskets are processed once. MLlib's FP-growth has no itemset size
    limit, so many identical baskets of 40 items would make it enumerate 2^40 itemsets.
    """
    num_baskets = df.select(basket_col).distinct().count()
    is_frequent = F.col("baskets") >= max(
        min_baskets, math.ceil(Fraction(str(min_share)) * num_baskets)
    )
    levels = [
        materialize(
            count_by(df, [F.col(item_col).alias("item_1")], "baskets").where(
                is_frequent
            )
        )
    ]

    grouped = semi_join(
        df, levels[0].withColumnRenamed("item_1", item_col), [item_col]
    ).groupBy(basket_col)
    baskets = grouped.agg(F.sort_array(F.collect_list(item_col)).alias("rest"))
    distinct_baskets = count_by(baskets, ["rest"], "baskets").withColumn(
        "content", F.monotonically_increasing_id()
    )
    prefix_groups = materialize(distinct_baskets)
    for size in range(2, max_size + 1):
        itemset_cols = [f"item_{i}" for i in range(1, size + 1)]
        candidates = _explode_item_pairs(prefix_groups, *itemset_cols[-2:])
        levels.append(
            materialize(
                sum_by(candidates, itemset_cols, ["baskets"]).where(is_frequent)
            )
        )
        if size < max_size:
            prefix_groups = materialize(
                _group_by_prefix(
                    semi_join(candidates, levels[-1], itemset_cols), itemset_cols[-1]
                )
            )
    return union_all(
        level.select(F.array(*level.columns[:-1]).alias("items"), "baskets")
        for level in levels
    )


def _explode_item_pairs(
    prefix_groups: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Explode ``rest`` into one row per pair of items, preserving their order within each pair."""
    later_items = F.slice("rest", F.col("index") + 2, F.size("rest"))
    exploded = prefix_groups.select("*", F.posexplode("rest").alias("index", first_col))
    return exploded.withColumn(second_col, F.explode(later_items)).drop("index", "rest")


def _group_by_prefix(itemsets: DataFrame, last_col: str) -> DataFrame:
    """Group each basket's frequent itemsets by all but their last item, collecting the last items into ``rest``.

    Larger candidates come only from two itemsets with the same prefix, so items in no frequent itemset are pruned.
    """
    groups = itemsets.groupBy(itemsets.drop(last_col).columns).agg(
        F.sort_array(F.collect_list(last_col)).alias("rest")
    )
    return groups.where(F.size("rest") > 1)
