"""Test skew-handling operators against brute-force results, using low limits to exercise every code path."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F

from tablewright.operators.components import connected_components, group_linked_members
from tablewright.operators.itemsets import frequent_itemsets
from tablewright.operators.ordered import (
    OrderedGroups,
    as_of_join,
    median_by,
    number_rows,
)
from tablewright.operators.pairs import co_occurrences, pairs_within, salted_join
from tablewright.operators.reach import count_distinct_members
from tablewright.operators.similar_sets import similar_sets
from tablewright.operators.similar_texts import (
    one_edit_candidates,
    one_edit_matches,
    one_edit_pairs,
)
from tests.support import to_multiset, get_max_partition_rows


@pytest.fixture
def rng():
    return random.Random(1)


def sets_to_rows(sets: dict) -> list[tuple]:
    return [(set_id, item) for set_id, items in sets.items() for item in items]


def test_number_rows_is_consecutive_across_partitions(frame, rng):
    values = [None, *rng.sample(range(10_000), 500)]
    numbered = number_rows(
        frame("value int", zip(values)), ["value"], "number", slices=7
    )
    assert numbered.collect() == list(enumerate([None, *sorted(values[1:])], start=1))


@pytest.mark.parametrize("max_window_rows", [10, 10_000])
def test_ordered_groups_match_window_function_semantics(
    frame, rng, like_a_cluster, max_window_rows
):
    series = {
        key: rng.choices(range(9), k=size)
        for key, size in [(None, 150), ("hot", 400), ("a", 1), ("z", 5)]
    }
    rows = [
        (key, time, value)
        for key, values in series.items()
        for time, value in enumerate(values)
    ]
    # The excluded range is wider than a slice, so some slices end up empty.
    excluded_times = range(100, 300)
    result = (
        OrderedGroups.of(
            frame("key string, time int, value int", rows),
            ["key"],
            ["time"],
            max_window_rows,
        )
        .where(~F.col("time").isin(*excluded_times))
        .with_previous("previous", F.col("value"))
        .with_next("next", F.col("value"))
        .with_running_sum("total", F.col("value"))
    )
    expected = []
    for key, values in series.items():
        filtered = [
            value for time, value in enumerate(values) if time not in excluded_times
        ]
        expected += zip(
            [key] * len(filtered),
            filtered,
            [None, *filtered[:-1]],
            [*filtered[1:], None],
            accumulate(filtered),
            strict=True,
        )
    assert to_multiset(result.rows.drop("time")) == to_multiset(expected)


@pytest.mark.parametrize("max_window_rows", [10, 10_000])
def test_as_of_join_forward_fills_state_across_slices(
    frame, like_a_cluster, max_window_rows
):
    events = [
        (key, time, 0)
        for key, times in [("hot", range(300)), ("hot", [5] * 50), ("new", [9])]
        for time in times
    ]
    states = [
        ("hot", 5, 1, "replaced at once"),
        ("hot", 5, 2, "first"),
        ("hot", 290, 3, None),
        ("gone", 1, 4, "other"),
    ]
    schema = "key string, time int, id int"
    joined = as_of_join(
        frame(schema, events),
        frame(f"{schema}, value string", states),
        ["key"],
        ["time", "id"],
        max_window_rows,
    )
    assert to_multiset(joined) == to_multiset(
        (*row, "first" if row[0] == "hot" and 5 <= row[1] < 290 else None)
        for row in events
    )


def test_median_by_is_exact(frame, rng, like_a_cluster):
    groups = {
        key: rng.choices(range(-50, 50), k=size)
        for key, size in [(None, 400), (1, 301), (2, 2), (3, 1), (4, 6)]
    }
    df = frame("key int, value bigint", [*sets_to_rows(groups), (1, None), (5, None)])
    medians = median_by(df, ["key"], F.col("value"), "median")
    assert dict(medians.collect()) == {
        key: median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize("block_size", [4, 1000])
def test_pairs_within_returns_each_pair_once(frame, block_size):
    groups = {None: range(40), "small": range(3), "alone": [1]}
    pairs = pairs_within(
        frame("key string, member int", sets_to_rows(groups)),
        "key",
        "member",
        block_size,
    )
    assert to_multiset(pairs) == Counter(
        pair for members in groups.values() for pair in combinations(members, 2)
    )


@pytest.mark.parametrize("sizes", [(500, 20_000), (20_000, 500)])
def test_salted_join_distributes_hot_key_when_either_side_is_large(spark, sizes):
    left, right = (
        spark.range(size).selectExpr("0 AS key", f"id AS side_{size}") for size in sizes
    )
    joined = salted_join(left, right, "key")
    assert joined.count() == 10_000_000
    assert get_max_partition_rows(joined) < 3_000_000


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_co_occurrence_counts_are_exact_for_large_baskets(frame, rng, min_shared):
    baskets = {
        basket_id: sorted(rng.sample(range(40), size))
        for basket_id, size in enumerate([40, 25, 25, 12, *[4] * 60])
    }
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(items, 2)
    )
    result = co_occurrences(
        frame("basket int, item int", sets_to_rows(baskets)),
        "basket",
        "item",
        min_shared,
        block_size=6,
    )
    assert to_multiset(result) == to_multiset(
        (*pair, count) for pair, count in counts.items() if count >= min_shared
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    shorter, longer = sorted([left, right], key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


@pytest.mark.parametrize("max_alike", [0, 3, 1000])
def test_one_edit_joins_handle_any_edit_position_and_text_length(frame, rng, max_alike):
    texts = {"".join(rng.choices("ab𐐨", k=rng.randrange(7))) for _ in range(200)}
    for length in (64, 65, 97):
        long_text = "".join(rng.choices("abcdef", k=length))
        texts |= {
            long_text,
            *(
                long_text[:pos] + edit + long_text[pos + 1 :]
                for pos in range(length)
                for edit in ("", "z")
            ),
        }
    df = frame(
        "block int, text string",
        [*((1, text) for text in texts), (2, "abz"), (1, None)],
    )
    expected = [
        (1, *pair)
        for pair in combinations(sorted(texts), 2)
        if is_one_edit_apart(*pair)
    ]
    assert to_multiset(one_edit_pairs(df, ["block"], "text", max_alike)) == to_multiset(
        expected
    )

    sampled_texts = set(rng.sample(sorted(texts), 100))
    matches = one_edit_matches(
        df.where(F.col("text").isin(*sampled_texts)), df, ["block"], "text", max_alike
    )
    symmetric_pairs = [*expected, *((block, b, a) for block, a, b in expected)]
    assert to_multiset(matches) == to_multiset(
        row for row in symmetric_pairs if row[1] in sampled_texts
    )


def test_one_edit_candidates_avoid_all_pairs_comparison_for_short_first_names(
    frame, rng, like_a_cluster
):
    names = {
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(2)) + " lee"
        for _ in range(8000)
    }
    df = frame("block int, name string", [(1, name) for name in names])
    candidates = one_edit_candidates(df, df, ["block"], "name", [0], max_alike=50)
    assert candidates.count() < 20 * len(names)
    assert get_max_partition_rows(candidates) < 3 * len(names)


@pytest.mark.parametrize(
    ("threshold", "min_size", "max_listed"),
    [(0.8, 5, 1000), (0.6, 1, 1000), (1.0, 2, 1000), (0.8, 5, 30)],
)
def test_similar_sets_match_brute_force_jaccard_across_set_sizes(
    frame, rng, threshold, min_size, max_listed
):
    sets = {0: set(range(400))}
    for size in (1, 4, 5, 10, 27, 34, 36, 170, 205):
        base = rng.sample(range(400), size)
        for sample_size in (
            size,
            size,
            *(rng.randint(size * 3 // 4, size) for _ in range(8)),
        ):
            sets[len(sets)] = {
                *rng.sample(base, sample_size),
                *rng.sample(range(400), rng.choice([0, 0, 1])),
            }
    similarities = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= min_size], 2
        )
    )
    result = similar_sets(
        frame("owner int, item int", sets_to_rows(sets)),
        "owner",
        "item",
        threshold,
        min_size,
        max_listed,
    )
    assert to_multiset(result) == to_multiset(
        row for row in similarities if row[2] >= threshold
    )


def test_similar_sets_prunes_pairs_below_threshold(spark):
    # All 5 billion pairs share 8 of 12 items, so an all-pairs comparison would hang the test.
    items = F.array(
        *(F.lit(-n).cast("bigint") for n in range(1, 9)),
        2 * F.col("id"),
        2 * F.col("id") + 1,
    )
    df = spark.range(100_000).withColumn("item", F.explode(items))
    assert similar_sets(df, "id", "item", 0.8, 5).isEmpty()


def test_frequent_itemsets_match_brute_force(frame, rng):
    baskets = {
        basket_id: sorted(rng.sample(range(12), rng.randint(1, 8)))
        for basket_id in range(100)
    }
    counts = Counter(
        items
        for basket in baskets.values()
        for size in (1, 2, 3)
        for items in combinations(basket, size)
    )
    df = frame("basket int, item int", sets_to_rows(baskets))
    result = frequent_itemsets(
        df, "basket", "item", min_share=0.07, min_baskets=3, max_size=3
    )
    assert to_multiset(result) == to_multiset(
        entry for entry in counts.items() if entry[1] >= 7
    )


def test_connected_components_resolve_long_chain_across_tasks(
    frame, rng, like_a_cluster
):
    chain = rng.sample(range(1000), 600)
    star = range(2000, 2300)
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        (5000, 5000),
        (None, 7),
    ]
    components = connected_components(frame("one int, other int", edges))
    assert dict(components.collect()) == dict.fromkeys(
        chain, min(chain)
    ) | dict.fromkeys(star, 2000)


def test_group_linked_members_keeps_singletons_and_ignores_null_links(frame):
    links = [("c", 1), ("b", 1), ("b", 2), ("", 2), ("x", None), ("y", None), (None, 1)]
    groups = group_linked_members(
        frame("member string, link int", links), "member", "link", "least"
    )
    assert dict(groups.collect()) == {"": "", "b": "", "c": "", "x": "x", "y": "y"}


def test_count_distinct_members_handles_more_labels_than_bits_per_word(frame, rng):
    labels = {
        0: [None, *range(150)],
        None: [500],
        **{key: rng.choices(range(200), k=3) for key in range(1, 60)},
    }
    members = {member: rng.choices([None, *range(70)], k=4) for member in range(100)}
    expected = Counter(
        label
        for keys in members.values()
        for label in {x for key in keys for x in labels.get(key, [])}
    )
    labels_df = frame("key int, label int", sets_to_rows(labels))
    members_df = frame("member int, key int", sets_to_rows(members))
    assert (
        dict(
            count_distinct_members(
                labels_df, ["label"], "key", members_df, "member", "n"
            ).collect()
        )
        == expected
    )


def test_results_are_readable_after_losing_shuffle_output_and_cache(spark, frame):
    edges = frame("one int, other int", pairwise(range(100)))
    results = [
        connected_components(edges),
        number_rows(edges, ["one"], "number", slices=4),
        median_by(edges, ["one"], F.col("other"), "median"),
    ]
    expected = [to_multiset(result) for result in results]

    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert [to_multiset(result) for result in results] == expected
