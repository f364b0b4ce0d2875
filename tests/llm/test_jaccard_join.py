"""Tests for the Jaccard similarity join and its two pruning strategies, checked against brute force."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jaccard_join, steps, tiles
from tablewright.llm.cliques import is_close_to_pivot
from tablewright.llm.jaccard_join import JaccardJoin
from tablewright.llm.set_relations import (
    compute_overlaps_via_pivot,
    label_components,
    probe_posting_lists,
)
from tablewright.llm.shingles import JaccardThreshold
from tests.llm.corpus import (
    UNKEYED_DOCUMENTS,
    apply_random_edits,
    lower_ascii,
    random_prose,
    random_words,
    split_into_words,
)
from tests.support import to_multiset


def components_by_brute_force(rows, shingle_words, threshold):
    shingle_sets = []
    for _, text in rows:
        words = split_into_words(lower_ascii(text or ""))
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_words])
                for start in range(max(len(words) - shingle_words + 1, bool(words)))
            }
        )
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    min_similarity = Fraction(str(threshold))
    for a, b in combinations(range(len(rows)), 2):
        if (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) and overlap >= min_similarity * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    for row, shingles, component, n_links in zip(
        rows, shingle_sets, components, link_counts, strict=True
    ):
        yield *row, len(shingles), min(
            {rows[member][0] for member in component} - {None}, default=None
        ), n_links


@pytest.mark.parametrize(
    ("size", "threshold", "part_size"),
    [(4, 0.85, 512), (5, 0.8, 6), (1, 0.5, 3), (2, 1.0, 512)],
)
def test_components_and_link_counts_match_brute_force(
    documents, rng, configure, size, threshold, part_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = [rng.choices("abcdefghijkl", k=rng.randrange(12)) for _ in range(60)]
    for length in (8, 30, 100, 400):
        base = revision = random_words(rng, length)
        for _ in range(20):
            revision = apply_random_edits(rng, revision, 1) + random_words(rng, 1)
            texts += [
                revision,
                apply_random_edits(rng, base, rng.randrange(2 + length // 25)),
                base[: -rng.randint(1, length // 4)],
            ]
    rows = [
        *UNKEYED_DOCUMENTS,
        *zip(
            rng.sample(range(1000, 2000), len(texts)), map(" ".join, texts), strict=True
        ),
    ]
    join = JaccardJoin(size, threshold, frequency_buckets=1 << 10, part_size=part_size)
    assert to_multiset(join.components(documents(rows))) == to_multiset(
        components_by_brute_force(rows, size, threshold)
    )


def test_similarity_threshold_is_inclusive(documents, rng, like_a_cluster, monkeypatch):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", 0)
    at_threshold = random_words(rng, 103)
    below_threshold = random_words(rng, 103)
    rows = enumerate(
        map(
            " ".join,
            [at_threshold, at_threshold[:88], below_threshold, below_threshold[:87]],
        )
    )
    components_df = JaccardJoin(4, 0.85).components(documents(rows)).drop("text")
    assert to_multiset(components_df) == to_multiset(
        [(0, 100, 0, 1), (1, 85, 0, 1), (2, 100, 2, 0), (3, 84, 3, 0)]
    )


def test_counts_all_links_among_thousands_of_near_duplicates(documents, rng):
    base = " ".join(random_words(rng, 80))
    rows = [(doc_id, f"{base} {doc_id % 3000}") for doc_id in range(4000)]
    assert to_multiset(
        JaccardJoin().components(documents(rows)).select("component_id", "n_links")
    ) == {(0, 3999): 4000}


@pytest.fixture
def texts_sent(monkeypatch):
    """Record the number of texts that each join in the test sends to its comparison tasks."""
    counts, original_map_tiles = [], tiles.map_tiles

    def spy_map_tiles(assignments_df, *args):
        if "text" in assignments_df.columns:
            counts.append(assignments_df.count())
        return original_map_tiles(assignments_df, *args)

    monkeypatch.setattr(tiles, "map_tiles", spy_map_tiles)
    return counts


def test_clique_members_are_compared_only_with_outliers(documents, rng, texts_sent):
    base = random_words(rng, 200)
    outliers = [apply_random_edits(rng, base, n_edits) for n_edits in (1, 2, 3)] + [
        base + random_words(rng, 45) for _ in range(8)
    ]
    texts = [[*base, str(i)] for i in range(400)] + outliers
    rows = list(enumerate(map(" ".join, texts)))
    assert to_multiset(
        JaccardJoin(part_size=20).components(documents(rows))
    ) == to_multiset(components_by_brute_force(rows, 5, 0.8))
    assert texts_sent[0] < 2 * len(rows)


def test_near_duplicates_share_family_when_most_edited_have_lowest_ids(frame):
    # Synthetic prefixes: the set's unique shingles, followed by as many shared shingles as fit.
    def make_prefix(set_id):
        n_shared = min(5 + 5 * set_id, 50)
        return [1000 * (set_id + 1) + i for i in range(50 - n_shared)] + list(
            range(n_shared)
        )

    rows = [(set_id, 280, make_prefix(set_id)) for set_id in range(200)]
    postings_df = jaccard_join._find_shared_postings(
        frame("set_id bigint, size bigint, prefix array<bigint>", rows)
    )
    families_df = (
        JaccardJoin(4, 0.85)
        ._families(postings_df)
        .where("set_id >= 3")
        .select("family")
    )
    assert list(to_multiset(families_df).values()) == [197]


@pytest.mark.parametrize(
    "share", [Fraction(1, 10), Fraction(1, 2), Fraction(3, 5), Fraction(1)]
)
def test_sets_close_to_pivot_are_pairwise_similar(share):
    sets = [subset for size in range(1, 11) for subset in combinations(range(10), size)]
    close_sets = [
        set(subset)
        for subset in sets
        if is_close_to_pivot(np.array(subset), np.arange(8), JaccardThreshold(share))
    ]
    assert set(range(8)) in close_sets
    assert all(len(a & b) >= share * len(a | b) for a, b in combinations(close_sets, 2))


def test_keeps_exactly_one_row_per_component(documents):
    text = random_prose(1, 100)
    other_text = random_prose(2, 100)
    expected = [
        (3, text),
        (3, other_text),
        (None, "nameless"),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    duplicates = [(3, text), (4, f"{text} more"), (None, text), (None, "nameless")]
    assert to_multiset(
        JaccardJoin().keep_one_per_component(documents(expected + duplicates))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"shingle_words": 0}, {"frequency_buckets": 1000}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        JaccardJoin(**options)


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1))
def test_overlaps_computed_via_pivot_are_exact(sets):
    shingles = np.concatenate([sorted(shingle_set) for shingle_set in sets])
    all_indices = np.arange(len(sets))
    overlaps = compute_overlaps_via_pivot(
        shingles, np.array(list(map(len, sets))), all_indices, all_indices
    )
    assert overlaps.tolist() == [[len(a & b) for b in sets] for a in sets]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(25, 45), st.integers(0, 12)),
        min_size=1,
    )
)
def test_posting_list_pruning_matches_length_and_position_filters(postings):
    threshold, postings = JaccardThreshold(Fraction(4, 5)), sorted(postings)

    def passes_filters(smaller, larger):
        slack = threshold.witnesses(smaller[1]) - threshold.overlap(
            smaller[1], larger[1]
        )
        within_prefix = all(
            position < size + slack for _, size, position in (smaller, larger)
        )
        return (
            smaller[0] == larger[0]
            and 5 * smaller[1] >= 4 * larger[1]
            and within_prefix
        )

    expected = [
        (b, a)
        for a, b in combinations(range(len(postings)), 2)
        if passes_filters(postings[a], postings[b])
    ]
    assert to_multiset(
        np.column_stack(probe_posting_lists(*np.array(postings).T, threshold)).tolist()
    ) == to_multiset(expected)


def test_shuffled_path_graph_is_one_component(rng):
    path = rng.sample(range(1, 200), 199)
    adjacency = np.zeros((200, 200), bool)
    adjacency[path[1:], path[:-1]] = True
    assert label_components(adjacency | adjacency.T).tolist() == [0] + [1] * 199
