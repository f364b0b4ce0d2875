"""Tests for benchmark contamination detection, using brute-force edit distance as the reference."""

from unicodedata import normalize

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.decontamination import (
    find_benchmark_items,
    min_substring_edit_distances,
)
from tablewright.llm.documents import read_table
from tests.llm.corpus import (
    UNKEYED_DOCUMENTS,
    apply_random_edits,
    random_prose,
    random_words,
    split_into_words,
)
from tests.support import to_multiset

ITEM_SCHEMA = "item_id bigint, text string"


def edit_distance_by_brute_force(item, text):
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for index, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[index] + (item_word != text_word),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 20),
            st.integers(1, 9),
            st.integers(0, 15),
            st.integers(0, 15),
        )
    )
)
def test_edit_distances_match_brute_force(cases):
    items, text = np.random.default_rng(0).integers(0, 3, (2, 30))
    starts, lengths, offsets, widths = np.array(cases, np.int64).reshape(-1, 4).T
    expected = [
        edit_distance_by_brute_force(items[a : a + n], text[b : b + m])
        for a, n, b, m in cases
    ]
    assert (
        min_substring_edit_distances(
            items, starts, lengths, text, offsets, offsets + widths
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("block_bytes", [3000, 1 << 20])
def test_fuzzy_matching_meets_recall_target_without_false_positives(
    documents, frame, rng, block_bytes
):
    items = [
        random_words(rng, length) for length in (5, 9, 10, 15, 20, 31, 32, 60, 100, 150)
    ]
    cases = []
    for item_id, item in enumerate(items):
        for num_edits in [0] * 3 + [len(item) // 5] * 25 + [len(item) // 2] * 3:
            text = (
                random_words(rng, rng.randrange(30))
                + apply_random_edits(rng, item, num_edits)
                + random_words(rng, rng.randrange(30))
            )
            cases.append(
                (item_id, edit_distance_by_brute_force(item, text), " ".join(text))
            )
    rows = enumerate(text for *_, text in cases)
    benchmark = frame(ITEM_SCHEMA, enumerate(map(" ".join, items)))
    actual = (
        find_benchmark_items(documents(rows), benchmark, block_bytes=block_bytes)
        .orderBy("doc_id")
        .collect()
    )

    detections = []
    for (item_id, num_edits, _), row in zip(cases, actual, strict=True):
        if num_edits > len(items[item_id]) // 5:
            assert not row.contaminated
        elif num_edits:
            assert row.leaks in ([], [(item_id, num_edits)])
            detections.append(row.contaminated)
        else:
            assert row.leaks == [(item_id, 0)]
    assert np.mean(detections) >= 0.95


def test_handles_edge_case_documents_and_items(documents, frame):
    tail = " ".join(split_into_words(random_prose(6, 30_000))[-15:])
    items = [
        (1, tail),
        (1, tail),
        (None, random_prose(9, 20)),
        (3, None),
        (4, "one"),
        (5, "a " * 12),
        (6, "Is it so or not?"),
    ]
    rows = [
        *UNKEYED_DOCUMENTS,
        (1, "is IT\nso -- or not"),
        (2, "is it so"),
        (3, "or not"),
    ]

    def get_expected(text):
        normalized = " ".join(split_into_words(text))
        matches = {
            1: tail in normalized,
            None: random_prose(9, 20) in (text or ""),
            5: "a " * 12 in normalized,
            6: "--" in normalized,
        }
        leaks = [(item_id, 0) for item_id, is_match in matches.items() if is_match]
        return leaks, bool(leaks)

    actual = find_benchmark_items(
        documents(rows).coalesce(1), frame(ITEM_SCHEMA, items)
    )
    assert to_multiset(actual) == to_multiset(
        (*row, *get_expected(row[1])) for row in rows
    )


def test_matching_ignores_case_unicode_form_and_typography(documents, frame):
    items = [
        "Qué año pasó allí él?",
        'Die "große" Straße heißt Süßweg',
        "l'été - où l'élève va",
        "ένας δρόμος με φως",
    ]
    char_map = str.maketrans(
        {" ": "\xa0", "'": "’", '"': "»", "-": "—", "?": "？", "é": "\xadé"}
    )
    transforms = [
        str.upper,
        str.title,
        lambda item: normalize("NFD", item),
        lambda item: item.translate(char_map),
    ]
    rows = [
        (item_id, f"{random_prose(1, 9)} {transform(item)} …")
        for item_id, item in enumerate(items)
        for transform in transforms
    ]
    unaccented = (9, "Que ano paso alli el?")
    actual = find_benchmark_items(
        documents([*rows, unaccented]), frame(ITEM_SCHEMA, enumerate(items))
    )
    assert to_multiset(actual) == to_multiset(
        [*((*row, [(row[0], 0)], True) for row in rows), (*unaccented, [], False)]
    )


def test_sample_corpus_leaks_equal_exact_substring_matches(
    spark, sample_dir, sample_texts
):
    items = sorted(read_table(spark, sample_dir, "benchmark").collect())
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in sample_texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_leaks(spark, sample_dir)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )
