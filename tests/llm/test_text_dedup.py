"""Tests for line and substring deduplication, checked against brute force."""

import re
from collections import defaultdict

import pytest

from tablewright.llm import steps
from tablewright.llm.line_dedup import drop_common_lines
from tablewright.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpus import (
    UNKEYED_DOCUMENTS,
    age,
    apply_random_edits,
    lower_ascii,
    random_words,
    split_into_words,
)
from tests.support import to_multiset, get_physical_plan


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_keeps_common_lines_only_in_last_document(
    documents, written_plans, monkeypatch, max_broadcast_bytes
):
    def normalize_line(line):
        return lower_ascii(line.strip(" \t\v\f\r"))

    doc_keys_by_line = defaultdict(set)
    for doc_id, text in UNKEYED_DOCUMENTS:
        for line in (text or "").split("\n"):
            doc_keys_by_line[normalize_line(line)].add(age(doc_id))
    last_doc_key_by_line = {
        line: max(doc_keys)
        for line, doc_keys in doc_keys_by_line.items()
        if len(line) >= 5 and len(doc_keys) >= 2
    }
    expected = []
    for doc_id, text in UNKEYED_DOCUMENTS:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if last_doc_key_by_line.get(normalize_line(line), age(doc_id))
            == age(doc_id)
        ]
        expected.append(
            (
                doc_id,
                text,
                len(lines),
                len(lines) - len(kept_lines),
                "\n".join(kept_lines),
            )
        )

    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    result_df = drop_common_lines(
        documents(UNKEYED_DOCUMENTS), min_documents=2, min_length=5
    )
    assert to_multiset(result_df) == to_multiset(expected)
    assert not re.search(
        "Python|Arrow|Pandas", "".join([get_physical_plan(result_df), *written_plans])
    )


def deduplicate_by_brute_force(rows, min_words):
    first_doc_key_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: age(row[0])):
        words = split_into_words(text)
        for start in range(len(words) - min_words + 1):
            first_doc_key_by_ngram.setdefault(
                tuple(words[start : start + min_words]), age(doc_id)
            )
    for doc_id, text in rows:
        words, removed_positions = split_into_words(text), set()
        for start in range(len(words) - min_words + 1):
            if first_doc_key_by_ngram[tuple(words[start : start + min_words])] < age(
                doc_id
            ):
                removed_positions.update(range(start, start + min_words))
        yield doc_id, text, [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_equals_brute_force(documents, rows, min_words, **options):
    result_rows = drop_repeated_passages(
        documents(rows), min_words=min_words, **options
    ).collect()
    assert to_multiset(
        (*row[:2], split_into_words(row.kept_text)) for row in result_rows
    ) == to_multiset(deduplicate_by_brute_force(rows, min_words))


@pytest.mark.parametrize(("size", "anchor_words"), [(13, 5), (8, 1), (3, 5)])
def test_passage_dedup_matches_brute_force(documents, rng, size, anchor_words):
    # With a two-word vocabulary, each anchor occurs in many documents that diverge at different positions.
    rows = [
        *UNKEYED_DOCUMENTS,
        *((n, " ".join(rng.choices("aé", k=rng.randrange(90)))) for n in range(60)),
    ]
    assert_equals_brute_force(documents, rows, size, anchor_words=anchor_words)


def test_dedup_is_exact_when_frequent_passage_is_split_across_groups(
    documents, rng, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", 0)
    passage = random_words(rng, 30)
    texts = (
        random_words(rng, rng.randrange(3))
        + apply_random_edits(rng, passage, rng.randrange(2))
        for _ in range(1000)
    )
    assert_equals_brute_force(
        documents, list(enumerate(map(" ".join, texts))), 13, seeds_per_group=50
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(documents):
    rows = [(1, "a b c d"), (2, "c d e f"), (3, " é\n\na b c\td e f\n x  y\n b c d \n")]
    last_doc = (
        drop_repeated_passages(documents(rows), min_words=3).where("doc_id = 3").first()
    )
    assert (last_doc.repeats, last_doc.kept_text) == (
        [(5, 18), (24, 31)],
        " é\n\nx  y\n ",
    )
