"""Tests for sequence packing plans and for recovering every document from the packed sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.packing import assemble_sequences, pack_documents
from tablewright.llm.packing_plan import (
    best_fit,
    fit_repeats,
    enumerate_full_combinations,
    plan_sequences,
)
from tablewright.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpus import UNKEYED_DOCUMENTS
from tests.support import to_multiset

histograms = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 1000, 10**9]), min_size=1, max_size=24
).map(lambda counts: np.array([0, *counts]))


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_enumerates_each_full_combination_once(depth):
    lengths = [1, 2, 3, 5, 6, 9, 12]
    expected = [
        combination
        for combination in combinations_with_replacement([*lengths[::-1], 0], depth)
        if sum(combination) == 12
    ]
    assert to_multiset(
        enumerate_full_combinations(np.array(lengths), 12, depth).tolist()
    ) == to_multiset(expected)


def test_rejects_depth_too_large_for_window():
    with pytest.raises(ValueError, match="lower the depth"):
        plan_sequences(np.append(0, np.ones(8192, int)), depth=3)


@settings(deadline=None)
@given(histograms)
def test_fit_satisfies_least_squares_optimality_conditions(histogram):
    combinations = enumerate_full_combinations(
        np.flatnonzero(histogram), len(histogram) - 1, 3
    )
    weights = np.arange(len(histogram)) / len(histogram)
    repeats = fit_repeats(combinations, histogram, weights)
    length_counts = (combinations[:, :, None] == np.arange(len(histogram))).sum(axis=1)
    neg_gradient = length_counts @ (weights * (histogram - repeats @ length_counts))
    tolerance = 1e-3 + 1e-8 * histogram.max()
    assert (
        (repeats >= 0).all()
        and (neg_gradient < tolerance).all()
        and (neg_gradient[repeats > 0] > -tolerance).all()
    )


@settings(deadline=None)
@given(histograms)
def test_plan_assigns_each_chunk_exactly_once(histogram):
    planned_counts = Counter()
    for lengths, repeats in plan_sequences(histogram):
        assert repeats > 0 and sum(lengths) < len(histogram)
        for length in lengths:
            planned_counts[length] += repeats
    assert planned_counts == +Counter(dict(enumerate(histogram)))


def test_least_squares_finds_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([45, 30, 25] * 1000, minlength=101)
    assert plan_sequences(histogram) == [((45, 30, 25), 1000)]
    assert sum(pattern.repeats for pattern in best_fit(histogram)) > 1050


def test_packed_sequences_round_trip_edge_case_rows(spark, documents, ids_of):
    encoder = Encoder.load(spark, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    docs_df = documents(UNKEYED_DOCUMENTS).withColumns(
        dict.fromkeys(["length", "rank", "offset"], F.lit("clash"))
    )
    chunks_df = pack_documents(docs_df, encoder, window=64)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, window=64, pad_id=9).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for _, ids, lengths in sequences.values():
        assert np.frombuffer(ids, "<u4")[sum(lengths) :].tolist() == [9] * (
            64 - sum(lengths)
        )

    def read_chunk_ids(chunk):
        return np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ].tolist()

    doc_ids, texts = zip(*UNKEYED_DOCUMENTS, strict=True)
    expected = [
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in zip(
            doc_ids, ids_of("byte_bpe_50k.json", texts, 0), strict=True
        )
        for start in range(0, len(ids), 64)
    ]
    assert to_multiset(
        (chunk.doc_id, chunk.start, chunk.doc_tokens, read_chunk_ids(chunk))
        for chunk in chunks_df.collect()
    ) == to_multiset(expected)


def test_packs_sample_corpus_contiguously_with_little_padding(
    spark, sample_dir, sample_texts, ids_of
):
    ids_by_doc = dict(
        zip(
            sample_texts,
            ids_of("byte_bpe_50k.json", sample_texts.values(), 0),
            strict=True,
        )
    )
    sequence_lengths = defaultdict(int)
    for chunk in (
        queries.sequence_packing(spark, sample_dir).orderBy("offset").collect()
    ):
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 1024
    assert (
        sum(map(len, ids_by_doc.values()))
        == sum(sequence_lengths.values())
        >= 0.99 * 1024 * len(sequence_lengths)
    )
