"""Exact round-trip tests for tokenization, bit packing and the token store."""

import io
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tablewright.llm import packed_ids, queries, tokenizing
from tablewright.llm.token_store import TokenStore
from tablewright.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, UNKEYED_DOCUMENTS, age
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = [
    *"aZ1 \n\t.,!?'#-é×\xa0 ́Σ漢",
    "'s",
    "'ll",
    "  ",
    "word",
    "<|endoftext|>",
]


def encode_to_lists(encoder, texts):
    batches = [
        pa.record_batch({"text": batch_texts}) for batch_texts in (texts[:5], texts[5:])
    ]
    return [
        ids[start:end].tolist()
        for _, ids, offsets in encoder.encode(batches)
        for start, end in pairwise(offsets)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, rng, ids_of, name):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(3000)
        ),
    ]
    encoder = Encoder.load(spark, tokenizer_path(name), end_id=1)
    assert encoder.by_word
    assert encode_to_lists(encoder, texts) == ids_of(name, texts, 1)


@pytest.mark.parametrize("limit", ["_SLOTS", "_MAX_REMEMBERED_BYTES"])
def test_word_cache_eviction_does_not_change_token_ids(
    spark, ids_of, monkeypatch, limit
):
    monkeypatch.setattr(tokenizing, limit, 3)
    encoder = Encoder.load(spark, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    texts = EDGE_CASE_TEXTS[13:20] * 2
    assert encode_to_lists(encoder, texts) == ids_of("byte_bpe_50k.json", texts, 0)


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding(
    spark, ids_of, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    path = str(tmp_path / "prefixing.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    assert encode_to_lists(
        Encoder.load(spark, path, end_id=0), EDGE_CASE_TEXTS[1:12]
    ) == ids_of(path, EDGE_CASE_TEXTS[1:12], 0)


def test_packs_ids_least_significant_bit_first():
    assert packed_ids.pack(np.array([1, 2, 7]), 3) == (1 | 2 << 3 | 7 << 6).to_bytes(
        24, "little"
    )
    with pytest.raises(ValueError, match="does not fit"):
        packed_ids.pack(np.array([8]), 3)


@pytest.mark.parametrize("count", [0, 1, 4095, 4096, 10_000])
@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 32])
def test_reader_supports_arbitrary_ranges(rng, width, count):
    ids = np.random.default_rng(0).integers(0, 1 << width, count, np.uint32)
    stream = io.BytesIO()
    writer = packed_ids.Writer(stream, width)
    for batch in np.array_split(ids, 3):
        writer.append(batch)
    writer.finish()
    assert stream.tell() <= (count + 63) * width / 8 + 64

    reader = packed_ids.Reader(stream)
    for start, end in [
        (0, count),
        (count, count),
        *(sorted(rng.choices(range(count + 1), k=2)) for _ in range(9)),
    ]:
        assert np.array_equal(reader.read(start, end - start), ids[start:end])
    with pytest.raises(IndexError):
        reader.read(count, 1)
    with pytest.raises(ValueError, match="not a whole file"):
        packed_ids.Reader(io.BytesIO(stream.getvalue()[:-1]))


def test_store_round_trips_edge_case_rows_in_doc_id_order(
    spark, documents, ids_of, tmp_path, like_a_cluster
):
    encoder = Encoder.load(spark, tokenizer_path("byte_bpe_50k.json"), end_id=70_000)
    docs_df = documents(UNKEYED_DOCUMENTS).withColumns(
        dict.fromkeys(["part", "text_hash", "ids"], F.lit("clash"))
    )
    TokenStore.write(docs_df, f"{tmp_path}/tokens", encoder)

    store = TokenStore(spark, f"{tmp_path}/tokens")
    stored_rows = store.read().orderBy("start").collect()
    doc_ids, texts = zip(*UNKEYED_DOCUMENTS, strict=True)
    expected = zip(doc_ids, ids_of("byte_bpe_50k.json", texts, 70_000), strict=True)
    assert to_multiset(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in stored_rows] == sorted(doc_ids, key=age)
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    assert len({row.part for row in stored_rows}) > 1
    assert store.read(F.col("start") % 2 == 0).orderBy("start").collect() == [
        row for row in stored_rows if row.start % 2 == 0
    ]
    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, store.folder, encoder)


def test_sample_corpus_has_expected_offsets_and_checksums(
    spark, sample_dir, sample_texts, ids_of
):
    doc_ids, texts = zip(*sorted(sample_texts.items()), strict=True)
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, ids_of("word_bpe_49k.json", texts, 1), strict=True):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert to_multiset(queries.token_files(spark, sample_dir)) == to_multiset(expected)
