"""Tests for NumPy word splitting and hashing, checked against a pure Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.arrays import text_chunks
from tablewright.llm.words import CASELESS, Words
from tests.llm.corpus import lower_ascii, split_into_words

texts = st.lists(
    st.lists(st.sampled_from(["a", "A", "é", "\0", " ", "\n", "\v", "12345678"])).map(
        "".join
    )
)


@settings(deadline=None)
@given(texts)
def test_hashes_are_equal_iff_words_are_equal(input_texts):
    words = Words.of(pa.array(["left out", *input_texts])[1:], CASELESS)
    expected = [split_into_words(lower_ascii(text)) for text in input_texts]
    assert words.counts.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    parts = ["aaaaaaaa", "bbbbbbbb"]
    variants = [
        "x" * 100,
        *("x" * position + "y" + "x" * (99 - position) for position in range(100)),
    ]
    variants += ["c" * 8 + "".join(order) for order in (parts, parts[::-1])]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


def test_chunks_cover_each_text_once_without_splitting():
    input_texts = pa.array(["a" * size for size in (0, 9000, 1, 1, 3000, 0)])
    assert [chunk.stop for chunk in text_chunks(input_texts, 4000)] == [2, 5, 6]
    assert text_chunks(input_texts[:0]) == []
