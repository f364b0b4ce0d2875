"""Vectorized tokenization and word hashing for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, punctuation
from typing import Self

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import lengths_to_offsets, mix64, concat_ranges, utf8_bytes
from tablewright.llm.expressions import ASCII_WHITESPACE

# Translation tables that map every separator to a space and optionally normalize other characters.
EXACT = bytes.maketrans(ASCII_WHITESPACE.encode(), b" " * len(ASCII_WHITESPACE))
CASELESS = EXACT.translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
)
CASELESS_UNPUNCTUATED = CASELESS.translate(
    bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
)

_SPACE = ord(" ")
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch."""

    data: (
        np.ndarray
    )  # normalized bytes, with one space before each text and eight after the last
    text_starts: (
        np.ndarray
    )  # byte offset of each text in data, plus a sentinel where the next would start
    starts: np.ndarray  # byte offset of each word in data
    ends: np.ndarray
    bounds: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = EXACT) -> Self:
        """Split texts into words. The texts must not be null."""
        raw_bytes, text_offsets = utf8_bytes(texts)
        delimited = np.insert(raw_bytes, text_offsets[:-1], _SPACE).tobytes()
        data = np.frombuffer(
            delimited.translate(translation_table) + b" " * 8, np.uint8
        )
        text_starts = text_offsets + np.arange(1, len(text_offsets) + 1)
        in_word = data != _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over its full length in eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = self._hash_eight_bytes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        offsets = np.repeat(self.starts[long_words], extra_chunks) + 8 * concat_ranges(
            1, extra_chunks
        )
        chunk_hashes = self._hash_eight_bytes(
            offsets, np.repeat(self.ends[long_words], extra_chunks) - offsets
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(chunk_hashes, lengths_to_offsets(extra_chunks)[:-1])
        )
        return hashes

    def _hash_eight_bytes(
        self, offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = sliding_view[offsets] & _LOW_BYTES.take(remaining_bytes, mode="clip")
        return mix64(chunks + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER)


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. N-grams near the end of a text extend into the next text."""
    padded = np.concatenate([word_hashes, np.zeros(ngram_size, np.uint64)])
    hashes = word_hashes.copy()
    for offset in range(1, ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    return mix64(hashes)
