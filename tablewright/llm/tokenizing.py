"""Encode texts as token ids with a given tokenizer, caching results to avoid re-tokenizing repeated words."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from string import ascii_letters
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tablewright.llm.arrays import binary_array, slice_batches, utf8_bytes

_SLICE_BYTES = 2 << 20
_MAX_REMEMBERED_BYTES = 20 << 20
_SLOTS = 1 << 23
_PIECES_PER_CALL = 1000
_ID_LISTS = pa.list_(pa.uint32())
# Synthetic text covering the kinds of boundaries that `_find_split_points` detects.
_PROBE_TEXT = "It's one of the words.\n\nIn the  END, e.g. self.name: 1,000 !? \n x\ny é É\n(a) I'll pay 5% #1; ΟΔΟΣ end. "

_BYTES = np.arange(256)
_IS_PRINTABLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_IS_PRINTABLE_LEAD_BYTE = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_SPACE_OR_NEWLINE = np.isin(_BYTES, list(b" \n"))
_IS_PUNCTUATION = np.isin(_BYTES, list(b"!#$%&*,.:;?"))


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer and the end-of-document token id."""

    shared: Broadcast
    end_id: int
    largest_id: int
    by_word: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Self:
        """Load a ``tokenizers`` file on the driver and broadcast it to the executors.

        Texts are pre-split into words only if doing so gives the same ids on a probe text, as it does for tokenizers
        that already split on whitespace and punctuation. Other tokenizers receive whole texts.
        """
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe = (
            _PROBE_TEXT
            + " a ".join(
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            )
            + " a"
        )
        presplit_ids, _ = _TokenCache(tokenizer).encode(pa.array([probe]), by_word=True)
        by_word = (
            presplit_ids.tolist()
            == tokenizer.encode(probe, add_special_tokens=False).ids
        )
        largest_id = max(end_id, *tokenizer.get_vocab().values())
        return cls(
            spark.sparkContext.broadcast({"tokenizer": tokenizer}),
            end_id,
            largest_id,
            by_word,
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice with the token ids of its ``text`` column and the row offsets into those ids."""
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Python workers reuse their copy of a broadcast value, so a cache stored in it persists across tasks.
        worker_state = self.shared.value
        for batch in slice_batches(batches, _SLICE_BYTES):
            cache = worker_state.pop("memory", None) or _TokenCache(
                worker_state["tokenizer"]
            )
            token_ids, offsets = cache.encode(batch["text"], self.by_word)
            if cache.pieces.nbytes <= _MAX_REMEMBERED_BYTES:
                worker_state["memory"] = cache
            yield batch, np.insert(
                token_ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))


class _TokenCache:
    """A direct-mapped cache from text pieces to token ids. On a collision, the newer piece replaces the older one."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.pieces = pa.array([b""])
        self._ids = pa.array([[]], _ID_LISTS)
        self._slots = np.zeros(_SLOTS, np.int32)
        self._tokenize = _PieceTokenizer(tokenizer)

    def encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if by_word:
            is_boundary[_find_split_points(data)] = True
        piece_offsets = np.flatnonzero(is_boundary)

        dict_encoded = binary_array(data, piece_offsets).dictionary_encode()
        id_lists = self._recall(dict_encoded.dictionary, by_word).take(
            dict_encoded.indices
        )
        token_offsets = id_lists.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        return id_lists.values.to_numpy(), token_offsets.astype(np.int64)

    def _recall(self, pieces: pa.Array, by_word: bool) -> pa.Array:
        slots = (
            np.fromiter(map(hash, pieces.to_numpy(zero_copy_only=False)), np.int64)
            % _SLOTS
        )
        entry_indices = self._slots[slots]
        is_miss = pc.not_equal(self.pieces.take(entry_indices), pieces).to_numpy(
            zero_copy_only=False
        )
        misses = pieces.filter(is_miss)
        self._slots[slots[is_miss]] = entry_indices[is_miss] = len(
            self.pieces
        ) + np.arange(len(misses))
        self.pieces = pa.concat_arrays([self.pieces, misses])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(misses, by_word)])
        return self._ids.take(entry_indices)


class _PieceTokenizer:
    """Tokenizes text pieces. Plain words are concatenated first, which halves the cost of encoding them separately."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # Vocabularies mark word boundaries with either a suffix on the last token or a space marker on the first.
        self._suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._marked_ids = np.array(
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if (
                    token.endswith(self._suffix)
                    if self._suffix
                    else token.startswith(("Ġ", "▁"))
                )
            ],
            np.uint32,
        )

    def __call__(self, pieces: pa.Array, by_word: bool) -> pa.Array:
        is_word = pc.match_substring_regex(
            pieces.view(pa.string()), r"^ \pL+$"
        ).to_numpy(zero_copy_only=False)
        is_word &= by_word
        id_lists = [pa.array([], _ID_LISTS)]
        for mask, encode in (
            (is_word, self._in_one_text),
            (~is_word, self._one_by_one),
        ):
            id_lists += map(
                encode,
                batched(
                    pieces.filter(mask).to_numpy(zero_copy_only=False), _PIECES_PER_CALL
                ),
            )
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.argsort(~is_word, kind="stable"))
        )

    def _in_one_text(self, words: Sequence[bytes]) -> pa.Array:
        token_ids = self._one_by_one([b"".join(words)]).values
        boundary_indices = np.flatnonzero(
            np.isin(token_ids, self._marked_ids, kind="table")
        )
        offsets = (
            np.append(0, boundary_indices + 1)
            if self._suffix
            else np.append(boundary_indices, len(token_ids))
        )
        if (len(boundary_indices), offsets[0], offsets[-1]) != (
            len(words),
            0,
            len(token_ids),
        ):
            return self._one_by_one(words)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)

    def _one_by_one(self, pieces: Sequence[bytes]) -> pa.Array:
        texts = [piece.decode(errors="replace") for piece in pieces]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where a space or newline follows a printable character, or punctuation follows a letter."""
    space_offsets, punct_offsets = (
        np.flatnonzero(byte_class.take(data[2:])) + 2
        for byte_class in (_IS_SPACE_OR_NEWLINE, _IS_PUNCTUATION)
    )
    follows_printable = (
        _IS_PRINTABLE[data[space_offsets - 1]]
        | _IS_PRINTABLE_LEAD_BYTE[data[space_offsets - 2]]
    )
    return np.concatenate(
        [
            space_offsets[follows_printable],
            punct_offsets[_IS_LETTER[data[punct_offsets - 1]]],
        ]
    )
