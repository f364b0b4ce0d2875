"""Detect benchmark contamination in documents, including lightly edited matches.

Candidates are generated by `cgk`, which embeds a sliding window at every word of every document. Each candidate is
verified using the exact edit distance between the full item and the best-matching nearby span of the document, so
there are no false positives.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import cgk
from tablewright.llm.arrays import chunks, slice_batches, segment_ids, concat_ranges
from tablewright.llm.documents import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    join_results,
    select_output_columns,
)
from tablewright.llm.steps import materialize
from tablewright.llm.words import CASELESS_UNPUNCTUATED, Words
from tablewright.operators.dedup import union_all

BLOCK_BYTES = 2 << 20

_CELLS_PER_BATCH = 1 << 20
_INVISIBLE = r"\p{Cf}"
_SEPARATOR_BEYOND_ASCII = r"[^\x00-\x7F\pL\pM\pN\pS]"


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    max_edit_share: float = 0.2,
    recall: float = 0.95,
    min_item_words: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``leaks`` (the ``item_id`` and ``edits`` of each matching ``benchmark`` item) and a ``contaminated`` flag.

    An item matches if inserting, deleting or replacing at most ``max_edit_share`` of its words turns it into a
    span of the text. Case, punctuation, Unicode normalization form and invisible characters are ignored in every
    script; accents are significant. Exact matches are always found. Matches at the edit limit are found with a
    probability of about ``recall``, and matches with fewer edits with a higher probability.

    Items are broadcast in blocks of about ``block_bytes`` of text, with one pass over the documents per block.
    Null items never match, nor do items shorter than ``min_item_words``, which are too common to indicate
    contamination. Items that share an id (including null) are reported once, with their minimum edit distance. Null
    and empty documents are never flagged. Otherwise the conventions in `tablewright.llm.documents` apply.
    """
    if not (0 <= max_edit_share < 1 and 0 < recall < 1):
        raise ValueError("max_edit_share and recall must lie between 0 and 1")
    items = materialize(
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .where(F.isnotnull("text"))
        .distinct()
    )
    num_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1

    def search_block(block_id: int) -> DataFrame:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        index = _ItemIndex.of(
            block_items, max_edit_share, recall, max(min_item_words, 1)
        )
        broadcast_index = documents.sparkSession.sparkContext.broadcast(asdict(index))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                _ItemIndex.from_dict(broadcast_index.value).search,
                slice_batches(batches),
            )

        matches = materialize(
            select_keyed_texts(documents).mapInArrow(
                search_partition, f"{KEY_SCHEMA}, item_id bigint, edits bigint"
            )
        )
        broadcast_index.unpersist()
        return matches

    best_matches = (
        union_all(map(search_block, range(num_blocks)))
        .groupBy(*KEY, "item_id")
        .agg(F.min("edits").alias("edits"))
    )
    leaks = materialize(
        best_matches.groupBy(*KEY).agg(
            F.sort_array(F.collect_list(F.struct("item_id", "edits"))).alias("leaks")
        )
    )
    result_columns = {
        "leaks": F.coalesce("leaks", F.array()),
        "contaminated": F.isnotnull("leaks"),
    }
    return select_output_columns(
        documents, join_results(documents, leaks), result_columns
    )


def _normalize_words(texts: pa.Array) -> Words:
    """Split texts into words, normalizing case and Unicode form and ignoring punctuation and invisible characters."""
    visible = pc.replace_substring_regex(texts, _INVISIBLE, "")
    casefolded = pa.array(
        [normalize("NFKC", text).casefold() for text in visible.to_pylist()],
        pa.large_string(),
    )
    return Words.of(
        pc.replace_substring_regex(casefolded, _SEPARATOR_BEYOND_ASCII, " "),
        CASELESS_UNPUNCTUATED,
    )


@dataclass(frozen=True)
class _ItemIndex:
    """Search index holding the word hashes and window keys of a block of benchmark items."""

    item_ids: list[int | None]
    words: np.ndarray
    bounds: np.ndarray
    allowed_edits: np.ndarray
    repetitions: list[cgk.Repetition]

    @classmethod
    def of(
        cls, items: pa.Table, max_edit_share: float, recall: float, min_words: int
    ) -> Self:
        """Build an index whose windows cover every word of each indexed item.

        Items up to twice as long as the shortest in their group share its window size.
        """
        words = _normalize_words(items["text"].combine_chunks())
        hashes, word_counts = words.hashes(), words.counts
        walk_input = cgk.WalkInput(hashes)
        repetitions = []
        sizes = np.minimum(word_counts, cgk.MAX_WINDOW_WORDS)
        pending = np.flatnonzero(word_counts >= min_words)
        while len(pending):
            size = int(sizes[pending].min())
            group = pending[sizes[pending] < 2 * size]
            pending = pending[sizes[pending] >= 2 * size]
            window_counts = -(-word_counts[group] // size)
            item_idx = np.repeat(group, window_counts)
            starts = words.bounds[item_idx] + np.minimum(
                size * concat_ranges(0, window_counts), word_counts[item_idx] - size
            )
            repetitions += cgk.repetitions(
                walk_input, starts, size, max_edit_share, recall
            )
        allowed_edits = np.floor(max_edit_share * word_counts + 1e-9).astype(np.int64)
        return cls(
            items["item_id"].to_pylist(),
            hashes,
            words.bounds,
            allowed_edits,
            repetitions,
        )

    @classmethod
    def from_dict(cls, fields: dict) -> Self:
        """Rebuild the index from its ``asdict`` form, which is broadcast because executors may lack these classes."""
        return cls(
            **fields
            | {"repetitions": [cgk.Repetition(**rep) for rep in fields["repetitions"]]}
        )

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the verified matches in a batch of documents."""
        words = _normalize_words(batch["text"])
        text = cgk.WalkInput(words.hashes())
        row_idx, item_idx, starts = self._candidates(text, words.bounds)

        lengths = np.diff(self.bounds)[item_idx]
        allowed_edits = self.allowed_edits[item_idx]
        span_starts = np.maximum(starts - allowed_edits, words.bounds[row_idx])
        span_ends = np.minimum(
            starts + lengths + allowed_edits, words.bounds[row_idx + 1]
        )
        edits = min_substring_edit_distances(
            self.words,
            self.bounds[item_idx],
            lengths,
            text.words,
            span_starts,
            span_ends,
        )
        is_match = edits <= allowed_edits
        keys = {name: batch[name].take(row_idx[is_match]) for name in KEY}
        item_ids = pa.array([self.item_ids[i] for i in item_idx[is_match]], pa.int64())
        return pa.record_batch({**keys, "item_id": item_ids, "edits": edits[is_match]})

    def _candidates(self, text: cgk.WalkInput, text_offsets: np.ndarray) -> np.ndarray:
        """Return the distinct (row index, item index, implied start word) candidates as three arrays."""
        word_to_item = segment_ids(np.diff(self.bounds))
        candidates = np.empty((3, 0), np.int64)
        for repetition in self.repetitions:
            text_pos, item_pos = repetition.collisions(text)
            item_idx = word_to_item[item_pos]
            row_idx = np.searchsorted(text_offsets, text_pos, "right") - 1
            starts = text_pos - (item_pos - self.bounds[item_idx])
            candidates = np.hstack([candidates, [row_idx, item_idx, starts]])
            if candidates.size > _CELLS_PER_BATCH:
                candidates = np.unique(candidates, axis=1)
        return np.unique(candidates, axis=1)


def min_substring_edit_distances(
    items: np.ndarray,
    item_starts: np.ndarray,
    item_lengths: np.ndarray,
    text: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> np.ndarray:
    """Return the minimum edit distance between each item and any substring of its span of ``text``.

    Uses the standard dynamic programming table with a free start position, filled row by row and vectorized across
    (item, span) pairs.
    """
    edits = item_lengths.copy()
    longest_first = np.argsort(-item_lengths)
    widths = (
        np.maximum.accumulate((span_ends - span_starts)[longest_first][::-1])[::-1] + 1
    )
    for chunk in chunks(widths + widths.max(initial=0) // 8, _CELLS_PER_BATCH):
        pair_idx = longest_first[chunk]
        columns = np.arange(widths[chunk.start], dtype=np.int32)
        positions = span_starts[pair_idx, None] + columns[:-1]
        windows = text.take(positions, mode="clip")
        out_of_bounds = positions >= span_ends[pair_idx, None]
        distances = np.zeros((len(pair_idx), len(columns)), np.int32)
        for word_idx in range(item_lengths[pair_idx[0]]):
            num_active = np.count_nonzero(item_lengths[pair_idx] > word_idx)
            dp = distances[:num_active]
            mismatches = (
                windows[:num_active]
                != items[item_starts[pair_idx[:num_active], None] + word_idx]
            ) | out_of_bounds[:num_active]
            dp[:, 1:] = np.minimum(dp[:, :-1] + mismatches, dp[:, 1:] + 1)
            dp[:, 0] += 1
            dp[:] = np.minimum.accumulate(dp - columns, axis=1) + columns
        edits[pair_idx] = distances.min(axis=1)
    return edits
