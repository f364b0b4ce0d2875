"""Substring deduplication: remove passages that also occur in an earlier document, using seed-and-extend.

1. Seed. Each window of the threshold length selects its minimum-hash word n-gram as its anchor (winnowing;
   Schleimer et al., 2003). Identical windows select the same anchor and adjacent windows usually share one, so about
   one seed per five words finds every duplicate. A seed's span is the text covered by the windows that selected it.
2. Join. Documents are joined on their anchors. Most anchors occur in only one document and are dropped here.
3. Extend. All occurrences of an anchor are extended together, never pairwise. A seed whose entire span equals one in
   an earlier document is a match. If the occurrences diverge within the span, each seed is extended to the threshold
   length with every split of left and right context, and matches wherever an earlier document has the same window.
4. Merge. Overlapping or adjacent matches are merged into maximal repeats.

Word sequences are compared by 64-bit hash, and only among occurrences of the same anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    slice_batches,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from tablewright.llm.documents import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    text_or_empty,
    join_results,
    select_output_columns,
)
from tablewright.llm.expressions import let
from tablewright.llm.steps import materialize
from tablewright.llm.text_joins import join_to_texts
from tablewright.llm.words import Words, ngram_hashes
from tablewright.operators.grouping import count_by
from tablewright.operators.joins import lookup

SEEDS_PER_GROUP = 1000

_SPAN_SCHEMA = f"{KEY_SCHEMA}, anchor bigint, content bigint, start bigint, end bigint"
_SKEW_SAMPLE_SHARE = 1 / 32
_MAX_HOT_ANCHORS = 100_000


def drop_repeated_passages(
    documents: DataFrame,
    *,
    min_words: int = 13,
    anchor_words: int = 5,
    seeds_per_group: int = SEEDS_PER_GROUP,
) -> DataFrame:
    """Add ``repeats``, the maximal repeated passages, and ``kept_text``, the text with those passages removed.

    A word is repeated if it is part of ``min_words`` consecutive words that also occur in a document with a smaller
    id. Words must match exactly, but the whitespace between them may differ. Each repeat has ``start`` and ``end``
    UTF-8 byte offsets and includes trailing whitespace. All other text is unchanged. ``anchor_words`` and
    ``seeds_per_group`` affect performance only, not the result.

    Null and short texts have no repeats. Passages are not deduplicated within a document or between rows with the
    same id, including duplicate rows. Otherwise the conventions in `tablewright.llm.documents` apply.
    """
    winnowing = _Winnowing(min_words, min(anchor_words, min_words))
    texts = select_keyed_texts(documents)
    shared_seeds = materialize(_find_shared_seeds(texts, winnowing, seeds_per_group))

    unmatched_seeds = materialize(
        shared_seeds.where("NOT matched")
        .groupBy(*KEY)
        .agg(F.collect_set("start").alias("open_seeds"))
    )
    texts_to_extend = join_to_texts(texts, unmatched_seeds, KEY, "inner")
    extensions = materialize(
        texts_to_extend.mapInArrow(winnowing.extensions, _SPAN_SCHEMA)
    )
    doc_id_ranges = extensions.groupBy("anchor", "content").agg(
        F.min(_doc_order_key()).alias("earliest"),
        F.max(_doc_order_key()).alias("latest"),
    )
    shared_windows = lookup(
        extensions,
        doc_id_ranges.where("earliest < latest"),
        ["anchor", "content"],
        "inner",
    )

    span_cols = [*KEY, "start", "end"]
    matches = (
        shared_seeds.where("matched")
        .select(span_cols)
        .union(
            shared_windows.where(_doc_order_key() > F.col("earliest")).select(span_cols)
        )
    )
    repeats = materialize(
        matches.groupBy(*KEY).agg(
            _merge_spans(F.collect_set(F.struct("start", "end"))).alias("repeats")
        )
    )
    output_cols = {
        "repeats": F.coalesce("repeats", F.array()),
        "kept_text": F.when(F.isnull("repeats"), text_or_empty()).otherwise(
            _remove_spans(F.col("text"), F.col("repeats"))
        ),
    }
    return select_output_columns(
        documents, join_results(documents, repeats), output_cols
    )


def _doc_order_key() -> Column:
    return F.coalesce("doc_id", F.lit(-(1 << 63)))


def _find_shared_seeds(
    texts: DataFrame, winnowing: "_Winnowing", seeds_per_group: int
) -> DataFrame:
    """Return seeds whose entire span ``matched`` an earlier document, plus candidates for a partial match.

    Hot anchors are salted into groups to reduce skew. Groups are evaluated independently, so their seeds cannot be
    pruned here. Hot anchors are detected by sampling; any that the sample misses are still joined correctly.
    """
    sampled_seeds = texts.sample(_SKEW_SAMPLE_SHARE, seed=0).mapInArrow(
        winnowing.seeds, _SPAN_SCHEMA
    )
    num_groups = F.ceil(F.col("count") / (_SKEW_SAMPLE_SHARE * seeds_per_group)).alias(
        "groups"
    )
    frequent_anchors = (
        count_by(sampled_seeds, ["anchor"])
        .select("anchor", num_groups)
        .where("groups > 1")
    )
    hot_anchors = materialize(
        frequent_anchors.orderBy(F.desc("groups"), "anchor").limit(_MAX_HOT_ANCHORS)
    )

    seeds = texts.mapInArrow(winnowing.seeds, _SPAN_SCHEMA).join(
        F.broadcast(hot_anchors), "anchor", "left"
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64(*KEY, "start"), "groups"))
    group_window = Window.partitionBy("group")
    content_window = Window.partitionBy("group", "content")
    is_salted = F.isnotnull("groups")

    def may_vary(value: Column) -> Column:
        return is_salted | (
            F.min(value).over(group_window) < F.max(value).over(group_window)
        )

    return (
        seeds.withColumn("group", F.col("anchor").bitwiseXOR(salt))
        .withColumn("age", _doc_order_key())
        .withColumns(
            {"shared": may_vary(F.col("age")), "diverges": may_vary(F.col("content"))}
        )
        .where("shared")
        .withColumn("matched", F.col("age") > F.min("age").over(content_window))
        .where("matched OR diverges")
        .select(*KEY, "start", "end", "matched")
    )


@dataclass(frozen=True)
class _Windows:
    """All sliding word windows in a batch of texts, in order."""

    row: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    start: np.ndarray
    end: np.ndarray
    seed_bounds: (
        np.ndarray
    )  # Offsets of the runs of windows that share an anchor position

    def stretches(
        self,
        batch: pa.RecordBatch,
        first: np.ndarray,
        last: np.ndarray,
        content_hashes: np.ndarray,
    ) -> pa.RecordBatch:
        """Build a `_SPAN_SCHEMA` row spanning each ``first`` window through the corresponding ``last`` window."""
        keys = {name: batch[name].take(self.row[first]) for name in KEY}
        hashes = {
            "anchor": self.anchor[first].view(np.int64),
            "content": content_hashes.view(np.int64),
        }
        return pa.record_batch(
            {**keys, **hashes, "start": self.start[first], "end": self.end[last]}
        )


@dataclass(frozen=True)
class _Winnowing:
    min_words: int
    anchor_words: int

    def seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per seed, covering its entire span."""
        for batch in slice_batches(batches):
            windows = self._windows(batch["text"])
            first = windows.seed_bounds[:-1]
            last = windows.seed_bounds[1:] - 1
            yield windows.stretches(
                batch, first, last, np.add.reduceat(windows.content, first)
            )

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand each seed in ``open_seeds``, identified by its start offset, into one row per window."""
        for batch in slice_batches(batches):
            windows = self._windows(batch["text"])
            first_windows = windows.seed_bounds[:-1]
            window_counts = np.diff(windows.seed_bounds)
            starts = batch["open_seeds"]
            seed_keys = (
                segment_ids(starts.value_lengths().to_numpy()) << 32
                | starts.flatten().to_numpy()
            )
            seed_indices = np.searchsorted(
                windows.row[first_windows] << 32 | windows.start[first_windows],
                seed_keys,
            )
            window_indices = concat_ranges(
                first_windows[seed_indices], window_counts[seed_indices]
            )
            yield windows.stretches(
                batch, window_indices, window_indices, windows.content[window_indices]
            )

    def _windows(self, texts: pa.Array) -> _Windows:
        words = Words.of(texts)
        word_hashes = words.hashes()
        windows_per_text = np.maximum(words.counts - self.min_words + 1, 0)
        row_indices = segment_ids(windows_per_text)
        first_word = concat_ranges(words.bounds[:-1], windows_per_text)

        anchors = ngram_hashes(word_hashes, self.anchor_words)
        # Pack the position into the low bits so the minimum also gives its index and ties resolve to the leftmost.
        packed = anchors >> 32 << 32 | np.arange(len(anchors), dtype=np.uint64)
        anchor_indices = (
            _sliding_min(packed, self.min_words - self.anchor_words + 1)[first_word]
            & 0xFFFFFFFF
        ).view(np.int64)

        next_word_start = np.append(words.starts, len(words.data))[
            first_word + self.min_words
        ]
        start = words.starts[first_word]
        end = np.minimum(next_word_start, words.text_starts[row_indices + 1] - 1)
        text_start = words.text_starts[row_indices]
        content_hashes = ngram_hashes(word_hashes, self.min_words)[first_word]
        return _Windows(
            row_indices,
            anchors[anchor_indices],
            content_hashes,
            start - text_start,
            end - text_start,
            run_offsets(anchor_indices),
        )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every ``width`` consecutive values by repeatedly doubling the window size."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted(endpoints: Column) -> Column:
        starts, ends = endpoints[0], endpoints[1]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge_sorted
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.concat(spans["start"], F.array(F.length(data)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(let(text.cast("binary"), extract_gaps), "")
