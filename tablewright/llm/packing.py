"""Pack tokenized documents into fixed-length training sequences with little padding and few document splits."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrays import binary_array, segment_ids, concat_ranges
from tablewright.llm.documents import select_keyed_texts
from tablewright.llm.packing_plan import Pattern, plan_sequences
from tablewright.llm.steps import broadcast_if_small, materialize
from tablewright.llm.tokenizing import Encoder
from tablewright.operators.grouping import count_by, sum_by
from tablewright.operators.joins import lookup
from tablewright.schemas import create_local_df

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, task bigint, rank bigint"
_SLOT_SCHEMA = "length bigint, first_rank bigint, repeats bigint, first_sequence bigint, offset bigint"


def pack_documents(
    documents: DataFrame, encoder: Encoder, *, window: int = 1024, depth: int = 3
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``window`` tokens.

    The columns are ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``, ``ids`` (little-endian
    uint32), ``sequence_id`` (consecutive from 0) and ``offset`` within that sequence. Documents are split only at
    multiples of ``window``, so a document that fits is never split. See `plan_sequences` for ``depth``.

    Null text is treated as empty and yields only the end token. Every row is packed, including duplicates and rows
    with a null id. Pieces of equal length are assigned to slots in input order. Other columns are ignored. Empty
    input gives empty output.

    Only the length histogram is collected to the driver. The n-th piece of a given length fills the n-th slot for
    that length. Pieces are ranked within their partition, so even the most frequent length never has to be gathered
    in one task or globally sorted.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _split_and_rank_pieces(encoder.encode(batches), window)

    pieces = materialize(
        select_keyed_texts(documents)
        .drop("text_hash")
        .mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
    )
    preceding_partitions = (
        Window.partitionBy("length")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_offset = F.zeroifnull(F.sum("count").over(preceding_partitions))
    partition_counts = materialize(
        count_by(pieces, ["task", "length"]).withColumn("before", rank_offset)
    )

    histogram = np.zeros(window + 1, np.int64)
    for length, count in sum_by(partition_counts, ["length"], ["count"]).collect():
        histogram[length] = count
    # Safe to broadcast: the plan has only a few patterns per length, so its size is bounded by the window.
    slots = F.broadcast(
        create_local_df(
            documents.sparkSession,
            _slots(plan_sequences(histogram, depth)),
            _SLOT_SCHEMA,
        )
    )

    repeat_idx = F.col("before") + F.col("rank") - F.col("first_rank")
    return (
        lookup(
            pieces,
            broadcast_if_small(partition_counts.drop("count")),
            ["task", "length"],
            "inner",
        )
        .join(slots, "length")
        .where(repeat_idx.between(0, F.col("repeats") - 1))
        .withColumn("sequence_id", F.col("first_sequence") + repeat_idx)
        .select(
            "doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"
        )
    )


def assemble_sequences(
    pieces: DataFrame, *, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``window`` and the piece ``lengths`` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _split_and_rank_pieces(
    encoded_batches: Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
    window: int,
) -> Iterator[pa.RecordBatch]:
    """Split a partition's documents into pieces; ``rank`` counts the partition's earlier pieces of the same length."""
    running_counts = np.zeros(window + 1, np.int64)
    for batch, ids, doc_offsets in encoded_batches:
        doc_tokens = np.diff(doc_offsets)
        pieces_per_doc = -(-doc_tokens // window)
        doc_idx = segment_ids(pieces_per_doc)
        starts = concat_ranges(0, pieces_per_doc) * window
        lengths = np.minimum(doc_tokens[doc_idx] - starts, window)
        length_counts = np.bincount(lengths, minlength=window + 1)
        ranks = np.empty_like(lengths)
        ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
            running_counts, length_counts
        )
        running_counts += length_counts
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": binary_array(
                    ids, np.append(doc_offsets[doc_idx] + starts, len(ids))
                ),
                "task": np.full(len(starts), TaskContext.get().partitionId()),
                "rank": ranks,
            }
        )


def _slots(patterns: Sequence[Pattern]) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield a `_SLOT_SCHEMA` row per slot of each pattern, with the range of piece ranks that fill it across repeats."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for lengths, repeats in patterns:
        offset = 0
        for length in lengths:
            yield length, assigned_counts[length], repeats, first_sequence, offset
            assigned_counts[length] += repeats
            offset += length
        first_sequence += repeats
