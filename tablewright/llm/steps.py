"""Helpers to materialize, broadcast and aggregate intermediate results between operator steps."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import MAX_BROADCAST_BYTES, estimate_size_bytes
from tablewright.scratch import new_scratch_path
from tablewright.session import temporary_settings

_COUNTERS_PER_ROW = 1 << 15


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage, where it survives executor loss, and read it back.

    Intermediate results can be as large as the corpus, so they are compressed with zstd and their upstream shuffle
    files are cleaned up immediately instead of waiting for garbage collection.
    """
    path = new_scratch_path(rows.sparkSession, "corpus-step")
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(table) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough. Larger tables use a shuffle join."""
    return F.broadcast(table) if is_broadcastable(table) else table


def count_in_buckets(
    rows: DataFrame,
    bucket_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    num_buckets: int,
) -> np.ndarray:
    """Return a histogram of the bucket ids in ``[0, num_buckets)`` that ``bucket_fn`` yields for all rows.

    Each task computes partial counts, which are merged in parallel by bucket range. Only the totals are collected.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for bucket_ids in bucket_fn(batches):
            np.add.at(counts, bucket_ids, 1)
        for start in range(0, num_buckets, _COUNTERS_PER_ROW):
            yield pa.record_batch(
                {
                    "first": [start],
                    "counts": [counts[start : start + _COUNTERS_PER_ROW].tobytes()],
                }
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(
                batch["first"].to_pylist(), batch["counts"], strict=True
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                )
        for start, counts in sums.items():
            yield pa.record_batch({"first": [start], "counts": [counts.tobytes()]})

    schema = "first bigint, counts binary"
    totals = np.zeros(num_buckets, np.int64)
    for start, counts in (
        rows.mapInArrow(count_partition, schema)
        .repartition("first")
        .mapInArrow(merge_counts, schema)
        .collect()
    ):
        totals[start : start + _COUNTERS_PER_ROW] = np.frombuffer(counts, np.int64)
    return totals
