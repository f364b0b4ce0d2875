"""Parallel reader for WARC archives of any size that finds record boundaries without an index.

A task that starts in the middle of a file can only search for a record's magic bytes, but a payload may contain
the same bytes, or even entire archives. Real records are identified by being contiguous: each ends where the next
begins, forming a single chain from the start of the file.

1. Scan every split for candidate records and the offsets of their successors.
2. Follow those offsets with pointer jumping, first within each split and then across splits. The number of
   iterations is logarithmic in the length of the chain.
3. Read only the byte ranges that are reachable from the start of the file.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.llm import task_files, warc_records
from tablewright.llm.steps import materialize
from tablewright.operators.joins import semi_join
from tablewright.schemas import as_struct

SPLIT_BYTES = 4 << 20
RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, url string, refers_to string,"
    " fields map<string,string>, payload binary, payload_digest string"
)

_TASK_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_MAGIC = re.compile(
    re.escape(warc_records.PLAIN_MAGIC) + b"|" + re.escape(warc_records.GZIP_MAGIC)
)


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read uncompressed or per-record gzipped WARC archives into one `RECORD_SCHEMA` row per record.

    ``payload_digest`` is computed from the bytes read, except for revisit records, which have an empty payload and
    use the digest in their header. A malformed or truncated record fails the read if ``strict`` is set; otherwise
    only the records before it in that file are returned. Empty files and directories produce no rows.
    """
    archives = (
        spark.read.format("binaryFile")
        .load(path)
        .where("length > 0")
        .select("path", "length")
    )
    total_size, max_size = archives.agg(
        F.zeroifnull(F.sum("length")), F.zeroifnull(F.max("length"))
    ).first()
    num_tasks = max(
        min(total_size // split_bytes, 2 * spark.sparkContext.defaultParallelism),
        total_size // _TASK_BYTES,
        1,
    )

    split_starts = archives.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )
    splits = split_starts.withColumn(
        "end", F.least(F.col("start") + split_bytes, "length")
    ).repartition(num_tasks)
    candidates = materialize(
        splits.mapInArrow(
            _scan_splits, "path string, offset bigint, successor bigint, exit bigint"
        )
    )

    file_starts = archives.withColumn("offset", F.lit(0).cast("bigint"))
    entry_offsets = _find_reachable_offsets(
        file_starts, candidates, max_hops=max(max_size - 1, 0) // split_bytes
    ).where("offset < length")
    split_end = F.least(
        F.col("offset") - F.col("offset") % split_bytes + split_bytes, "length"
    )
    byte_ranges = entry_offsets.select(
        "path", "length", F.col("offset").alias("start"), split_end.alias("end")
    )
    schema = to_arrow_schema(as_struct(RECORD_SCHEMA))

    def read_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            for row in _records(**byte_range, strict=strict):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return byte_ranges.repartition(num_tasks).mapInArrow(
        read_byte_ranges, RECORD_SCHEMA
    )


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate records. ``exit`` is the offset where a chain leaves the split or breaks."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        offsets, successors = (
            np.array(list(_candidates(**split)), np.int64).reshape(-1, 2).T
        )
        pointers = np.where(
            np.isin(successors, offsets),
            np.searchsorted(offsets, successors),
            np.arange(len(offsets)),
        )
        for _ in range(len(offsets).bit_length()):
            pointers = pointers[pointers]
        paths = pa.repeat(split["path"], len(offsets))
        yield pa.record_batch(
            {
                "path": paths,
                "offset": offsets,
                "successor": successors,
                "exit": successors[pointers],
            }
        )


def _candidates(
    path: str, length: int, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each well-formed candidate record that starts in the split."""
    with task_files.open_seekable(path) as archive:
        archive.seek(start)
        for match in _MAGIC.finditer(
            archive.read(end - start + len(warc_records.PLAIN_MAGIC))
        ):
            offset = archive.seek(start + match.start())
            if offset < end and warc_records.read(archive, length, skip_block=True):
                yield offset, archive.tell()


def _find_reachable_offsets(
    file_starts: DataFrame, candidates: DataFrame, max_hops: int
) -> DataFrame:
    """Return the offsets where the chain from a file's start enters a split. Each iteration doubles the hop length."""
    join_keys = ["path", "offset"]
    targets = (
        candidates.select("path", F.col("exit").alias("offset"))
        .union(file_starts.select(join_keys))
        .distinct()
    )
    reachable = file_starts
    hops = semi_join(candidates.select(*join_keys, "exit"), targets, join_keys)
    for _ in range(max_hops.bit_length()):
        hops = materialize(hops)
        reachable = materialize(
            reachable.union(
                reachable.join(hops, join_keys).select("path", "length", "exit")
            )
        )
        next_hops = hops.toDF("path", "exit", "next_exit")
        hops = hops.join(next_hops, ["path", "exit"]).select(
            *join_keys, F.col("next_exit").alias("exit")
        )
    return reachable


def _records(
    path: str, length: int, start: int, end: int, strict: bool
) -> Iterator[dict]:
    """Yield the records that start in ``[start, end)``. ``start`` must be a verified record boundary."""
    with task_files.open_seekable(path) as archive:
        archive.seek(start)
        while (offset := archive.tell()) < end:
            record = warc_records.read(archive, length)
            if record is None:
                if strict:
                    raise ValueError(f"{path} holds no whole record at byte {offset}")
                return
            fields, payload = record.fields, record.payload
            if fields.get("warc-type") == "revisit":
                digest = (
                    fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                )
            else:
                digest = warc_records.payload_digest(payload)
            yield {
                "path": path,
                "offset": offset,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
                "refers_to": fields.get("warc-refers-to"),
                "fields": fields,
                "payload": payload,
                "payload_digest": digest,
            }
