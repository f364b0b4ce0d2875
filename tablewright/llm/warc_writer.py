"""Writer that stores web pages as WARC archives with deduplicated payloads."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import task_files, warc_records
from tablewright.llm.arrays import text_chunks
from tablewright.llm.steps import materialize
from tablewright.llm.text_joins import join_to_texts
from tablewright.sources import files

PAGE_ID_FIELD = "Page-ID"
# The profile URI that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory and return the record count.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest ID is a ``response``.
    The others are ``revisit`` records that reference it and omit the payload. Each non-empty partition is one file.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Whitespace and other URL characters
    that are invalid in a header are percent-encoded. Null IDs sort lowest. Rows tied for the largest ID are all
    responses, and duplicate rows produce duplicate records. Other columns are ignored. Empty input produces an
    empty directory.
    """
    spark = pages.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    files.make_folder(spark, output_dir)
    output_dir = files.qualified(spark, output_dir)
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    payload_groups = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    originals = materialize(payload_groups.where("copies > 1").drop("copies"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in text_chunks(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
        record_count = 0
        with task_files.creating(f"{output_dir}/{filename}") as archive:
            for row in chain([first_row], rows):
                archive.write(
                    warc_records.encode(*_build_record(row, warc_date), compress)
                )
                record_count += 1
        yield pa.record_batch({"records": [record_count]})

    joined = join_to_texts(captures, originals, ["content"])
    return (
        joined.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _build_record(row: dict, warc_date: str) -> tuple[dict, bytes]:
    def make_record_id(page: dict) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr((warc_date, page['page_id'], page['url'], row['content']))).urn}>"

    payload = row["payload"]
    original = row["original"] or row
    http_header = _HTTP_HEAD % len(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(row),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_records.payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: row["page_id"],
    }
    if original["page_id"] == row["page_id"]:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
    }
    return fields | revisit_fields, http_header


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)
