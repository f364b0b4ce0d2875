"""Tests for writing and reading WARC archives. All pages and corruption cases are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tablewright.llm import task_files, warc_records
from tablewright.llm.warc_reader import read_warc
from tablewright.llm.warc_writer import write_warc
from tests.support import to_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string, payload string"


def resource(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_preserves_rows_and_deduplicates_payloads(
    spark, frame, tmp_path, compress
):
    large_html = "<p>é\r\n\r\n</p>" * 50_000
    pages = [
        (1, "http://a/é b\r\nX: y", large_html),
        (5, None, large_html),
        (None, "", large_html),
        (2, "u", None),
        *[(3, "u", "")] * 2,
    ]
    output_dir = str(tmp_path / "with space")
    assert (
        write_warc(
            frame(PAGE_SCHEMA, [(*page, "clash") for page in pages]),
            output_dir,
            compress=compress,
        )
        == 6
    )

    records = read_warc(spark, output_dir).collect()
    page_id_by_record = {
        record.record_id: record.fields.get("page-id") for record in records
    }
    summary = [
        (
            page_id_by_record[r.record_id],
            r.url,
            r.record_type,
            page_id_by_record.get(r.refers_to),
            r.payload.decode(),
        )
        for r in records
    ]
    assert to_multiset(summary) == to_multiset(
        [
            ("1", "http://a/%C3%A9%20b%0D%0AX:%20y", "revisit", "5", ""),
            ("5", "about:blank", "response", None, large_html),
            (None, "about:blank", "revisit", "5", ""),
            ("2", "u", "revisit", "3", ""),
            *[("3", "u", "response", None, "")] * 2,
        ]
    )
    assert (
        to_multiset([record.payload_digest] for record in records)[
            "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        ]
        == 3
    )
    for path in Path(output_dir).iterdir():
        assert (
            gzip.decompress(path.read_bytes()) if compress else path.read_bytes()
        ).startswith(b"WARC/1.1\r\n")


def test_write_respects_min_revisit_bytes_and_rejects_existing_directory(
    spark, frame, tmp_path
):
    pages_df = frame(
        PAGE_SCHEMA,
        [
            (page_id, "u", html, None)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
        ],
    )
    write_warc(pages_df, f"{tmp_path}/out", min_revisit_bytes=3)
    assert to_multiset(read_warc(spark, f"{tmp_path}/out").select("record_type")) == {
        ("response",): 3,
        ("revisit",): 1,
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/out")


@pytest.mark.parametrize("split_bytes", [37, 100_000])
def test_does_not_parse_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    embedded_record = resource(b"fake")
    blocks = [
        b"plain",
        embedded_record * 3,
        resource(embedded_record * 2),
        # This embedded record ends exactly where the enclosing one does, so a real record follows it.
        embedded_record.removesuffix(b"\r\n\r\n"),
        b"WARC/1.0\r\nContent-Length: 999999999999\r\n\r\n" + b"WARC/1.0\r\n" * 5,
        gzip.compress(embedded_record, mtime=0) * 2,
        b"",
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(resource, blocks)))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(resource(block), 0) for block in blocks)
    )
    (tmp_path / "empty.warc").touch()
    records = (
        read_warc(spark, str(tmp_path), split_bytes=split_bytes)
        .orderBy("path", "offset")
        .collect()
    )
    assert [bytes(record.payload) for record in records] == blocks * 2


def test_truncated_record_raises_if_strict_and_otherwise_ends_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        resource(b"whole") + resource(resource(b"fake") * 2)[:-9]
    )
    with pytest.raises(PythonException, match="no whole record at byte 61"):
        read_warc(spark, str(tmp_path)).collect()
    assert to_multiset(
        read_warc(spark, str(tmp_path), strict=False).selectExpr("string(payload)")
    ) == {("whole",): 1}


def test_partial_output_of_failed_task_is_not_visible_to_readers(spark, tmp_path):
    path = f"file:{tmp_path}/part.warc"
    with pytest.raises(RuntimeError), task_files.creating(path) as failed_attempt:
        failed_attempt.write(resource(b"half")[:-5])
        raise RuntimeError("made-up failure")
    for _ in range(2):
        with task_files.creating(path) as retry_attempt:
            retry_attempt.write(resource(b"whole"))
    assert to_multiset(
        read_warc(spark, str(tmp_path)).selectExpr("string(payload)")
    ) == {("whole",): 1}


def test_unfolds_header_continuation_lines(tmp_path):
    (tmp_path / "record").write_bytes(
        data := resource(b"x").replace(b"resource", b"two\r\n\twords")
    )
    with open(tmp_path / "record", "rb") as stream:
        assert warc_records.read(stream, len(data)).fields["warc-type"] == "two words"
