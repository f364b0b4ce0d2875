"""Encoding and parsing of single WARC (ISO 28500) records, either uncompressed or as one gzip member each."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
PLAIN_MAGIC = b"WARC/"

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_MAX_HEADER_LINES = 1000
_MAX_LINE_BYTES = 1 << 26
_INFLATE_BYTES = 1 << 13


class Record(NamedTuple):
    """A WARC record: header fields, keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the format used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    field_lines = [
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ]
    header = "\r\n".join(
        ["WARC/1.1", *field_lines, f"Content-Length: {len(block)}"]
    ).encode()
    record = header + _BLANK_LINE + block + _BLANK_LINE
    return (
        zlib.compress(record, level=3, wbits=zlib.MAX_WBITS | 16)
        if compress
        else record
    )


def read(stream: BinaryIO, size: int, *, skip_block: bool = False) -> Record | None:
    """Consume the record at the current position of a ``size``-byte stream. Return None if there is no valid one."""
    start = stream.tell()
    is_compressed = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    stream.seek(start)
    if is_compressed:
        decompressed = _inflate(stream)
        stream = io.BytesIO(decompressed)
        size = len(decompressed)

    fields = _read_fields(stream)
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    content_length = int(fields["content-length"])
    end = stream.tell() + content_length + len(_BLANK_LINE)
    if end > size or (is_compressed and end != size):
        return None
    block = b"" if skip_block else stream.read(content_length)
    stream.seek(end - len(_BLANK_LINE))
    return (
        Record(fields, block) if stream.read(len(_BLANK_LINE)) == _BLANK_LINE else None
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse the header fields. Return an empty dict if the header is malformed."""
    if not _VERSION_LINE.fullmatch(stream.readline(16)):
        return {}
    fields: dict[str, str] = {}
    name = None
    for _ in range(_MAX_HEADER_LINES):
        line = stream.readline(_MAX_LINE_BYTES).decode(errors="replace")
        if line == "\r\n":
            return fields
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
        else:
            break
    return {}


def _inflate(stream: BinaryIO) -> bytes:
    """Decompress one gzip member. Return empty bytes as soon as it proves corrupt or lacks the WARC magic bytes."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    while not decompressor.eof:
        compressed = stream.read(_INFLATE_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return b""
        if not compressed or not PLAIN_MAGIC.startswith(content[: len(PLAIN_MAGIC)]):
            return b""
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(content)
