"""Shared file system I/O from inside tasks, where Spark's own file system clients are unavailable.

Paths must be fully qualified. Mounted directories, HDFS, S3 and any other Arrow file system are supported.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1 << 20


@contextmanager
def creating(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file."""
    file_system, resolved_path = _resolve(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)


def open_seekable(path: str) -> io.BufferedReader:
    """Open a file for random-access reads."""
    file_system, resolved_path = _resolve(path)
    return io.BufferedReader(file_system.open_input_file(resolved_path), _BUFFER_BYTES)


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)
