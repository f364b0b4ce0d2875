"""NumPy and Arrow helpers for tasks that process many short sequences concatenated into one flat array."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, which bounds the row count of a slice of short texts.
_ROW_BYTES = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, using the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunks(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with a total weight below ``limit`` excluding its last element."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
        )
    ]


def text_chunks(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``limit`` bytes each, without splitting any text."""
    return chunks(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``limit`` bytes of ``text`` each, to bound task memory usage."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_chunks(batch["text"], limit)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of an array of non-null strings, and the offsets delimiting each string."""
    _, offsets_buffer, data = (large_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per sequence, holding the raw bytes of its elements."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
