"""Bit-packed file format for token ids, using the minimum bit width that fits the largest id in the vocabulary.

All integers are little-endian. The file layout is:

1. Blocks of `BLOCK_IDS` ids, packed least significant bit first. The last block may be shorter, and is
   zero-padded to a multiple of 64 ids.
2. An offset table: the byte offset of each block and of the end of the last block, as 64-bit integers.
3. A trailer: the id count (64 bits), ids per block (32), bits per id (32) and eight magic bytes.
"""

import io
import struct
from typing import BinaryIO

import numpy as np

BLOCK_IDS = 4096

_MAGIC = b"TWTOKEN1"
_TRAILER = "<QII8s"


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids into ``bit_width`` bits each. Every 64 ids fill ``bit_width`` words, which allows vectorization."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"the id {ids.max()} does not fit in {bit_width} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % 64)).reshape(-1, 64).T.astype(np.uint64, order="C")
    )
    words = np.zeros((bit_width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word_idx, shift = divmod(lane * bit_width, 64)
        words[word_idx] |= values << shift
        if shift + bit_width > 64:
            words[word_idx + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def unpack(data: bytes, bit_width: int) -> np.ndarray:
    """Decode the output of `pack`, including its zero padding."""
    words = np.frombuffer(data, "<u8").reshape(-1, bit_width).T.copy()
    lanes = np.empty((64, words.shape[1]), "<u4")
    for lane in range(64):
        word_idx, shift = divmod(lane * bit_width, 64)
        values = words[word_idx] >> shift
        if shift + bit_width > 64:
            values |= words[word_idx + 1] << (64 - shift)
        lanes[lane] = values & ((1 << bit_width) - 1)
    return lanes.T.ravel()


class Writer:
    """Writes bit-packed ids to a stream, buffering any incomplete block."""

    def __init__(self, stream: BinaryIO, bit_width: int) -> None:
        self.count = 0
        self._stream = stream
        self._width = bit_width
        self._waiting = np.empty(0, np.uint32)

    def append(self, ids: np.ndarray) -> None:
        """Append ids, writing full blocks and buffering the remainder."""
        self.count += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(ids, [len(ids) - len(ids) % BLOCK_IDS])
        self._stream.write(pack(full_blocks, self._width))

    def finish(self) -> None:
        """Write the last block, the offset table and the trailer."""
        self._stream.write(pack(self._waiting, self._width))
        end_offset = self._stream.tell()
        offsets = np.append(
            np.arange(0, end_offset, BLOCK_IDS * self._width // 8), end_offset
        )
        self._stream.write(offsets.astype("<u8").tobytes())
        self._stream.write(
            struct.pack(_TRAILER, self.count, BLOCK_IDS, self._width, _MAGIC)
        )


class Reader:
    """Provides random access to the bit-packed ids in a stream."""

    def __init__(self, stream: BinaryIO) -> None:
        trailer_start = stream.seek(-struct.calcsize(_TRAILER), io.SEEK_END)
        self.count, self._block_ids, self.width, magic = struct.unpack(
            _TRAILER, stream.read()
        )
        if magic != _MAGIC:
            raise ValueError("not a whole file of packed ids")
        table_bytes = 8 * (-(-self.count // self._block_ids) + 1)
        stream.seek(trailer_start - table_bytes)
        self._offsets = np.frombuffer(stream.read(table_bytes), "<u8")
        self._stream = stream

    def read(self, start: int, count: int) -> np.ndarray:
        """Return ``count`` ids from index ``start``, reading and unpacking only the blocks that contain them."""
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"ids {start} to {start + count} of a file with {self.count}"
            )
        first_block, start_in_block = divmod(start, self._block_ids)
        start_offset, end_offset = self._offsets[
            [first_block, -(-(start + count) // self._block_ids)]
        ].tolist()
        self._stream.seek(start_offset)
        return unpack(self._stream.read(end_offset - start_offset), self.width)[
            start_in_block : start_in_block + count
        ]
