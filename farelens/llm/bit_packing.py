"""A bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

All numbers are little-endian. File layout, in order:

1. Data blocks: ``bits`` bits per id, least significant bit first. Each block is padded to a multiple of eight ids.
2. Block index: the id offset and byte offset of each block, plus a final entry for the end of the data (uint64).
3. Trailer: the block count (uint64), ``bits`` (uint32) and the eight magic bytes ``TOKBITS1``.
"""

import struct

import numpy as np
import pyarrow as pa

BLOCK_IDS = 1 << 15

_MAGIC = b"TOKBITS1"
_TRAILER = "<QI8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)

# Groups of eight ids are always byte-aligned, so the n-th id of each group has a fixed stride and bit offset.
_LANES = 8


def required_bit_width(max_id: int) -> int:
    """Return the minimum bit width that can represent all ids up to ``max_id``."""
    return max(1, max_id.bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids into one block. Raises ValueError if an id is negative or overflows ``bits`` (at most 32) bits."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(f"ids must fit {bits} bits")
    lanes = np.pad(ids, (0, -len(ids) % _LANES)).astype(np.uint64).reshape(-1, _LANES)
    packed = np.zeros((len(lanes), bits + 8), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        packed[:, byte_offset : byte_offset + 8].view("<u8")[:, 0] |= (
            lanes[:, lane] << shift
        )
    return packed[:, :bits].tobytes()


def unpack(block: bytes, bits: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids of a block."""
    padded = block + bytes(bits + 8)
    lanes = np.empty((len(block) // bits, _LANES), np.uint32)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        lanes[:, lane] = (
            np.ndarray(len(lanes), "<u8", padded, byte_offset, bits) >> shift
        ) & ((1 << bits) - 1)
    return lanes.reshape(-1)[:count]


class PackedWriter:
    """Appends bit-packed ids to a stream. The file is readable only after :meth:`finish` is called."""

    def __init__(
        self, stream: pa.NativeFile, bits: int, block_ids: int = BLOCK_IDS
    ) -> None:
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._table = [(0, 0)]

    @property
    def count(self) -> int:
        """The number of ids written so far."""
        return self._table[-1][0]

    def append(self, ids: np.ndarray) -> None:
        """Write ids as full blocks, followed by a partial block for any remainder."""
        for start in range(0, len(ids), self._block_ids):
            block = ids[start : start + self._block_ids]
            self._stream.write(pack(block, self._bits))
            self._table.append((self.count + len(block), self._stream.tell()))

    def finish(self) -> None:
        """Write the block index and the trailer."""
        self._stream.write(np.array(self._table, "<u8").tobytes())
        self._stream.write(
            struct.pack(_TRAILER, len(self._table) - 1, self._bits, _MAGIC)
        )


class PackedReader:
    """Random-access reader for a file's ``count`` ids. Rejects incomplete files and files in other formats."""

    def __init__(self, source: pa.NativeFile) -> None:
        trailer_offset = max(0, source.size() - _TRAILER_BYTES)
        trailer = source.read_at(_TRAILER_BYTES, trailer_offset)
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of packed token ids")
        block_count, self.bits, _ = struct.unpack(_TRAILER, trailer)
        index_size = 16 * (block_count + 1)
        block_index = np.frombuffer(
            source.read_at(index_size, trailer_offset - index_size), "<i8"
        ).reshape(-1, 2)
        self._source = source
        self._ids_before = block_index[:, 0]
        self._bytes_before = block_index[:, 1]
        self.count = int(self._ids_before[-1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"ids {start} to {stop} are not among the file's {self.count}"
            )
        if start == stop:
            return np.zeros(0, np.uint32)
        first_block, last_block = (
            np.searchsorted(self._ids_before, [start, stop - 1], "right") - 1
        )
        ids = np.concatenate(
            [
                self._block(block_number)
                for block_number in range(first_block, last_block + 1)
            ]
        )
        return ids[
            start - self._ids_before[first_block] : stop - self._ids_before[first_block]
        ]

    def _block(self, block_number: int) -> np.ndarray:
        start_byte, end_byte = self._bytes_before[block_number : block_number + 2]
        count = self._ids_before[block_number + 1] - self._ids_before[block_number]
        return unpack(
            self._source.read_at(end_byte - start_byte, start_byte), self.bits, count
        )
