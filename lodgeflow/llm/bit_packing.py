"""Bit-packed file format that stores token ids at the smallest sufficient fixed bit width.

All integers are little-endian, and ids are packed least significant bit first:

    blocks    ``block_ids`` ids each (the last may have fewer), padded to a byte boundary
    index     offset (8 bytes) and CRC-32 (4 bytes) of each block
    trailer   bits per id (4), ``block_ids`` (4), number of ids (8), index offset (8), magic
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

MAGIC = b"TOKBITS1"
BLOCK_IDS = 1 << 16

_INDEX_ENTRY_DTYPE = np.dtype([("offset", "<u8"), ("crc", "<u4")])
_TRAILER = struct.Struct("<IIQQ8s")


def required_bit_width(max_id: int) -> int:
    """Return the minimum number of bits needed to store ids up to and including ``max_id``."""
    if not 0 <= max_id < 1 << 32:
        raise ValueError(f"{max_id} is not an unsigned 32-bit id")
    return max(1, max_id.bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack ids at ``width`` bits each, raising ``ValueError`` if an id does not fit."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"the id {ids.max()} does not fit in {width} bits")
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    id_bytes = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(id_bytes, axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids in ``packed``, with one unaligned load, shift and mask each."""
    words = np.ndarray(len(packed) + 1, "<i8", packed + bytes(8), strides=(1,))
    bit_offsets = np.arange(0, count * width, width)
    return (words[bit_offsets >> 3] >> (bit_offsets & 7) & ((1 << width) - 1)).astype(
        "<u4"
    )


class PackedWriter:
    """Writes bit-packed ids to a stream, buffering less than one block between appends."""

    def __init__(self, stream: pa.NativeFile, width: int, block_ids: int = BLOCK_IDS):
        self._stream = stream
        self._width = width
        self._block_ids = block_ids
        self._held = np.zeros(0, "<u4")
        self._table = []
        self.count = 0

    def append(self, ids: np.ndarray) -> None:
        """Append ids and write out any full blocks."""
        self.count += len(ids)
        self._held = np.concatenate((self._held, ids))
        while len(self._held) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush buffered ids, then write the block index and the trailer."""
        if len(self._held):
            self._write_block()
        fields = (self._width, self._block_ids, self.count, self._stream.tell(), MAGIC)
        self._stream.write(
            np.array(self._table, _INDEX_ENTRY_DTYPE).tobytes() + _TRAILER.pack(*fields)
        )

    def _write_block(self) -> None:
        block = pack(self._held[: self._block_ids], self._width)
        self._held = self._held[self._block_ids :]
        self._table.append((self._stream.tell(), zlib.crc32(block)))
        self._stream.write(block)


class PackedReader:
    """Random-access reader for a token file that loads blocks on demand."""

    def __init__(self, file: pa.NativeFile):
        trailer = file.read_at(_TRAILER.size, max(0, file.size() - _TRAILER.size))
        if len(trailer) < _TRAILER.size or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.width, self._block_ids, self.count, index_offset, _ = _TRAILER.unpack(
            trailer
        )
        index_bytes = file.read_at(
            file.size() - _TRAILER.size - index_offset, index_offset
        )
        self._file = file
        self._table = np.frombuffer(index_bytes, _INDEX_ENTRY_DTYPE)
        self._last = (None, None)

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids beginning at position ``start``."""
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"ids {start} to {start + count} of {self.count} do not exist"
            )
        parts = [np.zeros(0, "<u4")]
        while count:
            block_idx, offset = divmod(start, self._block_ids)
            parts.append(self._block(block_idx)[offset : offset + count])
            start = start + len(parts[-1])
            count = count - len(parts[-1])
        return np.concatenate(parts)

    def _block(self, block_idx: int) -> np.ndarray:
        if self._last[0] != block_idx:
            offset, crc = self._table[block_idx].item()
            count = min(self._block_ids, self.count - block_idx * self._block_ids)
            packed = self._file.read_at((count * self.width + 7) // 8, offset)
            if zlib.crc32(packed) != crc:
                raise ValueError(f"block {block_idx} of a token file is damaged")
            self._last = (block_idx, unpack(packed, self.width, count))
        return self._last[1]
