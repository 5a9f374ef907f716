"""Texts inside a task: flat byte arrays, taken in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.arrays import lengths_to_offsets
from lodgeflow.shipping import ship_library

CHUNK_BYTES = 2 << 20
SPACE = 0x20

# Byte translations that define words: whatever becomes a space separates them.
# Runs of anything but ASCII white space, as they are written.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
ALPHANUMERIC_TRANSLATION = bytes(
    b if b > 0x7F or chr(b).isalnum() else SPACE for b in range(256)
).lower()


@dataclass(frozen=True)
class Texts:
    """Byte strings laid end to end: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array | pa.ChunkedArray) -> "Texts":
        """The bytes of a string or binary array; null is empty."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        whole = cls(
            np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)
        )
        return whole[array.offset : array.offset + len(array)]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Texts":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.cut(self.offsets[:-1], self.offsets[1:]))

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes of each string."""
        return np.diff(self.offsets)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of each range ``[start, end)`` of ``data``."""
        raw = self.data.tobytes()
        return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def to_arrow(self) -> pa.Array:
        """The strings as a binary array, without a copy."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def portions(self, limit: int = CHUNK_BYTES) -> Iterator[slice]:
        """Consecutive rows with at most ``limit`` bytes in all; a longer string goes alone."""
        start = 0
        while start < len(self):
            fitting = (
                np.searchsorted(self.offsets, self.offsets[start] + limit, "right") - 1
            )
            stop = max(int(fitting), start + 1)
            yield slice(start, stop)
            start = stop

    def words(self, translation: bytes) -> tuple["Texts", np.ndarray]:
        """All words in order, and the offsets that say which of them belong to each string."""
        translated = self.data.tobytes().translate(translation)
        inside = np.frombuffer(translated, np.uint8) != SPACE
        border = np.ones(len(inside) + 1, bool)
        border[1:-1] = inside[1:] != inside[:-1]
        border[self.offsets] = True
        starts = np.flatnonzero(inside & border[:-1])
        ends = np.flatnonzero(inside & border[1:]) + 1
        letters = np.frombuffer(translated.translate(None, b" "), np.uint8)
        return Texts(letters, lengths_to_offsets(ends - starts)), np.searchsorted(
            starts, self.offsets
        )


def map_text_chunks(
    compute: Callable[[Texts], pa.Array],
    text: Column,
    result_type: str,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column with one value for each text, which ``compute`` works out a portion at a time."""
    ship_library(SparkSession.active())

    def in_portions(batch: pa.Array) -> pa.Array:
        texts = Texts.of(batch)
        return pa.concat_arrays(
            [compute(texts[rows]) for rows in texts.portions(portion_bytes)]
        )

    return F.arrow_udf(in_portions, result_type)(text.cast("binary"))


def batch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, weight: str, limit: int
) -> Iterator[pa.Table]:
    """Rows that are sorted by ``key`` in tables that never part a key.

    A table weighs less than ``limit`` plus its last key, so many small groups share one round of
    array operations and a large partition is never held at once.
    """
    held = None
    for batch in batches:
        arrived = pa.Table.from_batches([batch])
        held = arrived if held is None else pa.concat_tables([held, arrived])
        keys = held[key].to_numpy()
        before = lengths_to_offsets(held[weight].to_numpy())
        start = 0
        while (full := np.searchsorted(before, before[start] + limit)) < len(keys):
            stop = np.searchsorted(keys, keys[full - 1], "right")
            if stop == len(keys):
                break
            yield held.slice(start, stop - start)
            start = stop
        held = held.slice(start)
    if held is not None and len(held):
        yield held
