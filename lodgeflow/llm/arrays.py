"""Array idioms that the operators' tasks share."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first always does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run, from flags that are set where one begins."""
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` positions lies in any range ``[start, end)``."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth[:-1], dtype=np.int32) > 0


def count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each offset and the next."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The part that each position lies in, for parts that start at ``offsets``."""
    return np.searchsorted(offsets, positions, "right") - 1


def find(values, among) -> np.ndarray:
    """The first place of each value in ``among``, or -1; both are NumPy or Arrow arrays."""
    return pc.index_in(values, value_set=pa.array(among)).fill_null(-1).to_numpy()


def build_list_array(owners: np.ndarray, size: int, values: pa.Array) -> pa.ListArray:
    """``size`` lists, in which each value goes to its owner; ``owners`` is ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(size + 1)), values
    )


def build_struct_array(**fields) -> pa.StructArray:
    """Equally long arrays as the fields of one struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as a little-endian number; zero-padded."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
