"""Suffix array construction for the strings in one shard."""

import numpy as np

from lodgeflow.llm.arrays import run_start_mask


def append_terminators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a unique terminator to each string and return the text and updated offsets.

    String ``i`` ends with symbol ``i`` and all other symbols are shifted above the terminators, so
    all suffixes are distinct and no match crosses a string boundary.
    """
    n_strings = len(offsets) - 1
    text = np.insert(
        symbols.astype(np.int64) + n_strings, offsets[1:], np.arange(n_strings)
    )
    return text, offsets + np.arange(n_strings + 1)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a terminated text, in lexicographic order.

    Uses prefix doubling: each pass doubles the sorted prefix length and processes only the
    suffixes that are still tied.
    """
    size = len(text)
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    positions = suffixes = np.arange(size)
    keys, prefix_length = text, 1
    while len(positions):
        keys, suffixes = _sort_by_key(keys, suffixes, size.bit_length())
        suffix_array[positions] = suffixes
        is_run_start = run_start_mask(keys)
        sorted_ranks = np.maximum.accumulate(positions * is_run_start)
        rank[suffixes] = sorted_ranks
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = sorted_ranks[tied] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    # Sorting packed integers is several times faster than argsort.
    packed = keys << value_bits
    packed |= values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)
