"""Compute a minimizer key for every byte window. Adjacent windows usually share a key.

A window's key is derived from the minimum hash of its fixed-length substrings (seeds). It depends
only on the window's bytes, so identical windows have the same key regardless of position.
"""

from typing import NamedTuple

import numpy as np

from lodgeflow.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    find_segment_indices,
    find_runs,
)
from lodgeflow.llm.batches import Texts

KEY_BITS = 47

# 2^64 divided by the golden ratio: an odd multiplier that mixes well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Hash windows in batches small enough for their arrays to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows sharing a key: text index, start offset, window count and key."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray


def compute_minimizer_runs(texts: Texts, window: int) -> MinimizerRuns:
    """Return ordered runs covering every ``window``-byte substring contained in a single text."""
    seed_length = max(1, window // 2 - 1)
    words = sliding_uint64(texts.data)
    start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    is_run_start = np.zeros(len(words) + 1, bool)
    is_run_start[texts.offsets] = is_run_start[start_limits] = True

    n_windows = max(0, len(words) - window + 1)
    run_hashes = [np.zeros(0, np.uint64)]
    for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        batch_end = min(batch_start + _WINDOW_BATCH_SIZE, n_windows)
        hashes = _seed_hashes(
            words[batch_start : batch_end + window - 1].copy(), seed_length
        )
        min_hashes = _sliding_minimum(hashes, window - seed_length + 1)
        is_run_start[batch_start:batch_end] |= run_start_mask(min_hashes)
        run_hashes.append(min_hashes[is_run_start[batch_start:batch_end]])

    starts, window_counts = find_runs(is_run_start[:n_windows])
    rows = find_segment_indices(starts, texts.offsets)
    keys = (
        np.concatenate(run_hashes) * HASH_MULTIPLIER >> np.uint64(64 - KEY_BITS)
    ).astype(np.int64)
    is_valid = starts < start_limits[rows]
    return MinimizerRuns(
        rows[is_valid], starts[is_valid], window_counts[is_valid], keys[is_valid]
    )


def _seed_hashes(words: np.ndarray, seed_length: int) -> np.ndarray:
    hashes = np.zeros(len(words) - seed_length + 1, np.uint64)
    if seed_length < 8:
        words = words & np.uint64((1 << 8 * seed_length) - 1)
    for offset in (*range(0, seed_length - 8, 8), max(0, seed_length - 8)):
        hashes += words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
