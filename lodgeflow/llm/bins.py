"""Bin packing for the chunks of one partition, with a lower bound on the number of bins."""

from collections import defaultdict

import numpy as np

# Maximum order of the Fekete and Schepers (2001) rounding functions to evaluate.
_NUM_ORDERINGS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin.

    Items are placed longest first, ties in input order, into the fullest bin with enough space.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space = defaultdict(list)
    # Bit r is set while some bin has exactly r units of free space.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = item_idx, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms sizes so that any items that fit in a bin still fit, so
    the transformed total also gives a bound. This takes the maximum over the identity and the
    rounding functions, each composed with every threshold t: items smaller than t are dropped,
    and items larger than ``capacity - t`` count as a full bin. Uses integer arithmetic only.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(sizes[2 * sizes <= capacity], [0, (capacity + 1) // 2])
    low = np.searchsorted(sizes, thresholds)
    high = np.searchsorted(sizes, capacity - thresholds, "right")
    dedicated_bins = counts.sum() - np.append(0, np.cumsum(counts))[high]

    best_bound = 0
    for order in range(_NUM_ORDERINGS + 1):
        quotients, remainders = np.divmod((order + 1) * sizes, capacity)
        scaled = (
            np.where(remainders == 0, order * sizes, quotients * capacity)
            if order
            else sizes
        )
        prefix_sums = np.append(0, np.cumsum(scaled * counts))
        shared_bins = -(
            (prefix_sums[low] - prefix_sums[high]) // (max(order, 1) * capacity)
        )
        best_bound = max(best_bound, int((dedicated_bins + shared_bins).max()))
    return best_bound
