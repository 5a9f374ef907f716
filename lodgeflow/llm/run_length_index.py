"""Per-shard index based on a run-length encoded Burrows-Wheeler transform (BWT).

The index stores a few integers per BWT run and samples the suffix array only at run boundaries
(Gagie, Navarro and Prezza, 2018), so these arrays scale with the amount of distinct content in the
passages rather than their total length.
"""

from dataclasses import dataclass

import numpy as np

from lodgeflow.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    lengths_to_offsets,
    find_segment_indices,
    find_runs,
)
from lodgeflow.llm.batches import Texts
from lodgeflow.llm.suffix_arrays import build_suffix_array, append_terminators


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length BWT index of passages. Positions include one terminator after each passage.

    BWT rows are the suffixes in sorted order, and a run is a range of consecutive rows preceded by
    the same byte. For each run, ``run_rows`` is its first row, ``run_targets`` is that row's LF
    mapping (the row of the suffix with the byte prepended), and ``first_samples`` and
    ``last_samples`` are the suffix array values at the run's first and last rows.
    """

    data: np.ndarray
    offsets: np.ndarray
    run_rows: np.ndarray
    run_targets: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, passages: Texts) -> "RunLengthIndex":
        """Index one or more passages. The full suffix array is discarded after sampling."""
        text, offsets = append_terminators(passages.data, passages.offsets)
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        rows, lengths = find_runs(run_start_mask(bwt))
        symbol_order = np.argsort(bwt[rows], kind="stable")
        targets = np.empty_like(rows)
        targets[symbol_order] = lengths_to_offsets(lengths[symbol_order])[:-1]
        data = np.insert(passages.data, passages.offsets[1:], 0)
        return cls(
            data,
            offsets,
            rows,
            targets,
            suffix_array[rows],
            suffix_array[rows + lengths - 1],
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's row and longest common prefix (LCP) length with the previous row.

        A position's longest match elsewhere is the greater of its own LCP and the next row's. All
        passages are traversed backwards in lockstep. Within a run, the previous row is preceded by
        the same byte, so the LCP grows by one. At the start of a run, the LCP is recomputed against
        the last sample of the previous run with the same byte.
        """
        restart_lengths = self._restart_lengths()
        sizes = np.diff(self.offsets) - 1
        row = np.argsort(-sizes)
        position = self.offsets[row + 1] - 1
        length = np.zeros(len(row), np.int64)
        rows, lengths = np.empty((2, len(self.data)), np.int32)
        rows[position], lengths[position] = row, length
        for n_active in np.searchsorted(-sizes[row], -np.arange(sizes.max())):
            run = find_segment_indices(row[:n_active], self.run_rows)
            offset_in_run = row[:n_active] - self.run_rows[run]
            row = self.run_targets[run] + offset_in_run
            position = position[:n_active] - 1
            length = np.where(
                offset_in_run > 0, length[:n_active] + 1, restart_lengths[run]
            )
            rows[position], lengths[position] = row, length
        return rows, lengths

    def _restart_lengths(self) -> np.ndarray:
        """Return the LCP length between each run's LF-mapped first row and the row before it."""
        # Skip the terminator runs, which come first in target order and are never traversed.
        sorted_runs = np.argsort(self.run_targets)[len(self.offsets) - 1 :]
        lengths = np.zeros(len(self.run_rows), np.int64)
        lengths[sorted_runs[1:]] = self._common_prefix(
            self.first_samples[sorted_runs[1:]] - 1,
            self.last_samples[sorted_runs[:-1]] - 1,
        )
        return lengths

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ends = np.repeat(self.offsets[1:] - 1, np.diff(self.offsets))
        max_lengths = np.minimum(ends[left] - left, ends[right] - right)
        words = sliding_uint64(self.data)
        match_lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        while len(active):
            lengths = match_lengths[active]
            diff_bits = words[left[active] + lengths] ^ words[right[active] + lengths]
            lengths += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            match_lengths[active] = lengths
            active = active[(diff_bits == 0) & (lengths < max_lengths[active])]
        return np.minimum(match_lengths, max_lengths)
