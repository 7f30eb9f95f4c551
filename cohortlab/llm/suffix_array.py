"""Find maximal repeats in short strings with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortlab.llm.arrays import lengths_to_offsets, owners, ranges, find_runs

SENTINEL_BYTE = -1


@dataclass(frozen=True)
class Repeats:
    """Groups of identical substrings. Occurrences are stored contiguously by group in ``strings`` and ``offsets``."""

    lengths: np.ndarray
    sizes: np.ndarray
    strings: np.ndarray
    offsets: np.ndarray

    def over_group(self, ufunc: np.ufunc, values_per_string: np.ndarray) -> np.ndarray:
        """Aggregate ``values_per_string`` over each group and return the group's result for every occurrence."""
        return np.repeat(
            ufunc.reduceat(
                values_per_string[self.strings], lengths_to_offsets(self.sizes)[:-1]
            ),
            self.sizes,
        )


@dataclass(frozen=True)
class SuffixArray:
    """A sorted array of all suffixes that meet a minimum length."""

    strings: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    common: (
        np.ndarray
    )  # longest common prefix (LCP) with the next suffix, in bytes; 0 if below the minimum
    left: (
        np.ndarray
    )  # the byte before the suffix, or SENTINEL_BYTE at the start of a string

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray, min_length: int) -> SuffixArray:
        """Build a suffix array from ``data`` split at ``bounds``. Each string must be at least ``min_length`` long."""
        counts = np.diff(bounds) - min_length + 1
        strings = owners(counts)
        positions = ranges(bounds[:-1], counts)
        lengths = (bounds[strings + 1] - positions).astype(np.int16)
        width = int(lengths.max())

        # Suffixes are zero-padded; any resulting ties are broken by length, shortest first.
        by_length = np.argsort(lengths, kind="stable")
        padded = sliding_window_view(np.pad(data, (0, width)), width)[
            positions[by_length]
        ]
        for start, size in zip(*find_runs(lengths[by_length]), strict=True):
            padded[start : start + size, lengths[by_length[start]] :] = 0
        by_content = np.argsort(padded.view(f"S{width}").ravel(), kind="stable")
        padded = padded[by_content]
        order = by_length[by_content]
        strings = strings[order]
        positions = positions[order]
        lengths = lengths[order]

        mismatches = np.ones((len(order) - 1, width + 1), bool)
        np.not_equal(padded[:-1], padded[1:], out=mismatches[:, :-1])
        lcp = np.append(
            np.minimum(
                mismatches.argmax(axis=1), np.minimum(lengths[:-1], lengths[1:])
            ),
            0,
        )
        lcp[lcp < min_length] = 0
        offsets = positions - bounds[strings]
        return cls(
            strings,
            offsets,
            lengths,
            lcp,
            np.where(offsets > 0, data[positions - 1].astype(np.int16), SENTINEL_BYTE),
        )

    def maximal_repeats(self, copies: np.ndarray) -> Repeats:
        """Return the repeated substrings that cannot be extended in either direction without losing an occurrence.

        Every LCP interval is right-maximal; it is also left-maximal if the bytes preceding its suffixes are not
        all the same. String ``i`` represents ``copies[i]`` identical strings.
        """
        left_changes = lengths_to_offsets(
            (self.left[:-1] != self.left[1:]) | (self.left[1:] == SENTINEL_BYTE)
        )

        # If an interval is not left-diverse, neither are its descendants, so the scan prunes the whole tree.
        roots, sizes = find_runs(lengths_to_offsets(self.common == 0)[:-1])
        is_left_diverse = left_changes[roots + sizes - 1] > left_changes[roots]
        intervals = self._intervals(
            ranges(roots[is_left_diverse], sizes[is_left_diverse])
        )
        intervals = intervals[
            left_changes[intervals[:, 2]] > left_changes[intervals[:, 1]]
        ]

        # Identical strings were deduplicated before sorting, so the interval they would form appears as a leaf.
        is_leaf = self.lengths > np.maximum(self.common, np.roll(self.common, 1))
        leaves = np.flatnonzero(
            is_leaf & (self.left == SENTINEL_BYTE) & (copies[self.strings] > 1)
        )
        lengths, first_ranks, last_ranks = np.vstack(
            [intervals, np.column_stack([self.lengths[leaves], leaves, leaves])]
        ).T
        member_ranks = ranges(first_ranks, last_ranks - first_ranks + 1)
        return Repeats(
            lengths,
            last_ranks - first_ranks + 1,
            self.strings[member_ranks],
            self.offsets[member_ranks],
        )

    def _intervals(self, ranks: np.ndarray) -> np.ndarray:
        """Return (prefix length, first rank, last rank) for each node of the LCP interval tree, in post-order."""
        intervals, stack = [], [(0, 0)]
        for rank, lcp in zip(ranks.tolist(), self.common[ranks].tolist(), strict=True):
            first_rank = rank
            while stack[-1][0] > lcp:
                length, first_rank = stack.pop()
                intervals.append((length, first_rank, rank))
            if stack[-1][0] < lcp:
                stack.append((lcp, first_rank))
        return np.array(intervals, np.int64).reshape(-1, 3)
