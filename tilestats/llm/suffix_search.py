"""Vectorised binary search over a suffix array, in time nearly linear in the number of query suffixes.

Suffixes with a given prefix form a contiguous range of the array. Appending a second string narrows the range to the
suffixes whose remainder lies in that string's range. Binary search finds them by comparing only ranks, regardless of
string length (Manber and Myers, 1993). Prefix doubling gives the ranges of all blocks of 1, 2, 4... symbols, and each
match is extended greedily with the widest matching blocks. Long or periodic matches take a logarithmic number of steps.
"""

from typing import NamedTuple

import numpy as np

from tilestats.llm.arrays import counts_to_offsets
from tilestats.llm.suffix_array import suffix_array

Range = tuple[np.ndarray, np.ndarray]


class Matches(NamedTuple):
    """The ``start`` and ``length`` of each match in the query, and its suffix array range ``[low, high)``."""

    start: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixIndex(NamedTuple):
    """Symbols, their suffix array and its inverse. Every text must end with the sentinel 0, which never matches."""

    symbols: np.ndarray
    suffixes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixIndex":
        """Build a suffix index over ``symbols``."""
        suffixes = suffix_array(symbols).astype(np.int32)
        ranks = np.empty(len(symbols), np.int32)
        ranks[suffixes] = np.arange(len(symbols))
        return cls(symbols, suffixes, ranks)

    def _first_from(
        self, rank: np.ndarray, depth: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each range whose remainder after ``depth`` symbols ranks at least ``rank``."""
        lower_bounds, active = low.copy(), np.flatnonzero(low < high)
        rank, depth, low, high = (column[active] for column in (rank, depth, low, high))
        while len(active):
            middle = (low + high) >> 1
            is_below = self.ranks.take(self.suffixes.take(middle) + depth) < rank
            low, high = np.where(is_below, middle + 1, low), np.where(
                is_below, high, middle
            )
            lower_bounds[active] = low
            pending = np.flatnonzero(low < high)
            active, rank, depth, low, high = (
                column.take(pending) for column in (active, rank, depth, low, high)
            )
        return lower_bounds

    def _followed_by(
        self, prefix_range: Range, depth: np.ndarray, next_range: Range
    ) -> Range:
        low = self._first_from(next_range[0], depth, *prefix_range)
        is_found = (
            self.ranks.take(
                self.suffixes.take(np.minimum(low, prefix_range[1] - 1)) + depth
            )
            < next_range[1]
        )
        return low, self._first_from(
            next_range[1], depth, low, np.where(is_found, prefix_range[1], low)
        )

    def _block_ranges(self, query: np.ndarray, max_width: int) -> dict[int, np.ndarray]:
        """Return the suffix array range of the block at each query position, keyed by power-of-two block width."""
        offsets = counts_to_offsets(
            np.bincount(self.symbols, minlength=query.max(initial=0) + 1)
        ).astype(np.int32)
        ranges = {1: offsets[np.stack([query, query + (query > 0)])]}
        width = 1
        while 2 * width <= max_width:
            halves = ranges[width]
            has_match = halves[0] < halves[1]
            starts = np.flatnonzero(has_match[:-width] & has_match[width:])
            if not len(starts):
                break
            ranges[2 * width] = np.zeros_like(halves)
            depth = np.full(len(starts), width, np.int32)
            ranges[2 * width][:, starts] = self._followed_by(
                halves[:, starts], depth, halves[:, starts + width]
            )
            width *= 2
        return ranges

    def longest_matches(
        self,
        query: np.ndarray,
        min_length: int | np.ndarray,
        max_length: int | np.ndarray,
    ) -> Matches:
        """Return the longest match for each suffix of ``query``, capped at ``max_length`` symbols.

        Matches shorter than ``min_length`` are omitted. Each limit is a scalar or an array with one value per position.
        """
        min_length, max_length = (
            np.broadcast_to(limit, query.shape) for limit in (min_length, max_length)
        )
        start = np.flatnonzero(query)
        length = np.zeros_like(start)
        ranges = np.zeros((2, len(start)), np.int32)
        for width, block_ranges in reversed(
            self._block_ranges(query, max_length.max(initial=0)).items()
        ):
            next_ranges = block_ranges[:, start + length]
            can_extend = (next_ranges[0] < next_ranges[1]) & (
                length + width <= max_length[start]
            )
            active = np.flatnonzero(can_extend & (length > 0))
            next_ranges[:, active] = self._followed_by(
                ranges[:, active], length[active], next_ranges[:, active]
            )
            is_extended = can_extend & (next_ranges[0] < next_ranges[1])
            length = length + width * is_extended
            ranges = np.where(is_extended, next_ranges, ranges)
            candidates = np.flatnonzero(length + width > min_length[start])
            start = start[candidates]
            length = length[candidates]
            ranges = ranges[:, candidates]
        return Matches(start, length, *ranges.astype(np.int64))

    def places(self, matches: Matches, reducer: np.ufunc) -> np.ndarray:
        """Return the position of each match's first or last occurrence, depending on ``reducer``.

        Uses a sparse table query, covering each range with two intervals of power-of-two length.
        """
        sizes = matches.high - matches.low
        positions = np.empty_like(matches.low)
        extrema = self.suffixes
        width = 1
        while width <= sizes.max(initial=0):
            active = np.flatnonzero((sizes >= width) & (sizes < 2 * width))
            positions[active] = reducer(
                extrema[matches.low[active]], extrema[matches.high[active] - width]
            )
            extrema = reducer(extrema[:-width], extrema[width:])
            width = 2 * width
        return positions
