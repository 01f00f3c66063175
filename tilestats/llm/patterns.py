"""Plan the bin packing of chunks into sequences from a histogram of chunk lengths.

A *pattern* holds the chunk lengths of one sequence and the number of sequences that use it. Each pattern is repeated
while enough chunks remain, so the running time depends on the capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMBINATION_SIZE = 3


class PackingPattern(NamedTuple):
    """Chunk counts by length for one sequence (``lengths``), and the number of ``sequences`` packed that way."""

    lengths: Counter
    sequences: int


class SubsetSumIndex:
    """Remaining chunk counts, with a table of how many singles, pairs and triples add up to each total length.

    Sums are small integers, so they index the table directly. Up to three copies of each length are indexed, so the
    table reflects availability: a combination can use a length twice only while two such chunks remain.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Add ``delta`` chunks of the given length, or remove them if ``delta`` is negative."""
        old_count = self.available[length]
        self.available[length] += delta
        indexed_delta = min(old_count + delta, _MAX_COMBINATION_SIZE) - min(
            old_count, _MAX_COMBINATION_SIZE
        )
        for _ in range(indexed_delta):
            self.ways[1:, length:] += self.ways[:-1, :-length].copy()
        for _ in range(-indexed_delta):
            for size in range(1, _MAX_COMBINATION_SIZE + 1):
                self.ways[size, length:] -= self.ways[size - 1, :-length]

    def longest(self, max_length: int) -> int:
        """Return the longest available chunk length up to ``max_length``, or 0 if there is none."""
        return int(np.flatnonzero(self.available[: max_length + 1]).max(initial=0))

    def complement(self, gap: int) -> list[int] | None:
        """Return the lengths of the fewest chunks (at most three) that fill ``gap`` exactly, or ``None``.

        Short chunks are avoided where possible, since they are easy to place later.
        """
        sizes = np.flatnonzero(self.ways[:, gap])
        return self._combination(gap, sizes[0]) if len(sizes) else None

    def _combination(self, gap: int, size: int) -> list[int] | None:
        if not size:
            return []
        candidates = np.flatnonzero(self.available[: gap // size + 1])[::-1]
        for length in candidates[self.ways[size - 1, gap - candidates] > 0].tolist():
            self.change(length, -1)
            rest = (
                self._combination(gap - length, size - 1)
                if self.ways[size - 1, gap - length]
                else None
            )
            self.change(length, 1)
            if rest is not None:
                return [length, *rest]
        return None


def exact_fit_patterns(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Build patterns that fill a sequence, starting with the longest chunk left and ending with an exact complement.

    Until a complement exists, the longest chunk that fits is added. If the sequence cannot be filled this way, the
    starting length is excluded from the rest of the search.
    """
    index = SubsetSumIndex(counts, capacity)
    patterns = []
    while start_length := index.longest(capacity):
        selected, gap, complement = Counter(), capacity, None
        while complement is None and (length := index.longest(gap)):
            copies = min(
                max(gap // length - _MAX_COMBINATION_SIZE, 1),
                int(index.available[length]),
            )
            index.change(length, -copies)
            selected[length] += copies
            gap -= copies * length
            complement = index.complement(gap)
        for length, copies in selected.items():
            index.change(length, copies)
        if complement is None:
            index.change(start_length, -index.available[start_length])
            continue
        selected.update(complement)
        patterns.append(
            PackingPattern(
                selected,
                min(
                    int(index.available[length]) // n for length, n in selected.items()
                ),
            )
        )
        for length, copies in selected.items():
            index.change(length, -copies * patterns[-1].sequences)
    return patterns


def best_fit_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack chunks using best-fit decreasing, filling identical sequences in bulk."""
    bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            idx = bisect_left(bins, length, key=lambda entry: entry[0])
            gap, (lengths, n_sequences) = (
                bins.pop(idx)
                if idx < len(bins)
                else (capacity, PackingPattern(Counter(), remaining))
            )
            copies = min(gap // length, remaining)
            n_updated = min(n_sequences, remaining // copies)
            remaining -= n_updated * copies
            if lengths and n_updated < n_sequences:
                bins.insert(
                    idx, (gap, PackingPattern(lengths, n_sequences - n_updated))
                )
            updated_pattern = PackingPattern(
                lengths + Counter({length: copies}), n_updated
            )
            insort(
                bins,
                (gap - copies * length, updated_pattern),
                key=lambda entry: entry[0],
            )
    return [pattern for _, pattern in bins]


def count_chunks_by_length(patterns: Iterable[PackingPattern]) -> Counter:
    """Count the chunks of each length across the given patterns."""
    chunk_counts = Counter()
    for lengths, n_sequences in patterns:
        chunk_counts.update(
            {length: copies * n_sequences for length, copies in lengths.items()}
        )
    return chunk_counts


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack all chunks, using exact-fit patterns first and best fit for the remainder.

    The last exact-fit patterns can consume short chunks that would have fit in the remainder's unused space. Dropping
    0, 1, 2, 4, ... of them is tried and the plan with the fewest sequences is chosen, so the result is never worse than
    best fit alone.
    """
    exact_patterns = exact_fit_patterns(counts, capacity)
    drop_counts = [
        0,
        *(1 << power for power in range(len(exact_patterns).bit_length() + 1)),
    ]
    prefixes = (
        exact_patterns[: max(len(exact_patterns) - count, 0)] for count in drop_counts
    )
    plans = (
        prefix
        + best_fit_patterns(Counter(counts) - count_chunks_by_length(prefix), capacity)
        for prefix in prefixes
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))
