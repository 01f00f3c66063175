"""Shared NumPy helpers for hashing, sorting and ragged arrays."""

import numpy as np

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every offset of a byte array, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def low_byte_masks(counts: np.ndarray | int) -> np.ndarray:
    """Return uint64 masks that select the lowest ``counts`` bytes, capped at eight."""
    return np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)[
        np.minimum(counts, 8)
    ]


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit keys and return them with their stable argsort indices.

    NumPy's sort is several times faster than argsort, so each index is packed into the low bits of its key.
    Keys too wide to pack are sorted by their high bits first, so the fallback argsort runs on nearly sorted data.
    """
    index_bits = len(keys).bit_length()
    overflow_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    packed = keys.view(np.uint64) >> np.uint64(overflow_bits)
    packed <<= np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64((1 << index_bits) - 1)).view(np.int64)
    if not overflow_bits:
        packed >>= np.uint64(index_bits)
        return packed.view(keys.dtype), order
    presorted_keys = keys[order]
    if (presorted_keys[1:] >= presorted_keys[:-1]).all():
        return presorted_keys, order
    tiebreak_order = np.argsort(presorted_keys, kind="stable")
    return presorted_keys[tiebreak_order], order[tiebreak_order]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def distinct(keys: np.ndarray) -> np.ndarray:
    """Return the sorted distinct keys."""
    sorted_keys = np.sort(keys)
    return sorted_keys[run_start_mask(sorted_keys)]


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the zero-based dense rank of each input key."""
    sorted_keys, order = sort_with_order(keys)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = offsets_to_segment_ids(np.append(run_starts, len(keys)))
    return sorted_keys[run_starts], ranks


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand segment offsets into one segment index per element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    positions = np.repeat(starts - offsets[:-1], counts)
    positions += np.arange(offsets[-1])
    return positions


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the consecutive segments that make up ``values``. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]
