"""Suffix array construction with the DC3 difference-cover algorithm (Kärkkäinen, Sanders and Burkhardt, 2006).

The sample consists of the suffixes at positions 1 and 2 modulo 3. They are ranked by their first three symbols, and
ties are resolved by recursing on the sequence of ranks. Any two positions both reach the sample after a common shift of
at most two, so the remaining suffixes are sorted and merged in by comparing up to two symbols and one sample rank.
"""

import numpy as np

from tilestats.llm.arrays import run_start_mask, dense_ranks, sort_with_order


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be non-negative integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    # Padding sorts first. If the size is 1 modulo 3, an empty suffix is added to the sample to separate its two halves.
    num_mod0 = (size + 2) // 3
    num_mod2 = size // 3
    num_empty = int(size % 3 == 1)
    text = np.zeros(3 * num_mod0 + 2, np.int64)
    text[:size] = symbols
    text[:size] += 1
    alphabet_size = int(text.max()) + 1
    base = size + 2
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size**2 * max(alphabet_size, base) >= 1 << 63:
        pairs = dense_ranks(pairs)[1]

    triples = np.concatenate([pairs[1::3], pairs[2::3][:num_mod2]]) * alphabet_size
    triples += np.concatenate([text[3::3], text[4::3][:num_mod2]])
    sample = _sort_sample(triples)
    ranks = np.zeros(2 * num_mod0, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    mod1_ranks = np.append(ranks[:num_mod0], 0)
    mod2_ranks = ranks[num_mod0:]
    sample = sample[num_empty:]

    short_keys, mod0_order = sort_with_order(text[:-2:3] * base + mod1_ranks[:-1])
    long_keys = (pairs[:-1:3] * base + mod2_ranks)[mod0_order]
    sample_keys = np.concatenate(
        [text[1:-1:3] * base + mod2_ranks, pairs[2::3] * base + mod1_ranks[1:]]
    )[sample]
    is_mod1 = sample < num_mod0
    merge_idx = np.arange(num_mod0)
    merge_idx += np.searchsorted(sample_keys[np.flatnonzero(is_mod1)], short_keys)
    merge_idx += np.searchsorted(sample_keys[np.flatnonzero(~is_mod1)], long_keys)

    merged = np.full(size, -1)
    merged[merge_idx] = 3 * mod0_order
    sample_positions = np.concatenate(
        [np.arange(1, 3 * num_mod0, 3), np.arange(2, size, 3)]
    )
    merged[np.flatnonzero(merged < 0)] = sample_positions[sample]
    return merged


def _sort_sample(triples: np.ndarray) -> np.ndarray:
    sorted_triples, order = sort_with_order(triples)
    is_run_start = run_start_mask(sorted_triples)
    if is_run_start.all():
        return order
    ranks = np.empty(len(triples), np.int64)
    ranks[order] = np.cumsum(is_run_start)
    return suffix_array(ranks)
