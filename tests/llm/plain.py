"""Pure-Python reference implementations used to verify the operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def split_on_whitespace(text):
    return (text or "").encode().lower().split()


def alphanumeric_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def word_ngrams(words, n):
    """Return all word n-grams. A non-empty input shorter than ``n`` yields a single, shorter n-gram."""
    return [
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    ]


def min_component_ids(ids, edges):
    """Return the smallest non-null id in each node's connected component. ``edges`` holds index pairs into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[member] for member in nodes if ids[member] is not None), default=None)
        for nodes in components
    ]


def jaccard_links(sets, threshold):
    cutoff = Fraction(str(threshold))
    pairs = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    return {
        (i, j): inter / (total - inter)
        for i, j, inter, total in pairs
        if inter and inter >= cutoff * (total - inter)
    }


def jaccard_classes(rows, n, threshold):
    ids = [doc_id for doc_id, _ in rows]
    sets = [set(word_ngrams(split_on_whitespace(text), n)) for _, text in rows]
    return list(
        zip(ids, map(len, sets), min_component_ids(ids, jaccard_links(sets, threshold)))
    )


def mask_to_spans(mask):
    runs = (
        list(run) for flag, run in groupby(range(len(mask)), mask.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def remove_repeated_spans(rows, min_length):
    """Return the document id, removed spans and remaining bytes for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(pair for pair in encoded_docs if pair[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        mask = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + min_length]] < doc_id
            ):
                mask[start : start + min_length] = [True] * min_length
        results.append(
            (
                doc_id,
                mask_to_spans(mask),
                bytes(byte for byte, removed in zip(data, mask) if not removed),
            )
        )
    return results


def find_contamination(rows, benchmark_items, n):
    """Return the document id, word count, contaminated spans and matched benchmark item ids for each row."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in word_ngrams(alphanumeric_words(text), n):
            ngram_index[ngram].add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in rows:
        words, matches = alphanumeric_words(text), set()
        mask = [False] * len(words)
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in ngram_index:
                    mask[start : start + size] = [True] * size
                    matches |= ngram_index[ngram]
        results.append(
            (
                doc_id,
                len(words),
                mask_to_spans(mask),
                sorted(str(item_id) for item_id in matches - {None}),
            )
        )
    return results


def jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def _bit_contexts(text, depth):
    """Yield (preceding bits in the byte, preceding bytes, bit value) for each bit of the normalized text."""
    data = (
        b"\n" * depth
        + b"".join(word + b" " for word in split_on_whitespace(text))
        + b"\n"
    )
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        context = data[position - depth : position][::-1]
        for bit_index in range(8):
            yield bits[:bit_index], context, int(bits[bit_index])


def _weighted_probability(events, depth, level=0):
    """Compute the exact context tree weighting (CTW) probability of ``(context, bit)`` events."""
    estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        children[context[: level + 1]].append((context, bit))
    if level == depth:
        return estimate
    return (
        estimate
        + math.prod(
            _weighted_probability(child, depth, level + 1)
            for child in children.values()
        )
    ) / 2


def context_tree_log10(text, train_texts, depth):
    """Return the log10 probability of ``text`` under context trees trained on ``train_texts``.

    Each bit's probability is the ratio of its tree's probabilities for the training data with and without that bit.
    """
    trees = defaultdict(list)
    for prefix, context, bit in (
        event
        for train_text in train_texts
        for event in _bit_contexts(train_text, depth)
    ):
        trees[prefix].append((context, bit))
    ratios = (
        _weighted_probability([*trees[prefix], (context, bit)], depth)
        / _weighted_probability(trees[prefix], depth)
        for prefix, context, bit in _bit_contexts(text, depth)
    )
    return sum(map(math.log10, ratios))
