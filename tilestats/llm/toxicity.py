"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions an identity group, so a naive classifier learns to flag neutral mentions too. To reduce
this bias, each labelled sentence containing an identity term is paired with counterfactuals that mention other groups,
and the squared difference between their logits is added to the loss.

The model is a logistic regression on word and word-prefix features, each using its maximum count in any passage.
Weights are non-negative, so padding an insult with harmless text cannot lower its score. Elastic net regularisation
keeps the weights sparse, and counts do not accumulate across passages, so length alone does not raise the score.
"""

import random
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    dense_ranks,
    distinct,
    low_byte_masks,
    mix,
    sliding_uint64,
    offsets_to_segment_ids,
)
from tilestats.llm.fitting import SparseFeatures, minimise, sigmoid, stack_features
from tilestats.llm.sampling import sample_texts
from tilestats.llm.texts import (
    PUNCTUATION_TABLE,
    Words,
    normalise_unicode,
    iter_batch_slices,
    split_words,
    with_computed_columns,
    word_hashes,
)

TOXICITY_THRESHOLD = 0.3
PASSAGE_WORDS = 256

# Interchangeable English identity terms, grouped by religion, origin, sexuality, gender, age and ability.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

_PREFIX_BYTES = (5, 6, 7)
_ROW_BITS = np.uint64(16)
_FILTER_BITS = 20
_NUM_IDENTITY_SWAPS = 3
# Term frequency saturation: the first occurrence counts as 1, and all repeats in the passage add less than this.
_SATURATION = 3
_SENTENCE_PATTERN = regex.compile(r"[^.!?\n]+")


class ElasticNetPenalty(NamedTuple):
    """Elastic net parameters: the overall ``strength``, and ``sparsity``, the weight of the L1 term relative to L2."""

    strength: float
    sparsity: float


DEFAULT_PENALTY = ElasticNetPenalty(1.0, 0.3)


class ToxicityModel(NamedTuple):
    """A fitted model: the sorted hashes of its active ``features``, their ``weights``, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Split texts into normalised words and return them with each word's row index."""
    words = split_words(normalise_unicode(texts), PUNCTUATION_TABLE)
    return words, offsets_to_segment_ids(words.offsets)


def _iter_feature_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield 48-bit hashes and word indices for whole words, then for prefixes, which generalise to unseen forms."""
    prefixes = sliding_uint64(words.data)[words.starts]
    yield word_hashes(words) >> _ROW_BITS, np.arange(len(prefixes))
    for size in _PREFIX_BYTES:
        indices = np.flatnonzero(words.lengths > size)
        yield mix(
            (prefixes[indices] & low_byte_masks(size)) * GOLDEN_RATIO_64
            + np.uint64(size)
        ) >> _ROW_BITS, indices


def _features(texts: pa.Array, vocab: np.ndarray) -> SparseFeatures:
    """Compute each text's saturated maximum count of every ``vocab`` hash in any window of ``PASSAGE_WORDS`` words."""
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    filter_mask = (1 << _FILTER_BITS) - 1
    prefilter[vocab.view(np.int64) & filter_mask] = True
    (words, row_ids), matches = _words(texts), []
    for hashes, word_indices in _iter_feature_hashes(words):
        candidates = np.flatnonzero(prefilter[hashes.view(np.int64) & filter_mask])
        columns = np.minimum(np.searchsorted(vocab, hashes[candidates]), len(vocab) - 1)
        matches.append(
            (columns << 32 | word_indices[candidates])[
                vocab[columns] == hashes[candidates]
            ]
        )
    sorted_keys = np.sort(np.concatenate(matches))
    columns, word_indices = np.divmod(sorted_keys, 1 << 32)
    rows = row_ids[word_indices]
    passage_ends = np.minimum(word_indices + PASSAGE_WORDS, words.offsets[rows + 1])
    counts = np.searchsorted(sorted_keys, columns << 32 | passage_ends) - np.arange(
        len(sorted_keys)
    )
    starts = np.flatnonzero(run_start_mask(columns, rows))
    max_tf = np.maximum.reduceat(counts, starts).astype(np.float32)
    return SparseFeatures(
        len(texts),
        rows[starts],
        columns[starts],
        max_tf * (_SATURATION + 1) / (max_tf + _SATURATION),
    )


def _build_feature_matrix(texts: pa.Array, vocab: np.ndarray) -> SparseFeatures:
    return stack_features(
        _features(texts[rows], vocab) for rows in iter_batch_slices(texts)
    )


def _document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature hashes and the number of texts containing each."""
    hashes = np.empty(0, np.uint64)
    counts = np.empty(0)
    for batch_slice in iter_batch_slices(texts):
        words, row_ids = _words(texts[batch_slice])
        pairs = [
            hashed << _ROW_BITS | row_ids[indices].view(np.uint64)
            for hashed, indices in _iter_feature_hashes(words)
        ]
        doc_hashes = distinct(np.concatenate(pairs)) >> _ROW_BITS
        hashes, inverse = dense_ranks(np.concatenate([hashes, doc_hashes]))
        counts = np.bincount(
            inverse, np.concatenate([counts, np.ones(len(doc_hashes))])
        )
    return hashes, counts


def _select_toxic_features(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic texts and their smoothed log-count ratios."""
    hashes, toxic_counts = _document_frequencies(texts.filter(is_toxic))
    clean_hashes, all_clean_counts = _document_frequencies(texts.filter(~is_toxic))
    indices = np.searchsorted(clean_hashes, hashes)
    clean_counts = np.append(all_clean_counts, 0)[indices] * (
        np.append(clean_hashes, np.uint64(0))[indices] == hashes
    )
    prior = (toxic_counts.sum() + 1) / (toxic_counts.sum() + all_clean_counts.sum() + 2)
    log_ratio = np.log((toxic_counts + 2 * prior) / prior) - np.log(
        (clean_counts + 2 - 2 * prior) / (1 - prior)
    )
    selected = (toxic_counts >= 2) & (log_ratio > 0.5)
    return hashes[selected], log_ratio[selected]


def swap_identities(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> tuple[list[str], list[str]]:
    """Return sentences containing identity terms, and aligned counterfactuals with terms swapped within each group."""
    groups = [group for group in identity_terms if len(group) > 1]
    substitutes = {
        term.lower(): [other for other in group if other != term]
        for group in groups
        for term in group
    }
    if not substitutes:
        return [], []
    any_term = "|".join(
        regex.escape(term, literal_spaces=True)
        for term in sorted(substitutes, key=len, reverse=True)
    )
    pattern = regex.compile(rf"\b(?:{any_term})\b")
    rng = random.Random(0)
    lowered = pc.utf8_lower(texts)
    candidates = lowered.filter(pc.match_substring_regex(lowered, any_term)).to_pylist()
    sentences = [
        sentence
        for text in candidates
        for sentence in _SENTENCE_PATTERN.findall(text)
        if pattern.search(sentence)
    ]
    originals = list(dict.fromkeys(sentences)) * _NUM_IDENTITY_SWAPS
    return originals, [
        pattern.sub(lambda match: rng.choice(substitutes[match[0]]), sentence)
        for sentence in originals
    ]


def _fit(
    sample: pa.Table,
    identity_terms: Sequence[Sequence[str]],
    fairness: float,
    penalty: ElasticNetPenalty,
) -> ToxicityModel:
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy() > 0
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            np.empty(0, np.uint64), np.empty(0), np.inf if is_toxic.any() else -np.inf
        )
    # Scale by the log-count ratio so that features that are rare in non-toxic text are regularised less.
    vocab, log_ratio = _select_toxic_features(texts, is_toxic)
    scale = log_ratio**2 / 3
    features = _build_feature_matrix(texts, vocab)
    sentence_pairs = swap_identities(texts, identity_terms)
    original, swapped = (
        _build_feature_matrix(pa.array(side, pa.string()), vocab)
        for side in sentence_pairs
    )
    sample_weights = sample["weight"].to_numpy() / sample["weight"].to_numpy().sum()
    pairing_weight = fairness / max(original.height, 1)
    reg_strength = penalty.strength / len(sample)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[:-1]
        weights = coefs * scale
        logits = features.scores(weights) + params[-1]
        diffs = original.scores(weights) - swapped.scores(weights)
        errors = sample_weights * (sigmoid(logits) - is_toxic)
        loss = sample_weights @ (
            np.logaddexp(0, logits) - is_toxic * logits
        ) + pairing_weight * (diffs @ diffs)
        pairing_grad = original.gradient(diffs, len(vocab)) - swapped.gradient(
            diffs, len(vocab)
        )
        weight_grad = (
            features.gradient(errors, len(vocab)) + 2 * pairing_weight * pairing_grad
        )
        loss += reg_strength * (penalty.sparsity * coefs.sum() + coefs @ coefs / 2)
        return loss, np.append(
            weight_grad * scale + reg_strength * (penalty.sparsity + coefs),
            errors.sum(),
        )

    solution = minimise(
        objective,
        np.zeros(len(vocab) + 1),
        np.append(np.zeros(len(vocab)), -np.inf),
        tolerance=1e-4,
    )
    is_active = solution[:-1] > 0
    return ToxicityModel(
        vocab[is_active], (solution[:-1] * scale)[is_active], float(solution[-1])
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    label: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    penalty: ElasticNetPenalty = DEFAULT_PENALTY,
    sample_rows: int = 20_000,
    sample_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Fit a classifier on the binary ``label`` column, read from ``labels`` if given and from ``docs`` otherwise.

    Training samples up to ``sample_rows`` distinct texts and ``sample_bytes`` per class, reweighted to the true class
    distribution. Unlabelled rows are ignored, and a text with conflicting labels counts toward both classes. Every
    score is 0 if there are no toxic examples, and 1 if all examples are toxic.

    ``identity_terms`` lists groups of interchangeable terms, in any language. ``fairness`` is the weight of the mean
    squared logit difference between counterfactual pairs, relative to the mean loss; 0 disables the penalty.
    """
    sample = sample_texts(docs, label, sample_rows, sample_bytes, 2, labels).toArrow()
    return _fit(
        sample.sort_by([("key", "ascending"), ("label", "ascending")]),
        identity_terms,
        fairness,
        penalty,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` in [0, 1] for the full ``text``, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Null and empty texts get the model's minimum score. Rows are scored independently without a shuffle, so duplicates
    are preserved and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features, weights, bias = broadcast_model.value
        return [sigmoid(_features(texts, features).scores(weights) + bias)]

    scored = with_computed_columns(docs, "score double", score_batch, "text")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
