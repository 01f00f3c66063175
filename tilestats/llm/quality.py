"""Score document quality with ordinal cumulative-link regression (McCullagh, 1980).

A single weight vector maps a text's hashed features to a latent score, which ordered thresholds split into grades:
``P(grade <= k) = sigmoid(threshold[k] - latent)``. Sharing the weights lets every rating inform every threshold, and
keeps the cumulative probabilities monotonic. With two grades this reduces to logistic regression.

The features are the relative frequencies of words and word shapes, the word count, and the repeated-bigram ratio.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import GOLDEN_RATIO_64, distinct, offsets_to_segment_ids
from tilestats.llm.fitting import SparseFeatures, minimise, sigmoid, stack_features
from tilestats.llm.sampling import sample_texts
from tilestats.llm.texts import (
    CASED_WHITESPACE_TABLE,
    Words,
    iter_batch_slices,
    split_words,
    with_computed_columns,
    word_hashes,
)

HASH_BITS = 16
MAX_GRADES = 16

# Classes for a word's first and last byte: lowercase or non-ASCII, uppercase, digit, punctuation, and other.
_BYTE_CLASSES = (
    bytes([*range(ord("a"), ord("z") + 1), *range(128, 256)]),
    bytes(range(ord("A"), ord("Z") + 1)),
)
_BYTE_CLASSES += (b"0123456789", b".,;:?'\"()")
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (k for k, members in enumerate(_BYTE_CLASSES) if b in members),
            _NUM_BYTE_CLASSES - 1,
        )
        for b in range(256)
    ]
)
_LENGTH_CLASS = np.digitize(np.arange(32), [2, 5, 24])
_NUM_WORD_SHAPES = _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES * 4 * 2
_WORD_COUNT_THRESHOLDS = 2 ** np.arange(13)
_REPETITION_THRESHOLDS = np.arange(1, 10) / 10
_NUM_FEATURES = (
    (1 << HASH_BITS)
    + _NUM_WORD_SHAPES
    + len(_WORD_COUNT_THRESHOLDS)
    + len(_REPETITION_THRESHOLDS)
)
_MIN_THRESHOLD_GAP = 1e-3


class QualityModel(NamedTuple):
    """The sorted ``grades``, the ``thresholds`` between them, and one weight per feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def _encode_word_shapes(words: Words, repeats_previous: np.ndarray) -> np.ndarray:
    first, last = (
        _BYTE_TO_CLASS[words.data[idx]]
        for idx in (words.starts, words.starts + words.lengths - 1)
    )
    return (
        (first * _NUM_BYTE_CLASSES + last) * 4
        + _LENGTH_CLASS.take(words.lengths, mode="clip")
    ) * 2 + repeats_previous


def _features(texts: pa.Array) -> SparseFeatures:
    words = split_words(texts, CASED_WHITESPACE_TABLE)
    hashes = word_hashes(words)
    rows = offsets_to_segment_ids(words.offsets)
    word_counts = np.diff(words.offsets)
    word_weight = (1 / np.maximum(word_counts, 1)).astype(np.float32)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][word_counts > 0]] = 0

    shape_counts = np.bincount(
        rows * _NUM_WORD_SHAPES + _encode_word_shapes(words, hashes == prev_hashes),
        minlength=len(texts) * _NUM_WORD_SHAPES,
    )
    bigrams = distinct(
        rows << 47
        | ((prev_hashes * GOLDEN_RATIO_64 + hashes) >> np.uint64(17)).view(np.int64)
    )
    repetition_ratio = (
        word_counts - np.bincount(bigrams >> 47, minlength=len(texts))
    ) * word_weight
    dense_features = np.hstack(
        [
            np.sqrt(shape_counts.reshape(-1, _NUM_WORD_SHAPES) * word_weight[:, None]),
            (word_counts[:, None] < _WORD_COUNT_THRESHOLDS) / 4,
            (repetition_ratio[:, None] > _REPETITION_THRESHOLDS) / 4,
        ],
        dtype=np.float32,
    )
    dense_rows, dense_cols = np.nonzero(dense_features)
    return SparseFeatures(
        len(texts),
        np.concatenate([rows, dense_rows]),
        np.concatenate(
            [
                (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64),
                dense_cols + (1 << HASH_BITS),
            ]
        ),
        np.concatenate(
            [
                np.repeat(word_weight, word_counts),
                dense_features[dense_rows, dense_cols],
            ]
        ),
    )


def _fit(sample: pa.Table, penalty: float) -> QualityModel:
    grades, grade_index = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(_NUM_FEATURES))
    texts = sample["text"].combine_chunks()
    features = stack_features(
        _features(texts[batch]) for batch in iter_batch_slices(texts)
    )
    sample_weights = sample["weight"].to_numpy() / sample["weight"].to_numpy().sum()
    l2_strength = penalty / len(sample)

    # The parameters are the weights, the first threshold, and the gaps between consecutive thresholds.
    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:_NUM_FEATURES]
        thresholds = np.array([-np.inf, *np.cumsum(parameters[_NUM_FEATURES:]), np.inf])
        scores = features.scores(weights)
        upper_logit = thresholds[grade_index + 1] - scores
        lower_logit = thresholds[grade_index] - scores
        gap_factor = -np.expm1(lower_logit - upper_logit)
        loss = sample_weights @ (
            np.logaddexp(0, -upper_logit)
            + np.logaddexp(0, lower_logit)
            - np.log(gap_factor)
        )
        grad_upper = -sample_weights * (sigmoid(-upper_logit) + 1 / gap_factor - 1)
        grad_lower = sample_weights * (sigmoid(lower_logit) + 1 / gap_factor - 1)
        grad_thresholds = (
            np.bincount(grade_index, grad_upper)[:-1]
            + np.bincount(grade_index, grad_lower)[1:]
        )
        grad_weights = (
            features.gradient(-grad_upper - grad_lower, _NUM_FEATURES)
            + l2_strength * weights
        )
        return loss + l2_strength * (weights @ weights) / 2, np.concatenate(
            [grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]]
        )

    n_gaps = len(grades) - 2
    lower_bounds = np.concatenate(
        [np.full(_NUM_FEATURES + 1, -np.inf), np.full(n_gaps, _MIN_THRESHOLD_GAP)]
    )
    solution = minimise(
        objective,
        np.concatenate([np.zeros(_NUM_FEATURES + 1), np.ones(n_gaps)]),
        lower_bounds,
        tolerance=1e-3,
    )
    return QualityModel(
        grades, np.cumsum(solution[_NUM_FEATURES:]), solution[:_NUM_FEATURES]
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    label: str = "quality",
    sample_rows: int = 3000,
    sample_bytes: int = 6 << 20,
    penalty: float = 0.02,
) -> QualityModel:
    """Fit a quality model to the numeric ``label`` column of ``labels``, or of ``docs`` if ``labels`` is omitted.

    Training uses a stratified sample of up to ``sample_rows`` distinct texts and ``sample_bytes`` for each of at most
    ``MAX_GRADES`` grades, reweighted to the true grade distribution. Unlabeled rows are ignored, and a text with
    several different ratings counts once for each. ``penalty`` is the precision of the Gaussian prior on the weights.
    """
    sample = sample_texts(docs, label, sample_rows, sample_bytes, MAX_GRADES, labels)
    labeled = sample.withColumn("label", F.col("label").cast("double")).filter(
        ~F.isnan("label")
    )
    return _fit(
        labeled.toArrow().sort_by([("key", "ascending"), ("label", "ascending")]),
        penalty,
    )


def _predict_quality(texts: pa.Array, model: QualityModel, min_grade: float) -> list:
    if not len(model.grades):
        return [pa.nulls(len(texts))] * 2
    tail_probs = sigmoid(
        _features(texts).scores(model.weights)[:, None]
        - np.array([-np.inf, *model.thresholds, np.inf])
    )
    return [
        tail_probs[:, :-1] @ np.diff(model.grades, prepend=0),
        tail_probs[:, np.searchsorted(model.grades, min_grade)],
    ]


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float = 1
) -> DataFrame:
    """Add the ``expected_grade`` of the full ``text`` and its ``score``, defined as ``P(grade >= min_grade)``.

    Null text is treated as empty. A model trained on one grade always predicts it, and one trained on none returns
    null. Rows are scored independently without a shuffle, so duplicates are preserved and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: pa.Array) -> list:
        return _predict_quality(texts, QualityModel(*broadcast_model.value), min_grade)

    return with_computed_columns(
        docs, "expected_grade double, score double", predict_batch, "text"
    )


def is_accepted(min_probability: float = 0.5) -> Column:
    """Return a predicate that is true if ``score`` is at least ``min_probability``, or null (no training labels)."""
    return F.coalesce(F.col("score") >= min_probability, F.lit(True))


def select_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to rows where ``P(grade >= min_grade)`` is at least ``min_probability``, leaving columns unchanged."""
    nested_docs = docs.select("text", F.struct("*").alias("document"))
    return (
        grade_documents(nested_docs, model, min_grade)
        .filter(is_accepted(min_probability))
        .select("document.*")
    )
