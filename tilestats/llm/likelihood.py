"""Language-model scoring of documents: context-tree weighting over bytes, with a word unigram baseline.

Both models use the same normalised text: A-Z lowercased, split on ASCII whitespace, and followed by an end marker. For
the byte model each word is followed by one space, and the end marker is a line feed. Both are fitted on all training
documents and stay distributed: each block requests the counts of its own words and the probabilities of its own byte
n-grams.
"""

import math
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import (
    run_start_mask,
    dense_ranks,
    low_byte_masks,
    mix,
    sliding_uint64,
    counts_to_offsets,
    range_sums,
    concat_ranges,
)
from tilestats.llm.blocks import Blocks
from tilestats.llm.context_tree import gram_probabilities
from tilestats.llm.exchange import (
    COMPRESSION_OPTIONS,
    RESPONSE_SCHEMA,
    Exchange,
    MessageSpec,
    Wave,
)
from tilestats.llm.texts import (
    WHITESPACE_TABLE,
    SPACE,
    normalised_bytes,
    split_words,
    word_hashes,
)
from tilestats.workspace import Store, materialize, scratch

CONTEXT_DEPTH = 5

_END_MARKER = ord("\n")
_IS_TRAINING_COLUMN = f"is_training_{uuid.uuid4().hex}"
_WORD_COUNT_SPEC = MessageSpec("u8", {"count": "u4"}, {"count": np.add}, "i8")
_NGRAM_COUNT_SPEC = MessageSpec(
    "u8", {"count": "u4"}, {"count": np.add}, "f4", scatter=mix
)
# Estimated distinct words and n-grams per byte of a block; used only to size the buckets.
_WORDS_PER_BYTE = 1 / 24
_NGRAMS_PER_BYTE = {2: 1 / 128, 3: 1 / 32, 4: 1 / 12, 5: 1 / 6, 6: 1 / 3}


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's 64-bit word hashes, followed by 0 as an end marker, and the per-text offsets."""
    words = split_words(texts, WHITESPACE_TABLE)
    return np.insert(
        word_hashes(words), words.offsets[1:], 0
    ), words.offsets + np.arange(len(words.offsets))


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each normalised byte packed with its context, and the per-text offsets. End markers pad initial contexts."""
    data, offsets = normalised_bytes(texts, WHITESPACE_TABLE, padding=depth + 2)
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    marker_positions = concat_ranges(
        offsets[1:] - depth - 1, np.full(len(texts), depth + 1)
    )
    data[marker_positions], keep_mask[marker_positions] = _END_MARKER, True
    sizes = range_sums(keep_mask, offsets)
    is_scored = np.ones(sizes.sum(), bool)
    is_scored[concat_ranges(np.cumsum(sizes) - depth, np.full(len(texts), depth))] = (
        False
    )
    ngrams = sliding_uint64(
        np.concatenate([np.full(depth, _END_MARKER, np.uint8), data[keep_mask]])
    )[: len(is_scored)] & low_byte_masks(depth + 1)
    return ngrams[is_scored], counts_to_offsets(sizes - depth)


def _training_counts(
    docs: pa.RecordBatch, keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct keys and their counts in its training texts."""
    training = np.repeat(
        docs[_IS_TRAINING_COLUMN].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    training_keys = np.sort(keys[training])
    held_out_keys = np.sort(keys[~training])
    run_starts = np.flatnonzero(run_start_mask(training_keys))
    distinct_keys, inverse = dense_ranks(
        np.concatenate(
            [training_keys[run_starts], held_out_keys[run_start_mask(held_out_keys)]]
        )
    )
    counts = np.zeros(len(distinct_keys), np.int64)
    counts[inverse[: len(run_starts)]] = np.diff(run_starts, append=len(training_keys))
    return distinct_keys, counts


def _word_counts(exchange: Exchange, store: Store) -> tuple[DataFrame, int, int]:
    """Return the routed responses with each token's training count, and the total and distinct training token counts."""
    hop, totals = exchange.last, []

    def build_responses(requests: pa.Table) -> pa.Table:
        aggregated = hop.tally(requests)
        counts = aggregated.totals["count"]
        is_first_row = np.arange(len(requests)) == 0
        responses = hop.reply(requests, counts[aggregated.place]).append_column(
            "tokens", [is_first_row * counts.sum()]
        )
        return responses.append_column(
            "types", [is_first_row * np.count_nonzero(counts)]
        )

    def process_wave(wave: Wave) -> DataFrame:
        responses = wave.by_bucket(wave.questions).applyInArrow(
            build_responses, f"{RESPONSE_SCHEMA}, tokens long, types long"
        )
        responses = store(responses, COMPRESSION_OPTIONS)
        totals.append(
            [total or 0 for total in responses.groupBy().sum("tokens", "types").first()]
        )
        return wave.deliver(responses)

    routed_responses = exchange.in_waves(process_wave)
    return routed_responses, *map(sum, zip(*totals))


def _score_ngrams(exchange: Exchange, depth: int, store: Store) -> DataFrame:
    """Return the routed responses with each n-gram's log probability. Requests are computed twice rather than stored."""
    hop = exchange.last

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        keys, totals, _ = hop.tally(requests)
        return pa.table(
            {
                "bucket": hop.bucket_of(keys),
                "gram": keys.view(np.int64),
                "count": totals["count"],
            }
        )

    def build_responses(requests: pa.Table, model: pa.Table) -> pa.Table:
        indices = pc.index_in(
            hop.received(requests, "key").view(np.int64), model["gram"]
        )
        return hop.reply(requests, model["log10"].take(indices).to_numpy())

    def count_ngrams(wave: Wave) -> DataFrame:
        return store(
            wave.by_bucket(wave.questions).applyInArrow(
                aggregate_counts, "bucket long, gram long, count long"
            ),
            COMPRESSION_OPTIONS,
        )

    model = gram_probabilities(exchange.in_waves(count_ngrams), depth, store).select(
        "bucket", "gram", "log10"
    )
    if exchange.is_relayed:
        model = store(model, COMPRESSION_OPTIONS)

    def process_wave(wave: Wave) -> DataFrame:
        cogrouped = wave.by_bucket(wave.questions.drop("count")).cogroup(
            wave.by_bucket(model)
        )
        return wave.deliver(
            store(
                cogrouped.applyInArrow(build_responses, RESPONSE_SCHEMA),
                COMPRESSION_OPTIONS,
            )
        )

    return exchange.in_waves(process_wave)


def score_texts(
    docs: DataFrame, training: Column | None = None, depth: int = CONTEXT_DEPTH
) -> DataFrame:
    """Score each full ``text`` with models fitted on the rows where ``training`` is true (all rows by default).

    Returns the input rows without ``text``, and with these columns added:

    * ``n_tokens``, the token count including the end marker; ``n_known``, how many of those were seen in training;
      ``train_tokens``, the total number of training tokens;
    * ``base_score``, the log10 probability under a unigram model with add-one smoothing;
    * ``score``, the log10 probability under a context tree of ``depth`` bytes (2 to 6), and its ``bits_per_byte``.

    The models are fixed during scoring, so identical texts get identical scores. A null or blank text consists of only
    the end marker. Duplicate rows are each counted and scored. Without training rows every byte costs eight bits, and
    empty input returns no rows. A task needs memory for one block, or for one document if that is larger.
    """
    if depth not in _NGRAMS_PER_BYTE:
        raise ValueError(f"The context must be 2 to 6 bytes deep, not {depth}")
    flagged_docs = docs.withColumn(
        _IS_TRAINING_COLUMN,
        F.lit(True) if training is None else training.eqNullSafe(True),
    )

    def count_block_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _training_counts(batch, *_hash_tokens(batch["text"]))

    def count_block_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _training_counts(batch, *_extract_ngrams(batch["text"], depth))

    with scratch(docs.sparkSession) as store:
        blocks = Blocks(flagged_docs, store)
        word_exchange = Exchange(
            blocks, _WORD_COUNT_SPEC, count_block_words, _WORDS_PER_BYTE, store
        )
        ngram_exchange = Exchange(
            blocks,
            _NGRAM_COUNT_SPEC,
            count_block_ngrams,
            _NGRAMS_PER_BYTE[depth],
            store,
        )
        lookup_counts = word_exchange.first.answers_to
        lookup_scores = ngram_exchange.first.answers_to
        word_responses, train_tokens, vocab_size = _word_counts(word_exchange, store)

        def score_block(batch: pa.RecordBatch, responses: pa.Table) -> list[np.ndarray]:
            keys, offsets = _hash_tokens(batch["text"])
            keys, inverse = dense_ranks(keys)
            counts = lookup_counts(keys, responses.filter(responses["of_words"]))
            base_score = range_sums(
                np.log10((counts + 1) / (train_tokens + vocab_size + 1))[inverse],
                offsets,
            )
            unigram_columns = [
                np.diff(offsets),
                range_sums((counts > 0)[inverse], offsets),
                np.full(len(batch), train_tokens),
                base_score,
            ]

            keys, offsets = _extract_ngrams(batch["text"], depth)
            keys, inverse = dense_ranks(keys)
            log_probs = lookup_scores(
                keys, responses.filter(pc.invert(responses["of_words"]))
            )
            score = range_sums(log_probs.astype(np.float64)[inverse], offsets)
            return [*unigram_columns, score, -score / math.log10(2) / np.diff(offsets)]

        ngram_responses = _score_ngrams(ngram_exchange, depth, store)
        responses = ngram_responses.withColumn("of_words", F.lit(False)).union(
            word_responses.withColumn("of_words", F.lit(True))
        )
        score_schema = "n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
        return materialize(
            blocks.with_columns(responses, score_block, score_schema).drop(
                "text", _IS_TRAINING_COLUMN
            )
        )
