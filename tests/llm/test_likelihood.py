"""Test the context-tree and unigram language models against exact fractions and reference counts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, random_words
from tests.rows import collect_by_key, create_df
from tilestats.llm import blocks, context_tree, likelihood


@pytest.mark.parametrize("depth", [2, 4, 5, 6])
def test_scores_match_reference(spark, monkeypatch, depth):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 40)
    training_texts = [
        "The cat sat",
        "the  CAT ran\nfar",
        "ab " * 40,
        "ab " * 40,
        None,
        "é",
    ]
    held_out_texts = ["the cat ran", "ab ab zebra", *EDGE_CASE_TEXTS]
    rows = [
        *((0, text) for text in training_texts),
        *enumerate(held_out_texts, 1),
        (None, "sat"),
    ]
    scored_rows = likelihood.score_texts(
        create_documents_df(spark, rows), F.col("doc_id") == 0, depth
    ).collect()

    assert len(scored_rows) == len(rows)
    counts = Counter(
        token
        for text in training_texts
        for token in [*plain.split_on_whitespace(text), "end"]
    )
    for row in (row for row in scored_rows if row.doc_id != 0):
        text = dict(rows)[row.doc_id]
        token_counts = [
            counts[token] for token in [*plain.split_on_whitespace(text), "end"]
        ]
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row[1:5] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            pytest.approx(unigram_score),
        )
        assert row.score == pytest.approx(
            plain.context_tree_log10(text, training_texts, depth)
        )


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    rng = random.Random(14)
    contexts = (0x616263, 0x616264, 0x7A7A7A)
    counts = [
        (byte << 24 | context, rng.choice([0, 0, 1, 10**9]) * (context != contexts[-1]))
        for context in contexts
        for byte in range(256)
    ]
    model_df = context_tree.gram_probabilities(
        create_df(spark, counts, "gram BIGINT, count BIGINT"), 3
    )
    totals = (
        model_df.groupBy(F.expr("gram % 16777216"))
        .agg(F.expr("sum(pow(10, log10))"))
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx([1, 1, 1])


@pytest.mark.parametrize(
    "depth, shared_bytes, others", [(5, 3, 1_500), (6, 4, 1_500), (3, 2, 0)]
)
def test_skewed_context_is_split_without_changing_probabilities(
    spark, monkeypatch, depth, shared_bytes, others
):
    rng = random.Random(16)

    def make_ngram(recent_bytes):
        return int.from_bytes(
            bytes(
                [
                    rng.randrange(256),
                    *recent_bytes,
                    *rng.choices(range(90, 130), k=depth - len(recent_bytes)),
                ]
            )
        )

    ngrams = {make_ngram(b"abcd"[:shared_bytes]) for _ in range(3_000)} | {
        make_ngram(b"abc"[: i % 4]) for i in range(others)
    }
    counts_df = create_df(
        spark,
        [(ngram, rng.choice([0, 1, 2, 90, 10**6])) for ngram in ngrams],
        "gram BIGINT, count BIGINT",
    )
    expected = {
        row.gram: row.log10
        for row in context_tree.gram_probabilities(counts_df, depth).collect()
    }

    captured_dfs = []
    monkeypatch.setattr(context_tree, "GRAMS_PER_TASK", 150)
    monkeypatch.setattr(
        context_tree,
        "grouped",
        lambda df, *args: captured_dfs.append(df) or blocks.grouped(df, *args),
    )
    actual = context_tree.gram_probabilities(counts_df, depth).collect()

    assert len(actual) == len(ngrams) and {
        row.gram: row.log10 for row in actual
    } == pytest.approx(expected)
    ngram_dfs = [df for df in set(captured_dfs) if "gram" in df.columns]
    assert (
        max(
            size
            for df in ngram_dfs
            for _, size in df.groupBy("group").count().collect()
        )
        < 750
    )


def test_long_in_distribution_text_has_low_cross_entropy(spark):
    rng = random.Random(15)
    rows = [
        (0, random_words(rng, 20_000, 50)),
        (1, random_words(rng, 900_000, 50)),
        (2, "".join(rng.choices("w0123456789 ", k=500))),
    ]
    scores_by_id = collect_by_key(
        likelihood.score_texts(create_documents_df(spark, rows), F.col("doc_id") == 0),
        "doc_id",
    )
    assert scores_by_id[1].n_tokens == 900_001 and scores_by_id[
        1
    ].score == pytest.approx(-900_000 * math.log10(50), rel=0.02)
    assert scores_by_id[2].bits_per_byte > 3 * scores_by_id[1].bits_per_byte


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    (row,) = likelihood.score_texts(
        create_documents_df(spark, [(1, "a b")]), F.lit(False)
    ).collect()
    assert row == pytest.approx((1, 3, 0, 0, 0, -5 * math.log10(256), 8))
