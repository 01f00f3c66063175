"""Test the tree aggregation (relay) path used for large corpora against reference counts."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    apply_random_edits,
    random_words,
)
from tilestats.llm import blocks, exchange, jaccard, likelihood, repeats
from tilestats.llm.arrays import mix
from tilestats.workspace import materialize


@pytest.fixture(autouse=True)
def small_teams(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(exchange, "TEAM_SIZE", 4)


@pytest.fixture(scope="module")
def rows():
    """Return clusters of near-duplicates that all share a prefix, plus edge-case texts."""
    rng = random.Random(21)
    shared_prefix = random_words(rng, 14)
    base_texts = (random_words(rng, 60) for _ in range(10))
    texts = [
        f"{shared_prefix} {apply_random_edits(rng, base, num_edits)}"
        for base in base_texts
        for num_edits in (0, 0, 1, 2, 9)
    ] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_hot_key_is_counted_without_bucket_skew(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1)
    monkeypatch.setattr(exchange, "TEAM_SIZE", 7)
    rng, wave_stats = random.Random(20), []
    keys_per_doc = [
        [0, *rng.sample(range(1, 400), rng.randrange(6))] for _ in range(200)
    ] + [[]]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, " ".join(map(str, keys)) + "  ")
            for doc_id, keys in enumerate(keys_per_doc)
        ],
    )

    def parse_keys(block):
        return np.array(block["text"][0].as_py().split(), np.uint64)

    def build_request(block):
        return mix(parse_keys(block)), np.ones_like(parse_keys(block))

    corpus = blocks.Blocks(docs_df, materialize)
    message_spec = exchange.MessageSpec("u4", {"seen": "u1"}, {"seen": np.add}, "i8")
    count_exchange = exchange.Exchange(
        corpus, message_spec, build_request, 1, materialize
    )
    first_stage = count_exchange.first

    def lookup_counts(_, block, responses):
        return [
            parse_keys(block).view(np.int64),
            first_stage.answers_to(mix(parse_keys(block)), responses),
        ]

    counts_df = corpus.map_with(
        count_exchange.answer(lambda seen: seen),
        lookup_counts,
        "number long, seen long",
    )
    expected_counts = Counter(key for keys in keys_per_doc for key in keys)
    assert to_multiset(counts_df.collect()) == {
        (key, count): count for key, count in expected_counts.items()
    }
    assert corpus.count == len(keys_per_doc)

    def check_wave(wave):
        level_dfs = [level.questions for level in wave.levels]
        assert len(level_dfs) == 2
        for requests_df in [*level_dfs, wave.questions]:
            assert (
                max(Counter(requests_df.select("bucket").collect()).values())
                <= 3 * exchange.TEAM_SIZE
            )
        assert not any(
            path.exists() for path, _ in wave_stats
        ), "the relays of earlier waves are gone"
        num_keys = level_dfs[0].selectExpr("sum(length(key)) div 8").first()[0]
        wave_stats.append((Path(urlparse(level_dfs[0].inputFiles()[0]).path), num_keys))
        return spark.range(0)

    count_exchange.in_waves(check_wave)
    assert (
        len(wave_stats) == exchange.NUM_WAVES
        and sum(num_keys for _, num_keys in wave_stats) == expected_counts.total()
    )


def test_task_count_depends_on_input_size_not_shuffle_partitions(
    spark, rows, monkeypatch, configure
):
    monkeypatch.setattr(blocks, "TASK_BYTES", 2500)
    monkeypatch.setattr(exchange, "TEAM_SIZE", len(rows))
    monkeypatch.setattr(repeats, "SHARD_BYTES", 4000)
    configure("spark.sql.shuffle.partitions", "2")
    docs_df = create_documents_df(spark, rows)
    result_df = repeats.find_repeats(docs_df).select("doc_id", "removed_spans", "kept")
    assert to_multiset(result_df.collect()) == to_multiset(
        plain.remove_repeated_spans(rows, 50)
    )
    assert (
        result_df.rdd.getNumPartitions()
        == -(-blocks.Blocks(docs_df, materialize).text_bytes // 2500)
        > 2
    )


def test_near_duplicates_match_reference_with_tree_aggregation(spark, rows):
    result_df = jaccard.near_duplicate_classes(create_documents_df(spark, rows), 3, 0.8)
    assert to_multiset(result_df.collect()) == to_multiset(
        plain.jaccard_classes(rows, 3, 0.8)
    )


def test_repeats_match_reference_with_tree_aggregation(spark, rows):
    result_df = repeats.find_repeats(create_documents_df(spark, rows)).select(
        "doc_id", "removed_spans", "kept"
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        plain.remove_repeated_spans(rows, 50)
    )


def test_scores_match_with_and_without_tree_aggregation(spark, rows, monkeypatch):
    def compute_scores():
        return np.array(
            sorted(
                likelihood.score_texts(
                    create_documents_df(spark, rows), F.col("doc_id") % 3 > 0
                ).collect()
            )
        )

    tree_aggregated_scores = compute_scores()
    monkeypatch.setattr(exchange, "TEAM_SIZE", len(rows))
    assert tree_aggregated_scores == pytest.approx(compute_scores())
