"""Tests for the LLM queries and the corpus pipeline on Parquet input tables."""

import hashlib
import random
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from tests.compare import shared_tables_dir
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_multiset,
    create_documents_df,
    apply_random_edits,
    random_words,
)
from tests.rows import arrow_table
from tilestats.llm import bpe, queries
from tilestats.workspace import materialize


def stored(scale, name):
    return pq.read_table(f"{shared_tables_dir(scale)}/{name}.parquet").to_pandas()


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else ",".join(map(str, data)).encode()
    ).hexdigest()


@pytest.fixture(scope="module")
def tokenizer(spark):
    ranks = queries.load_production_ranks(spark)
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_exact_queries_match_reference_implementations(spark, tokenizer):
    rows, items = (
        stored("sf0.001", name).iloc[:, :2].values.tolist()
        for name in ("documents", "benchmark")
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = {
        queries.shingle_classes: plain.jaccard_classes(rows, 3, 0.9),
        queries.repeated_passages: [
            (
                doc_id,
                sizes[doc_id],
                sizes[doc_id] - len(kept_bytes),
                len(spans),
                sha256(kept_bytes),
            )
            for doc_id, spans, kept_bytes in plain.remove_repeated_spans(rows, 50)
        ],
        queries.benchmark_overlap: [
            (
                doc_id,
                n_words,
                sum(end - start for start, end in spans),
                len(item_ids),
                sha256(item_ids),
                bool(spans),
            )
            for doc_id, n_words, spans, item_ids in plain.find_contamination(
                rows, items, 10
            )
        ],
        queries.token_digests: [
            (
                doc_id,
                len(ids := tokenizer.encode_ordinary(text)),
                sha256(ids),
                sha256(text.encode()),
            )
            for doc_id, text in rows
        ],
    }
    for query, expected_rows in expected.items():
        assert to_multiset(
            query(spark, shared_tables_dir("sf0.001")).collect()
        ) == to_multiset(expected_rows), query.__name__

    shards = queries.document_shards(spark, shared_tables_dir("sf0.001")).collect()
    assert to_multiset(row[:4] for row in shards) == to_multiset(
        (k, sizes[k] + 8, zlib.crc32(t.encode()), "key") for k, t in rows
    )
    assert all(
        row.grown_shard in (row.shard, 24) and 0 <= row.shard < 24 for row in shards
    )


@pytest.mark.parametrize(
    ("query", "answer", "table", "truth", "least"),
    [
        (queries.document_languages, "lang_pred", "documents", "lang", 0.98),
        (queries.toxicity_scores, "predicted", "labels", "toxic", 0.85),
        (queries.quality_grades, "keep", "labels", "quality", 0.97),
    ],
)
def test_classifiers_meet_min_per_class_recall_on_held_out_rows(
    spark, query, answer, table, truth, least
):
    rows = (
        query(spark, shared_tables_dir("sf0.1"))
        .where("held_out")
        .toArrow()
        .to_pandas()
        .merge(stored("sf0.1", table))
    )
    assert (rows[answer] == rows[truth]).groupby(rows[truth]).mean().min() >= least


def test_context_tree_outperforms_unigram_baseline_on_held_out_texts(spark):
    rows = (
        queries.text_likelihoods(spark, shared_tables_dir("sf0.1"))
        .toArrow()
        .to_pandas()
    )
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in rows.doc_id
    ]
    assert set(rows.train_tokens) == {rows.n_tokens[~rows.held_out].sum()}
    rows = rows[rows.held_out]
    assert (
        rows.score.sum() > rows.base_score.sum()
        and (rows.score > rows.base_score).mean() > 0.8
    )


def write_corpus(corpus_dir, documents=(), labels=(), benchmark=()):
    corpus_dir.mkdir()
    tables = {
        "documents": arrow_table(
            documents,
            f"{DOCUMENT_SCHEMA}, lang STRING, n_chars BIGINT, n_removed STRING",
        ),
        "labels": arrow_table(labels, "doc_id BIGINT, quality INT, toxic INT"),
        "benchmark": arrow_table(benchmark, "item_id BIGINT, text STRING"),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.toxicity_scores, queries.quality_grades],
)
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, query):
    def collect_predictions(flip_held_out):
        labels = [
            (key + (flip_held_out and zlib.crc32(b"%d" % key) % 4 == 2)) % 2
            for key in range(40)
        ]
        docs = [
            (key, f"{['even', 'odd'][key % 2]} {key}", str(label), 0, None)
            for key, label in enumerate(labels)
        ]
        corpus_dir = write_corpus(
            tmp_path / str(flip_held_out),
            docs,
            [(key, label, label) for key, label in enumerate(labels)],
        )
        return sorted(query(spark, corpus_dir).collect())

    assert collect_predictions(False) == collect_predictions(True)


def test_each_pipeline_stage_removes_only_its_target_documents(
    spark, tmp_path, tokenizer
):
    rng = random.Random(19)
    texts = {key: random_words(rng, 200) for key in range(20)}
    passage = random_words(rng, 60)
    item = random_words(rng, 20)
    unique_text = random_words(rng, 150)
    texts[20] = f"{random_words(rng, 150)} ({passage})"
    expected = texts | {43: f"{unique_text} []"}
    texts |= {key: "BUY!!! NOW### " * key for key in range(30, 40)}
    texts |= {
        41: texts[0],
        42: apply_random_edits(rng, texts[1], 2),
        43: f"{unique_text} [{passage}]",
        44: f"{random_words(rng, 150)} {item}",
    }
    texts[45] = passage
    docs = [(key, text, None, len(text), "own") for key, text in texts.items()]
    labels = [(key, int(key < 30), None) for key in range(0, 40, 2)]
    corpus_dir = write_corpus(
        tmp_path / "corpus", [*docs, docs[5]], labels, [(1, item)]
    )

    current_df, removed_ids = queries.read(spark, corpus_dir, "documents"), []
    for index, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, current_df, corpus_dir).write.parquet(str(tmp_path / str(index)))
        previous_df, current_df = current_df, spark.read.parquet(
            str(tmp_path / str(index))
        )
        assert current_df.schema == previous_df.schema
        removed_ids.append(
            {row.doc_id for row in previous_df.collect()}
            - {row.doc_id for row in current_df.collect()}
        )
    assert removed_ids == [set(range(30, 40)), {41, 42}, {45}, {44}]
    assert to_multiset(current_df.collect()) == to_multiset(
        (key, text, None, len(text), "own") for key, text in expected.items()
    )

    tokens = ((key, tokenizer.encode_ordinary(text)) for key, text in expected.items())
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir).collect()) == to_multiset(
        (key, ids, len(ids), True) for key, ids in tokens
    )


def test_stages_handle_very_long_text_and_column_name_collisions(spark, tmp_path):
    colliding_columns = (
        "_bytes_cut",
        "score",
        "expected_grade",
        "kept",
        "n_removed",
        "n_hit",
        "block",
        "row",
        "document",
    )
    rows = [(1, random_words(random.Random(53), 650_000)), (2, "short")]
    corpus_dir = write_corpus(tmp_path / "corpus")
    docs = create_documents_df(spark, rows).selectExpr(
        "*", *(f"'own' AS {name}" for name in colliding_columns)
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(stage(spark, docs, corpus_dir).collect()) == [
            (*row, *["own"] * len(colliding_columns)) for row in rows
        ]
    assert (
        corpus_pipeline.encode_tokens(spark, docs, corpus_dir)
        .where("round_trip")
        .count()
        == 2
    )


def test_pipeline_retains_only_latest_checkpoint(spark, tmp_path, monkeypatch):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoint_counts = []

    def stage(spark, docs, corpus_dir):
        checkpoint_counts.append(len(list(checkpoint_dir.rglob("_SUCCESS"))))
        return materialize(docs)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", stage)] * 4)
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path / "corpus", [(1, "a", None, 1, None)])
        ).count()
        == 1
    )
    assert [count - checkpoint_counts[0] for count in checkpoint_counts] == [0, 1, 1, 1]


@pytest.mark.parametrize("count", [0, 2])
def test_pipeline_handles_empty_input_and_all_null_rows(spark, tmp_path, count):
    corpus_dir = write_corpus(
        tmp_path / "corpus",
        [(None,) * 5] * count,
        [(None,) * 3] * count,
        [(None,) * 2] * count,
    )
    assert (
        corpus_pipeline.run(spark, corpus_dir).collect()
        == [(None, [], 0, True)] * count
    )
