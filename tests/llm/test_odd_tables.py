"""Test every document operator on empty, all-null and edge-case inputs with conflicting column names."""

import pytest
from pyspark.sql import functions as F

from tests.llm import published
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS
from tests.rows import create_df
from tilestats.llm import (
    alignment,
    bpe,
    decontamination,
    infilling,
    jaccard,
    language,
    likelihood,
    packing,
    quality,
    queries,
    repeats,
    sharding,
    toxicity,
)

INTERNAL_COLUMNS = [
    "block",
    "size",
    "rows",
    "row",
    "key",
    "label",
    "weight",
    "content",
    "document",
    "root",
    "turn",
    "position",
]
ADDED_COLUMNS = [
    "kept",
    "score",
    "shard",
    "slot",
    "n_hit",
    "token_ids",
    "length",
    "offset",
    "form",
    "n_best",
]
CONFLICTING_COLUMNS = [*INTERNAL_COLUMNS, *ADDED_COLUMNS, "_is_training_text", "a.b"]


def items(docs):
    return create_df(
        docs.sparkSession,
        [(1, "never quoted", 0)],
        "item_id BIGINT, text STRING, doc_id BIGINT",
    )


def packed(docs):
    tokenizer = published.broadcast(docs.sparkSession, queries.BYTE_LEVEL_FILE)
    return packing.assign_chunks_to_sequences(
        packing.tokenize_and_chunk(docs, tokenizer, end_id=2)
    )


def aligned(docs):
    tokenizers = [
        published.broadcast(docs.sparkSession, filename)
        for filename in (queries.BYTE_LEVEL_FILE, queries.PIECE_FILE)
    ]
    alignments = alignment.store_alignments(
        alignment.align_tokens(docs, *tokenizers, ["n_links", "id_pairs"])
    )
    return alignment.score_links(alignments, alignment.count_links(alignments))


# Name -> (operator, conflicting columns it overwrites). None means it does not pass input columns through.
OPERATORS = {
    "classes": (jaccard.near_duplicate_classes, None),
    "near_duplicates": (jaccard.drop_near_duplicates, []),
    "repeats": (repeats.find_repeats, ["kept"]),
    "contamination": (
        lambda docs: decontamination.find_contamination(docs, items(docs)),
        ["n_hit"],
    ),
    "decontaminate": (
        lambda docs: decontamination.decontaminate(docs, items(docs)),
        [],
    ),
    "language": (
        lambda docs: language.identify_languages(
            docs, language.fit_languages(docs, "rating")
        ),
        ["score"],
    ),
    "tokens": (
        lambda docs: bpe.round_trip(
            docs, {bytes([value]): value for value in range(256)}
        ),
        ["token_ids"],
    ),
    "shards": (lambda docs: sharding.assign_shards(docs, 3), ["shard", "slot"]),
    "likelihood": (likelihood.score_texts, ["score"]),
    "toxicity": (
        lambda docs: toxicity.score_toxicity(
            docs, toxicity.fit_toxicity(docs, label="rating")
        ),
        ["score"],
    ),
    "quality": (
        lambda docs: quality.grade_documents(
            docs, quality.fit_quality(docs, label="rating")
        ),
        ["score"],
    ),
    "packing": (packed, ["length", "offset"]),
    "infilling": (infilling.fill_in_middle, ["form"]),
    "alignment": (aligned, ["n_best"]),
}
TABLES = {
    "empty": [],
    "nulls": [(None, None)] * 2,
    "odd": [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "no id")],
}


@pytest.fixture(scope="module")
def results(spark, side_by_side):
    def run_operator(name, table):
        extra_columns = {
            "rating": F.col("doc_id") % 2,
            "seen": F.current_timestamp(),
        } | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
        result_df = OPERATORS[name][0](
            create_df(spark, TABLES[table], DOCUMENT_SCHEMA).withColumns(extra_columns)
        )
        return result_df.columns, result_df.collect()

    return side_by_side(run_operator, "name", "table")


@pytest.mark.parametrize("table", TABLES)
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_and_passthrough_columns(results, name, table):
    (columns, rows), (_, overwritten_columns) = (
        results[name, table].result(),
        OPERATORS[name],
    )
    assert len(rows) == len(TABLES[table]) and len(set(columns)) == len(columns)
    for row in rows if overwritten_columns is not None else []:
        assert [
            column for column in CONFLICTING_COLUMNS if row[column] != "own"
        ] == overwritten_columns
