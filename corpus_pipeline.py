"""Corpus preprocessing pipeline: quality filtering, document and passage deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their names, so stages
can be run, persisted and inspected independently. All stages process texts of any length without truncation and accept
nulls, duplicate rows and empty input; see each operator for how these are handled. Deduplication keeps the row with the
smallest ``doc_id``, breaking ties by read order.
"""

import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilestats.llm import bpe, decontamination, jaccard, quality, repeats
from tilestats.llm.queries import load_production_ranks, read
from tilestats.workspace import materialize, scratch, short_lived


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labeled documents and drop those predicted low quality. Keep all if none is labeled."""
    return quality.select_documents(
        docs, quality.fit_quality(docs, read(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, and drop documents this leaves blank."""
    removed_bytes_col = f"bytes_cut_{uuid.uuid4().hex}"
    deduped_df = repeats.remove_repeats(docs, count_column=removed_bytes_col)
    is_modified = F.col(removed_bytes_col) > 0
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_modified, text_length).otherwise(F.col("n_chars"))
        )
    return deduped_df.filter(~is_modified | F.col("text").rlike(r"\S")).drop(
        removed_bytes_col
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` and ``n_tokens`` per ``doc_id``. ``round_trip`` is true if the ids decode to the text."""
    return bpe.round_trip(docs, load_production_ranks(spark)).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory.

    Once a stage's output is written, the previous output and the stage's temporary tables are deleted.
    """
    *filter_stages, encode_stage = (stage for _, stage in STAGES)
    docs = read(spark, sf_dir, "documents")
    with ExitStack() as output_cleanup:
        for stage in filter_stages:
            with output_cleanup.pop_all(), short_lived(spark):
                store = output_cleanup.enter_context(scratch(spark))
                docs = store(stage(spark, docs, sf_dir))
        return materialize(encode_stage(spark, docs, sf_dir))
