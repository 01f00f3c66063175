"""Queries that run each operator with production parameters on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``), each as
``<name>.parquet``. Every query returns one row per input row or chunk, with digests in place of long values.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilestats.llm import (
    alignment,
    bpe,
    decontamination,
    embeddings,
    infilling,
    jaccard,
    language,
    likelihood,
    packing,
    quality,
    repeats,
    sharding,
    toxicity,
)
from tilestats.llm.sampling import in_fold
from tilestats.llm.tokenizing import read_tokenizer
from tilestats.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the URI of a file in ``tokenizer_dir``, a local directory or URL that defaults to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return (
        f"{base_dir}/{name}"
        if "://" in base_dir
        else f"file://{Path(base_dir).absolute()}/{name}"
    )


def load_production_ranks(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> dict[bytes, int]:
    """Load the BPE ranks of the multilingual vocabulary."""
    return bpe.read_ranks(spark, tokenizer_path(RANK_FILE, tokenizer_dir))


def _sha256(value: str | Column) -> Column:
    return F.sha2(value, 256)


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard.near_duplicate_classes(
        read(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes covered by 50-byte substrings of earlier documents, and hash the deduplicated text."""
    return repeats.find_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items it matches."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.concat_ws(",", "item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning the token count and digests of the token ids and decoded text."""
    ranks = load_production_ranks(spark, tokenizer_dir)
    return bpe.round_trip(read(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards by id, and report its assignment if one more shard were added."""
    text = F.coalesce("text", F.lit(""))
    records = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with a cosine similarity of at least 0.93 within each label, and add the recall audit metrics."""
    result = embeddings.near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), within="label"
    )
    recall = F.lit(result.recall).cast("double")
    links = F.lit(result.audited_links).cast("long")
    return result.vectors.withColumns(
        {"audited_recall": recall, "audited_links": links}
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a context tree and a unigram model, both trained on six sevenths of the documents."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", in_fold(7, 2).alias("held_out"), "text"
    )
    return likelihood.score_texts(docs, training=~F.col("held_out"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, training on the labels of three quarters of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = toxicity.fit_toxicity(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document and flag whether to keep it, training on the ratings of three quarters of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = quality.fit_quality(docs, read(spark, data_dir, "labels").filter(~held_out))
    return quality.grade_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "score",
        quality.is_accepted().alias("keep"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning each chunk's assignment and token id checksum."""
    tokenizer = read_tokenizer(
        spark, tokenizer_path(BYTE_LEVEL_FILE, tokenizer_dir), match_special=True
    )
    chunks = packing.tokenize_and_chunk(
        read(spark, data_dir, "documents"), tokenizer, END_OF_DOCUMENT_ID
    )
    checksummed = chunks.select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")
    )
    return packing.assign_chunks_to_sequences(checksummed)


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle (FIM) to 90% of the texts, returning digests of the output and the restored text."""
    return infilling.fill_in_middle(read(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        _sha256("output").alias("output_sha256"),
        _sha256(infilling.restore_text()).alias("restored_sha256"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each text's byte-level and SentencePiece tokens, and score its links by corpus-wide frequency."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer_a, tokenizer_b = (
        read_tokenizer(spark, tokenizer_path(name, tokenizer_dir))
        for name in (BYTE_LEVEL_FILE, PIECE_FILE)
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = alignment.align_tokens(
        docs, tokenizer_a, tokenizer_b, [*count_cols, "groups_text", "id_pairs"]
    )
    digest = F.when(F.col("n_groups") > 0, _sha256("groups_text")).otherwise("")
    stored = alignment.store_alignments(
        aligned.select("doc_id", *count_cols, digest.alias("groups_sha256"), "id_pairs")
    )
    scored = alignment.score_links(stored, alignment.count_links(stored))
    return scored.select("doc_id", *count_cols, "n_best", "count_sum", "groups_sha256")
