"""Size-limited stratified sampling of labelled text for classifier training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.workspace import scratch

_RANDOM_RANGE = 1 << 53


def in_fold(num_folds: int, fold: int, key: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``num_folds``, equals ``fold``. False for null keys."""
    return (F.crc32(F.col(key).cast("string")) % num_folds).eqNullSafe(fold)


def _take_within_limits(
    candidates: pa.Table, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return ``key``, ``label`` and ``weight`` for each class's lowest-``draw`` rows, up to the row and byte limits."""
    sorted_table = candidates.sort_by([("draw", "ascending"), ("key", "ascending")])
    pdf = sorted_table.to_pandas()
    by_label = pdf.groupby("label", dropna=False)
    mask = (by_label.cumcount() < max_rows) & (by_label["size"].cumsum() <= max_bytes)
    weights = pdf["class_size"] / mask.groupby(pdf["label"], dropna=False).transform(
        "sum"
    )
    return (
        sorted_table.select(["key", "label"])
        .append_column("weight", [weights.to_numpy(float)])
        .filter(mask.to_numpy())
    )


def sample_texts(
    docs: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    max_classes: int,
    labels_df: DataFrame | None = None,
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts, totalling at most ``max_bytes``, from each class.

    ``label_col`` is read from ``labels_df`` (joined on ``doc_id``) if given, otherwise from ``docs``. Unlabelled rows
    are ignored, and null text is treated as empty. Sampling is based on a hash of the text, so it is independent of
    IDs, row order and partitioning, and duplicate texts count once per class. Texts larger than ``max_bytes`` are
    never sampled. Raises ``ValueError`` if there are more than ``max_classes`` classes.

    Returns ``label``, ``text``, the text hash ``key``, and ``weight``, the number of texts in the class that each
    sampled text represents. Only the sampled texts are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    metadata_cols = [F.xxhash64(text).alias("key"), F.octet_length(text).alias("size")]
    with scratch(docs.sparkSession) as store:
        if labels_df is None:
            labelled_df = docs.select(F.col(label_col).alias("label"), *metadata_cols)
        else:
            # Deduplicate labels to avoid join fan-out when an ID is repeated in both tables.
            distinct_labels_df = store(
                labels_df.select("doc_id", F.col(label_col).alias("label")).distinct()
            )
            labelled_df = docs.select("doc_id", *metadata_cols).join(
                distinct_labels_df, "doc_id"
            )
        eligible_df = labelled_df.where(
            F.col("label").isNotNull() & (F.col("size") <= max_bytes)
        )
        keys_df = store(eligible_df.select("label", "key", "size").distinct())
        counts_df = store(
            keys_df.groupBy("label").agg(F.count("*").alias("class_size"))
        )
        if counts_df.count() > max_classes:
            raise ValueError(
                f"{label_col} has more than {max_classes} different values"
            )
        # Downsample each class to about twice the target size to bound the number of keys collected on the driver.
        draws_df = keys_df.join(F.broadcast(counts_df), "label").withColumn(
            "draw", F.pmod("key", F.lit(_RANDOM_RANGE)) / _RANDOM_RANGE
        )
        candidates = draws_df.where(
            F.col("draw") <= (2 * max_rows + 100) / F.col("class_size")
        ).toArrow()

    sampled_df = docs.sparkSession.createDataFrame(
        _take_within_limits(candidates, max_rows, max_bytes)
    )
    return (
        docs.select(metadata_cols[0], text.alias("text"))
        .join(F.broadcast(sampled_df), "key")
        .distinct()
    )
