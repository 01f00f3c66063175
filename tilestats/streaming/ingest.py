"""Streaming ingestion into an append-only raw table, with deduplication of redelivered rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilestats import schemas
from tilestats.analysis.source_tiles import count_rows
from tilestats.defaults import QUARTER
from tilestats.filesystem import Folder
from tilestats.functions.calendar import is_late
from tilestats.sources.partitions import (
    append_to_partitions,
    cluster_for_write,
    scan_partitions,
)
from tilestats.streaming.batches import start_batch_query


def scan_ingested_tiles(spark: SparkSession, target: str) -> DataFrame:
    """Read the ingested rows from ``target``."""
    return scan_partitions(spark, target, schemas.SPEED_TILES)


def append_new_rows(batch: DataFrame, target: str) -> None:
    """Append the distinct rows that are not yet in the table, so a partially written batch can be safely retried.

    Duplicates match on every column, so the scan is limited to files in the batch's quarters and ``received_at``
    range, and only rows received on the same days as the batch are compared.
    """
    period_sql = "year * 10 + quarter"
    day_sql = "unix_seconds(received_at) DIV 86400"
    periods, days, min_micros, max_micros = batch.selectExpr(
        f"collect_set({period_sql})",
        f"collect_set({day_sql})",
        *(f"unix_micros({agg}(received_at))" for agg in ("min", "max")),
    ).first()
    if not periods:
        return
    spark = batch.sparkSession
    target_df = (
        scan_ingested_tiles(spark, target)
        if Folder(spark, target).exists()
        else batch.limit(0)
    )
    existing_df = (
        target_df.filter(f"{period_sql} IN ({', '.join(map(str, periods))})")
        .filter(f"{day_sql} IN ({', '.join(map(str, days))})")
        .filter(
            f"received_at BETWEEN timestamp_micros({min_micros}L) AND timestamp_micros({max_micros}L)"
        )
    )
    # One groupBy deduplicates within the batch and against the table, with partial aggregation before the shuffle.
    new_df = (
        batch.selectExpr("*", "false AS _stored")
        .unionByName(existing_df.selectExpr("*", "true AS _stored"))
        .groupBy(*existing_df.columns)
        .agg(F.expr("bool_or(_stored) AS _stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )
    append_to_partitions(cluster_for_write(new_df, QUARTER), target, QUARTER)


def stream_ingest_tiles(
    stream: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends deduplicated rows to ``target``, partitioned by type, year and quarter."""

    def process_batch(batch: DataFrame, _: str) -> None:
        # Spark's default timestamp encoding has no statistics for data skipping. This only affects the query's own
        # cloned session.
        batch.sparkSession.conf.set(
            "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        )
        append_new_rows(batch, target)

    return start_batch_query(stream, target, process_batch, interval)


def arrival_report(tiles: DataFrame) -> DataFrame:
    """Report row, test and late-row counts and the latest arrival time for each quarter.

    A row is late if it arrived after the end of the following quarter.
    """
    flagged_df = tiles.withColumn("_late", is_late("received_at"))
    return count_rows(
        flagged_df,
        QUARTER,
        "count_if(_late) AS n_late",
        "max(received_at) AS last_received_at",
    )
