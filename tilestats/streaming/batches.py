"""Helpers for streaming files from a landing directory and applying the micro-batches to a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

FILES_PER_BATCH = 1000


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir``, reading at most ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def start_batch_query(
    stream: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and an ID that is stable across replays.

    With an ``interval`` such as ``'1 hour'``, the query runs indefinitely; otherwise it stops after processing all
    available data. The checkpoint is stored inside ``target`` so that the table and its progress stay together.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{target}/_progress")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch, batch_id: process_batch(batch, f"stream-{batch_id:08d}")
    ).start()
