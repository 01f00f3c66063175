"""Jobs that incrementally update a stored table from the Parquet files in a ``landing`` directory.

Streaming jobs process the data that arrived since the last run and then stop. With an ``interval``, they keep running.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tilestats import schemas
from tilestats.defaults import REPORT_YEAR, TYPES, YEARS, validate_slices
from tilestats.filesystem import Folder
from tilestats.plans.inputs import Inputs
from tilestats.sources.summary_csv import SUMMARY_FILE, scan_summary
from tilestats.sources.tables import Tables
from tilestats.sources.tile_years import (
    open_tile_years,
    scan_tile_years,
    stored_tile_years,
)
from tilestats.streaming import ingest, latest, reconcile, republished, tile_years
from tilestats.streaming.batches import FILES_PER_BATCH, read_landing_stream

log = logging.getLogger(__name__)


def merge_late_tiles(
    spark: SparkSession,
    data_dir: Tables,
    landing: str,
    target: str,
    batch: str | None = None,
) -> DataFrame:
    """Merge one batch of new and late-arriving rows into the yearly tile table exactly once.

    The batch is identified by ``batch``, which defaults to the signature of its files.
    """
    batch_df = spark.read.schema(schemas.SPEED_TILES).parquet(landing)
    batch_id = batch or Folder(spark, landing).signature()
    return tile_years.merge_batches(
        {batch_id: batch_df}, Inputs(spark, data_dir).population(), target
    )


def merge_backlog(
    spark: SparkSession, data_dir: Tables, target: str, since: int = REPORT_YEAR
) -> DataFrame:
    """Backfill the yearly tile table from ``speed_tiles`` in resumable steps.

    Only rows missing from the table's ledger are merged, so a rerun picks up just the new rows, whenever they arrived.
    The first step merges rows received before the year ``since``, and each later step merges one arrival year.
    """
    inputs = Inputs(spark, data_dir)
    tile_years.merge_new_rows(inputs.tiles(), inputs.population(), target, since)
    return scan_tile_years(spark, target, with_arrival=True)


def audit_tile_years(
    spark: SparkSession,
    data_dir: Tables,
    tile_years: str,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
) -> DataFrame:
    """Count rows missing from the yearly tile table or since deleted from the source, by partition and arrival date."""
    table = stored_tile_years(spark, tile_years)
    return reconcile.audit(
        Inputs(spark, data_dir).tiles(), table, validate_slices(years, types)
    )


def reconcile_tile_years(
    spark: SparkSession,
    data_dir: Tables,
    target: str,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
) -> DataFrame:
    """Reconcile the yearly tile table with ``speed_tiles``, rebuilding only partitions with deleted source rows.

    ``speed_tiles`` must be the complete source: rows merged from elsewhere are treated as deleted. As in a full build,
    a rebuilt partition includes all its source rows, so any earlier ``correct-slice`` must be rerun.
    """
    inputs = Inputs(spark, data_dir)
    return reconcile.reconcile(
        inputs.tiles(), inputs.population(), target, validate_slices(years, types)
    )


def clean_tile_years(spark: SparkSession, target: str) -> DataFrame:
    """Compact the yearly tile table and list each obsolete ``folder`` and whether it was ``removed``.

    Only directories written by the current run are removed. The rest are safe to delete once their readers finish.
    """
    table = open_tile_years(spark, target)
    table.compact()
    removed = table.expire()
    retained = table.obsolete_folders()
    log.info(
        "Removed the superseded folders %s, and left %d that other runs wrote",
        removed,
        len(retained),
    )
    report_rows = [(folder, True) for folder in removed] + [
        (folder, False) for folder in retained
    ]
    return spark.createDataFrame(report_rows, "folder STRING, removed BOOLEAN")


def stream_ingest_tiles(
    spark: SparkSession,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming rows to a table, deduplicating redeliveries, and count late-arriving rows per quarter."""
    stream_df = read_landing_stream(
        spark, landing, schemas.SPEED_TILES, files_per_batch
    )
    ingest.stream_ingest_tiles(stream_df, target, interval).awaitTermination()
    return ingest.arrival_report(ingest.scan_ingested_tiles(spark, target))


def stream_tile_years(
    spark: SparkSession,
    data_dir: Tables,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update the yearly tile table as quarterly rows arrive."""
    stream_df = read_landing_stream(
        spark, landing, schemas.SPEED_TILES, files_per_batch
    )
    tile_years.stream_tile_years(
        stream_df, Inputs(spark, data_dir).population(), target, interval
    ).awaitTermination()
    return scan_tile_years(spark, target)


def stream_country_summary(
    spark: SparkSession,
    data_dir: Tables,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update the published country summary as quarterly rows arrive."""
    inputs = Inputs(spark, data_dir)
    stream_df = read_landing_stream(
        spark, landing, schemas.SPEED_TILES, files_per_batch
    )
    query = tile_years.stream_country_summary(
        stream_df, inputs.population(), inputs.boundaries(), target, interval
    )
    query.awaitTermination()
    return scan_summary(spark, f"{target}/{SUMMARY_FILE}")


def stream_republished_quarters(
    spark: SparkSession,
    data_dir: Tables,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update quarterly tiles from a stream in which republished files replace their earlier versions."""
    listing_df = Inputs(spark, data_dir).table("tile_files")
    stream_df = read_landing_stream(
        spark, landing, schemas.TILE_FILE_ROWS, files_per_batch
    )
    republished.stream_republished_quarters(
        stream_df, listing_df, target, interval
    ).awaitTermination()
    return republished.scan_current_quarters(spark, target)


def stream_latest_tile_speed(
    spark: SparkSession,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track each tile's latest and previous measured speeds, emitting the tiles that change."""
    stream_df = read_landing_stream(
        spark, landing, schemas.SPEED_TILES, files_per_batch
    )
    latest.stream_latest_tile_speed(stream_df, target, interval).awaitTermination()
    return latest.scan_latest_speeds(spark, target)
