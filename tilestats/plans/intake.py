"""Ingestion jobs for raw files: syncing, change detection and row validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tilestats.analysis import source_tiles
from tilestats.defaults import QUARTER, TYPES, YEARS
from tilestats.operators.cleaning import (
    coerce_and_count_invalid,
    with_validation_status,
)
from tilestats.plans.inputs import Inputs
from tilestats.sources import sync
from tilestats.sources.partitions import write_with_quarantine
from tilestats.sources.tables import Tables, read_table
from tilestats.workspace import output_path


def sync_plan(
    spark: SparkSession,
    data_dir: Tables,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
) -> DataFrame:
    """Compare the source listing with the download directory to determine which files to copy."""
    inputs = Inputs(spark, data_dir)
    return sync.sync_plan(
        inputs.table("tile_files"), inputs.table("local_files"), years, types
    )


def sync_tile_files(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
    source: str | None = None,
    stored_as: str = "double",
) -> DataFrame:
    """Load new and republished quarters into the raw quarterly table.

    Reads from the ``tile_files`` and ``tile_file_rows`` tables, or from a ``source`` in the publisher's layout.
    ``stored_as`` is the data type of the mean columns in ``source``: double, integer or text.
    """
    target = output_path(spark, target, "raw_quarters")
    sync.ingest_tiles(
        *Inputs(spark, data_dir).quarter_files(source, stored_as), target, years, types
    )
    return sync.scan_raw_quarters(spark, target)


def republished_file_changes(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """List the tiles that were added, removed or updated when a quarter was republished."""
    inputs = Inputs(spark, data_dir)
    return source_tiles.republished_file_changes(
        inputs.table("tile_files"), inputs.table("tile_file_rows")
    )


def coerce_tile_measures(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Cast the five string measure columns to numbers, keeping every row and counting its invalid values."""
    return coerce_and_count_invalid(read_table(spark, data_dir, "tile_file_rows"))


def validate_tiles(
    spark: SparkSession, data_dir: Tables, target: str | None = None
) -> DataFrame:
    """Write valid raw rows, quarantine invalid rows with their validation status, and count both per quarter."""
    validated_df = with_validation_status(
        read_table(spark, data_dir, "speed_tiles", strict=True)
    )
    stored_df = write_with_quarantine(
        validated_df, output_path(spark, target, "validated_tiles"), "verdict"
    )
    return source_tiles.count_rows(stored_df, [*QUARTER, "verdict"])
