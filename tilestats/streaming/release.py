"""Incrementally propagate changed quarterly files to the published summary, by slice.

A release directory contains the raw quarters, the yearly tiles, the per-slice summary and the CSV. Both derived tables
record a slice's lineage in the commit that changes it. Each run compares that lineage with the upstream stage rather
than relying on its own changes, so it also completes any work left by an interrupted run.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilestats import schemas
from tilestats.defaults import SLICE, TYPES, YEARS
from tilestats.operators.summary import country_summary
from tilestats.sources.partitions import partition_name
from tilestats.sources.summary_csv import SUMMARY_FILE, scan_summary, write_summary
from tilestats.sources.sync import ingest_tiles, read_manifest, scan_raw_quarters
from tilestats.sources.tile_years import (
    Slice,
    open_tile_years,
    build_population_metadata,
    build_tile_year_rows,
    slice_named,
    stored_slices,
    write_tile_years,
)
from tilestats.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_LINEAGE_KEY = "made_from"


def _build_slice_filter(slices: Iterable[Slice]) -> Column:
    return F.expr(
        " OR ".join(
            [
                "false",
                *(f"d_type = '{d_type}' AND year = {year}" for d_type, year in slices),
            ]
        )
    )


def _find_stale_slices(
    table: VersionedTable, inputs_by_slice: Mapping[Slice, object]
) -> tuple[list[Slice], dict]:
    """Return the slices with new, changed or removed inputs, and the lineage metadata to commit with their rebuild."""
    expected_lineage = {
        partition_name(SLICE, key): inputs for key, inputs in inputs_by_slice.items()
    }
    stored_lineage = table.notes.get(_LINEAGE_KEY, {})
    return sorted(
        slice_named(name)
        for name in {*expected_lineage, *stored_lineage}
        if expected_lineage.get(name) != stored_lineage.get(name)
    ), {_LINEAGE_KEY: expected_lineage}


def _update_tiles(
    spark: SparkSession, raw: str, population: DataFrame, path: str
) -> VersionedTable:
    files_by_slice = defaultdict(dict)
    for file_path, version in read_manifest(spark, raw).items():
        files_by_slice[slice_named(file_path)][file_path] = version
    table = open_tile_years(spark, path)
    stale_slices, lineage_metadata = _find_stale_slices(table, files_by_slice)
    build_population_metadata(table, population, stale_slices)
    if stale_slices:
        tiles_df = build_tile_year_rows(
            scan_raw_quarters(spark, raw).filter(_build_slice_filter(stale_slices)),
            population,
        )
        write_tile_years(
            tiles_df, path, stale_slices, population, notes=lineage_metadata
        )
    return open_tile_years(spark, path)


def update_release(
    listing: DataFrame,
    rows: DataFrame,
    population: DataFrame,
    boundaries: DataFrame,
    target: str,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
) -> DataFrame:
    """Ingest new and changed quarters, rebuild the affected slices, and publish the full summary.

    A quarter is removed if its current version has no rows. If the boundaries change, the summary of every slice is
    recomputed from its stored tiles. Returns the published CSV, with ``rebuilt`` true for slices this run recomputed.
    """
    spark = listing.sparkSession
    raw_path = f"{target}/raw_quarters"
    ingest_tiles(listing, rows, raw_path, years, types)
    tiles_table = _update_tiles(spark, raw_path, population, f"{target}/tile_years")

    boundaries_hash = boundaries.selectExpr(
        "bit_xor(xxhash64(feature_id, country, geometry))"
    ).first()[0]
    summary_table = VersionedTable(
        spark, f"{target}/summary_slices", schemas.SUMMARY, SLICE
    )
    stale_slices, lineage_metadata = _find_stale_slices(
        summary_table,
        {
            key: [boundaries_hash, *layers]
            for key, layers in stored_slices(tiles_table).items()
        },
    )
    if stale_slices:
        summary_table.commit(
            None,
            country_summary(tiles_table.read(stale_slices), boundaries),
            stale_slices,
            notes=lineage_metadata,
        )
    log.info(
        "Recomputed %s",
        ", ".join(f"{d_type} {year}" for d_type, year in stale_slices) or "nothing",
    )

    write_summary(summary_table.read(), f"{target}/{SUMMARY_FILE}")
    return scan_summary(spark, f"{target}/{SUMMARY_FILE}").withColumn(
        "rebuilt", _build_slice_filter(stale_slices)
    )
