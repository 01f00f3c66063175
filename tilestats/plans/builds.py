"""Jobs that build and write the core tables: yearly tiles, the tile pyramid and the country summary."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tilestats import schemas
from tilestats.defaults import (
    QUARTERS,
    REPORT_YEAR,
    TYPES,
    YEARS,
    ZOOM,
    validate_slices,
    checked_types,
    checked_years,
    validate_zoom,
)
from tilestats.filesystem import Folder
from tilestats.operators import rollup, summary
from tilestats.operators.cleaning import with_validation_status
from tilestats.operators.slices import filter_slices
from tilestats.operators.spatial import CORNER
from tilestats.plans.geography import population_to_tiles
from tilestats.plans.inputs import Inputs
from tilestats.plans.intake import sync_tile_files
from tilestats.sources.ledger import with_ledger_columns
from tilestats.sources.population import scan_population
from tilestats.sources.quarter_files import (
    expected_quarters,
    warn_skipped_quarters,
    scan_quarter_files,
)
from tilestats.sources.stages import run_stage
from tilestats.sources.summary_csv import SUMMARY_FILE, scan_summary, write_summary
from tilestats.sources.sync import read_manifest, scan_raw_quarters
from tilestats.sources.tables import Tables, table_path
from tilestats.sources.tile_years import (
    open_tile_years,
    build_tile_year_rows,
    scan_pyramid,
    scan_tile_years,
    write_pyramid,
    write_tile_years,
)
from tilestats.workspace import output_path

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def store_tile_years(
    tiles: DataFrame,
    population: DataFrame,
    target: str,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
    zoom: int = ZOOM,
    ledger: bool = True,
) -> None:
    """Roll up raw rows and overwrite the selected year and type partitions at ``target``.

    If ``ledger`` is set and the input has a ``received_at`` column, rows are recorded in the table's ledger. Quarters
    with no usable rows are detected during the rollup and logged as skipped.
    """
    years, types = checked_years(years), checked_types(types)
    tiles = filter_slices(tiles, years, types)
    observation = Observation()
    ledger_entries = (
        with_ledger_columns(tiles)
        if ledger and "received_at" in tiles.columns
        else None
    )
    tile_years = build_tile_year_rows(
        tiles, population, zoom, ["bit_or(shiftleft(1, quarter)) AS _quarters"]
    )
    observed = tile_years.observe(
        observation, F.expr("collect_set(struct(d_type, year, _quarters)) AS masks")
    )
    written = write_tile_years(
        observed,
        target,
        validate_slices(years, types),
        population,
        zoom,
        ledger_entries,
    )

    # Spark drops observed metrics upstream of a shuffle that produces no rows.
    quarter_masks = observation.get["masks"] if written else []
    present_quarters = {
        (*key, quarter)
        for *key, mask in quarter_masks
        for quarter in QUARTERS
        if mask >> quarter & 1
    }
    warn_skipped_quarters(
        [
            quarter
            for quarter in expected_quarters(years, types)
            if quarter not in present_quarters
        ]
    )


def build_tile_years(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
    zoom: int = ZOOM,
    downloads: str | None = None,
    stored_as: str = "double",
    ledger: bool = True,
) -> DataFrame:
    """Roll up quarterly source tiles to yearly tiles with population, and write them partitioned by type and year.

    Reads the ``speed_tiles`` table, or the quarterly files in the flat ``downloads`` directory if given. Rows from
    ``speed_tiles`` are recorded in a ``ledger``, which is only needed if the table will ingest overlapping batches.
    """
    inputs = Inputs(spark, data_dir)
    target = output_path(spark, target, "tile_years")
    if downloads:
        tiles = scan_quarter_files(
            spark, downloads, years, types, schemas.TILE_FILES[stored_as]
        )
    else:
        tiles = inputs.tiles()
    store_tile_years(tiles, inputs.population(), target, years, types, zoom, ledger)
    return scan_tile_years(spark, target, years, types)


def rebuild_one_slice(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    year: int = REPORT_YEAR,
    d_type: str = "fixed",
    zoom: int = ZOOM,
    downloads: str | None = None,
    stored_as: str = "double",
    ledger: bool = True,
) -> DataFrame:
    """Rebuild only the given year and type partition of the yearly tile table, and return the full table."""
    target = output_path(spark, target, "tile_years")
    rebuilt = build_tile_years(
        spark, data_dir, target, [year], [d_type], zoom, downloads, stored_as, ledger
    )
    preview = "\n".join(map(str, rebuilt.orderBy("quadkey").take(PREVIEW_ROWS)))
    files = open_tile_years(spark, target).read([(d_type, year)]).inputFiles()
    log.info(
        "Wrote %s, which begins:\n%s",
        files[0].rpartition("/")[0] if files else target,
        preview,
    )
    return scan_tile_years(spark, target)


def correct_slice(
    spark: SparkSession,
    data_dir: Tables,
    target: str,
    year: int = REPORT_YEAR,
    d_type: str = "fixed",
    zoom: int = ZOOM,
) -> DataFrame:
    """Rebuild one year and type partition of the yearly tile table from valid rows only, and return the full table.

    Rejected rows remain in the ledger so that a later backlog merge does not re-ingest them.
    """
    inputs = Inputs(spark, data_dir)
    slices = validate_slices([year], [d_type])
    tiles = filter_slices(inputs.tiles(), [year], [d_type])
    population = inputs.population()
    corrected = build_tile_year_rows(
        with_validation_status(tiles).filter("verdict = 'ok'"), population, zoom
    )
    write_tile_years(
        corrected, target, slices, population, zoom, with_ledger_columns(tiles)
    )
    return scan_tile_years(spark, target)


def quarterly_tile_rollup(
    spark: SparkSession, data_dir: Tables, zoom: int = ZOOM
) -> DataFrame:
    """Roll up source tiles to ``zoom`` at quarterly grain."""
    return rollup.rollup_zoom(Inputs(spark, data_dir).tiles(), zoom)


def tile_pyramid(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
    zoom: int = ZOOM,
) -> DataFrame:
    """Write yearly speed and population tiles at every zoom from 1 to ``zoom``, for zoomable maps."""
    zooms = range(1, validate_zoom(zoom) + 1)
    inputs = Inputs(spark, data_dir)
    target = output_path(spark, target, "tile_pyramid")
    pyramid = rollup.tile_pyramid(
        filter_slices(inputs.tiles(), years, types), inputs.population(), zooms
    )
    write_pyramid(pyramid, target, zooms, years, types)
    return scan_pyramid(spark, target)


def country_summary(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
    tile_years: str | None = None,
    anchor: str = CORNER,
) -> DataFrame:
    """Write each country's test-weighted and population-weighted download speed to the CSV file ``target``.

    Reads the table at ``tile_years`` if given, and the raw rows otherwise.
    """
    inputs = Inputs(spark, data_dir, tile_years)
    target = output_path(spark, target, SUMMARY_FILE)
    yearly = inputs.tile_years(zoom=None)
    write_summary(
        summary.country_summary(
            filter_slices(yearly, years, types), inputs.boundaries(), anchor
        ),
        target,
    )
    return scan_summary(spark, target)


def update_tile_years(
    spark: SparkSession,
    data_dir: Tables,
    raw: str,
    target: str | None = None,
    years: str | Iterable[int] = YEARS,
    sync: bool = False,
    aggregate: bool = True,
    source: str | None = None,
    stored_as: str = "double",
) -> DataFrame:
    """Sync the raw quarterly data at ``raw``, roll it up into the yearly tiles at ``target``, or both.

    The rollup always reads the stored quarters, so the stages can run independently. Returns the last stage's table.
    """
    years = checked_years(years)
    if sync:
        quarters = sync_tile_files(
            spark, data_dir, raw, years, source=source, stored_as=stored_as
        )
    else:
        quarters = scan_raw_quarters(spark, raw)
    if not aggregate:
        return quarters
    target = output_path(spark, target, "tile_years")
    store_tile_years(quarters, Inputs(spark, data_dir).population(), target, years)
    return scan_tile_years(spark, target, years)


def sync_and_aggregate(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    years: str | Iterable[int] = YEARS,
) -> DataFrame:
    """Run both stages of ``update_tile_years``, writing ``raw_quarters`` and ``tile_years`` under ``target``."""
    target = output_path(spark, target, "synced")
    return update_tile_years(
        spark,
        data_dir,
        f"{target}/raw_quarters",
        f"{target}/tile_years",
        years,
        sync=True,
    )


def raw_files_to_summary(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    years: str | Iterable[int] = YEARS,
    source: str | None = None,
    stored_as: str = "double",
) -> DataFrame:
    """Build the country CSV from the raw quarterly files and population grid, writing each stage under ``target``.

    Reruns skip completed stages whose inputs are unchanged and recompute the rest.
    """
    years = checked_years(years)
    folder = Folder(spark, output_path(spark, target, "release"))

    def get_signature(table: str) -> str:
        return Folder(spark, table_path(data_dir, table)).signature()

    def aggregate_population(path: str) -> None:
        population_to_tiles(spark, data_dir, path)

    def aggregate_tiles(path: str) -> None:
        store_tile_years(
            quarters, scan_population(spark, f"{folder.path}/population"), path, years
        )

    def build_summary(path: str) -> None:
        country_summary(
            spark, data_dir, path, years, tile_years=f"{folder.path}/tile_years"
        )

    raw_path = f"{folder.path}/raw_quarters"
    quarters = sync_tile_files(
        spark, data_dir, raw_path, years, source=source, stored_as=stored_as
    )
    pop_stage = run_stage(
        folder, "population", [get_signature("population_cells")], aggregate_population
    )
    yearly_stage = run_stage(
        folder,
        "tile_years",
        [read_manifest(spark, raw_path), pop_stage, years],
        aggregate_tiles,
    )
    run_stage(
        folder, SUMMARY_FILE, [yearly_stage, get_signature("boundaries")], build_summary
    )
    return scan_summary(spark, f"{folder.path}/{SUMMARY_FILE}")
