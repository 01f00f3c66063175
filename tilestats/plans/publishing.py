"""Jobs that publish files for downstream consumers: the full report set, a map layer, or a restated summary."""

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tilestats.defaults import COUNTRY_SLICE, TYPES, WORLD, YEARS
from tilestats.functions.windows import over
from tilestats.operators.spatial import RunIndex, index_features, filter_named_features
from tilestats.operators.summary import country_summary, summarise, to_report_units
from tilestats.plans import builds, geography
from tilestats.plans.inputs import Inputs
from tilestats.reports import impact, leaderboards, maps
from tilestats.sources.boundaries import (
    as_layer,
    layer_to_boundaries,
    scan_layer,
    store_geojson,
)
from tilestats.sources.geojson import PROPERTIES
from tilestats.sources.population import scan_population
from tilestats.sources.summary_csv import (
    METRIC_COLUMNS,
    SUMMARY_FILE,
    scan_summary,
    write_summary,
)
from tilestats.sources.tables import Tables, store_table
from tilestats.sources.tile_years import replace_population, scan_tile_years
from tilestats.streaming.release import update_release
from tilestats.workspace import fine_splits, materialize, output_path

log = logging.getLogger(__name__)

_REPORT_GROUP_KEYS = ("region", "d_type", "metric")
_RANK_ORDER = ("year", "rank NULLS LAST", "country")
_REPORT_COLUMN_TYPES = {
    "year": "INT",
    "country": "STRING",
    "value": "DOUBLE",
    "rank": "DOUBLE",
    "bin": "INT",
    "label": "STRING",
}


def build_country_index(boundaries: DataFrame) -> RunIndex:
    """Materialize a reusable spatial index of countries. Its size is known, so Spark can broadcast a small one."""
    return index_features(filter_named_features(boundaries)).stored()


def compute_country_metrics(
    tile_years: DataFrame, boundaries: DataFrame | RunIndex
) -> DataFrame:
    """Compute summary metrics with ``n_tiles`` and ``population``, materialized so they outlive the source tiles.

    Callers that publish repeatedly should pass the result of :func:`build_country_index` as ``boundaries``.
    """
    index = (
        boundaries
        if isinstance(boundaries, RunIndex)
        else build_country_index(boundaries)
    )
    totals_df = summarise(index.join(tile_years), COUNTRY_SLICE)
    with fine_splits(tile_years.sparkSession):
        return materialize(
            to_report_units(totals_df, [*COUNTRY_SLICE, "n_tiles", "population"])
        )


def publish_quarterly_update(
    spark: SparkSession,
    data_dir: Tables,
    target: str,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
    source: str | None = None,
    stored_as: str = "double",
) -> DataFrame:
    """Update the summary CSV in the release directory ``target`` for new, republished and deleted quarterly files.

    Only the affected years and types are recomputed. They are flagged in the ``rebuilt`` column.
    """
    inputs = Inputs(spark, data_dir)
    listing_df, rows_df = inputs.quarter_files(source, stored_as)
    return update_release(
        listing_df,
        rows_df,
        inputs.population(),
        inputs.boundaries(),
        target,
        years,
        types,
    )


def _write_ordered_report(
    report_df: DataFrame, order: tuple[str, ...], target: str, name: str
) -> DataFrame:
    """Write a report with each row's ``position`` within its group, and return it in the common report schema."""
    numbered_df = report_df.selectExpr(
        "*", f"row_number() {over(_REPORT_GROUP_KEYS, order)} AS position"
    )
    stored_df = store_table(
        numbered_df.orderBy(*_REPORT_GROUP_KEYS, "position"), f"{target}/{name}"
    )
    cast_exprs = (
        f"CAST({c if c in stored_df.columns else 'NULL'} AS {dtype}) AS {c}"
        for c, dtype in _REPORT_COLUMN_TYPES.items()
    )
    return stored_df.selectExpr(
        f"'{name}' AS report", *_REPORT_GROUP_KEYS, "position", *cast_exprs
    )


def publish_reports(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    published: str | None = None,
    classes: int = maps.DECILES,
    decimals: int = 0,
) -> DataFrame:
    """Write every report for all regions, years and types to ``target``, and return the rankings and decile maps.

    The reports read only the boundaries and the ``published`` summary CSV, which is generated first if not provided.
    Rankings are sorted by year and rank, and maps by year and feature.
    """
    inputs, target = Inputs(spark, data_dir), output_path(spark, target, "reports")
    if not published:
        published = f"{target}/{SUMMARY_FILE}"
        write_summary(inputs.summary(), published)
    sources = scan_summary(spark, published), inputs.boundaries()
    leaderboard_df = leaderboards.leaderboard(*sources).selectExpr(
        "*", "'tests' AS metric", "mbps AS value"
    )
    ordered_reports = {
        "leaderboard": (leaderboard_df, _RANK_ORDER),
        "yoy_leaderboard": (leaderboards.yoy_leaderboard(*sources), _RANK_ORDER),
        "rank_series": (leaderboards.rank_series(*sources), _RANK_ORDER),
        "decile_map": (
            maps.decile_map(*sources, classes=classes, decimals=decimals).classes(),
            ("year", "feature_id"),
        ),
    }
    unordered_reports = {
        "quantile_map": maps.with_speed_text(maps.quantile_map(*sources).classes()),
        "map_legends": maps.map_legends(*sources, classes=classes, decimals=decimals),
        "weighting_impact": impact.weighting_impact(*sources),
        "weighting_histogram": impact.weighting_histogram(*sources),
    }
    for name, report_df in unordered_reports.items():
        store_table(report_df, f"{target}/{name}")
    return reduce(
        DataFrame.union,
        (
            _write_ordered_report(*ordered_reports[name], target, name)
            for name in ordered_reports
        ),
    )


def publish_print_reports(
    spark: SparkSession, data_dir: Tables, target: str | None = None
) -> DataFrame:
    """Run ``publish_reports`` with one-decimal legends and seven classes, so shades are distinguishable in print."""
    return publish_reports(spark, data_dir, target, classes=7, decimals=1)


def publish_geojson_layer(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    layer: str | None = None,
    tile_years: str | None = None,
) -> DataFrame:
    """Aggregate speeds by feature name and write the boundary layer as GeoJSON with the metrics attached.

    Each valid feature is written once per year and type with metrics for its name, or once without metrics if it has
    none. Invalid features are written with their status to ``unusable``, next to the ``features`` directory.
    """
    inputs = Inputs(spark, data_dir, tile_years)
    target = output_path(spark, target, "layer")
    features_df = (
        scan_layer(spark, layer)
        if layer
        else as_layer(inputs.table("district_features"))
    )
    invalid_df = store_table(
        features_df.filter("status != 'ok'").select("district_id", "status"),
        f"{target}/unusable",
    )
    for status, count in sorted(invalid_df.groupBy("status").count().collect()):
        log.warning(
            "Left out %d features as %s; see %s/unusable", count, status, target
        )

    valid_df = features_df.filter("status = 'ok'")
    summary_df = country_summary(
        inputs.tile_years(), layer_to_boundaries(valid_df)
    ).withColumnRenamed("country", "name_en")
    columns = [
        "district_id",
        "year",
        "d_type",
        *PROPERTIES,
        *METRIC_COLUMNS,
        "geometry",
    ]
    return store_geojson(
        valid_df.join(summary_df, "name_en", "left").select(columns),
        f"{target}/features",
    )


def _with_world_rank(metrics_df: DataFrame, boundaries: DataFrame) -> DataFrame:
    ranks_df = leaderboards.leaderboard(
        metrics_df.select(*COUNTRY_SLICE, *METRIC_COLUMNS), boundaries, region=WORLD
    )
    return metrics_df.join(
        ranks_df.select(*COUNTRY_SLICE, "rank_w"), list(COUNTRY_SLICE), "left"
    )


def restate_with_new_population(
    spark: SparkSession,
    data_dir: Tables,
    new_population: str,
    tile_years: str,
    target: str | None = None,
) -> DataFrame:
    """Replace the population in the yearly tile table, republish the summary, and compare old and new metrics.

    No raw rows are read. Returns each country's new metrics, ``population`` and global ``rank_w`` alongside the
    previous values, whose columns are prefixed with ``old_``.
    """
    boundaries_df = Inputs(spark, data_dir).boundaries()
    path = f"{output_path(spark, target, 'restated')}/{SUMMARY_FILE}"
    old_metrics_df = compute_country_metrics(
        scan_tile_years(spark, tile_years), boundaries_df
    )
    replace_population(scan_population(spark, new_population), tile_years)
    new_metrics_df = compute_country_metrics(
        scan_tile_years(spark, tile_years), boundaries_df
    )
    write_summary(new_metrics_df, path)

    restated_df = scan_summary(spark, path).join(
        new_metrics_df.select(*COUNTRY_SLICE, "population"), list(COUNTRY_SLICE)
    )
    alias_exprs = (
        f"{name} AS old_{name}" for name in ("avg_d_mbps_w", "population", "rank_w")
    )
    previous_df = _with_world_rank(old_metrics_df, boundaries_df).selectExpr(
        *COUNTRY_SLICE, *alias_exprs
    )
    return _with_world_rank(restated_df, boundaries_df).join(
        previous_df, list(COUNTRY_SLICE)
    )


def restate_from_grid(
    spark: SparkSession, data_dir: Tables, target: str | None = None
) -> DataFrame:
    """Build the yearly tiles and summary, refresh the population from the grid, and restate, all under ``target``."""
    target = output_path(spark, target, "restated")
    tile_years_path = f"{target}/tile_years"
    population_path = f"{target}/population"
    builds.build_tile_years(spark, data_dir, tile_years_path)
    builds.country_summary(
        spark, data_dir, f"{target}/{SUMMARY_FILE}", tile_years=tile_years_path
    )
    geography.refresh_population(spark, data_dir, population_path)
    return restate_with_new_population(
        spark, data_dir, population_path, tile_years_path, target
    )
