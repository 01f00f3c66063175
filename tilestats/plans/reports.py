"""Jobs that build the country reports. If ``published`` is set, they read that summary CSV instead of the raw rows."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tilestats.operators.geometry import reproject_equal_earth
from tilestats.plans.inputs import Inputs
from tilestats.reports import impact, leaderboards, maps, selections
from tilestats.sources.summary_csv import SUMMARY_FILE, scan_summary, write_summary
from tilestats.sources.tables import Tables, read_table, store_table
from tilestats.workspace import materialize, output_path, spread

log = logging.getLogger(__name__)


def _load_report_inputs(
    spark: SparkSession, data_dir: Tables, published: str | None, reread: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the summary and boundaries. If ``reread`` is set, a computed summary is materialized for reuse."""
    inputs = Inputs(spark, data_dir)
    if published:
        return scan_summary(spark, published), inputs.boundaries()
    return (
        materialize(inputs.summary()) if reread else inputs.summary()
    ), inputs.boundaries()


def leaderboard(
    spark: SparkSession,
    data_dir: Tables,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
    top_n: int | None = None,
    published: str | None = None,
) -> DataFrame:
    """Rank countries by test- and population-weighted means, with the rank difference and tests per 1,000 people."""
    return leaderboards.leaderboard(
        *_load_report_inputs(spark, data_dir, published), year, d_type, region, top_n
    )


def yoy_leaderboard(
    spark: SparkSession,
    data_dir: Tables,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Compute each country's year-over-year rank change for each weighting."""
    return leaderboards.yoy_leaderboard(
        *_load_report_inputs(spark, data_dir, published), year, d_type, region
    )


def rank_series(
    spark: SparkSession,
    data_dir: Tables,
    countries: Iterable[str] | None = None,
    d_type: str | None = None,
    region: str | None = None,
    weighted: bool | None = None,
    dedupe: bool = False,
    published: str | None = None,
) -> DataFrame:
    """Return yearly speed and rank time series for ``countries`` (default: the first five in each region)."""
    summary_df, boundaries_df = _load_report_inputs(spark, data_dir, published)
    return leaderboards.rank_series(
        summary_df, boundaries_df, countries, d_type, region, weighted, dedupe
    )


def _store_layer(classes: DataFrame, boundaries: DataFrame, path: str) -> DataFrame:
    return store_table(maps.map_layer(classes, boundaries), path).selectExpr(
        "inline(classes)"
    )


def quantile_map(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
    weighted: bool | None = None,
    dedupe: bool = False,
    published: str | None = None,
) -> DataFrame:
    """Bin features into up to nine speed classes, and write their geometries and classes."""
    summary_df, boundaries_df = _load_report_inputs(
        spark, data_dir, published, reread=True
    )
    binned_df = maps.quantile_map(
        summary_df, boundaries_df, year, d_type, region, weighted, dedupe
    ).classes()
    return _store_layer(
        maps.with_speed_text(binned_df),
        boundaries_df,
        output_path(spark, target, "quantile_map"),
    )


def decile_map(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
    dedupe: bool = False,
    published: str | None = None,
    classes: int = maps.DECILES,
    decimals: int = 0,
) -> DataFrame:
    """Bin features into speed deciles for each weighting, and write their Equal Earth geometries and classes."""
    summary_df, boundaries_df = _load_report_inputs(
        spark, data_dir, published, reread=True
    )
    binned_df = maps.decile_map(
        summary_df, boundaries_df, year, d_type, region, dedupe, classes, decimals
    ).classes()
    projected_df = reproject_equal_earth(spread(boundaries_df, "feature_id"))
    return _store_layer(
        binned_df, projected_df, output_path(spark, target, "decile_map")
    )


def publish_comparable_maps(
    spark: SparkSession,
    data_dir: Tables,
    edges: Iterable[float],
    target: str | None = None,
    published: str | None = None,
    decimals: int = 0,
) -> DataFrame:
    """Publish maps with fixed bin ``edges`` so they are comparable across years, types and weightings.

    Writes ``maps`` (Equal Earth geometries and their classes) and a shared ``legend`` under ``target``. The inputs are
    the boundaries and the ``published`` summary CSV, which is first generated under ``target`` if not provided.
    """
    edges = maps.validate_edges(edges, decimals)
    inputs = Inputs(spark, data_dir)
    target = output_path(spark, target, "comparable_maps")
    if not published:
        published = f"{target}/{SUMMARY_FILE}"
        write_summary(inputs.summary(), published)
    boundaries_df = inputs.boundaries()
    binned_df = maps.fixed_scale_map(
        scan_summary(spark, published), boundaries_df, edges, decimals
    ).classes(with_bounds=True)
    layer_df = _store_layer(
        binned_df,
        reproject_equal_earth(spread(boundaries_df, "feature_id")),
        f"{target}/maps",
    )
    store_table(maps.fixed_scale_legend(spark, edges, decimals), f"{target}/legend")
    return layer_df


def publish_tier_maps(
    spark: SparkSession, data_dir: Tables, target: str | None = None
) -> DataFrame:
    """Run ``publish_comparable_maps`` with bin edges at 0, 10, 25, 50, 100 and 250 Mbps."""
    return publish_comparable_maps(spark, data_dir, maps.SPEED_TIERS, target)


def map_legends(
    spark: SparkSession,
    data_dir: Tables,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
    published: str | None = None,
    classes: int = maps.DECILES,
    decimals: int = 0,
) -> DataFrame:
    """List the classes of every map with their bounds, labels and feature counts."""
    summary_df, boundaries_df = _load_report_inputs(
        spark, data_dir, published, reread=True
    )
    return maps.map_legends(
        summary_df, boundaries_df, year, d_type, region, classes, decimals
    )


def weighting_impact(
    spark: SparkSession,
    data_dir: Tables,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Measure the effect of population weighting on each country's mean, and label the largest differences."""
    return impact.weighting_impact(
        *_load_report_inputs(spark, data_dir, published), year, d_type, region
    )


def weighting_histogram(
    spark: SparkSession,
    data_dir: Tables,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Build a histogram of the per-country percentage difference between test- and population-weighted means."""
    return impact.weighting_histogram(
        *_load_report_inputs(spark, data_dir, published, reread=True),
        year,
        d_type,
        region,
    )


def features_with_summary(
    spark: SparkSession, data_dir: Tables, published: str | None = None
) -> DataFrame:
    """Join the ``published`` summary CSV to the map features, generating it first if not provided."""
    inputs = Inputs(spark, data_dir)
    if not published:
        published = output_path(spark, None, SUMMARY_FILE)
        write_summary(inputs.summary(), published)
    return selections.features_with_summary(
        scan_summary(spark, published), inputs.boundaries()
    )


def filter_choices(
    spark: SparkSession, data_dir: Tables, published: str | None = None
) -> DataFrame:
    """List the years, regions and countries available as report filters."""
    return selections.filter_choices(*_load_report_inputs(spark, data_dir, published))


def selection_leaderboards(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Build a leaderboard for each saved selection, and write rejected selections with the rejection reason."""
    selections_df = read_table(spark, data_dir, "report_selections")
    target = output_path(spark, target, "rejected_selections")
    rejected_df = store_table(selections.rejected_selections(selections_df), target)
    for reason, count in sorted(rejected_df.groupBy("reason").count().collect()):
        log.warning("Rejected %d selections for %s; see %s", count, reason, target)
    return selections.selection_leaderboards(
        selections_df, *_load_report_inputs(spark, data_dir, published)
    )


def selection_rank_series(
    spark: SparkSession, data_dir: Tables, published: str | None = None
) -> DataFrame:
    """Return yearly speed and rank time series, ranking countries within each saved selection."""
    selections_df = read_table(spark, data_dir, "report_selections")
    return selections.selection_rank_series(
        selections_df, *_load_report_inputs(spark, data_dir, published)
    )
