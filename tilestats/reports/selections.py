"""Report filter options and results for saved filter selections.

The selections table can be arbitrarily large and is skewed toward a few views. To avoid shuffling it by view, the
report data, at most two rows per feature and slice, is broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import REGION_SLICE, REPORT_YEAR, WORLD
from tilestats.functions.windows import over
from tilestats.operators import ranking, regions, slices
from tilestats.reports.leaderboards import get_eligible_countries, compute_rankings
from tilestats.workspace import spread

# Leaderboard length options.
SHOW_ALL = "All"
SHOW_TOP, TOP_PLACES = "Top 10", 10


def features_with_summary(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Full outer join features to the summary on country and add the connection type label."""
    return slices.recode_type(
        regions.outer_join_boundaries(boundaries, summary), "internet_type"
    ).selectExpr(
        "feature_id",
        "year",
        "d_type",
        "country",
        "region_wb",
        "pop_est",
        "internet_type",
        "avg_d_mbps",
        "avg_d_mbps_w",
        "k_tests",
    )


def filter_choices(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Build the year, region and country filter options with their display position and a ``preselected`` flag."""
    features = regions.features_by_region(boundaries)
    years = regions.dimension_values(summary, "year").selectExpr(
        "'year' AS kind", f"'{WORLD}' AS region", "string(year) AS choice"
    )
    region_names = (
        regions.dimension_values(boundaries, "region_wb")
        .unionByName(
            summary.sparkSession.range(1, numPartitions=1).selectExpr(
                f"'{WORLD}' AS region_wb"
            )
        )
        .selectExpr("'region' AS kind", f"'{WORLD}' AS region", "region_wb AS choice")
    )
    countries = regions.dimension_values(features, "country", ["region"]).selectExpr(
        "'country' AS kind", "region", "country AS choice"
    )
    position_window = over(
        ["kind", "region"], [f"(kind = 'region' AND choice = '{WORLD}') DESC", "choice"]
    )
    return (
        years.unionByName(region_names)
        .unionByName(countries)
        .selectExpr("*", f"row_number() {position_window} AS position")
        .selectExpr(
            "*",
            f"""kind = 'year' AND choice = '{REPORT_YEAR}'
                OR kind = 'country' AND position <= {regions.DEFAULT_COUNTRY_COUNT} AS preselected""",
        )
    )


def _normalise_selections(selections: DataFrame) -> DataFrame:
    return slices.recode_type(selections, "d_type").withColumnRenamed(
        "region_name", "region"
    )


def _with_rejection_reason(selections: DataFrame) -> DataFrame:
    return _normalise_selections(selections).selectExpr(
        "*",
        f"""CASE WHEN year IS NULL THEN 'no year'
                 WHEN region IS NULL THEN 'no region'
                 WHEN d_type IS NULL THEN 'unknown internet_type'
                 WHEN top_n IS NULL OR top_n NOT IN ('{SHOW_ALL}', '{SHOW_TOP}') THEN 'unknown top_n'
            END AS reason""",
    )


def rejected_selections(selections: DataFrame) -> DataFrame:
    """Return the ``selection_id`` and ``reason`` for each selection that is invalid for a leaderboard lookup."""
    return (
        _with_rejection_reason(selections)
        .filter("reason IS NOT NULL")
        .selectExpr("selection_id", "reason")
    )


def selection_leaderboards(
    selections: DataFrame, summary: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Return the leaderboard for each valid selection. Each distinct leaderboard is computed only once."""
    valid_df = (
        _with_rejection_reason(selections)
        .filter("reason IS NULL")
        .selectExpr("selection_id", *REGION_SLICE, "top_n")
    )
    return (
        spread(valid_df, "selection_id")
        .join(
            F.broadcast(compute_rankings(get_eligible_countries(summary, boundaries))),
            list(REGION_SLICE),
        )
        .filter(f"top_n = '{SHOW_ALL}' OR rank <= {TOP_PLACES}")
        .selectExpr(
            "selection_id",
            "country",
            "rank",
            "mbps",
            "rank_w",
            "mbps_w",
            "rank_shift",
            "tests_per_1000",
        )
    )


def selection_rank_series(
    selections: DataFrame, summary: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Return yearly speed and rank among each selection's countries, or its region's defaults if the list is null."""
    defaults = regions.default_countries(regions.features_by_region(boundaries))
    defaults_by_region = F.broadcast(
        defaults.groupBy("region").agg(F.expr("collect_list(country) AS _defaults"))
    )
    # Repartition by selection_id before exploding so that the windows below need no extra shuffle.
    values = (
        spread(_normalise_selections(selections), "selection_id")
        .join(defaults_by_region, "region")
        .selectExpr(
            "selection_id",
            "region",
            "d_type",
            "weighted",
            "explode(array_distinct(coalesce(countries, _defaults))) AS country",
        )
        .join(
            F.broadcast(get_eligible_countries(summary, boundaries)),
            ["region", "d_type", "country"],
        )
        .selectExpr("*", "IF(weighted, avg_d_mbps_w, avg_d_mbps) AS value")
    )
    ranked = ranking.rank_per_year(
        slices.mark_latest_year(values, ["selection_id"]), "value", ["selection_id"]
    )
    return ranked.selectExpr(
        "selection_id", "country", "year", "value", "rank", "is_latest"
    )
