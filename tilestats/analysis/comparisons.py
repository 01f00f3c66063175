"""Like-for-like comparisons between connection types, between years, and between releases of the same year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import COUNTRY_SLICE, SLICE
from tilestats.functions.calendar import is_late
from tilestats.functions.numeric import total, weighted_mean
from tilestats.operators.population import attach_population
from tilestats.operators.ranking import with_previous_year
from tilestats.operators.rollup import tile_totals
from tilestats.operators.spatial import assign_countries
from tilestats.operators.summary import population_weighted_mean


def fixed_mobile_gap(tile_years: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compare fixed and mobile speeds per country and year, over inhabited tiles with measurements for both.

    ``mobile_faster_share`` is the share of that population living in tiles where mobile is faster.
    """
    paired_speeds = (
        tile_years.filter("pop_2020 > 0")
        .groupBy("year", "quadkey", "pop_2020")
        .agg(
            F.expr("max(avg_d_kbps) FILTER (WHERE d_type = 'fixed') AS fixed"),
            F.expr("max(avg_d_kbps) FILTER (WHERE d_type = 'mobile') AS mobile"),
        )
        .filter("fixed IS NOT NULL AND mobile IS NOT NULL")
    )
    return (
        assign_countries(paired_speeds, boundaries)
        .groupBy("country", "year")
        .agg(
            F.expr("count(*) AS n_tiles"),
            total("pop_2020").alias("population"),
            population_weighted_mean("fixed / 1000").alias("fixed_mbps_w"),
            population_weighted_mean("mobile / 1000").alias("mobile_mbps_w"),
            population_weighted_mean("int(mobile > fixed * (1 + 1e-14))").alias(
                "mobile_faster_share"
            ),
        )
    )


def same_tile_growth(tile_years: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute year-over-year growth of the population-weighted mean for all tiles and for tiles measured in both years.

    A difference between the two ratios reflects a change in test locations rather than in connection speeds.
    """
    yoy_tiles = with_previous_year(tile_years, ["avg_d_kbps"], ["d_type", "quadkey"])
    matched_filter = "FILTER (WHERE pop_2020 > 0 AND avg_d_kbps IS NOT NULL AND avg_d_kbps_last IS NOT NULL)"
    current_sum, previous_sum = (
        f"sum(pop_2020 * {speed_col}) {matched_filter}"
        for speed_col in ("avg_d_kbps", "avg_d_kbps_last")
    )
    country_stats = (
        assign_countries(yoy_tiles, boundaries)
        .groupBy(*COUNTRY_SLICE)
        .agg(
            population_weighted_mean().alias("_mean"),
            F.expr(f"count(*) {matched_filter} AS n_matched"),
            F.expr(f"try_divide({current_sum}, {previous_sum}) AS same_tile_ratio"),
        )
    )
    return (
        with_previous_year(country_stats, ["_mean", "year"], ["country", "d_type"])
        .filter("year_last IS NOT NULL")
        .selectExpr(
            *COUNTRY_SLICE,
            "try_divide(_mean, _mean_last) AS all_tile_ratio",
            "n_matched",
            "same_tile_ratio",
        )
    )


def late_row_revisions(
    tiles: DataFrame, population: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Compute test- and population-weighted country means with and without late-arriving rows.

    The difference shows how much late data revises the initial release.
    """
    totals_by_lateness = tile_totals(
        tiles.withColumn("_late", is_late("received_at")), [*SLICE, "_late"]
    )
    tile_revisions = totals_by_lateness.groupBy(*SLICE, "quadkey").agg(
        total("tests").alias("tests"),
        total("IF(_late, 0, tests)").alias("_early_tests"),
        F.expr("bool_and(_late) AS _only_late"),
        F.expr("try_divide(sum(total_d_kbps), sum(tests)) / 1000 AS _final"),
        F.expr(
            "try_divide(sum(IF(_late, 0, total_d_kbps)), sum(IF(_late, 0, tests))) / 1000 AS _early"
        ),
    )
    return (
        assign_countries(attach_population(tile_revisions, population), boundaries)
        .groupBy(*COUNTRY_SLICE)
        .agg(
            total("tests").alias("tests"),
            total("tests - _early_tests").alias("late_tests"),
            weighted_mean("_early", "_early_tests").alias("on_time_mbps"),
            weighted_mean("_final", "tests").alias("final_mbps"),
            weighted_mean("_early", "IF(_only_late, 0, pop_2020)").alias(
                "on_time_mbps_w"
            ),
            population_weighted_mean("_final").alias("final_mbps_w"),
        )
    )
