"""Country rankings by test-weighted and population-weighted mean, and their changes over time."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import REGION_SLICE
from tilestats.operators import ranking, regions, slices


def get_eligible_countries(
    summary: DataFrame,
    boundaries: DataFrame,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Return summary rows that meet the minimum test count, joined to the country's first feature in each region."""
    countries = regions.first_per_country(
        regions.features_by_region(boundaries), ["region"]
    )
    eligible = slices.filter_min_tests(regions.attach_regions(countries, summary))
    return slices.filter_slice(eligible, year, d_type, region)


def with_tests_per_1000(df: DataFrame) -> DataFrame:
    """Add tests per 1,000 people based on ``pop_est``, rounded to one decimal place.

    A single division of integer values keeps rounding ties exact.
    """
    return df.selectExpr(
        "*",
        "rint(try_divide(rint(k_tests * 10) * 1e6, pop_est)) / 10 AS tests_per_1000",
    )


def compute_rankings(countries: DataFrame) -> DataFrame:
    """Compute unsorted leaderboard rows from the output of :func:`get_eligible_countries`."""
    speeds = with_tests_per_1000(countries).withColumnsRenamed(
        {"avg_d_mbps": "mbps", "avg_d_mbps_w": "mbps_w"}
    )
    return ranking.weighting_rank_shift(speeds, REGION_SLICE).selectExpr(
        *REGION_SLICE,
        "country",
        "feature_id",
        "rank",
        "mbps",
        "rank_w",
        "mbps_w",
        "rank_shift",
        "tests_per_1000",
    )


def leaderboard(
    summary: DataFrame,
    boundaries: DataFrame,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
    top_n: int | None = None,
) -> DataFrame:
    """Return countries sorted by test-weighted mean, along with their population-weighted rank.

    ``top_n`` limits each leaderboard after both ranks are computed, so ``rank_w`` can exceed it.
    """
    rankings = compute_rankings(
        get_eligible_countries(summary, boundaries, year, d_type, region)
    )
    if top_n is not None:
        rankings = rankings.filter(f"rank <= {int(top_n)}")
    return ranking.sort_by_metric(rankings, "mbps", REGION_SLICE)


def yoy_leaderboard(
    summary: DataFrame,
    boundaries: DataFrame,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Return each country's rank, year-over-year rank change, shade class and percent of the maximum, per metric.

    Ranks are computed among each year's eligible countries, with ties averaged. Each leaderboard is sorted by rank.
    """
    rank_keys = [*REGION_SLICE, "metric"]
    series_keys = ["region", "d_type", "metric"]
    summary = slices.filter_slices(summary, None if year is None else [year - 1, year])
    values = slices.select_metric(
        get_eligible_countries(summary, boundaries, None, d_type, region)
    )
    ranked = (
        values.repartition(*series_keys)
        .transform(ranking.rank_average, "value", rank_keys)
        .transform(ranking.percent_of_max, "value", rank_keys)
        .transform(ranking.shade_class, "value", rank_keys)
        .transform(ranking.yoy_rank_change, [*series_keys, "country"])
        .transform(ranking.with_rank_movement)
    )
    return (
        slices.filter_slice(ranked, year)
        .selectExpr(
            *rank_keys,
            "country",
            "value",
            "rank",
            "rank_change",
            "direction",
            "pct_of_max",
            "shade",
        )
        .sortWithinPartitions(*series_keys, "year", F.asc_nulls_last("rank"), "country")
    )


def rank_series(
    summary: DataFrame,
    boundaries: DataFrame,
    countries: Iterable[str] | None = None,
    d_type: str | None = None,
    region: str | None = None,
    weighted: bool | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Return yearly speed and rank among the selected countries, defaulting to the first five in each region.

    A country is ranked once per feature in the region, or only once with ``dedupe``. Each series is sorted by year,
    then rank.
    """
    features = regions.features_by_region(boundaries)
    selected = slices.filter_countries(
        features,
        regions.default_countries(features) if countries is None else countries,
    )
    if dedupe:
        selected = regions.first_per_country(selected, ["region"])
    eligible = slices.filter_slice(
        slices.filter_min_tests(regions.attach_regions(selected, summary)),
        None,
        d_type,
        region,
    )
    values = slices.mark_latest_year(
        slices.select_metric(eligible, weighted), ["region", "d_type"]
    )
    return (
        ranking.rank_per_year(values, "value", ["region", "d_type", "metric"])
        .selectExpr(
            *REGION_SLICE,
            "metric",
            "feature_id",
            "country",
            "value",
            "rank",
            "is_latest",
        )
        .sortWithinPartitions("region", "d_type", "metric", "year", "rank")
    )
