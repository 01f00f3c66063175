"""Test-weighted and population-weighted mean speeds per country."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import COUNTRY_SLICE, SLICE
from tilestats.functions.numeric import round_to_tenth, total, weighted_mean
from tilestats.operators.spatial import CORNER, assign_countries


def test_weighted_mean(value: str = "avg_d_kbps") -> Column:
    """Return an aggregate expression for the mean of tile values weighted by test count."""
    return weighted_mean(value, "tests")


def population_weighted_mean(value: str = "avg_d_kbps") -> Column:
    """Return an aggregate expression for the population-weighted mean. Null population has zero weight."""
    return weighted_mean(value, "pop_2020")


def summarise(tiles: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Compute tile count, tests, population, both unrounded download means in Mbps, and ``extra_aggs`` per group."""
    return tiles.groupBy(*by).agg(
        F.expr("count(*) AS n_tiles"),
        total("tests").alias("tests"),
        total("pop_2020").alias("population"),
        (test_weighted_mean() / 1000).alias("avg_d_mbps"),
        (population_weighted_mean() / 1000).alias("avg_d_mbps_w"),
        *extra_aggs,
    )


def deduplicate_tile_matches(
    matches: DataFrame, by: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Deduplicate matches to one row per group and yearly tile, adding the SQL aggregates in ``extra_aggs``.

    Metrics are aggregated instead of used as grouping keys: a retried task may compute a floating-point mean in a
    different order, and the row must still hash to the same partition.
    """
    metric_aggs = [
        f"max({name}) AS {name}" for name in ("avg_d_kbps", "tests", "pop_2020")
    ]
    return matches.groupBy(*by, *SLICE, "quadkey").agg(
        *map(F.expr, [*metric_aggs, *extra_aggs])
    )


def to_report_units(summary: DataFrame, by: Sequence[str] = COUNTRY_SLICE) -> DataFrame:
    """Return both means and ``k_tests`` rounded to one decimal. All reports are derived from these rounded values."""
    return summary.select(
        *by,
        round_to_tenth("avg_d_mbps").alias("avg_d_mbps"),
        round_to_tenth("avg_d_mbps_w").alias("avg_d_mbps_w"),
        F.expr("rint(tests / 100) / 10 + 0D AS k_tests"),
    )


def country_summary(
    tile_years: DataFrame, boundaries: DataFrame, anchor: str = CORNER
) -> DataFrame:
    """Compute the published metrics per country, year and type. Both means exclude tiles without a speed row."""
    return to_report_units(
        summarise(assign_countries(tile_years, boundaries, anchor), COUNTRY_SLICE)
    )


def union_summaries(summaries: Mapping[tuple[str, int], DataFrame]) -> DataFrame:
    """Union summaries keyed by ``(d_type, year)``, adding the key values as columns."""
    tagged = (
        summary.withColumns({"year": F.lit(year), "d_type": F.lit(d_type)})
        for (d_type, year), summary in summaries.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), tagged)
