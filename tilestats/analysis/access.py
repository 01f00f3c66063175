"""Broadband access indicators: population share by speed tier, and speeds by settlement type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import COUNTRY_SLICE
from tilestats.functions.numeric import total
from tilestats.functions.quadkeys import tile_area_km2
from tilestats.functions.windows import over
from tilestats.operators.population import filter_inhabited_tiles
from tilestats.operators.spatial import assign_countries, with_grid_position
from tilestats.operators.summary import population_weighted_mean, summarise
from tilestats.workspace import materialize

SPEED_TIERS_MBPS = (10, 25, 100)

# Minimum population density (residents per square kilometre) to classify a tile as a city or a town.
CITY_DENSITY = 1500
TOWN_DENSITY = 300

# The tolerance prevents floating-point error between the two sums from being reported as untested population.
_UNTESTED_POPULATION_EXPR = "IF(population > _everyone * (1 - 1e-12), 0, _everyone - population) AS untested_population"


def _get_populated_tiles(population: DataFrame, boundaries: DataFrame) -> DataFrame:
    return assign_countries(filter_inhabited_tiles(population), boundaries).selectExpr(
        "country", "quadkey", "pop_2020"
    )


def _join_measured_tiles(
    tile_years: DataFrame, populated_tiles: DataFrame
) -> DataFrame:
    return tile_years.filter("avg_d_kbps IS NOT NULL").join(populated_tiles, "quadkey")


def _sum_population(populated_tiles: DataFrame, *group_cols: str) -> DataFrame:
    return populated_tiles.groupBy(*group_cols).agg(
        total("pop_2020").alias("_everyone")
    )


def speed_tier_shares(
    tile_years: DataFrame,
    population: DataFrame,
    boundaries: DataFrame,
    tiers: Sequence[int] = SPEED_TIERS_MBPS,
) -> DataFrame:
    """Compute the share of each country's tested ``population`` whose tile reaches each tier, as ``share_<n>_mbps``.

    Residents of unmeasured tiles have no known speed and are reported separately as ``untested_population``.
    """
    populated_tiles = materialize(_get_populated_tiles(population, boundaries))
    share_exprs = [
        population_weighted_mean(f"int(avg_d_kbps >= {1000 * n})").alias(
            f"share_{n}_mbps"
        )
        for n in tiers
    ]
    tested_stats = (
        _join_measured_tiles(tile_years, populated_tiles)
        .groupBy(*COUNTRY_SLICE)
        .agg(total("pop_2020").alias("population"), *share_exprs)
    )
    return tested_stats.join(
        _sum_population(populated_tiles, "country"), "country"
    ).selectExpr(*tested_stats.columns, _UNTESTED_POPULATION_EXPR)


def urban_rural_speeds(
    tile_years: DataFrame, population: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Both means over each country's measured ``city``, ``town`` and ``rural`` tiles, with their shares of its tests
    and tested residents, and the ``untested_population`` of each kind. A kind without any test has a row too.

    Density uses a tile's area on the ground, which at 60 degrees of latitude is a quarter of that at the equator.
    """
    settlement_expr = f"""CASE WHEN pop_2020 >= {CITY_DENSITY} * _km2 THEN 'city'
                          WHEN pop_2020 >= {TOWN_DENSITY} * _km2 THEN 'town'
                          ELSE 'rural' END AS settlement"""
    grid_tiles = with_grid_position(_get_populated_tiles(population, boundaries))
    tiles_with_area = grid_tiles.withColumn(
        "_km2", tile_area_km2("tile_y", "length(quadkey)")
    )
    populated_tiles = materialize(
        tiles_with_area.selectExpr("country", "quadkey", "pop_2020", settlement_expr)
    )

    group_cols = [*COUNTRY_SLICE, "settlement"]
    tested_stats = materialize(
        summarise(_join_measured_tiles(tile_years, populated_tiles), group_cols)
    )
    settlement_totals = (
        tested_stats.select(*COUNTRY_SLICE)
        .distinct()
        .join(_sum_population(populated_tiles, "country", "settlement"), "country")
    )
    zero_filled_counts = {
        name: F.coalesce(name, F.lit(0)) for name in ("n_tiles", "tests", "population")
    }
    return (
        settlement_totals.join(tested_stats, group_cols, "left")
        .withColumns(zero_filled_counts)
        .selectExpr(
            *tested_stats.columns,
            f"try_divide(tests, sum(tests) {over(COUNTRY_SLICE)}) AS test_share",
            f"population / sum(population) {over(COUNTRY_SLICE)} AS pop_share",
            _UNTESTED_POPULATION_EXPR,
        )
    )
