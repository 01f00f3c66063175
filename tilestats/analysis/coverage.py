"""Population coverage of speed tests: coverage gaps, speed imputation and sampling of new test sites.

``tile_years`` is a stored table of yearly tiles. Every slice in it is reported, even if it only has null quadkeys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import COUNTRY_SLICE, SLICE
from tilestats.functions.numeric import total, weighted_mean
from tilestats.operators.neighbours import impute_from_neighbours
from tilestats.operators.population import attach_population, filter_inhabited_tiles
from tilestats.operators.ranking import top_n
from tilestats.operators.resampling import systematic_sample
from tilestats.operators.slices import cross_join_slices
from tilestats.operators.spatial import (
    index_features,
    locate_tiles,
    filter_named_features,
    assign_countries,
)
from tilestats.workspace import materialize, spread

TOP_N_TILES = 10
SITES_PER_COUNTRY = 100

# Ten tiles are about 50 km.
MAX_HOPS = 10


def with_measurements(tiles: DataFrame, tile_years: DataFrame) -> DataFrame:
    """Cross join tiles with every slice and add the yearly ``avg_d_kbps`` and ``tests``, null where unmatched."""
    measurements = tile_years.selectExpr(*SLICE, "quadkey", "avg_d_kbps", "tests")
    return cross_join_slices(spread(tiles, "quadkey"), tile_years).join(
        measurements, [*SLICE, "quadkey"], "left"
    )


def _get_inhabited_tiles_by_country(
    population: DataFrame, boundaries: DataFrame
) -> DataFrame:
    country_tiles = assign_countries(filter_inhabited_tiles(population), boundaries)
    return country_tiles.selectExpr("country", "quadkey", "pop_2020").distinct()


def population_coverage(
    tile_years: DataFrame, population: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Compute the share of each country's population in tested tiles, i.e. the share its weighted mean represents."""
    spatial_index = index_features(filter_named_features(boundaries)).stored()

    def aggregate_population(
        tiles: DataFrame,
        group_cols: tuple[str, ...],
        count_alias: str,
        population_alias: str,
    ) -> DataFrame:
        return (
            spatial_index.join(tiles)
            .groupBy(*group_cols)
            .agg(
                F.expr(f"count(*) AS {count_alias}"),
                total("pop_2020").alias(population_alias),
            )
        )

    country_totals = aggregate_population(
        filter_inhabited_tiles(population), ("country",), "n_tiles", "population"
    )
    tested_tiles = attach_population(tile_years, population).filter(
        "tests > 0 AND pop_2020 > 0"
    )
    tested_totals = aggregate_population(
        tested_tiles, COUNTRY_SLICE, "n_tested", "tested_population"
    )
    return (
        cross_join_slices(country_totals, tile_years)
        .join(tested_totals, list(COUNTRY_SLICE), "left")
        .fillna(0, ["n_tested", "tested_population"])
        .selectExpr("*", "least(tested_population / population, 1) AS coverage")
    )


def largest_untested_tiles(
    tile_years: DataFrame,
    population: DataFrame,
    boundaries: DataFrame,
    limit: int = TOP_N_TILES,
) -> DataFrame:
    """Return the ``limit`` most populous untested tiles per country and slice."""
    untested_tiles = with_measurements(
        _get_inhabited_tiles_by_country(population, boundaries), tile_years
    ).filter("coalesce(tests, 0) = 0")
    candidates = untested_tiles.selectExpr(*COUNTRY_SLICE, "quadkey", "pop_2020")
    return top_n(
        candidates, limit, COUNTRY_SLICE, ["pop_2020 DESC", "quadkey"], place="rank"
    )


def fill_untested_tiles(
    tile_years: DataFrame, population: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return a speed per inhabited tile and slice, either measured (``hops`` 0) or imputed from inhabited neighbours.

    ``has_rows`` indicates whether the tile has raw rows in the slice, which is possible even with zero tests.
    """
    inhabited_tiles = with_measurements(filter_inhabited_tiles(population), tile_years)
    flagged_tiles = inhabited_tiles.selectExpr(
        "* EXCEPT (tests)", "tests IS NOT NULL AS has_rows"
    )
    imputed_tiles = impute_from_neighbours(flagged_tiles, "avg_d_kbps", SLICE, max_hops)
    return imputed_tiles.selectExpr(
        *SLICE, "quadkey", "pop_2020", "has_rows", "hops", "avg_d_kbps"
    )


def gap_filled_summary(imputed_tiles: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute weighted country means with and without the tiles imputed by :func:`fill_untested_tiles`.

    ``published_mbps_w`` is the mean of the country summary before rounding. It is lower than ``measured_mbps_w`` where
    a tile has rows but no tests, because the summary counts that tile's residents with a speed of 0.
    """
    return (
        assign_countries(imputed_tiles, boundaries)
        .groupBy(*COUNTRY_SLICE)
        .agg(
            total("pop_2020").alias("population"),
            weighted_mean("int(hops = 0)", "pop_2020").alias("measured_share"),
            weighted_mean("int(hops > 0)", "pop_2020").alias("estimated_share"),
            weighted_mean(
                "IF(hops = 0, avg_d_kbps, 0) / 1000", "IF(has_rows, pop_2020, 0)"
            ).alias("published_mbps_w"),
            weighted_mean("avg_d_kbps / 1000", "IF(hops = 0, pop_2020, 0)").alias(
                "measured_mbps_w"
            ),
            weighted_mean("avg_d_kbps / 1000", "IF(hops >= 0, pop_2020, 0)").alias(
                "filled_mbps_w"
            ),
        )
    )


def sample_tiles_by_population(
    population: DataFrame,
    boundaries: DataFrame,
    n_sites: int = SITES_PER_COUNTRY,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_sites`` sites per country in proportion to population and return each inhabited tile's draw count.

    Tests at these sites need no reweighting. Systematic sampling in quadkey order also spreads them geographically.
    """
    candidates = materialize(_get_inhabited_tiles_by_country(population, boundaries))
    return systematic_sample(
        candidates, "pop_2020", n_sites, ["country"], ["quadkey"], seed
    ).drop("pop_2020")


def site_list(sample: DataFrame) -> DataFrame:
    """Return the tiles drawn at least once, with their draw counts and centre coordinates."""
    sites = locate_tiles(sample.filter("draws > 0"))
    return sites.selectExpr("country", "quadkey", "draws", "centre_lon", "centre_lat")
