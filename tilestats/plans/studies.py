"""Jobs that run the analyses in :mod:`tilestats.analysis` on the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tilestats.analysis import (
    access,
    areas,
    comparisons,
    coverage,
    distribution,
    source_tiles,
    summaries,
    tiles,
    uncertainty,
)
from tilestats.operators.rollup import tile_pyramid
from tilestats.plans.inputs import Inputs
from tilestats.sources.geojson import parse_features
from tilestats.sources.tables import Tables, store_table
from tilestats.workspace import materialize, output_path, spread

COMPARED_ZOOMS = (9, 11, 13)


def district_summary(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Compute the test-weighted and population-weighted means for each valid district."""
    inputs = Inputs(spark, data_dir, tile_years)
    parsed = parse_features(spread(inputs.table("district_features"), "district_id"))
    # Invalid districts have a null geometry, so they match no tiles.
    districts = materialize(parsed.selectExpr("district_id", "name_en", "geometry"))
    return summaries.district_summary(inputs.tile_years(), districts)


def region_summary(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Compute the test-weighted and population-weighted means per region and globally."""
    inputs = Inputs(spark, data_dir, tile_years)
    return summaries.region_summary(inputs.tile_years(), inputs.boundaries())


def summary_by_zoom(
    spark: SparkSession, data_dir: Tables, zooms: Iterable[int] = COMPARED_ZOOMS
) -> DataFrame:
    """Compare country means across tile zoom levels."""
    inputs = Inputs(spark, data_dir)
    return summaries.summary_by_zoom(
        tile_pyramid(inputs.tiles(), inputs.population(), zooms), inputs.boundaries()
    )


def country_quarterly_series(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute quarterly download, upload and latency means per country, weighted by tests and by population."""
    inputs = Inputs(spark, data_dir)
    return summaries.country_quarterly_series(
        inputs.tile_quarters(), inputs.boundaries()
    )


def tile_yoy_change(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Compute the year-over-year change in download speed for each tile."""
    return tiles.tile_yoy_change(Inputs(spark, data_dir, tile_years).yearly_speeds())


def tile_speed_ranks(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Rank tiles globally by download speed, per year and connection type."""
    return tiles.tile_speed_ranks(Inputs(spark, data_dir, tile_years).yearly_speeds())


def tile_decile_classes(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Assign each tile to its exact global speed decile."""
    return tiles.tile_decile_classes(
        Inputs(spark, data_dir, tile_years).yearly_speeds()
    )


def tile_speed_histogram(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Build a histogram of tiles, tests and population by download speed for each country."""
    return distribution.tile_speed_histogram(
        Inputs(spark, data_dir, tile_years).placed()
    )


def weighting_gap_drivers(
    spark: SparkSession,
    data_dir: Tables,
    top_n: int = distribution.LISTED_TILES,
    tile_years: str | None = None,
) -> DataFrame:
    """Find the tiles that contribute most to the gap between each country's test- and population-weighted means."""
    return distribution.weighting_gap_drivers(
        Inputs(spark, data_dir, tile_years).placed(), top_n
    )


def resident_speed_quantiles(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Compute the population-weighted 10th, 50th and 90th percentiles of tile speed for each country."""
    return distribution.resident_speed_quantiles(
        Inputs(spark, data_dir, tile_years).placed()
    )


def speed_inequality(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Measure download speed inequality across each country's population."""
    return distribution.speed_inequality(Inputs(spark, data_dir, tile_years).placed())


def speed_population_regression(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Fit a regression of speed on tile population for each country."""
    return distribution.speed_population_regression(
        Inputs(spark, data_dir, tile_years).placed()
    )


def fixed_mobile_gap(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Compare fixed and mobile speed on the tiles where both were measured."""
    inputs = Inputs(spark, data_dir, tile_years)
    return comparisons.fixed_mobile_gap(inputs.tile_years(), inputs.boundaries())


def same_tile_growth(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Separate like-for-like speed growth from changes in test locations."""
    inputs = Inputs(spark, data_dir, tile_years)
    return comparisons.same_tile_growth(inputs.tile_years(), inputs.boundaries())


def late_row_revisions(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Measure the effect of late-arriving rows on each country's means."""
    inputs = Inputs(spark, data_dir)
    return comparisons.late_row_revisions(
        inputs.tiles(), inputs.population(), inputs.boundaries()
    )


def speed_tier_shares(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Compute the share of tested-tile population reaching 10, 25 and 100 Mbps, and count the untested population."""
    inputs = Inputs(spark, data_dir, tile_years)
    return access.speed_tier_shares(
        inputs.yearly_speeds(), inputs.population(), inputs.boundaries()
    )


def urban_rural_speeds(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Compare speed, test counts, and tested and untested population across cities, towns and rural areas."""
    inputs = Inputs(spark, data_dir, tile_years)
    return access.urban_rural_speeds(
        inputs.yearly_speeds(), inputs.population(), inputs.boundaries()
    )


def population_coverage(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Compute the share of each country's population that lives in tested tiles."""
    inputs = Inputs(spark, data_dir, tile_years)
    return coverage.population_coverage(
        inputs.measurements(), inputs.population(), inputs.boundaries()
    )


def largest_untested_tiles(
    spark: SparkSession,
    data_dir: Tables,
    top_n: int = coverage.TOP_N_TILES,
    tile_years: str | None = None,
) -> DataFrame:
    """List the most populous untested tiles per country, year and connection type."""
    inputs = Inputs(spark, data_dir, tile_years)
    return coverage.largest_untested_tiles(
        inputs.measurements(), inputs.population(), inputs.boundaries(), top_n
    )


def fill_untested_tiles(
    spark: SparkSession,
    data_dir: Tables,
    max_hops: int = coverage.MAX_HOPS,
    tile_years: str | None = None,
) -> DataFrame:
    """Impute speeds for populated, untested tiles from their measured neighbours."""
    inputs = Inputs(spark, data_dir, tile_years)
    filled = coverage.fill_untested_tiles(
        inputs.measurements(), inputs.population(), max_hops
    )
    return filled.drop("pop_2020", "has_rows")


def gap_filled_summary(
    spark: SparkSession,
    data_dir: Tables,
    max_hops: int = coverage.MAX_HOPS,
    tile_years: str | None = None,
) -> DataFrame:
    """Measure how imputing speeds for untested tiles changes each country's weighted mean."""
    inputs = Inputs(spark, data_dir, tile_years)
    filled = coverage.fill_untested_tiles(
        inputs.measurements(), inputs.population(), max_hops
    )
    return coverage.gap_filled_summary(filled, inputs.boundaries())


def sample_tiles_by_population(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    sites: int = coverage.SITES_PER_COUNTRY,
    seed: int = 0,
) -> DataFrame:
    """Sample test sites in proportion to population, write the site list, and return all candidates."""
    inputs = Inputs(spark, data_dir)
    sample = materialize(
        coverage.sample_tiles_by_population(
            inputs.population(), inputs.boundaries(), sites, seed
        )
    )
    store_table(coverage.site_list(sample), output_path(spark, target, "sites"))
    return sample


def slow_area_clusters(
    spark: SparkSession,
    data_dir: Tables,
    slow_kbps: float = areas.SLOW_KBPS,
    tile_years: str | None = None,
) -> DataFrame:
    """Cluster adjacent slow tiles into underserved areas and sum their population."""
    return areas.slow_area_clusters(
        Inputs(spark, data_dir, tile_years).tile_years(), slow_kbps
    )


def pool_sparse_tiles(
    spark: SparkSession,
    data_dir: Tables,
    min_tests: int = areas.POOLED_TESTS,
    tile_years: str | None = None,
) -> DataFrame:
    """Merge low-sample tiles into larger areas until each meets the ``min_tests`` reporting threshold."""
    return areas.pool_sparse_tiles(
        Inputs(spark, data_dir, tile_years).tile_years(), min_tests
    )


def bootstrap_mean_errors(
    spark: SparkSession, data_dir: Tables, seed: int = 0, tile_years: str | None = None
) -> DataFrame:
    """Compute the bootstrap standard error of each population-weighted country mean."""
    return uncertainty.bootstrap_mean_errors(
        Inputs(spark, data_dir, tile_years).placed(), seed=seed
    )


def bootstrap_rank_intervals(
    spark: SparkSession, data_dir: Tables, seed: int = 0, tile_years: str | None = None
) -> DataFrame:
    """Compute a bootstrap interval for each leaderboard rank to distinguish real rank shifts from noise."""
    inputs = Inputs(spark, data_dir, tile_years)
    return uncertainty.bootstrap_rank_intervals(
        inputs.placed(), inputs.boundaries(), seed=seed
    )


def approx_map_edges(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Estimate bin edges for download, upload and latency maps of the source tiles."""
    return source_tiles.approx_map_edges(Inputs(spark, data_dir).tiles())


def approx_tested_tiles(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Count the distinct source tiles tested in each country, per year and across all years."""
    inputs = Inputs(spark, data_dir)
    return source_tiles.count_tested_tiles(inputs.tiles(), inputs.boundaries())
