"""Tile-to-country assignment, and diagnostics for the error introduced by assigning tiles by a single corner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import COUNTRY_SLICE, ZOOM
from tilestats.functions.numeric import total, weighted_mean
from tilestats.functions.quadkeys import centre_key, is_quadkey
from tilestats.operators import spatial
from tilestats.operators.nearest import nearest_feature
from tilestats.operators.overlay import join_area_shares
from tilestats.operators.population import (
    clean_population,
    population_to_tiles,
    filter_valid_cells,
)
from tilestats.operators.rollup import filter_valid_quadkeys, with_parent_tile
from tilestats.operators.summary import deduplicate_tile_matches, summarise
from tilestats.workspace import materialize

OFFSHORE_DEGREES = 0.5


def distinct_tiles(df: DataFrame, zoom: int | None = ZOOM) -> DataFrame:
    """Return the distinct non-null quadkeys, truncated to ``zoom`` unless it is ``None``."""
    quadkeys = df.filter("quadkey IS NOT NULL").selectExpr("quadkey")
    return (quadkeys if zoom is None else with_parent_tile(quadkeys, zoom)).distinct()


def assign_tiles_to_countries(
    tiles: DataFrame, population: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Build a lookup table from every measured or populated tile to its features, with nulls for unmatched tiles."""
    quadkeys = distinct_tiles(
        tiles.selectExpr("quadkey").unionByName(population.selectExpr("quadkey"))
    )
    features = boundaries.selectExpr("feature_id", "country", "region_wb", "geometry")
    # Check for a match first, so the predicate short-circuits and only unmatched quadkeys are validated.
    assignments = spatial.join_within(quadkeys, features).filter(
        F.isnotnull("feature_id") | is_quadkey("quadkey")
    )
    return assignments.selectExpr("quadkey", "feature_id", "country", "region_wb")


def placement_audit(tile_years: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Aggregate tile count, tests and population per slice and ``outcome``: bad_key, no_country, once or several."""
    matches = spatial.join_within(tile_years, spatial.filter_named_features(boundaries))
    tiles = deduplicate_tile_matches(matches, [], "count(feature_id) AS _features")
    outcome = (
        F.when(F.expr("_features > 1"), "several")
        .when(F.expr("_features = 1"), "once")
        .when(is_quadkey("quadkey"), "no_country")
        .otherwise("bad_key")
    )
    group_cols = ["year", "d_type", "outcome"]
    return summarise(tiles.withColumn("outcome", outcome), group_cols).selectExpr(
        *group_cols, "n_tiles", "tests", "population"
    )


def anchor_sensitivity(tile_years: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compare test- and population-weighted means under corner and centre assignment, and count reassigned tiles."""
    # A tile's centre is a tile corner at the next zoom level, so one spatial index serves both anchors.
    spatial_index = spatial.index_features(
        spatial.filter_named_features(boundaries), zoom=ZOOM + 1
    ).stored()
    anchor_points = tile_years.withColumn(
        "_point", F.explode(F.array("quadkey", centre_key("quadkey")))
    )
    count_exprs = (
        "count_if(_point = quadkey) AS corner",
        "count_if(_point != quadkey) AS centre",
    )
    matches = deduplicate_tile_matches(
        spatial_index.join(anchor_points, corner_of="_point"), ["country"], *count_exprs
    )
    mean_exprs = [
        (weighted_mean("avg_d_kbps", f"{weight_col} * {anchor}") / 1000).alias(
            f"{anchor}_mbps{suffix}"
        )
        for weight_col, suffix in (("tests", ""), ("pop_2020", "_w"))
        for anchor in ("corner", "centre")
    ]
    return matches.groupBy(*COUNTRY_SLICE).agg(
        *mean_exprs,
        F.expr("count_if(corner = 0) AS tiles_gained"),
        F.expr("count_if(centre = 0) AS tiles_lost"),
    )


def border_tile_shares(population: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute the ``share`` of each populated tile's area that lies in each feature."""
    features = boundaries.selectExpr("feature_id", "country", "geometry")
    area_shares = join_area_shares(population.selectExpr("quadkey"), features)
    return area_shares.selectExpr("quadkey", "feature_id", "country", "share")


def area_weighted_summary(tile_years: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute test- and population-weighted means, apportioning each tile's weights to countries by area.

    Unknown population gets a weight of 0.
    """
    area_shares = join_area_shares(
        filter_valid_quadkeys(tile_years), spatial.filter_named_features(boundaries)
    )
    scaled_weights = {name: F.expr(f"{name} * share") for name in ("tests", "pop_2020")}
    return summarise(area_shares.withColumns(scaled_weights), COUNTRY_SLICE)


def nearest_country_offshore(
    tiles: DataFrame, boundaries: DataFrame, radius: float = OFFSHORE_DEGREES
) -> DataFrame:
    """For each measured tile whose corner is in no country, find the nearest one within ``radius`` degrees, if any."""
    features = spatial.filter_named_features(boundaries)
    unmatched_tiles = materialize(
        spatial.join_within(distinct_tiles(tiles), features, "left_anti")
    )
    return nearest_feature(
        spatial.locate_tiles(unmatched_tiles.filter(is_quadkey("quadkey"))),
        features,
        radius,
    )


def country_population(population: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Sum gridded population per country and compute its ``ratio`` to the ``pop_est`` of the boundary data."""
    gridded_totals = (
        spatial.assign_countries(clean_population(population), boundaries)
        .groupBy("country")
        .agg(F.expr("count(*) AS n_tiles"), total("pop_2020").alias("population"))
    )
    estimates = (
        boundaries.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(F.expr("sum(pop_est) AS pop_est"))
    )
    return (
        estimates.join(gridded_totals, "country", "left")
        .fillna(0, ["n_tiles", "population"])
        .selectExpr(
            "country",
            "n_tiles",
            "population",
            "pop_est",
            "try_divide(population, pop_est) AS ratio",
        )
    )


def misplaced_population(cells: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compare each country's population when assigned by grid cell location and by tile corner.

    The difference is the weight a country gains or loses along borders and coasts when cells are aggregated to tiles.
    """
    country_cells = spatial.join_points_within(
        filter_valid_cells(cells), spatial.filter_named_features(boundaries), "inner"
    )
    country_tiles = spatial.assign_countries(population_to_tiles(cells), boundaries)
    return (
        country_cells.selectExpr("country", "pop")
        .unionByName(
            country_tiles.selectExpr("country", "pop_2020"), allowMissingColumns=True
        )
        .groupBy("country")
        .agg(
            total("pop").alias("cell_population"),
            total("pop_2020").alias("tile_population"),
        )
        .selectExpr("*", "try_divide(tile_population, cell_population) AS ratio")
    )
