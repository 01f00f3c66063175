"""Unrounded test- and population-weighted means for areas, periods and zoom levels beyond the published summary."""

from pyspark.sql import DataFrame

from tilestats.defaults import COUNTRY_SLICE, REGION_SLICE, WORLD
from tilestats.functions.numeric import total
from tilestats.operators import summary
from tilestats.operators.spatial import index_features, join_within, assign_countries

_MEAN_COLUMNS = ("avg_d_mbps", "avg_d_mbps_w")

# Districts are only a few tiles wide, so each row of the spatial index is split into sections of 32 tiles.
_DISTRICT_SECTIONS = 256


def district_summary(tile_years: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute test- and population-weighted means per district, year and connection type.

    Districts that share a name are reported separately.
    """
    features = districts.selectExpr("district_id", "name_en", "geometry")
    district_tiles = join_within(
        tile_years, features, "inner", key="district_id", sections=_DISTRICT_SECTIONS
    )
    group_cols = ["district_id", "year", "d_type", "name_en"]
    return summary.summarise(district_tiles, group_cols).selectExpr(
        *group_cols, "n_tiles", "tests", *_MEAN_COLUMNS
    )


def region_summary(tile_years: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute test- and population-weighted means per region and worldwide.

    Tiles that match multiple features are deduplicated within each region.
    """
    matches = (
        index_features(boundaries.selectExpr("feature_id", "region_wb", "geometry"))
        .stored()
        .join(tile_years)
    )
    region_tiles = matches.selectExpr(
        "*", f"explode(array('{WORLD}', region_wb)) AS region"
    ).filter("region IS NOT NULL")
    return summary.summarise(
        summary.deduplicate_tile_matches(region_tiles, ["region"]), REGION_SLICE
    )


def summary_by_zoom(pyramid: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute test- and population-weighted country means per pyramid zoom, assigning each tile by its own corner."""
    group_cols = ["zoom", *COUNTRY_SLICE]
    return summary.summarise(
        assign_countries(pyramid, boundaries), group_cols
    ).selectExpr(*group_cols, "n_tiles", "tests", *_MEAN_COLUMNS)


def country_quarterly_series(
    tile_quarters: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Compute test- and population-weighted download, upload and latency per country and quarter.

    ``tile_quarters`` must already include population.
    """
    metrics = {
        "avg_d_mbps": "avg_d_kbps / 1000",
        "avg_u_mbps": "avg_u_kbps / 1000",
        "avg_lat_ms": "avg_lat_ms",
    }
    return (
        assign_countries(tile_quarters, boundaries)
        .groupBy(*COUNTRY_SLICE, "quarter")
        .agg(
            total("tests").alias("tests"),
            *(
                summary.test_weighted_mean(expr).alias(name)
                for name, expr in metrics.items()
            ),
            *(
                summary.population_weighted_mean(expr).alias(f"{name}_w")
                for name, expr in metrics.items()
            ),
        )
    )
