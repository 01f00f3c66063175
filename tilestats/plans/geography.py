"""Jobs that prepare boundary and population data and spatially join tiles to it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilestats.analysis import placement
from tilestats.defaults import ZOOM
from tilestats.filesystem import Folder
from tilestats.functions.numeric import total
from tilestats.operators import geometry, population, spatial
from tilestats.plans.inputs import Inputs
from tilestats.sources import population as stored_population
from tilestats.sources.boundaries import as_layer, scan_layer
from tilestats.sources.feature_collection import scan_feature_collection
from tilestats.sources.geojson import parse_features
from tilestats.sources.map_sheets import SHEET_BYTES, write_sheets
from tilestats.sources.partitions import QUARANTINE, write_with_quarantine
from tilestats.sources.tables import Tables, read_table, store_table, table_path
from tilestats.workspace import output_path, spread

log = logging.getLogger(__name__)

POPULATION_MAP_ZOOM = 9


def prepare_boundaries(
    spark: SparkSession, data_dir: Tables, target: str | None = None
) -> DataFrame:
    """Write the boundary table shared by all jobs and return its non-geometry columns."""
    boundaries_df = store_table(
        Inputs(spark, data_dir).boundaries(), output_path(spark, target, "boundaries")
    )
    return geometry.drop_geometry(boundaries_df)


def load_geojson_features(
    spark: SparkSession, data_dir: Tables, target: str | None = None
) -> DataFrame:
    """Write valid districts to a typed boundary table and quarantine invalid ones with their raw GeoJSON."""
    raw_df = spread(read_table(spark, data_dir, "district_features"), "district_id")
    parsed_df = parse_features(raw_df).withColumn(
        "geojson", F.expr("IF(status = 'ok', NULL, geojson)")
    )
    return write_with_quarantine(
        parsed_df, output_path(spark, target, "districts"), "status"
    ).drop("geojson")


def import_feature_collection(
    spark: SparkSession, collection: str, target: str | None = None
) -> DataFrame:
    """Import a GeoJSON file of any size into a boundary table, quarantining invalid features.

    ``feature_id`` is the feature's position in the file and is the tiebreaker in reports. Nothing is written unless
    the whole file is readable. Given a directory or glob pattern, the matching files are read in path order.
    """
    target = output_path(spark, target, "imported_layer")
    features_df = write_with_quarantine(
        scan_feature_collection(spark, collection), target, "status"
    )
    if invalid_count := features_df.filter("status != 'ok'").count():
        log.warning(
            "%d features are unusable; see %s/lot=%s", invalid_count, target, QUARANTINE
        )
    return features_df.drop("geojson")


def export_feature_collections(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    layer: str | None = None,
    sheet_bytes: int = SHEET_BYTES,
    gzip: bool = False,
) -> DataFrame:
    """Export a boundary layer of any size as FeatureCollection files that GIS tools can open, and read them back.

    ``target`` must be a new path. Feature order is preserved, and invalid features are written without a geometry.
    """
    target = output_path(spark, target, "sheets")
    features_df = (
        scan_layer(spark, layer)
        if layer
        else as_layer(read_table(spark, data_dir, "district_features"))
    )
    log.info(
        "Wrote %d files to %s",
        len(write_sheets(features_df, target, sheet_bytes, gzip)),
        target,
    )
    return scan_feature_collection(spark, target).drop("geojson")


def reproject_equal_earth(
    spark: SparkSession, data_dir: Tables, target: str | None = None
) -> DataFrame:
    """Reproject the boundary table to Equal Earth metres for equal-area maps, write it, and return its vertices."""
    projected_df = geometry.reproject_equal_earth(
        spread(Inputs(spark, data_dir).boundaries(), "feature_id")
    )
    stored_df = store_table(
        projected_df, output_path(spark, target, "equal_earth_boundaries")
    )
    return geometry.explode_vertices(stored_df.selectExpr("feature_id", "geometry"))


def population_to_tiles(
    spark: SparkSession, data_dir: Tables, target: str | None = None, zoom: int = ZOOM
) -> DataFrame:
    """Aggregate the population grid by tile, write the result, and log the number of invalid cells dropped."""
    cells_df = read_table(spark, data_dir, "population_cells")
    tiles_df = store_table(
        population.population_to_tiles(cells_df, zoom),
        output_path(spark, target, "population"),
        "gzip",
    )
    cell_count = cells_df.count()
    dropped_count = cell_count - tiles_df.agg(total("n_cells")).first()[0]
    log.log(
        logging.WARNING if dropped_count else logging.INFO,
        "Dropped %d of %d population cells",
        dropped_count,
        cell_count,
    )
    return tiles_df


def population_rollup(
    spark: SparkSession, data_dir: Tables, zoom: int = POPULATION_MAP_ZOOM
) -> DataFrame:
    """Roll up population to a lower zoom level for maps, filling null populations with 0."""
    return population.rollup_population(
        Inputs(spark, data_dir).population(), zoom
    ).fillna(0, ["pop_2020"])


def refresh_population(
    spark: SparkSession, data_dir: Tables, target: str | None = None
) -> DataFrame:
    """Upsert the current population grid into the stored population table and return the outcome for each tile."""
    inputs = Inputs(spark, data_dir)
    return stored_population.refresh_population(
        output_path(spark, target, "refreshed_population"),
        update=population.population_to_tiles(inputs.table("population_cells")),
        edition=Folder(spark, table_path(data_dir, "population_cells")).signature(),
        initial=inputs.population(),
    )


def locate_tiles(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute the grid position and the corner and centre coordinates of each source tile with measurements."""
    return spatial.locate_tiles(
        placement.distinct_tiles(Inputs(spark, data_dir).tiles(), zoom=None)
    )


def assign_tiles_to_countries(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Build the lookup table that maps tiles to the boundary features containing them."""
    inputs = Inputs(spark, data_dir)
    return placement.assign_tiles_to_countries(
        inputs.tiles(), inputs.population(), inputs.boundaries()
    )


def placement_audit(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Count the tiles, tests and population dropped or double-counted by the spatial join to countries."""
    inputs = Inputs(spark, data_dir, tile_years)
    return placement.placement_audit(inputs.tile_years(), inputs.boundaries())


def anchor_sensitivity(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Compare country means when tiles are assigned by corner versus by centre."""
    inputs = Inputs(spark, data_dir, tile_years)
    return placement.anchor_sensitivity(inputs.tile_years(), inputs.boundaries())


def border_tile_shares(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Allocate populated tiles to features in proportion to overlap area."""
    inputs = Inputs(spark, data_dir)
    return placement.border_tile_shares(inputs.population(), inputs.boundaries())


def nearest_country_offshore(
    spark: SparkSession, data_dir: Tables, radius: float = placement.OFFSHORE_DEGREES
) -> DataFrame:
    """Find the nearest country for unmatched coastal, lake and border tiles."""
    inputs = Inputs(spark, data_dir)
    return placement.nearest_country_offshore(
        inputs.tiles(), inputs.boundaries(), radius
    )


def country_population(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Sum tile population by country and compare it with the estimate in the boundary file."""
    inputs = Inputs(spark, data_dir)
    return placement.country_population(inputs.population(), inputs.boundaries())


def misplaced_population(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute the population each country gains or loses when grid cells are assigned by their tile's corner."""
    inputs = Inputs(spark, data_dir)
    return placement.misplaced_population(
        inputs.table("population_cells"), inputs.boundaries()
    )


def area_weighted_summary(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Compute test- and population-weighted country means, allocating border and coastal tiles by area."""
    inputs = Inputs(spark, data_dir, tile_years)
    return placement.area_weighted_summary(inputs.tile_years(), inputs.boundaries())
