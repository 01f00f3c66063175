"""Clean, aggregate, join and upsert per-tile population data."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import ZOOM, validate_zoom
from tilestats.functions.numeric import finite_or_null
from tilestats.functions.quadkeys import (
    MAX_ZOOM,
    column_position,
    parent_tile,
    row_position,
    tile_at,
    to_quadkey,
)


def clean_population(population: DataFrame) -> DataFrame:
    """Select ``quadkey`` and ``pop_2020``, replacing NaN and infinite values with null."""
    return population.select("quadkey", finite_or_null("pop_2020").alias("pop_2020"))


@lru_cache(maxsize=4)
def population_edition(population: DataFrame) -> str:
    """Return a content hash of a population table, independent of its storage location and layout."""
    non_null = clean_population(population).filter("pop_2020 IS NOT NULL")
    # Casting to single precision hides floating-point differences caused by the summation order of grid cells.
    return non_null.selectExpr(
        "concat_ws('-', count(*), hex(bit_xor(xxhash64(quadkey, float(pop_2020)))))"
    ).first()[0]


def filter_inhabited_tiles(population: DataFrame) -> DataFrame:
    """Keep tiles with a known, positive population."""
    return clean_population(population).filter("pop_2020 > 0")


def filter_valid_cells(cells: DataFrame) -> DataFrame:
    """Keep grid cells with valid coordinates and a finite, non-negative population. Negative values mean no data."""
    return cells.filter(
        "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND pop >= 0 AND pop < double('inf')"
    )


def population_to_tiles(cells: DataFrame, zoom: int = ZOOM) -> DataFrame:
    """Aggregate the valid cells of a ``lon, lat, pop`` grid into tiles: ``quadkey``, ``pop_2020`` and ``n_cells``."""
    validate_zoom(zoom, MAX_ZOOM)
    return (
        filter_valid_cells(cells)
        .withColumns(
            {"_x": column_position("lon", zoom), "_y": row_position("lat", zoom)}
        )
        .groupBy(
            tile_at("_x", zoom).alias("_column"), tile_at("_y", zoom).alias("_row")
        )
        .agg(F.expr("sum(pop) AS pop_2020"), F.expr("count(*) AS n_cells"))
        .select(
            to_quadkey("_column", "_row", zoom).alias("quadkey"), "pop_2020", "n_cells"
        )
    )


def rollup_population(population: DataFrame, zoom: int) -> DataFrame:
    """Roll up population to coarser tiles: ``quadkey``, ``pop_2020`` (null if all inputs are null) and ``n_tiles``."""
    return (
        clean_population(population)
        .groupBy(parent_tile("quadkey", validate_zoom(zoom)).alias("quadkey"))
        .agg(F.expr("sum(pop_2020) AS pop_2020"), F.expr("count(*) AS n_tiles"))
    )


def attach_population(
    tiles: DataFrame, population: DataFrame, zoom: int = ZOOM
) -> DataFrame:
    """Left-join ``pop_2020`` onto tiles at ``zoom``, null where unknown. Tiles only in ``population`` are not added."""
    if validate_zoom(zoom) < ZOOM:
        population = rollup_population(population, zoom)
    return tiles.join(clean_population(population), "quadkey", "left").selectExpr(
        *tiles.columns, "pop_2020"
    )


def upsert_population(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by quadkey.

    Return every tile from either table with its ``action`` (inserted, updated or kept), resulting ``pop_2020`` and
    ``old_pop_2020``.
    """
    target = clean_population(existing).selectExpr(
        "quadkey", "pop_2020 AS old_pop_2020", "true AS _stored"
    )
    source = updates.selectExpr("quadkey", "pop_2020", "true AS _offered")
    return target.join(source, "quadkey", "full").selectExpr(
        "quadkey",
        "CASE WHEN _stored AND _offered THEN 'updated' WHEN _offered THEN 'inserted' ELSE 'kept' END AS action",
        "IF(_offered, pop_2020, old_pop_2020) AS pop_2020",
        "old_pop_2020",
    )
