"""Quadkey ranges that cover an area.

All descendants of a tile are contiguous in sort order. A polygon's bounding box is therefore covered with a few tiles
of comparable size, each of which maps to one key range. Polygons are covered separately, so that a country with remote
islands, or one that crosses the antimeridian, does not also cover the ocean in between.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import ZOOM
from tilestats.functions.quadkeys import column_position, row_position, to_quadkey

# A covering tile spans more than 1/8 and at most 1/4 of the bounding box, so a box needs at most 9 x 9 tiles.
_EXTRA_ZOOM_LEVELS = 3


def covering_ranges(features: DataFrame, zoom: int = ZOOM) -> DataFrame:
    """Return ``low`` to ``high`` key ranges covering every tile at ``zoom`` or coarser whose corner is in a feature.

    Ranges also include other keys and may overlap. Features without geometry produce no ranges.
    """
    exterior_rings = features.selectExpr("explode(geometry) AS polygon").selectExpr(
        "get(polygon, 0) AS ring"
    )
    coordinates = exterior_rings.filter("size(ring) > 0").selectExpr(
        "transform(ring, vertex -> vertex[0]) AS lons",
        "transform(ring, vertex -> vertex[1]) AS lats",
    )
    # The tolerance includes corners that fall just outside because of floating-point error.
    bounds = {
        "west": column_position("array_min(lons)", zoom),
        "east": column_position("array_max(lons)", zoom) + 1e-6,
        "north": row_position("array_max(lats)", zoom),
        "south": row_position("array_min(lats)", zoom) + 1e-6,
    }
    first, last = F.lit(0), F.lit(2**zoom - 1)
    bboxes = coordinates.select(
        *(
            F.floor(F.least(F.greatest(pos, first), last)).alias(side)
            for side, pos in bounds.items()
        )
    )
    levels_expr = f"greatest(length(bin(greatest(east - west, south - north))) - {_EXTRA_ZOOM_LEVELS}, 0) AS levels"
    tiles = (
        bboxes.selectExpr("*", levels_expr)
        .selectExpr("*", "shiftleft(1L, levels) AS side")
        .selectExpr("*", "explode(sequence(west - west % side, east, side)) AS x")
        .selectExpr("*", "explode(sequence(north - north % side, south, side)) AS y")
        .select(
            F.left(to_quadkey("x", "y", zoom), zoom - F.col("levels")).alias("tile")
        )
    )
    # A coarser tile shares its corner with its zero-padded key and sorts just before it, so trim trailing zeros.
    return tiles.selectExpr(
        "trim(TRAILING '0' FROM tile) AS low", f"rpad(tile, {zoom}, '3') AS high"
    )
