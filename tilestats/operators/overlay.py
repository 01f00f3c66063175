"""Compute the fraction of each tile's area that lies inside each feature.

No polygon clipping is needed. By Green's theorem, a boundary segment contributes to its own tile the signed area
between itself and the tile's east side, and to every tile farther east in the row a strip of its full height. Edges
are therefore split at tile borders, the segments are aggregated per tile, and a running sum along each row gives the
coverage of the tiles in between. The cost scales with boundary length rather than enclosed area.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import ZOOM
from tilestats.functions.quadkeys import row_latitude, row_position
from tilestats.functions.windows import FRAME_THROUGH_CURRENT_ROW, over
from tilestats.operators.geometry import drop_geometry, edges, explode_rings
from tilestats.operators.spatial import RunIndex
from tilestats.workspace import spread

# Smaller overlaps are discarded as slivers.
MIN_SHARE = 1e-4

# Every border tile is a separate run, so rows are split into more sections than for a point-in-polygon join.
_NUM_SECTIONS = 32


def _oriented_edges(features: DataFrame, key: str) -> DataFrame:
    """Return non-horizontal edges with ``_sense``: 1 if the feature lies to their left, -1 if to their right."""
    orientation = (
        f"sign(sum((x1 - x2) * (y1 + y2)) {over([key, 'polygon_no', 'ring_no'])})"
    )
    geometries = spread(features.selectExpr(key, "geometry"), key)
    return (
        edges(explode_rings(geometries))
        .selectExpr("*", f"{orientation} * IF(ring_no = 0, 1, -1) AS _sense")
        .filter("y1 != y2")
    )


def _split_edges_by_row(oriented_edges: DataFrame, key: str, zoom: int) -> DataFrame:
    """Split edges at tile row borders.

    Each segment spans column positions ``_left`` to ``_right`` and has a signed ``_height`` measured in rows.
    """

    def column_at(lat: str) -> str:
        return f"(x1 + (x2 - x1) * ({lat} - y1) / (y2 - y1) + 180) / 360 * {2**zoom}"

    return (
        oriented_edges.withColumns(
            {
                "_top": row_position("greatest(y1, y2)", zoom),
                "_bottom": row_position("least(y1, y2)", zoom),
            }
        )
        .selectExpr("*", "explode(sequence(floor(_top), floor(_bottom))) AS _row")
        .filter(f"_row BETWEEN 0 AND {2**zoom - 1}")
        .withColumns(
            {
                "_north": row_latitude("_row", zoom),
                "_south": row_latitude("_row + 1", zoom),
            }
        )
        .selectExpr(
            "*",
            "least(greatest(y1, _south), _north) AS _y1",
            "least(greatest(y2, _south), _north) AS _y2",
        )
        .selectExpr(
            key,
            "_row",
            f"least({column_at('_y1')}, {column_at('_y2')}) AS _left",
            f"greatest({column_at('_y1')}, {column_at('_y2')}) AS _right",
            "_sense * (_y1 - _y2) / (_north - _south) AS _height",
        )
    )


def _border_tiles(segments: DataFrame, key: str, zoom: int) -> DataFrame:
    """Aggregate segments for each tile that a boundary crosses.

    ``_height`` is the signed coverage added to tiles farther east; the tile itself gets ``_height - _lacks``.
    """
    # Clamp out-of-bounds positions to one sentinel column on either side of the grid.
    first, last = (
        f"floor(least(greatest({end}, -1), {2**zoom}))" for end in ("_left", "_right")
    )
    west = f"IF(_column = {first}, _left, _column)"
    east = f"IF(_column = {last}, _right, _column + 1)"
    height = f"_height * coalesce(try_divide({east} - {west}, _right - _left), 1)"
    return (
        segments.selectExpr(
            "*", f"explode(IF(_height = 0, NULL, sequence({first}, {last}))) AS _column"
        )
        .groupBy(key, "_row", "_column")
        .agg(
            F.expr(f"sum({height}) AS _height"),
            F.expr(f"sum({height} * (({west} + {east}) / 2 - _column)) AS _lacks"),
        )
    )


def join_area_shares(
    tiles: DataFrame,
    features: DataFrame,
    key: str = "feature_id",
    zoom: int = ZOOM,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Join tiles at exactly ``zoom`` to each feature covering at least ``min_share`` of their area, adding ``share``.

    Rings may have either winding order. Within a feature, rings must not cross and polygons must not overlap.
    """
    border_tiles = _border_tiles(
        _split_edges_by_row(_oriented_edges(features, key), key, zoom), key, zoom
    )
    runs = (
        border_tiles.selectExpr(
            "*",
            f"sum(_height) {over([key, '_row'], ['_column'], FRAME_THROUGH_CURRENT_ROW)} AS _covered",
            f"lead(_column, 1, _column) {over([key, '_row'], ['_column'])} AS _next",
        )
        .selectExpr(
            key,
            "_row",
            "stack(2, _column, _column, _covered - _lacks, _column + 1, _next - 1, _covered) AS (_first, _last, share)",
        )
        .selectExpr(
            key,
            "_row",
            "greatest(_first, 0) AS _first",
            f"least(_last, {2**zoom - 1}) AS _last",
            "IF(share > 1 - 1e-9, 1D, share) AS share",
        )
        .filter(f"_first <= _last AND share >= {min_share}D")
    )
    return RunIndex.of(runs, drop_geometry(features), key, zoom, _NUM_SECTIONS).join(
        tiles
    )
