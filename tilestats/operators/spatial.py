"""Point-in-polygon joins implemented as equi-joins.

Tile corners lie on a few thousand lines of latitude. Instead of testing each tile against a polygon, each polygon is
rasterized once along those scanlines into *runs*: column ranges in one grid row that are strictly inside the feature.
Matching a tile then takes a hash lookup on its row and two integer comparisons, regardless of polygon complexity, and
the join key is not skewed even when one country contains most of the tiles.

Coordinates are treated as planar. Points on a ring or in a hole are outside the feature. A point in overlapping
features matches all of them.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import ZOOM
from tilestats.functions.quadkeys import (
    centre_key,
    column_longitude,
    row_latitude,
    row_position,
    tile_code,
    tile_column,
    tile_row,
)
from tilestats.functions.windows import FRAME_THROUGH_CURRENT_ROW, over
from tilestats.operators.geometry import drop_geometry, edges, explode_rings
from tilestats.workspace import materialize, spread

CORNER = "corner"
CENTRE = "centre"

# Number of sections per grid row. A tile is only compared with runs in its own section. Use fewer sections for large
# features, whose runs are replicated into every section they overlap, and more for layers of small features.
NUM_SECTIONS = 8


def with_grid_position(tiles: DataFrame) -> DataFrame:
    """Add grid column ``tile_x`` and row ``tile_y`` at the quadkey's zoom; both are null for an invalid key."""
    return (
        tiles.withColumn("_code", tile_code("quadkey"))
        .withColumns({"tile_x": tile_column("_code"), "tile_y": tile_row("_code")})
        .drop("_code")
    )


def locate_tiles(tiles: DataFrame) -> DataFrame:
    """Add ``zoom``, grid position, north-west corner (``lon``, ``lat``) and centre; all null for an invalid key."""
    positioned = with_grid_position(tiles).selectExpr(
        *tiles.columns,
        "IF(tile_x IS NULL, NULL, length(quadkey)) AS zoom",
        "tile_x",
        "tile_y",
    )
    return positioned.withColumns(
        {
            "lon": column_longitude("tile_x", "zoom"),
            "lat": row_latitude("tile_y", "zoom"),
            "centre_lon": column_longitude("tile_x + 0.5D", "zoom"),
            "centre_lat": row_latitude("tile_y + 0.5D", "zoom"),
        }
    )


def _interior_intervals(candidates: DataFrame, key: str, scanline: str) -> DataFrame:
    """Return the open intervals ``(_west, _east)`` where each ``scanline`` at latitude ``_lat`` is inside a feature.

    ``candidates`` must pair each scanline with every edge that intersects it; extra pairs are allowed. Sweeping east,
    each ring crossing toggles that ring's XOR tag, and the sweep is inside a polygon when only the exterior ring's tag
    is set. A tangent or collinear edge toggles nothing but still splits the interval. Intervals are clipped just
    outside the valid longitude range.
    """
    intersection_x = """CASE WHEN _lat = y2 THEN x2
                       WHEN _lat BETWEEN least(y1, y2) AND greatest(y1, y2)
                       THEN x1 + (x2 - x1) * (_lat - y1) / (y2 - y1) END"""
    events = candidates.selectExpr(
        key,
        scanline,
        "polygon_no",
        f"IF(y1 = _lat AND y2 = _lat, least(x1, x2), {intersection_x}) AS _from",
        f"IF(y1 = _lat AND y2 = _lat, greatest(x1, x2), {intersection_x}) AS _to",
        "CASE WHEN (y1 > _lat) = (y2 > _lat) THEN 0 WHEN ring_no = 0 THEN 1 ELSE xxhash64(ring_no) END AS _tag",
    )
    polygon_window = over(
        [key, scanline, "polygon_no"], ["_from"], FRAME_THROUGH_CURRENT_ROW
    )
    feature_window = over([key, scanline], ["_from"], FRAME_THROUGH_CURRENT_ROW)
    return (
        events.selectExpr("*", f"bit_xor(_tag) {polygon_window} AS _tags_on")
        .selectExpr(
            key,
            scanline,
            f"sum(int(_tags_on = 1) - int((_tags_on ^ _tag) = 1)) {feature_window} AS _polygons",
            f"max(_to) {feature_window} AS _west",
            f"lead(_from) {over([key, scanline], ['_from'])} AS _east",
        )
        .filter("_polygons > 0 AND _west < least(_east, 181) AND _east > -181")
        .selectExpr(
            key,
            scanline,
            "greatest(_west, -181) AS _west",
            "least(_east, 181) AS _east",
        )
    )


@dataclass(frozen=True)
class RunIndex:
    """Spatial index of features as runs of grid columns ``_first`` to ``_last``, keyed by grid row ``_section``."""

    runs: DataFrame
    zoom: int
    sections: int

    @classmethod
    def of(
        cls, runs: DataFrame, attributes: DataFrame, key: str, zoom: int, sections: int
    ) -> "RunIndex":
        """Build an index by exploding runs into the sections of their ``_row`` and joining the feature attributes.

        Boundary file size is a poor estimate of index size. Ending the plan with a join stops Spark from assuming the
        index is small, unless the file is a few kilobytes, so it uses runtime size to decide whether to broadcast.
        """
        first, last = (
            cls._section("_row", column, zoom, sections)
            for column in ("_first", "_last")
        )
        section_runs = runs.selectExpr(
            "* EXCEPT (_row)", f"explode(sequence({first}, {last})) AS _section"
        )
        return cls(section_runs.join(attributes, key), zoom, sections)

    @staticmethod
    def _section(row: str, column: str, zoom: int, sections: int) -> str:
        return f"{row} * {sections} + shiftright({column} * {sections}, {zoom})"

    def stored(self) -> "RunIndex":
        """Return a materialized index, for reuse across joins or to preserve the tiles' partitioning in a join."""
        return replace(self, runs=materialize(self.runs))

    def join(
        self, tiles: DataFrame, how: str = "inner", corner_of: str = "quadkey"
    ) -> DataFrame:
        """Join tiles to the runs that contain the north-west corner of the quadkey in column ``corner_of``.

        A coarser tile shares its corner with its first descendant, so any zoom up to the index zoom is supported.
        """
        zoom_error = f"raise_error('A tile is finer than the zoom {self.zoom} of the index: ' || {corner_of})"
        zoom_diff = f"({self.zoom} - length({corner_of}))"
        section = self._section("_y", "_x", self.zoom, self.sections)
        # Hash invalid quadkeys to negative join keys, which never match and avoid skew. A null key would let Spark push
        # a null check, along with the quadkey decoding, down to the raw rows.
        unmatched_key = f"bigint(hash({corner_of})) - {2**31}"
        probes = (
            tiles.withColumn("_code", tile_code(corner_of))
            .selectExpr(
                "* EXCEPT (_code)",
                f"IF(_code IS NOT NULL AND {zoom_diff} < 0, {zoom_error}, shiftleft(_code, 2 * {zoom_diff})) AS _corner",
            )
            .withColumns({"_x": tile_column("_corner"), "_y": tile_row("_corner")})
            .selectExpr(
                "* EXCEPT (_corner, _x, _y)",
                "coalesce(_x, -1) AS _column",
                f"coalesce({section}, {unmatched_key}) AS _sought",
            )
        )
        joined = probes.join(
            self.runs,
            F.expr("_sought = _section AND _column BETWEEN _first AND _last"),
            how,
        )
        return joined.drop("_column", "_sought", "_section", "_first", "_last")


def index_features(
    features: DataFrame,
    key: str = "feature_id",
    zoom: int = ZOOM,
    sections: int = NUM_SECTIONS,
) -> RunIndex:
    """Index the tile corners at ``zoom`` that are strictly inside each feature. ``key`` must be unique."""
    grid_size = 2**zoom
    # The tolerance only adds candidates; the sweep compares latitudes exactly.
    first_row = "ceil(_top - 1e-6)"
    last_row = f"least(floor(_bottom + 1e-6), {grid_size - 1})"
    candidates = (
        edges(explode_rings(spread(features.selectExpr(key, "geometry"), key)))
        .withColumns(
            {
                "_top": row_position("greatest(y1, y2)", zoom),
                "_bottom": row_position("least(y1, y2)", zoom),
            }
        )
        .selectExpr(
            "*",
            f"explode(IF({first_row} <= {last_row}, sequence({first_row}, {last_row}), NULL)) AS _row",
        )
        .withColumn("_lat", row_latitude("_row", zoom))
    )
    runs = _interior_intervals(candidates, key, "_row").selectExpr(
        key,
        "_row",
        f"greatest(floor(_west * {grid_size} / 360) + {grid_size // 2 + 1}, 0) AS _first",
        f"least(ceil(_east * {grid_size} / 360) + {grid_size // 2 - 1}, {grid_size - 1}) AS _last",
    )
    return RunIndex.of(
        runs.filter("_first <= _last"), drop_geometry(features), key, zoom, sections
    )


def join_within(
    tiles: DataFrame,
    features: DataFrame,
    how: str = "left",
    *,
    key: str = "feature_id",
    zoom: int = ZOOM,
    anchor: str = CORNER,
    sections: int = NUM_SECTIONS,
) -> DataFrame:
    """Join tiles at ``zoom`` or coarser to the attributes of every feature that contains their ``anchor`` point."""
    if anchor == CORNER:
        return index_features(features, key, zoom, sections).join(tiles, how)
    if anchor == CENTRE:
        with_centre = tiles.withColumn("_centre", centre_key("quadkey"))
        return (
            index_features(features, key, zoom + 1, sections)
            .join(with_centre, how, "_centre")
            .drop("_centre")
        )
    raise ValueError(f"Anchor must be {CORNER!r} or {CENTRE!r}, got {anchor!r}")


def join_points_within(
    points: DataFrame,
    features: DataFrame,
    how: str = "left",
    *,
    key: str = "feature_id",
    band_degrees: float = 0.05,
) -> DataFrame:
    """Join points with arbitrary ``lon`` and ``lat`` to the attributes of every feature that contains them.

    Each distinct latitude becomes a scanline, so this is most efficient for gridded points.
    """

    def to_band(lat: str) -> str:
        return f"floor(least(greatest({lat}, -90), 90) / {band_degrees}D)"

    def to_section(lon: str) -> str:
        return f"floor({lon} * {NUM_SECTIONS} / 360)"

    scanlines = (
        points.filter("lat BETWEEN -90 AND 90")
        .selectExpr("lat AS _lat", f"{to_band('lat')} AS _band")
        .distinct()
    )
    banded_edges = edges(
        explode_rings(spread(features.selectExpr(key, "geometry"), key))
    ).selectExpr(
        "*",
        f"explode(sequence({to_band('least(y1, y2)')}, {to_band('greatest(y1, y2)')})) AS _band",
    )
    # Use a sort-merge join instead of a broadcast, since neither side's size can be estimated from its files.
    candidates = banded_edges.join(scanlines.hint("merge"), "_band").filter(
        "_lat BETWEEN least(y1, y2) AND greatest(y1, y2)"
    )
    intervals = (
        _interior_intervals(candidates, key, "_lat")
        .selectExpr(
            "*",
            f"explode(sequence({to_section('_west')}, {to_section('_east')})) AS _section",
        )
        .join(drop_geometry(features), key)
    )
    join_condition = F.expr(
        f"lat = _lat AND {to_section('lon')} = _section AND lon > _west AND lon < _east"
    )
    return points.join(intervals, join_condition, how).drop(
        "_lat", "_section", "_west", "_east"
    )


def filter_named_features(boundaries: DataFrame) -> DataFrame:
    """Keep features with a non-null country. Features that share a name belong to the same country."""
    return boundaries.filter("country IS NOT NULL").selectExpr(
        "feature_id", "country", "geometry"
    )


def assign_countries(
    tiles: DataFrame, boundaries: DataFrame, anchor: str = CORNER
) -> DataFrame:
    """Add ``feature_id`` and ``country`` to tiles, returning one row per named feature that contains the tile."""
    return join_within(tiles, filter_named_features(boundaries), "inner", anchor=anchor)
