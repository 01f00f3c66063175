"""Nearest-boundary search within a radius, implemented as an equi-join on grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.functions.windows import over
from tilestats.operators.geometry import drop_geometry, edges, explode_rings
from tilestats.workspace import spread

# Distances that differ by less than this many degrees are treated as equal.
TOLERANCE = 1e-9


def _explode_cell_range(start: str, end: str, cell_size: float) -> str:
    """Build SQL that explodes the cell indices between two coordinates, each clamped to [-180, 180]."""
    first, last = (
        f"floor(least(greatest({degrees}, -180), 180) / {cell_size}D)"
        for degrees in (start, end)
    )
    return f"explode(sequence({first}, {last}))"


def _edges_by_cell(features: DataFrame, key: str, cell_size: float) -> DataFrame:
    """Return one row for each edge and square grid cell ``(_cell_x, _cell_y)`` that it intersects."""

    def lon_at(lat: str, fallback_lon: str) -> str:
        clamped_lat = f"least(greatest({lat}, _cell_y * {cell_size}D), (_cell_y + 1) * {cell_size}D)"
        return f"IF(y1 = y2, {fallback_lon}, x1 + (x2 - x1) * ({clamped_lat} - y1) / (y2 - y1))"

    return (
        edges(explode_rings(spread(features.selectExpr(key, "geometry"), key)))
        .selectExpr(
            key,
            "x1",
            "y1",
            "x2",
            "y2",
            f"{_explode_cell_range('y1', 'y2', cell_size)} AS _cell_y",
        )
        .selectExpr(
            "*",
            f"{_explode_cell_range(lon_at('y1', 'x1'), lon_at('y2', 'x2'), cell_size)} AS _cell_x",
        )
    )


def nearest_feature(
    points: DataFrame,
    features: DataFrame,
    radius: float,
    point_key: str = "quadkey",
    key: str = "feature_id",
) -> DataFrame:
    """For each point, return the attributes of the feature with the nearest boundary and the planar ``distance_deg``.

    ``points`` must have ``lon``, ``lat`` and a unique ``point_key``. Ties are broken by the lowest ``key``. Points with
    no ring within ``radius`` degrees are kept, with nulls. Each point is compared only with edges in nearby cells.
    """
    if radius <= 0:
        raise ValueError(f"The radius must be positive, got {radius}")

    def explode_nearby_cells(coordinate: str) -> str:
        search_radius = radius + TOLERANCE
        return _explode_cell_range(
            f"{coordinate} - {search_radius}D",
            f"{coordinate} + {search_radius}D",
            radius,
        )

    point_cells = points.selectExpr(
        point_key, "lon", "lat", f"{explode_nearby_cells('lon')} AS _cell_x"
    ).selectExpr("*", f"{explode_nearby_cells('lat')} AS _cell_y")
    # Force a sort-merge join: the edge count cannot be estimated from the boundary file size, so a broadcast is unsafe.
    candidates = point_cells.join(
        _edges_by_cell(features, key, radius).hint("merge"),
        ["_cell_x", "_cell_y"],
        "left",
    )
    projection = "try_divide((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1), (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"
    distances = (
        candidates.selectExpr("*", f"least(greatest({projection}, 0), 1) AS _along")
        .groupBy(point_key, key)
        .agg(
            F.expr(
                "min(hypot(x1 + _along * (x2 - x1) - lon, y1 + _along * (y2 - y1) - lat)) AS _distance"
            )
        )
    )
    is_nearest = f"_distance <= {radius}D AND _distance <= _least + {TOLERANCE}D"
    nearest = (
        distances.selectExpr("*", f"min(_distance) {over([point_key])} AS _least")
        .groupBy(point_key)
        .agg(
            F.expr(
                f"min(struct({key}, _distance)) FILTER (WHERE {is_nearest}) AS _winner"
            )
        )
        .selectExpr(
            point_key,
            f"_winner.{key}",
            f"IF(_winner._distance < {TOLERANCE}D, 0D, _winner._distance) AS distance_deg",
        )
    )
    attributes = drop_geometry(features)
    return nearest.join(attributes, key, "left").selectExpr(
        point_key, *attributes.columns, "distance_deg"
    )
