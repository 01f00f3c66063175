"""Prepare boundary tables and explode their geometries into rings, vertices and edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.functions.numeric import parse_integer
from tilestats.functions.projection import equal_earth


def prepare_boundaries(raw: DataFrame) -> DataFrame:
    """Build the boundary table shared by all jobs. A non-integer ``iso_n3`` fails any job that reads that column."""
    parse_error = F.expr(
        "raise_error(format_string('Feature %s: iso_n3 is not an integer: %s', feature_id, iso_n3))"
    )
    return raw.withColumn(
        "iso_n3", F.coalesce(parse_integer("iso_n3", "INT"), parse_error)
    ).selectExpr(
        "feature_id",
        "name_en AS country",
        "region_wb",
        "pop_est",
        "gdp_md_est",
        "iso_n3",
        "wb_a3",
        "geometry",
    )


def drop_geometry(features: DataFrame) -> DataFrame:
    """Drop the geometry column so that it is pruned from the scan."""
    return features.drop("geometry")


def reproject_equal_earth(features: DataFrame) -> DataFrame:
    """Reproject the geometry to Equal Earth coordinates in metres."""
    return features.withColumn("geometry", equal_earth("geometry"))


def explode_rings(features: DataFrame) -> DataFrame:
    """Return one row per ring, replacing the geometry with ``polygon_no``, ``ring_no`` and ``ring``."""
    return features.selectExpr(
        "* EXCEPT (geometry)", "posexplode(geometry) AS (polygon_no, _polygon)"
    ).selectExpr("* EXCEPT (_polygon)", "posexplode(_polygon) AS (ring_no, ring)")


def explode_vertices(features: DataFrame) -> DataFrame:
    """Return one row per vertex, with ``polygon_no``, ``ring_no``, ``vertex_no``, ``x`` and ``y``.

    Each ring's closing vertex is included.
    """
    return (
        explode_rings(features)
        .selectExpr("* EXCEPT (ring)", "posexplode(ring) AS (vertex_no, _vertex)")
        .selectExpr("* EXCEPT (_vertex)", "_vertex[0] AS x", "_vertex[1] AS y")
    )


def edges(rings: DataFrame) -> DataFrame:
    """Explode the output of :func:`explode_rings` into one row per edge, from ``(x1, y1)`` to ``(x2, y2)``."""
    num_edges = "greatest(size(ring) - 1, 0)"
    vertex_pairs = (
        f"arrays_zip(slice(ring, 1, {num_edges}), slice(ring, 2, {num_edges}))"
    )
    return rings.selectExpr(
        "* EXCEPT (ring)", f"inline({vertex_pairs}) AS (_start, _end)"
    ).selectExpr(
        "* EXCEPT (_start, _end)",
        "_start[0] AS x1",
        "_start[1] AS y1",
        "_end[0] AS x2",
        "_end[1] AS y2",
    )
