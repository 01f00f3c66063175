"""Parse and validate GeoJSON boundary layers with Spark's built-in JSON functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.functions.numeric import finite_or_null, parse_integer, parse_number
from tilestats.schemas import GEOMETRY

PROPERTIES = ("name_en", "region_wb", "pop_est", "gdp_md_est", "iso_n3", "wb_a3")

_POLYGON_TYPE = "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_IS_POSITION = (
    "size(position) >= 2 AND forall(position, number -> abs(number) < double('inf'))"
)
_IS_CLOSED = "slice(get(ring, 0), 1, 2) = slice(try_element_at(ring, -1), 1, 2)"
_IS_RING = (
    f"size(ring) >= 4 AND {_IS_CLOSED} AND forall(ring, position -> {_IS_POSITION})"
)
_IS_VALID_GEOMETRY = f"size(_parts) > 0 AND forall(_parts, part -> size(part) > 0 AND forall(part, ring -> {_IS_RING}))"
_GEOMETRY_2D = "transform(_parts, part -> transform(part, ring -> transform(ring, position -> slice(position, 1, 2))))"


def _parse_json(json_expr: str, schema: str) -> Column:
    return F.from_json(F.expr(json_expr), schema, _STRICT_JSON_OPTIONS)


def parse_features(df: DataFrame, column: str = "geojson") -> DataFrame:
    """Add ``status``, the boundary attributes and ``geometry`` from a column that holds one Feature per row.

    The status is ``bad_json`` unless the text is one complete JSON object, ``ok`` for a Polygon or MultiPolygon of
    closed rings, and ``bad_geometry`` otherwise. Only ``ok`` rows get a geometry, with Z coordinates dropped.
    """
    # from_json ignores anything after the first value. Append a sentinel that the text cannot contain: it is the
    # second element only if the text was exactly one value.
    with_sentinel = f"""concat('[', {column}, ',{{"seal":"', md5({column}), '"}}]')"""
    is_single_object = f"size(_values) = 2 AND get(_values, 0) IS NOT NULL AND get(_values, 1).seal = md5({column})"
    # Parse each member from the full text with its own schema, so string-encoded JSON is never taken for nested JSON.
    property_fields = ", ".join(f"{name.upper()}: STRING" for name in PROPERTIES)
    members_schema = (
        f"properties STRUCT<{property_fields}>, geometry STRUCT<type: STRING>"
    )

    def parse_coordinates(data_type: str) -> Column:
        return _parse_json("_feature", f"geometry STRUCT<coordinates: {data_type}>")[
            "geometry"
        ]["coordinates"]

    geometry_type = F.col("_members.geometry.type")
    single_polygon = F.array(parse_coordinates(_POLYGON_TYPE))
    polygons = F.when(
        geometry_type == "MultiPolygon", parse_coordinates(GEOMETRY)
    ).when(geometry_type == "Polygon", single_polygon)
    parsed = (
        df.withColumn(
            "_values", _parse_json(with_sentinel, "ARRAY<STRUCT<seal: STRING>>")
        )
        .selectExpr("*", f"IF({is_single_object}, {column}, NULL) AS _feature")
        .withColumn("_members", _parse_json("_feature", members_schema))
        .withColumns({"_properties": F.col("_members.properties"), "_parts": polygons})
        .withColumn("_gdp", parse_number("_properties.GDP_MD_EST"))
        .selectExpr(
            "*",
            f"CASE WHEN _feature IS NULL THEN 'bad_json' WHEN {_IS_VALID_GEOMETRY} THEN 'ok' ELSE 'bad_geometry' END AS status",
        )
    )
    return parsed.select(
        *df.columns,
        "status",
        F.expr("_properties.NAME_EN AS name_en"),
        F.expr("_properties.REGION_WB AS region_wb"),
        parse_integer("_properties.POP_EST").alias("pop_est"),
        finite_or_null("_gdp").alias("gdp_md_est"),
        parse_integer("_properties.ISO_N3", "INT").alias("iso_n3"),
        F.expr("_properties.WB_A3 AS wb_a3"),
        F.expr(f"IF(status = 'ok', {_GEOMETRY_2D}, NULL) AS geometry"),
    )
