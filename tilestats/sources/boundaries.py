"""Read boundary layers from Parquet or GeoJSON, and write them as GeoJSON."""

from pyspark.sql import DataFrame, SparkSession

from tilestats.functions.numeric import parse_integer
from tilestats.operators.geometry import prepare_boundaries
from tilestats.operators.ordering import with_position
from tilestats.sources.feature_collection import scan_feature_collection
from tilestats.sources.geojson import PROPERTIES, parse_features
from tilestats.sources.tables import require_managed_table
from tilestats.workspace import materialize, spread

_COLLECTION_EXTENSIONS = (".geojson", ".json")
_SEQUENCE_EXTENSIONS = (".geojsonl", ".ndjson", ".jsonl")


def _scan_source(spark: SparkSession, path: str) -> DataFrame:
    """Return a Parquet table as is, a parsed FeatureCollection, or raw GeoJSON lines indexed by ``district_id``."""
    uncompressed_path = path.removesuffix(".gz")
    if uncompressed_path.endswith(_COLLECTION_EXTENSIONS):
        return scan_feature_collection(spark, path)
    if uncompressed_path.endswith(_SEQUENCE_EXTENSIONS):
        sort_key = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS place"
        lines = (
            spark.read.text(path)
            .filter("trim(value) != ''")
            .selectExpr("0 AS layer", sort_key, "value AS geojson")
        )
        numbered = with_position(materialize(lines), ["layer"], ["place"])
        return numbered.selectExpr("position - 1 AS district_id", "geojson")
    return spark.read.parquet(path)


def as_layer(source: DataFrame) -> DataFrame:
    """Normalise GeoJSON strings or any boundary table to ``district_id``, ``status``, properties and ``geometry``."""
    layer = source.withColumnsRenamed(
        {"feature_id": "district_id", "country": "name_en"}
    )
    if "geometry" not in layer.columns:
        return materialize(parse_features(spread(layer, "district_id")).drop("geojson"))
    if "status" not in layer.columns:
        layer = layer.selectExpr(
            "*", "IF(geometry IS NULL, 'bad_geometry', 'ok') AS status"
        )
    typed = layer.withColumn("iso_n3", parse_integer("string(iso_n3)", "INT"))
    return typed.select("district_id", "status", *PROPERTIES, "geometry")


def scan_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read any source supported by :func:`scan_boundaries` and normalise it with :func:`as_layer`."""
    return as_layer(_scan_source(spark, path))


def layer_to_boundaries(layer: DataFrame) -> DataFrame:
    """Convert a layer to the prepared boundary table schema."""
    return layer.drop("status").withColumnsRenamed(
        {"district_id": "feature_id", "name_en": "country"}
    )


def scan_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Load the prepared boundary table from a raw table, a stored job output or GeoJSON.

    A ``.geojson`` or ``.json`` file holds one FeatureCollection, and a ``.geojsonl`` file holds one Feature per line.
    Both formats are read in parallel and support ``.gz`` files and glob patterns. ``feature_id`` is the feature's
    position in the input, and invalid geometries are read as null.
    """
    source = _scan_source(spark, path)
    is_raw = {"feature_id", "name_en"} <= set(
        source.columns
    ) and "status" not in source.columns
    return (
        prepare_boundaries(source) if is_raw else layer_to_boundaries(as_layer(source))
    )


def store_geojson(features: DataFrame, path: str) -> DataFrame:
    """Write a directory of newline-delimited UTF-8 GeoJSON Features, then read it back and return the rows.

    Each row's ``geometry`` is written as a MultiPolygon and its other columns, including nulls, as properties. Any
    existing layer in the directory is overwritten.
    """
    require_managed_table(features.sparkSession, path)
    properties = ", ".join(name for name in features.columns if name != "geometry")
    nested = features.selectExpr(
        "'Feature' AS type",
        f"struct({properties}) AS properties",
        "struct('MultiPolygon' AS type, geometry AS coordinates) AS geometry",
    )
    nested.write.json(path, mode="overwrite", ignoreNullFields=False)
    stored = features.sparkSession.read.schema(nested.schema).json(
        path, mode="FAILFAST"
    )
    return stored.selectExpr("properties.*", "geometry.coordinates AS geometry")
