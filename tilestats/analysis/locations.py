"""Speed lookups for user-supplied point locations, such as schools, clinics or customers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import MEANS, TYPES
from tilestats.functions.quadkeys import (
    column_position,
    row_position,
    tile_at,
    to_quadkey,
)
from tilestats.operators.cleaning import require_columns
from tilestats.sources.versioned import VersionedTable
from tilestats.workspace import materialize

_LOOKUP_COLUMNS = ("year", *MEANS, "tests")


def _assign_quadkeys(locations: DataFrame, zoom: int) -> DataFrame:
    """Pack each row into a ``location`` struct and add its ``quadkey``."""
    packed = require_columns(locations, ("lon", "lat")).select(
        F.struct("*").alias("location"), "lon", "lat"
    )
    has_valid_coords = F.expr("lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90")
    return (
        packed.withColumns(
            {"x": column_position("lon", zoom), "y": row_position("lat", zoom)}
        )
        .withColumns({"x": tile_at("x", zoom), "y": tile_at("y", zoom)})
        .select(
            "location",
            F.when(has_valid_coords, to_quadkey("x", "y", zoom)).alias("quadkey"),
        )
    )


def latest_speeds(table: VersionedTable, quadkeys: DataFrame) -> DataFrame:
    """Return each quadkey's latest tested year as one struct column per connection type, omitting untested quadkeys."""
    latest_exprs = (
        f"max_by(struct({', '.join(_LOOKUP_COLUMNS)}), year) FILTER (WHERE d_type = '{d_type}') AS {d_type}"
        for d_type in TYPES
    )
    return (
        table.read_matching(quadkeys)
        .filter("tests > 0")
        .groupBy("quadkey")
        .agg(*map(F.expr, latest_exprs))
    )


def look_up_speeds(locations: DataFrame, table: VersionedTable) -> DataFrame:
    """Enrich each ``lon``/``lat`` location with its tile's latest tested year, one row per connection type.

    Adds ``d_type``, ``quadkey`` (null for invalid coordinates), and ``year``, the means and ``tests`` (null if the tile
    was never tested). Input columns with these names are overwritten. The rest are preserved, with NaN and infinite
    values replaced by null. Only table files that may contain the locations' tiles are read.
    """
    keyed_locations = _assign_quadkeys(locations, table.properties["zoom"])
    # Materialize the keys and speeds so Spark knows if they fit a broadcast, and can split a skewed quadkey if not.
    lookup_keys = materialize(keyed_locations.select("quadkey").distinct())
    enriched = keyed_locations.join(
        materialize(latest_speeds(table, lookup_keys)), "quadkey", "left"
    )

    stack_args = ", ".join(f"'{d_type}', {d_type}" for d_type in TYPES)
    unpivoted = enriched.selectExpr(
        "location", "quadkey", f"stack({len(TYPES)}, {stack_args}) AS (d_type, speeds)"
    )

    def unpack_input_column(name: str, dtype: str) -> Column:
        value = F.col("location")[name]
        return (
            F.when(F.abs(value) < math.inf, value)
            if dtype in ("float", "double")
            else value
        ).alias(name)

    output_cols = {
        name.lower(): unpack_input_column(name, dtype)
        for name, dtype in locations.dtypes
    }
    output_cols |= {"d_type": "d_type", "quadkey": "quadkey"} | {
        name: f"speeds.{name}" for name in _LOOKUP_COLUMNS
    }
    return unpivoted.select(*output_cols.values())
