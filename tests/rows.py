"""Helpers for building small test inputs, with tile arithmetic in pure Python."""

import math
import os
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tilestats import schemas
from tilestats.operators.geometry import prepare_boundaries
from tilestats.sources.tables import table_path

_ARROW_TYPES = {
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def _arrow_type(name: str) -> pa.DataType:
    return (
        pa.list_(_arrow_type(name[len("ARRAY<") : -1]))
        if name.startswith("ARRAY<")
        else _ARROW_TYPES[name]
    )


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _arrow_type(sql_type))
        for name, sql_type in (field.split() for field in schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def write_tables(directory: Path, **tables) -> str:
    """Write the given input tables, and create an empty table for any other input missing from the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUT_TABLES.items():
        path = Path(table_path(str(directory), name))
        if name in tables or not path.exists():
            pq.write_table(arrow_table(tables.get(name, []), schema), path)
    return str(directory)


def append_input_files(directory, tables):
    """Append one Parquet file per table, with increasing file numbers and modification times."""
    directory.mkdir(exist_ok=True)
    for index, table in enumerate(tables, len(list(directory.iterdir()))):
        pq.write_table(table, directory / f"{index}.parquet")
        os.utime(directory / f"{index}.parquet", (1000 + index, 1000 + index))
    return str(directory)


def collect_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict keyed by the given columns, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (row[key[0]] if len(key) == 1 else tuple(row[name] for name in key)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def data_files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def tile_files(table_dir) -> set[Path]:
    """Return the data files in a versioned table's version directories, excluding its ledger."""
    return set(Path(table_dir).glob("version=*/**/part-*"))


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def quadkey(x: int, y: int, zoom: int = 13) -> str:
    return "".join(
        str((x >> bit & 1) + 2 * (y >> bit & 1)) for bit in reversed(range(zoom))
    )


def grid_position(key: str) -> tuple[int, int]:
    x = y = 0
    for digit in map(int, key):
        x, y = 2 * x + digit % 2, 2 * y + digit // 2
    return x, y


def point(x: float, y: float, zoom: int = 13) -> list[float]:
    """Convert tile coordinates to [longitude, latitude]."""
    return [
        360 * x / 2**zoom - 180,
        math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * y / 2**zoom)))),
    ]


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def speed_row(
    key,
    download_kbps,
    tests,
    d_type="fixed",
    year=2023,
    quarter=1,
    received_at=None,
    up=1000.0,
    latency=20.0,
):
    return (
        key,
        download_kbps,
        up,
        latency,
        tests,
        1,
        d_type,
        year,
        quarter,
        received_at or utc(year, 3 * quarter, 28),
    )


def speed_tiles(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, rows, schemas.SPEED_TILES)


def feature(feature_id, name, geometry=None, region="North", pop_est=1_000_000):
    return (
        feature_id,
        name,
        region,
        pop_est,
        1.5,
        f"{feature_id:03d}",
        "XAA",
        geometry,
    )


def boundaries(spark: SparkSession, features) -> DataFrame:
    return prepare_boundaries(create_df(spark, features, schemas.RAW_BOUNDARIES))


def source_path(d_type: str, year: int, quarter: int) -> str:
    name = f"{year}-{3 * quarter - 2:02d}-01_performance_{d_type}_tiles.parquet"
    return f"type={d_type}/year={year}/quarter={quarter}/{name}"
