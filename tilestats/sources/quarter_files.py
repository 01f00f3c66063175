"""Readers and writers for the two directory layouts of quarterly tile files.

The publisher uses Hive-style partitions such as ``type=fixed/year=2023/quarter=2/``. A download directory is flat, with
file names such as ``2023-04-01_performance_fixed_tiles.parquet``. In both layouts, type, year and quarter come from the
path and are not stored in the files.
"""

import logging
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilestats import schemas
from tilestats.defaults import (
    MEASURES,
    QUARTER,
    QUARTERS,
    TYPES,
    YEARS,
    checked_types,
    checked_years,
)
from tilestats.filesystem import Folder
from tilestats.operators.cleaning import coerce_numeric
from tilestats.operators.slices import filter_slices
from tilestats.sources.partitions import cluster_for_write, scan_partitions

log = logging.getLogger(__name__)

# File name template. Arguments: year, first month of the quarter, connection type.
FILE_NAME = "%04d-%02d-01_performance_%s_tiles.parquet"
FILE_NAME_SQL = f"format_string('{FILE_NAME}', year, 3 * quarter - 2, d_type)"

_FILE_PATH_PATTERN = r".*/([0-9]{4})-([0-9]{2})-01_performance_([a-z]+)_tiles\.parquet"
_DATA_COLUMNS = ("quadkey", *MEASURES)


def file_name(d_type: str, year: int, quarter: int) -> str:
    """Return the published file name for a quarter."""
    return FILE_NAME % (year, 3 * quarter - 2, d_type)


def expected_quarters(
    years: str | Iterable[int], types: str | Iterable[str]
) -> list[tuple[str, int, int]]:
    """Return every ``(d_type, year, quarter)`` combination for the given years and types."""
    return list(product(checked_types(types), checked_years(years), QUARTERS))


def warn_skipped_quarters(quarters: list[tuple[str, int, int]]) -> None:
    """Log a warning listing any missing ``(d_type, year, quarter)`` combinations that a job skipped."""
    if quarters:
        log.warning(
            "Absent quarters are skipped: %s",
            ", ".join("{} {} Q{}".format(*item) for item in quarters),
        )


def write_partitioned_tiles(tiles: DataFrame, root: str) -> None:
    """Write tiles to a new directory in the publisher's partitioned layout."""
    keys = ("type", "year", "quarter")
    cluster_for_write(
        tiles.selectExpr(*_DATA_COLUMNS, "d_type AS type", "year", "quarter"), keys
    ).write.parquet(root, partitionBy=list(keys))


def scan_partitioned_tiles(
    spark: SparkSession,
    root: str,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
    schema: str = schemas.TILE_FILE,
) -> DataFrame:
    """Read tiles from the partitioned layout and cast measures to numbers. Other years and types are pruned."""
    raw_df = scan_partitions(
        spark, root, f"type STRING, year INT, quarter INT, {schema}"
    )
    return coerce_numeric(
        filter_slices(raw_df.withColumnRenamed("type", "d_type"), years, types)
    )


def write_quarter_files(tiles: DataFrame, path: str) -> None:
    """Write one Parquet dataset per quarter to a flat directory. Fails if a quarter already exists."""
    folder = Folder(tiles.sparkSession, path)
    clustered_df = cluster_for_write(
        tiles.selectExpr(*_DATA_COLUMNS, *QUARTER), QUARTER
    )
    with folder.draft() as staging_dir:
        clustered_df.write.parquet(f"{path}/{staging_dir}", partitionBy=list(QUARTER))
        for partition in folder.descendants(staging_dir, len(QUARTER)):
            d_type, year, quarter = (
                segment.partition("=")[2] for segment in partition.split("/")
            )
            folder.rename(
                f"{staging_dir}/{partition}", file_name(d_type, int(year), int(quarter))
            )


def list_quarter_files(
    spark: SparkSession,
    path: str,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
) -> DataFrame:
    """List the files expected in a flat directory, with ``status`` set to ``read`` if present, else ``skipped``."""
    existing = set(Folder(spark, path).names())
    rows = [
        {"file_name": file_name(*quarter), **dict(zip(QUARTER, quarter))}
        for quarter in expected_quarters(years, types)
    ]
    listing = [
        {**row, "status": "read" if row["file_name"] in existing else "skipped"}
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(listing),
        "file_name STRING, d_type STRING, year INT, quarter INT, status STRING",
    )


def scan_quarter_files(
    spark: SparkSession,
    path: str,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
    schema: str = schemas.TILE_FILE,
) -> DataFrame:
    """Read tiles from a flat directory of Parquet files or datasets and cast measures to numbers.

    Missing quarters are logged and skipped. A missing directory or an unreadable file raises an error.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(path)
    existing = set(folder.names())
    expected = expected_quarters(years, types)
    warn_skipped_quarters(
        [quarter for quarter in expected if file_name(*quarter) not in existing]
    )

    paths = [
        f"{path}/{name}"
        for quarter in expected
        if (name := file_name(*quarter)) in existing
    ]
    raw_df = (
        spark.read.schema(schema).option("ignoreCorruptFiles", False).parquet(*paths)
    )

    def extract_group(group: int) -> str:
        return f"regexp_extract(_metadata.file_path, r'{_FILE_PATH_PATTERN}', {group})"

    # Parse names once per file. The broadcast is no larger than the file listing Spark already holds for the scan.
    files_df = spark.read.format("binaryFile").load(paths)
    quarters_df = files_df.selectExpr(
        "_metadata.file_path AS _path",
        f"{extract_group(3)} AS d_type",
        f"int({extract_group(1)}) AS year",
        f"int(int({extract_group(2)}) DIV 3 + 1) AS quarter",
    )
    joined_df = raw_df.selectExpr("*", "_metadata.file_path AS _path").join(
        F.broadcast(quarters_df), "_path"
    )
    return coerce_numeric(joined_df.selectExpr(*QUARTER, *_DATA_COLUMNS))
