"""Incrementally sync the raw quarterly table from the publisher's directory.

A *listing* has one row per published file version: ``file_id``, ``file_path``, ``size_bytes`` and ``modified_at``.
A quarter can be republished at the same path, in which case the new version replaces the old one. Spark's streaming
file source tracks files by path only and would miss the update, so this module maintains its own manifest.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilestats import schemas
from tilestats.defaults import MEASURES, QUARTER, TYPES, YEARS
from tilestats.filesystem import Folder
from tilestats.operators.ranking import top_n
from tilestats.operators.slices import filter_slices
from tilestats.sources.partitions import (
    cluster_for_write,
    replace_partitions,
    scan_partitions,
)
from tilestats.sources.quarter_files import FILE_NAME_SQL

log = logging.getLogger(__name__)

NEWEST_FIRST = ("modified_at DESC", "file_id DESC")

_MANIFEST_FILE = "_loaded_files.json"
_MEASURE_TYPES_FILE = "_measure_types.json"
_QUARTER_PATH_PATTERN = (
    rf"\Atype=({'|'.join(TYPES)})/year=([0-9]{{4}})/quarter=([1-4])/([^/]+)\z"
)

_QUARTER_FOLDER_GLOB = "type=*/year=*/quarter=*"
_RELATIVE_PATH = "substring_index(_metadata.file_path, '/', -4)"
_FILE_ID = (
    f"xxhash64({_RELATIVE_PATH}, _metadata.file_size, _metadata.file_modification_time)"
)


def list_source_folder(spark: SparkSession, root: str) -> DataFrame:
    """List the files of a directory in the publisher's layout without opening them."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{root}/{_QUARTER_FOLDER_GLOB}")
    )
    return df.selectExpr(
        f"{_FILE_ID} AS file_id",
        f"{_RELATIVE_PATH} AS file_path",
        "length AS size_bytes",
        "modificationTime AS modified_at",
    )


def scan_source_rows(
    spark: SparkSession, root: str, schema: str = schemas.TILE_FILE
) -> DataFrame:
    """Read source rows without casting and add the listing's ``file_id``. Filtering on it prunes whole files."""
    df = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{root}/{_QUARTER_FOLDER_GLOB}")
    )
    return df.selectExpr(f"{_FILE_ID} AS file_id", "quadkey", *MEASURES)


def quarter_versions(listing: DataFrame) -> DataFrame:
    """Parse ``d_type``, ``year``, ``quarter`` and ``file_name`` from each path, keeping only quarterly files."""

    def extract_group(group: int) -> str:
        return f"regexp_extract(file_path, r'{_QUARTER_PATH_PATTERN}', {group})"

    return listing.selectExpr(
        "*",
        f"{extract_group(1)} AS d_type",
        f"try_cast({extract_group(2)} AS INT) AS year",
        f"try_cast({extract_group(3)} AS INT) AS quarter",
        f"{extract_group(4)} AS file_name",
    ).filter(f"file_name = {FILE_NAME_SQL}")


def get_latest_versions(listing: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest ``count`` versions of each quarterly file, ranked by ``age`` (1 is the current version)."""
    return top_n(quarter_versions(listing), count, QUARTER, NEWEST_FIRST, place="age")


def sync_plan(
    listing: DataFrame,
    local_files: DataFrame,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
) -> DataFrame:
    """Plan a sync to a flat download directory, returning the action and bytes to copy for each file name.

    A local copy is ``unchanged`` only if its size and modification time match exactly; being newer is not enough.
    """
    source_df = filter_slices(get_latest_versions(listing), years, types)
    local_df = local_files.selectExpr(
        "file_name", "struct(size_bytes, modified_at) AS _local"
    )
    action_sql = """CASE WHEN _local IS NULL THEN 'new'
                     WHEN file_id IS NULL THEN 'local_only'
                     WHEN _local = struct(size_bytes, modified_at) THEN 'unchanged'
                     ELSE 'changed' END"""
    return source_df.join(local_df, "file_name", "full").selectExpr(
        "file_name",
        f"{action_sql} AS action",
        "file_id",
        f"IF({action_sql} IN ('new', 'changed'), size_bytes, 0) AS bytes_to_copy",
    )


def read_manifest(spark: SparkSession, target: str) -> dict[str, dict]:
    """Read the table's manifest, which maps each source path to its loaded version."""
    return Folder(spark, target).read_json(_MANIFEST_FILE, {})


def _measure_types(folder: Folder) -> dict[str, str]:
    return folder.read_json(_MEASURE_TYPES_FILE, dict.fromkeys(MEASURES, "string"))


def ingest_tiles(
    listing: DataFrame,
    rows: DataFrame,
    target: str,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
) -> list[str]:
    """Load new and republished quarters into ``target`` and return their source paths.

    A quarter is removed from the manifest before its partition is overwritten and added back afterwards, so the next
    run can recover from an interruption at any point. No data is written if nothing has changed. Measures keep their
    data types, which must be the same for all quarters of a table.
    """
    spark = listing.sparkSession
    input_dtypes = dict(rows.select(*MEASURES).dtypes)
    folder = Folder(spark, target)
    if not folder.exists(_MANIFEST_FILE):
        folder.write_json(_MEASURE_TYPES_FILE, input_dtypes)
    elif _measure_types(folder) != input_dtypes:
        raise ValueError(
            f"{target} holds measures as {_measure_types(folder)}; others need a folder of their own"
        )
    latest_df = filter_slices(get_latest_versions(listing), years, types).selectExpr(
        *QUARTER,
        "file_path",
        "struct(file_id, size_bytes, unix_micros(modified_at) AS modified_micros) AS version",
    )
    manifest = read_manifest(spark, target)
    # Collects at most one version per requested quarter, which also bounds the broadcast below.
    pending = [
        file
        for file in latest_df.collect()
        if manifest.get(file.file_path) != file.version.asDict()
    ]
    log.info("%d quarterly files to load into %s", len(pending), target)

    updates = {file.file_path: file.version.asDict() for file in pending}
    if manifest.keys() & updates.keys() or not folder.exists(_MANIFEST_FILE):
        folder.write_json(
            _MANIFEST_FILE,
            {
                path: version
                for path, version in manifest.items()
                if path not in updates
            },
        )
    if not pending:
        return []

    is_pending = F.col("file_id").isin([file.version.file_id for file in pending])
    quarters_df = quarter_versions(listing.filter(is_pending)).selectExpr(
        "file_id", *QUARTER
    )
    new_df = rows.filter(is_pending).join(F.broadcast(quarters_df), "file_id")
    replace_partitions(
        cluster_for_write(new_df, QUARTER),
        target,
        QUARTER,
        [file[: len(QUARTER)] for file in pending],
    )

    folder.write_json(_MANIFEST_FILE, manifest | updates)
    return sorted(updates)


def scan_raw_quarters(
    spark: SparkSession,
    target: str,
    years: str | Iterable[int] | None = None,
    types: str | Iterable[str] | None = None,
) -> DataFrame:
    """Read the rows written by :func:`ingest_tiles`, with measures in their original numeric or string types."""
    measures_ddl = ", ".join(
        f"{name} {dtype}"
        for name, dtype in _measure_types(Folder(spark, target)).items()
    )
    schema = f"d_type STRING, year INT, quarter INT, file_id BIGINT, quadkey STRING, {measures_ddl}"
    return filter_slices(scan_partitions(spark, target, schema), years, types)
