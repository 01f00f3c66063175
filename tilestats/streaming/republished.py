"""Build quarterly tiles from a stream of file rows, where a newer version of a file replaces older ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilestats.defaults import QUARTER
from tilestats.operators.ranking import top_n
from tilestats.operators.rollup import tile_totals
from tilestats.sources.sync import NEWEST_FIRST, quarter_versions
from tilestats.sources.versioned import VersionedTable
from tilestats.streaming.batches import start_batch_query

_VERSION_KEYS = (*QUARTER, "modified_at", "file_id")
_QUARTER_TOTALS_SCHEMA = (
    "d_type STRING, year INT, quarter INT, modified_at TIMESTAMP, file_id BIGINT, has_key BOOLEAN, quadkey STRING, "
    "tests DOUBLE, total_d_kbps DOUBLE"
)


def _open_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, target, _QUARTER_TOTALS_SCHEMA, QUARTER)


def scan_current_quarters(spark: SparkSession, target: str) -> DataFrame:
    """Return the test count and download speed per quarter and tile, with the ``file_id`` of the source version."""
    tiles_df = _open_table(spark, target).read().filter("has_key")
    return tiles_df.selectExpr(
        *QUARTER,
        "quadkey",
        "file_id",
        "tests",
        "try_divide(total_d_kbps, tests) AS avg_d_kbps"
    )


def _keep_latest_version(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    combined_df = stored.unionByName(arrived)
    latest_versions_df = top_n(
        combined_df.selectExpr(*_VERSION_KEYS).distinct(), 1, QUARTER, NEWEST_FIRST
    )
    return (
        combined_df.join(
            F.broadcast(latest_versions_df.selectExpr("file_id")),
            "file_id",
            "left_semi",
        )
        .groupBy(*_VERSION_KEYS, "has_key", "quadkey")
        .agg(F.expr("sum(tests) AS tests"), F.expr("sum(total_d_kbps) AS total_d_kbps"))
    )


def merge_file_rows(
    rows: DataFrame, listing: DataFrame, target: str, batch: str
) -> None:
    """Merge a batch: rows of the stored version are added to it, newer versions replace it, and older ones are ignored.

    Rows with a null quadkey produce no tile, but their aggregate is stored because it still marks the version as seen.
    """
    keyed_df = rows.withColumns(
        {"has_key": F.isnotnull("quadkey"), "quadkey": F.expr("coalesce(quadkey, '')")}
    )
    incoming_df = (
        tile_totals(keyed_df, ["file_id", "has_key"])
        .join(quarter_versions(listing), "file_id")
        .selectExpr(*_VERSION_KEYS, "has_key", "quadkey", "tests", "total_d_kbps")
    )
    _open_table(rows.sparkSession, target).merge(
        batch, incoming_df, _keep_latest_version
    )


def stream_republished_quarters(
    stream: DataFrame, listing: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Stream the latest version seen of each file into the quarterly tiles at ``target``. Versions may span batches."""
    return start_batch_query(
        stream,
        target,
        lambda rows, batch: merge_file_rows(rows, listing, target, batch),
        interval,
    )
