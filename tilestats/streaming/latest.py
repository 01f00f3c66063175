"""Track the latest and previous measured speed of each tile for a live map of changes.

Test counts are never negative, so a measured quarter stays measured, and a quarter superseded by two later ones can
never re-enter the latest two. Retaining two quarters per tile is therefore sufficient, even with late-arriving data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilestats.defaults import QUARTER
from tilestats.functions.windows import over
from tilestats.operators.ranking import top_n
from tilestats.operators.rollup import tile_totals
from tilestats.sources.skipping import BY_QUADKEY
from tilestats.sources.versioned import VersionedTable
from tilestats.streaming.batches import start_batch_query

CHANGES_FOLDER = "changes"

_TILE_KEYS = ("d_type", "quadkey")
_FIELDS = ("year", "quarter", "tests", "total_d_kbps")
_QUARTER_TOTALS_SCHEMA = "d_type STRING, quadkey STRING, year INT, quarter INT, tests BIGINT, total_d_kbps DOUBLE"
_LATEST_QUARTER_FIRST = ("year DESC", "quarter DESC")


def _keep_latest_two_quarters(layers: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in ("tests", "total_d_kbps"))
    return top_n(
        layers.repartition(*_TILE_KEYS)
        .groupBy(*_TILE_KEYS, "year", "quarter")
        .agg(*agg_exprs),
        2,
        _TILE_KEYS,
        _LATEST_QUARTER_FIRST,
    )


def _open_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(
        spark,
        target,
        _QUARTER_TOTALS_SCHEMA,
        ["d_type"],
        _keep_latest_two_quarters,
        order=BY_QUADKEY,
    )


def _compute_latest_speeds(quarters_df: DataFrame, *extra_exprs: str) -> DataFrame:
    latest_first_window = over(_TILE_KEYS, _LATEST_QUARTER_FIRST)
    speed_expr = "total_d_kbps / tests"
    ranked_df = quarters_df.selectExpr(
        *_TILE_KEYS,
        "year",
        "quarter",
        "tests",
        f"{speed_expr} AS avg_d_kbps",
        f"lead(year) {latest_first_window} AS prev_year",
        f"lead(quarter) {latest_first_window} AS prev_quarter",
        f"lead({speed_expr}) {latest_first_window} AS prev_avg_d_kbps",
        f"row_number() {latest_first_window} AS _age",
        *extra_exprs,
    )
    return ranked_df.filter("_age = 1").drop("_age")


def scan_latest_speeds(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per type and tile with its latest measured calendar quarter and the previous one, if any."""
    return _compute_latest_speeds(_open_table(spark, target).read())


def merge_latest(rows: DataFrame, target: str, batch: str) -> None:
    """Aggregate and append a batch of raw rows, then write the changed tiles to ``changes/batch=<name>``."""
    table = _open_table(rows.sparkSession, target)
    incoming_df = tile_totals(rows.filter("tests > 0"), QUARTER).selectExpr(
        *_TILE_KEYS, *_FIELDS
    )
    if layer := table.append(batch, incoming_df):
        incoming_df = layer.rows
    updated_keys_df = incoming_df.selectExpr(
        *_TILE_KEYS, "year", "quarter", "true AS _new"
    )
    quarters_df = table.read_matching(incoming_df.selectExpr(*_TILE_KEYS)).join(
        updated_keys_df, [*_TILE_KEYS, "year", "quarter"], "left"
    )
    changed_df = (
        _compute_latest_speeds(
            quarters_df, f"bool_or(_new) {over(_TILE_KEYS)} AS _changed"
        )
        .filter("_changed")
        .drop("_changed")
    )
    changed_df.write.parquet(
        f"{target}/{CHANGES_FOLDER}/batch={batch}", mode="overwrite"
    )


def stream_latest_tile_speed(
    stream: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the latest speeds at ``target`` and writes a per-batch change feed."""
    return start_batch_query(
        stream, target, lambda rows, batch: merge_latest(rows, target, batch), interval
    )
