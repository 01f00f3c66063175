"""Incrementally update the yearly tile table and the country summary.

Each batch is aggregated and stored as a separate layer, so a merge's reads, shuffles and writes scale with batch size.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilestats.defaults import COUNTRY_SLICE, COUNTS, SLICE, ZOOM
from tilestats.functions.calendar import utc_year
from tilestats.functions.numeric import total
from tilestats.operators.cleaning import coerce_numeric
from tilestats.operators.spatial import index_features, filter_named_features
from tilestats.operators.summary import to_report_units
from tilestats.sources.ledger import find_unmerged_rows, with_ledger_columns
from tilestats.sources.summary_csv import SUMMARY_FILE, write_summary
from tilestats.sources.tile_years import (
    open_tile_years,
    build_population_metadata,
    build_tile_year_rows,
    scan_tile_years,
)
from tilestats.sources.versioned import AppendResult, VersionedTable
from tilestats.streaming.batches import start_batch_query
from tilestats.workspace import fine_splits

_TILE_KEYS = [*SLICE, "quadkey"]

# Each tile's contribution to its country's sums. Both weighted averages are ratios of these sums.
_SUM_EXPRESSIONS = {
    "tests": "tests",
    "population": "pop_2020",
    "kbps_by_tests": "avg_d_kbps * tests",
    "kbps_by_population": "avg_d_kbps * pop_2020",
}
_COUNTRY_SUMS_SCHEMA = ", ".join(
    [
        "country STRING, year INT, d_type STRING",
        *(f"{name} DOUBLE" for name in _SUM_EXPRESSIONS),
    ]
)


def _append_layer(
    table: VersionedTable,
    rows: DataFrame,
    population: DataFrame,
    batch: str | None,
    copies: str = "1",
) -> AppendResult | None:
    """Aggregate raw rows into a new tile layer and record them in the ledger. Each row counts ``copies`` times."""
    ledger_df = (
        with_ledger_columns(rows, copies) if "received_at" in rows.columns else None
    )
    weighted_df = coerce_numeric(rows, COUNTS).withColumns(
        {name: F.expr(f"{name} * {copies}") for name in COUNTS}
    )
    tiles_df = build_tile_year_rows(weighted_df, population, table.properties["zoom"])
    return table.append(
        batch, tiles_df, ledger_df, build_population_metadata(table, population)
    )


def merge_tiles(
    rows: DataFrame, population: DataFrame, target: str, batch: str | None
) -> None:
    """Aggregate raw rows and upsert the resulting tiles into the table. A named batch is applied exactly once."""
    _append_layer(open_tile_years(rows.sparkSession, target), rows, population, batch)


def split_by_arrival_year(rows: DataFrame, since: int) -> dict[str, DataFrame]:
    """Split rows into named batches, oldest first: all received before the year ``since``, then one per UTC year."""

    def year_start_expr(year: int) -> str:
        return f"make_timestamp_ltz({year}, 1, 1, 0, 0, 0, 'UTC')"

    recent_df = rows.filter(f"received_at >= {year_start_expr(since)}")
    years = sorted(
        row[0] for row in recent_df.select(utc_year("received_at")).distinct().collect()
    )
    return {
        f"received-before-{since}": rows.filter(
            f"received_at < {year_start_expr(since)} OR received_at IS NULL"
        )
    } | {
        f"received-{year}": rows.filter(
            f"received_at >= {year_start_expr(year)} AND received_at < {year_start_expr(year + 1)}"
        )
        for year in years
    }


def merge_batches(
    batches: Mapping[str, DataFrame], population: DataFrame, target: str
) -> DataFrame:
    """Merge the named batches in order, skipping those already applied, and return the updated table."""
    for batch, rows in batches.items():
        merge_tiles(rows, population, target, batch)
    return scan_tile_years(population.sparkSession, target, with_arrival=True)


def merge_new_rows(
    rows: DataFrame, population: DataFrame, target: str, since: int | None = None
) -> None:
    """Merge only the rows missing from the table, so inputs may overlap and arrive in any order.

    An exact duplicate row is counted by its maximum number of occurrences in any single input. Each arrival year from
    ``since`` onward is committed separately. An input with no new rows is a no-op.
    """
    table = open_tile_years(rows.sparkSession, target)
    with fine_splits(rows.sparkSession):
        unmerged_df = find_unmerged_rows(rows, table)
    for batch_df in (
        [unmerged_df]
        if since is None
        else split_by_arrival_year(unmerged_df, since).values()
    ):
        if not (table.commits and batch_df.isEmpty()):
            _append_layer(table, batch_df, population, None, "copies")


def stream_tile_years(
    stream: DataFrame, population: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the yearly tile table at ``target``."""
    return start_batch_query(
        stream,
        target,
        lambda rows, batch: merge_tiles(rows, population, target, batch),
        interval,
    )


def _compute_tile_deltas(table: VersionedTable, layer: AppendResult) -> DataFrame:
    """Return the tiles affected by a layer: new values with ``sign`` 1 and previous values with ``sign`` -1."""
    previous_layers_df = layer.earlier.scan_matching(layer.rows.select(_TILE_KEYS))
    after_df = table.combined(previous_layers_df.unionByName(layer.rows))
    before_df = table.combined(previous_layers_df)
    return after_df.selectExpr("*", "1 AS sign").union(
        before_df.selectExpr("*", "-1 AS sign")
    )


def stream_country_summary(
    stream: DataFrame,
    population: DataFrame,
    boundaries: DataFrame,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the yearly tiles at ``target`` current, and publish ``country_summary.csv`` there after every batch.

    New rows revise a tile's mean while its residents still count once. So each touched tile takes back what it had
    added to its country's sums and adds its new figures; no other tile is placed again. The sums remember which commit
    of the tiles they reflect. After a stop, or after another job has changed the table, they are taken afresh.
    """
    spatial_index = index_features(filter_named_features(boundaries)).stored()

    def compute_contributions(tiles_df: DataFrame) -> DataFrame:
        signed_exprs = (
            f"double(sign * {expr}) AS {name}"
            for name, expr in _SUM_EXPRESSIONS.items()
        )
        return spatial_index.join(tiles_df).selectExpr(*COUNTRY_SLICE, *signed_exprs)

    def process_batch(rows: DataFrame, batch: str) -> None:
        tiles_table = open_tile_years(rows.sparkSession, target, zoom=ZOOM)
        sums_table = VersionedTable(
            rows.sparkSession, f"{target}/_country_sums", _COUNTRY_SUMS_SCHEMA
        )
        sums_were_current = sums_table.has_applied(f"commit-{tiles_table.commits}")
        layer = _append_layer(tiles_table, rows, population, batch)
        if not sums_table.has_applied(f"commit-{tiles_table.commits}"):
            if sums_were_current:
                contributions_df = sums_table.read().union(
                    compute_contributions(_compute_tile_deltas(tiles_table, layer))
                )
            else:
                contributions_df = compute_contributions(
                    tiles_table.read().selectExpr("*", "1 AS sign")
                )
            sums_df = contributions_df.groupBy(*COUNTRY_SLICE).agg(
                *(total(name).alias(name) for name in _SUM_EXPRESSIONS)
            )
            sums_table.commit(f"commit-{tiles_table.commits}", sums_df)
        averages_df = sums_table.read().selectExpr(
            "*",
            "try_divide(kbps_by_tests, tests) / 1000 AS avg_d_mbps",
            "try_divide(kbps_by_population, population) / 1000 AS avg_d_mbps_w",
        )
        write_summary(to_report_units(averages_df), f"{target}/{SUMMARY_FILE}")
        sums_table.expire()

    return start_batch_query(stream, target, process_batch, interval)
