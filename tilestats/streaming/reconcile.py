"""Reconcile the stored yearly tiles with a source that also deletes and updates rows.

Merges are additive. If the publisher withdraws a row, or a batch is merged twice under different names, the tiles
diverge from a full rebuild and further merges cannot correct them. The table's ledger identifies the affected slices,
so only those are rebuilt. The others only need their missing rows merged.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import SLICE
from tilestats.sources.ledger import (
    ROW_COUNT_COLUMNS,
    compare_with_source,
    with_ledger_columns,
)
from tilestats.sources.partitions import partition_name
from tilestats.sources.tile_years import (
    Slice,
    open_tile_years,
    build_tile_year_rows,
    slice_named,
    write_tile_years,
)
from tilestats.sources.versioned import VersionedTable
from tilestats.streaming.tile_years import merge_new_rows

KEPT = "kept"
MERGED = "merged"
REBUILT = "rebuilt"

_REPORT_SCHEMA = ", ".join(
    [
        "d_type STRING, year INT, action STRING",
        *(f"{name} BIGINT" for name in ROW_COUNT_COLUMNS),
    ]
)


def _build_slice_filter(slices: Iterable[Slice]) -> Column:
    predicates = (
        (F.col("d_type") == d_type) & (F.col("year") == year) for d_type, year in slices
    )
    return reduce(or_, predicates, F.lit(False))


def _find_slices_without_ledger(table: VersionedTable) -> set[Slice]:
    return set(map(slice_named, table.partitions_without_ledger()))


def audit(rows: DataFrame, table: VersionedTable, slices: list[Slice]) -> DataFrame:
    """Run :func:`~tilestats.sources.ledger.compare_with_source` on the given slices without modifying the table.

    If a slice has tiles but no ledger, its missing and withdrawn row counts are unknown and returned as null.
    """
    ledger = table.ledger.only(partition_name(SLICE, key) for key in slices)
    comparison_df = compare_with_source(
        rows.filter(_build_slice_filter(slices)), ledger
    )
    has_known_counts = ~_build_slice_filter(_find_slices_without_ledger(table))
    return comparison_df.withColumns(
        {
            name: F.when(has_known_counts, F.col(name))
            for name in ("missing_rows", "withdrawn_rows")
        }
    )


def _choose_action(missing_count: int | None, withdrawn_count: int | None) -> str:
    if withdrawn_count != 0:
        return REBUILT
    return MERGED if missing_count else KEPT


def reconcile(
    rows: DataFrame, population: DataFrame, target: str, slices: list[Slice]
) -> DataFrame:
    """Update the given slices to match a full rebuild from ``rows``, and return each one's ``action`` and row counts.

    A slice is ``rebuilt`` if it contains withdrawn rows or has no ledger, and ends up empty if the source no longer has
    rows for it. It is ``merged`` if it is only missing rows, and otherwise ``kept`` with its files untouched. Slices
    absent from both source and target are not reported. Rebuilds and merges are two separate commits, so rerunning
    after an interruption completes the remaining work.
    """
    table = open_tile_years(rows.sparkSession, target)
    audit_totals = (
        audit(rows, table, slices).groupBy(*SLICE).sum(*ROW_COUNT_COLUMNS).collect()
    )
    counts_by_slice = dict.fromkeys(
        _find_slices_without_ledger(table).intersection(slices), (0, None, None)
    )
    counts_by_slice |= {
        (d_type, year): row_counts for d_type, year, *row_counts in audit_totals
    }
    actions = {
        key: _choose_action(missing_count, withdrawn_count)
        for key, (_, missing_count, withdrawn_count) in counts_by_slice.items()
    }

    if slices_to_rebuild := [
        key for key, action in actions.items() if action == REBUILT
    ]:
        source_df = rows.filter(_build_slice_filter(slices_to_rebuild))
        zoom = table.properties["zoom"]
        write_tile_years(
            build_tile_year_rows(source_df, population, zoom),
            target,
            slices_to_rebuild,
            population,
            zoom,
            with_ledger_columns(source_df),
        )
    if slices_to_merge := [key for key, action in actions.items() if action == MERGED]:
        merge_new_rows(
            rows.filter(_build_slice_filter(slices_to_merge)), population, target
        )
    return rows.sparkSession.createDataFrame(
        [
            (*key, actions[key], *counts_by_slice[key])
            for key in sorted(counts_by_slice)
        ],
        _REPORT_SCHEMA,
    )
