"""Track the raw rows ingested into a tiles table, so that input batches can overlap and arrive in any order.

The ledger has an entry for every row with a key: its slice, its arrival time, and a 128-bit hash of all its values.
Raw rows may have exact duplicates, and each one counts. Entries therefore carry a ``copies`` count, and a batch adds
only the copies of a row in excess of those already recorded.

Entries are written without a shuffle and sorted by arrival. Incoming rows are first compared with them using daily
checksums (sums of hashes). Only mismatched days with rows on both sides are compared row by row, so neither a replay
of the full history nor the rows of a new day are shuffled.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import MEASURES, SLICE
from tilestats.operators.cleaning import require_columns
from tilestats.sources.layers import Layers, Layout
from tilestats.sources.partitions import partition_name
from tilestats.sources.skipping import SortKey, KeyRanges
from tilestats.sources.versioned import VersionedTable
from tilestats.workspace import in_bounded_tasks, materialize

# Columns that identify a row within a slice.
IDENTITY_COLUMNS = ("quadkey", *MEASURES, "quarter", "received_at")
# Row counts reported by reconciliation with the source.
ROW_COUNT_COLUMNS = ("source_rows", "missing_rows", "withdrawn_rows")

_ENTRY_KEYS = (*SLICE, "arrival", "first_hash", "second_hash")
_ARRIVAL_DAY = f"arrival div {24 * 3600 * 10**6}"
# Four 24-bit parts of the hash, which can be summed over 500 billion rows a day without overflow.
_HASH_PARTS = [
    f"(shiftright({name}, {bits}) & {2**24 - 1})"
    for name in ("first_hash", "second_hash")
    for bits in (0, 24)
]
_DIGEST = f"array(sum(copies), {', '.join(f'sum(copies * {part})' for part in _HASH_PARTS)}) AS digest"

# New rows often come from only a few files. Small row groups let all cores read them in parallel.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": str(4 * 2**20)}

LEDGER_LAYOUT = Layout(
    "d_type STRING, year INT, arrival BIGINT, first_hash BIGINT, second_hash BIGINT, copies BIGINT",
    SLICE,
    order=SortKey("arrival", _ARRIVAL_DAY, 4_000_000),
)


def with_ledger_columns(rows: DataFrame, copies: str = "1") -> DataFrame:
    """Drop raw rows with a null key and add the ledger columns. Each row represents ``copies`` identical rows."""
    dtypes = dict(require_columns(rows, IDENTITY_COLUMNS).dtypes)
    cast_exprs = (
        f"{'string' if dtypes[name] == 'string' else 'double'}({name})"
        for name in (*MEASURES, "quarter")
    )
    # xxhash64 skips nulls, so include a bitmask of the null columns in the hash.
    null_mask = " + ".join(
        f"IF({name} IS NULL, {1 << bit}, 0)"
        for bit, name in enumerate(IDENTITY_COLUMNS)
    )
    hash_inputs = ", ".join([null_mask, "quadkey", *cast_exprs, "received_at"])
    return rows.filter("quadkey IS NOT NULL").selectExpr(
        *SLICE,
        *IDENTITY_COLUMNS,
        "coalesce(unix_micros(received_at), 0) AS arrival",
        f"xxhash64(1, {hash_inputs}) AS first_hash",
        f"xxhash64(2, {hash_inputs}) AS second_hash",
        f"bigint({copies}) AS copies",
    )


def _aggregate_by_day(entries: DataFrame, *extra_aggs: str) -> DataFrame:
    aggs = map(
        F.expr,
        (
            _DIGEST,
            "count(*) AS size",
            "min(arrival) AS earliest",
            "max(arrival) AS latest",
            *extra_aggs,
        ),
    )
    return entries.groupBy(*SLICE, F.expr(f"{_ARRIVAL_DAY} AS day")).agg(*aggs)


def _spans(days: pa.Table) -> KeyRanges:
    key_ranges = defaultdict(list)
    for day in days.to_pylist():
        key_ranges[partition_name(SLICE, [day[key] for key in SLICE])].append(
            (day["earliest"], day["latest"])
        )
    return dict(key_ranges)


def _find_mismatched_days(incoming: DataFrame, table: VersionedTable) -> pa.Table:
    """Return the days on which the incoming rows differ from the ledger, at most one row per slice and calendar day.

    ``size`` is the day's incoming row count. ``entered`` is its ledger entry count, or null if there are no entries.
    """
    days = _aggregate_by_day(incoming).toArrow()
    key_ranges = _spans(days)
    if untracked_partitions := sorted(
        table.partitions_without_ledger() & key_ranges.keys()
    ):
        raise ValueError(
            f"{table.path} does not know which rows it holds in {', '.join(untracked_partitions)}; "
            "rebuild these slices with a ledger, or merge the new rows alone as a named delivery"
        )
    ledger_days = _aggregate_by_day(table.ledger.scan_spans(key_ranges)).selectExpr(
        *SLICE, "day", "digest AS _digest", "size AS entered"
    )
    joined = incoming.sparkSession.createDataFrame(days).join(
        ledger_days, [*SLICE, "day"], "left"
    )
    return joined.filter("digest IS DISTINCT FROM _digest").drop("_digest").toArrow()


def _filter_by_days(days: pa.Table, entries: DataFrame) -> DataFrame:
    day_keys = F.broadcast(
        entries.sparkSession.createDataFrame(days.select([*SLICE, "day"]))
    )
    return entries.withColumn("day", F.expr(_ARRIVAL_DAY)).join(
        day_keys, day_keys.columns, "left_semi"
    )


def _count_copies(
    days: pa.Table, entries: DataFrame, size: int, *columns: str
) -> DataFrame:
    """Sum ``copies`` per distinct entry for the given days, which contain at most ``size`` entries.

    Nearly all entries are unique, so a map-side aggregation would hold a task's entire input in memory. Entries are
    repartitioned first, and pre-aggregated per input split so that a heavily duplicated row does not cause skew.
    """

    def sum_copies(rows: DataFrame, *keys: str) -> DataFrame:
        return (
            in_bounded_tasks(rows, size, *keys)
            .groupBy(*keys, *columns)
            .agg(F.sum("copies").alias("copies"))
        )

    filtered = _filter_by_days(days, entries).withColumn(
        "_split", F.spark_partition_id()
    )
    return sum_copies(sum_copies(filtered, *_ENTRY_KEYS, "_split"), *_ENTRY_KEYS)


def _find_missing_rows(
    days: pa.Table, incoming: DataFrame, ledger: Layers
) -> DataFrame:
    """Return the distinct incoming rows of the given days, with their ``copies`` in excess of the ledger's."""
    size = max(sum(days[column].to_pylist()) for column in ("size", "entered"))
    ledger_counts = _count_copies(
        days, ledger.scan_spans(_spans(days)), size
    ).withColumnRenamed("copies", "_entered")
    joined = _count_copies(days, incoming, size, *IDENTITY_COLUMNS).join(
        ledger_counts, list(_ENTRY_KEYS), "left"
    )
    return joined.selectExpr(
        *SLICE, *IDENTITY_COLUMNS, "copies - coalesce(_entered, 0) AS copies"
    ).filter("copies > 0")


def find_unmerged_rows(rows: DataFrame, table: VersionedTable) -> DataFrame:
    """Materialize and return the rows not yet merged into the table, each with its number of ``copies``.

    Rows with a null key produce no tile and are dropped. Raises ``ValueError`` for rows of a slice that has no ledger.
    """
    incoming = with_ledger_columns(rows)
    days = _find_mismatched_days(incoming, table)
    new_days = days.filter(days["entered"].is_null())
    existing_days = days.filter(days["entered"].is_valid())
    unmerged = _filter_by_days(new_days, incoming).select(
        *SLICE, *IDENTITY_COLUMNS, "copies"
    )
    if existing_days.num_rows:
        unmerged = unmerged.union(
            _find_missing_rows(existing_days, incoming, table.ledger)
        )
    return materialize(unmerged, _SPLITTABLE_WRITE_OPTIONS)


def compare_with_source(rows: DataFrame, ledger: Layers) -> DataFrame:
    """Reconcile a ledger with all current source rows for its slices, per slice and UTC ``arrival_day``.

    Of the ``source_rows`` with a key, ``missing_rows`` were never merged. ``withdrawn_rows`` were merged but are no
    longer in the source. An updated row counts as both, every duplicate counts, and a row without an arrival time is
    assigned to 1970-01-01. The result is materialized.

    Ledger counts are negated, so a day's checksums cancel out when both sides match. Rows are shuffled only for
    mismatched days that have rows on both sides.
    """
    source_entries = with_ledger_columns(rows).selectExpr(
        *_ENTRY_KEYS, "copies", "copies AS source_rows"
    )

    def union_negated(ledger_entries: DataFrame) -> DataFrame:
        return source_entries.union(
            ledger_entries.selectExpr(*_ENTRY_KEYS, "-copies", "0L")
        )

    days = _aggregate_by_day(
        union_negated(ledger.scan()), "sum(source_rows) AS source_rows"
    )
    needs_row_diff = "exists(digest, total -> total != 0) AND source_rows > greatest(digest[0], 0) AS is_unclear"
    days = days.selectExpr("*", "digest[0] AS surplus", needs_row_diff).toArrow()
    days_to_diff = days.filter(days["is_unclear"])
    net_counts = _count_copies(
        days_to_diff,
        union_negated(ledger.scan_spans(_spans(days_to_diff))),
        sum(days_to_diff["size"].to_pylist()),
    )
    missing_counts = net_counts.groupBy(*SLICE, F.expr(f"{_ARRIVAL_DAY} AS day")).agg(
        F.expr("sum(greatest(copies, 0)) AS lacking")
    )
    report = (
        rows.sparkSession.createDataFrame(days)
        .join(missing_counts, [*SLICE, "day"], "left")
        .selectExpr("*", "coalesce(lacking, greatest(surplus, 0)) AS missing_rows")
        .selectExpr("*", "missing_rows - surplus AS withdrawn_rows")
    )
    return materialize(
        report.selectExpr(
            *SLICE, "date_from_unix_date(int(day)) AS arrival_day", *ROW_COUNT_COLUMNS
        )
    )
