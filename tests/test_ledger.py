"""Incremental merges of raw rows must match a full rebuild, regardless of batch order or overlap."""

import math
import random
from collections import Counter
from datetime import date
from functools import partial

import pytest

from tests.compare import assert_same_rows
from tests.faults import stopping_at
from tests.rows import (
    collect_by_key,
    data_files,
    create_df,
    quadkey,
    speed_row,
    speed_tiles,
    utc,
)
from tilestats import schemas, workspace
from tilestats.defaults import TYPES, YEARS, validate_slices
from tilestats.operators.rollup import build_tile_years
from tilestats.plans import builds
from tilestats.sources import ledger, versioned
from tilestats.sources.tile_years import (
    open_tile_years,
    replace_population,
    scan_tile_years,
)
from tilestats.streaming import reconcile
from tilestats.streaming.tile_years import merge_new_rows, merge_tiles

KEY = quadkey(5, 5, 16)


def speed_row_on_day(day, tests=1, **kwargs):
    return speed_row(KEY, 10.0 * day, tests, received_at=utc(2023, 4, day), **kwargs)


class TableHarness:
    """Build, merge into, audit and reconcile a stored tile table using in-memory rows."""

    def __init__(self, spark, path):
        self.spark = spark
        self.path = path
        self.population = create_df(spark, [(KEY[:13], 7.0)], schemas.POPULATION)

    def build(self, rows, **options):
        builds.store_tile_years(
            speed_tiles(self.spark, rows), self.population, self.path, **options
        )

    def deliver(self, rows, name):
        merge_tiles(speed_tiles(self.spark, rows), self.population, self.path, name)

    def offer(self, rows):
        merge_new_rows(speed_tiles(self.spark, rows), self.population, self.path)

    def audit(self, rows):
        stored_table = open_tile_years(self.spark, self.path)
        audit_df = reconcile.audit(
            speed_tiles(self.spark, rows), stored_table, validate_slices(YEARS, TYPES)
        )
        return {
            key: row[3:]
            for key, row in collect_by_key(
                audit_df, "d_type", "year", "arrival_day"
            ).items()
        }

    def reconcile(self, rows, years=YEARS):
        source_df = speed_tiles(self.spark, rows)
        slices = validate_slices(years, TYPES)
        report_df = reconcile.reconcile(source_df, self.population, self.path, slices)
        return {
            year: row[2:] for year, row in collect_by_key(report_df, "year").items()
        }

    def assert_holds(self, rows):
        expected_df = build_tile_years(speed_tiles(self.spark, rows), self.population)
        assert_same_rows(scan_tile_years(self.spark, self.path), expected_df)


@pytest.fixture
def table(spark, tmp_path):
    return TableHarness(spark, str(tmp_path / "table"))


def test_random_overlapping_batches_match_rebuild_across_ledger_compactions(
    table, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 2)
    rng = random.Random(40)
    distinct_rows = [
        speed_row(
            key, kbps, 2, year=year, received_at=utc(2024, 1, rng.randrange(1, 4))
        )
        for key in (KEY, quadkey(900, 5, 16), "", "not a key", None)
        for kbps in (None, math.nan, 0.0, 5.0, 70.0)
        for year in (2022, 2023)
    ]
    copies = [[row] * rng.choice([1, 1, 3]) for row in distinct_rows]
    batches = [rng.sample(range(len(copies)), 20) for _ in range(4)]
    for batch in batches:
        table.offer([row for index in batch for row in copies[index]])
    table.assert_holds(
        [row for index in set().union(*batches) for row in copies[index]]
    )
    assert all(
        len(versions) <= 2
        for versions in open_tile_years(table.spark, table.path).ledger.stacks.values()
    )


def test_merges_late_rows_and_rows_with_tied_timestamps(table):
    table.build([speed_row_on_day(20), speed_row_on_day(21)])
    table.offer([speed_row_on_day(2)])
    table.offer([speed_row_on_day(21, tests=5)])
    table.assert_holds(
        [
            speed_row_on_day(20),
            speed_row_on_day(21),
            speed_row_on_day(2),
            speed_row_on_day(21, tests=5),
        ]
    )


def test_merge_tiles_keeps_duplicates_and_merge_new_rows_adds_only_extra_copies(table):
    table.build([speed_row_on_day(1)] * 2)
    table.deliver([speed_row_on_day(1)], "third copy")
    files_before = data_files(table.path)
    table.offer([speed_row_on_day(1)] * 2)
    assert data_files(table.path) == files_before
    table.offer([speed_row_on_day(1)] * 5)
    table.assert_holds([speed_row_on_day(1)] * 5)


def test_row_hash_depends_on_null_position_but_not_numeric_type(spark):
    rows = [
        (KEY, *means, 1, 1, "fixed", 2023, 1, None)
        for means in ((5.0, None, 1.0), (None, 5.0, 1.0))
    ]
    rows += [(*rows[0][:-1], utc(1970, 1, 1)), (KEY, 5.0, math.nan, *rows[0][3:])]
    double_df = speed_tiles(spark, rows)
    int_df = double_df.withColumn("avg_d_kbps", double_df.avg_d_kbps.cast("int"))
    double_hashes, int_hashes = (
        {r.first_hash for r in ledger.with_ledger_columns(df).collect()}
        for df in (double_df, int_df)
    )
    assert len(double_hashes) == len(rows) and double_hashes == int_hashes


def test_only_mismatched_days_are_compared_row_by_row(spark, table):
    history = [speed_row_on_day(day, tests) for day in range(1, 29) for tests in (1, 2)]
    table.build(history)
    batch_df = ledger.with_ledger_columns(
        speed_tiles(
            spark,
            [
                *history[:-1],
                speed_row_on_day(28, tests=3),
                speed_row_on_day(9),
                speed_row_on_day(30),
            ],
        )
    )
    days = ledger._find_mismatched_days(batch_df, open_tile_years(spark, table.path))[
        "day"
    ].to_pylist()
    assert sorted(days) == [
        (utc(2023, 4, day) - utc(1970, 1, 1)).days for day in (9, 28, 30)
    ]


def test_rows_from_new_days_skip_aggregation_and_shuffle(spark, table, monkeypatch):
    table.build([speed_row_on_day(1)])
    monkeypatch.setattr(ledger, "materialize", lambda df, *options: df)
    batch_df = speed_tiles(
        spark,
        [
            speed_row_on_day(1),
            speed_row_on_day(2),
            speed_row_on_day(2),
            speed_row_on_day(3),
        ],
    )
    unmerged_df = ledger.find_unmerged_rows(
        batch_df, open_tile_years(spark, table.path)
    )
    plan = unmerged_df._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "hashpartitioning" not in plan
    assert sorted(
        row.avg_d_kbps for row in unmerged_df.collect() for _ in range(row.copies)
    ) == [20.0, 20.0, 30.0]


def test_large_partially_merged_day_is_compared_in_small_tasks(
    spark, table, monkeypatch
):
    day_rows = [speed_row_on_day(1, tests) for tests in range(1, 601)]
    table.build(day_rows[:10])
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 20, raising=False)
    monkeypatch.setattr(ledger, "materialize", lambda df, *options: df)
    batch_df = speed_tiles(
        spark, [*day_rows, day_rows[0], day_rows[0], speed_row_on_day(2, 700)]
    )
    unmerged_df = ledger.find_unmerged_rows(
        batch_df, open_tile_years(spark, table.path)
    )
    unmerged_rows = unmerged_df.selectExpr(
        "tests", "copies", "spark_partition_id() AS task"
    ).collect()
    assert max(Counter(row.task for row in unmerged_rows).values()) <= 50
    assert sorted(row[:2] for row in unmerged_rows) == [
        (1, 2),
        *((tests, 1) for tests in (*range(11, 601), 700)),
    ]


def test_tiles_and_ledger_are_committed_atomically(table):
    table.build([speed_row_on_day(1)])
    with stopping_at(versioned.VersionedTable, "_publish"):
        table.offer([speed_row_on_day(1), speed_row_on_day(2)])
    with stopping_at(versioned.VersionedTable, "_publish", after=True):
        table.offer([speed_row_on_day(3)])
    table.offer([speed_row_on_day(2), speed_row_on_day(3)])
    table.assert_holds([speed_row_on_day(1), speed_row_on_day(2), speed_row_on_day(3)])


def test_merge_new_rows_rejects_partition_without_ledger_until_rebuilt(table):
    mobile_row = speed_row_on_day(5, d_type="mobile")
    table.build([speed_row_on_day(1)], ledger=False)
    table.deliver([speed_row_on_day(2)], "named")
    with pytest.raises(ValueError, match="d_type=fixed/year=2023; rebuild"):
        table.offer([speed_row_on_day(3), mobile_row])
    table.offer([mobile_row])

    table.build([speed_row_on_day(1)], types="fixed")
    table.offer([speed_row_on_day(1), speed_row_on_day(2), mobile_row])
    table.assert_holds([speed_row_on_day(1), speed_row_on_day(2), mobile_row])


def test_restated_table_keeps_ledger_and_rejects_stale_population(spark, table):
    table.build([speed_row_on_day(1), speed_row_on_day(1, d_type="mobile")])
    new_population = [(KEY[:13], 9.0), ("3" * 13, 1.0)]
    replace_population(create_df(spark, new_population, schemas.POPULATION), table.path)
    for update in (
        table.offer,
        partial(table.deliver, name="named"),
        partial(table.build, types="fixed"),
    ):
        with pytest.raises(ValueError, match="another edition"):
            update([speed_row_on_day(2)])

    table.population = create_df(
        spark, [*reversed(new_population), ("1" * 13, None)], schemas.POPULATION
    )
    table.offer([speed_row_on_day(1), speed_row_on_day(2)])
    table.assert_holds(
        [speed_row_on_day(1), speed_row_on_day(1, d_type="mobile"), speed_row_on_day(2)]
    )


def test_audit_matches_multiset_difference(table):
    rng = random.Random(42)
    distinct_rows = [
        speed_row(key, kbps, 2, year=year, received_at=utc(2024, 1, day, 23))
        for key in (KEY, "not a key", None)
        for kbps in (None, 0.0, 5.0)
        for year in (2022, 2023)
        for day in (1, 2, 3)
    ] + [(*speed_row_on_day(1)[:-1], None)]
    merged_rows, source_rows = (
        [*rng.choices(distinct_rows, k=70), speed_row_on_day(9), speed_row_on_day(day)]
        for day in (10, 11)
    )
    table.build(merged_rows[:40])
    table.deliver(merged_rows[40:], "rest")

    def count_by_day(rows):
        return Counter(
            (*row[6:8], row[9].date() if row[9] else date(1970, 1, 1))
            for row in rows
            if row[0] is not None
        )

    source_counts = Counter(source_rows)
    merged_counts = Counter(merged_rows)
    daily_counts = [
        count_by_day(multiset.elements())
        for multiset in (
            source_counts,
            source_counts - merged_counts,
            merged_counts - source_counts,
        )
    ]
    actual = table.audit(source_rows)
    assert actual == {
        day: tuple(counts[day] for counts in daily_counts)
        for day in count_by_day(merged_rows + source_rows)
    }
    assert [actual["fixed", 2023, date(2023, 4, day)] for day in (9, 10, 11)] == [
        (1, 0, 0),
        (0, 0, 1),
        (1, 1, 0),
    ]


def test_reconcile_rebuilds_only_partitions_with_deleted_rows(table):
    unchanged_row = speed_row_on_day(1, year=2019)
    deleted_row = speed_row_on_day(1, year=2020)
    table.build(
        [
            unchanged_row,
            deleted_row,
            speed_row_on_day(1, year=2021),
            speed_row_on_day(1, year=2022),
            *[speed_row_on_day(1, year=2023)] * 2,
        ]
    )
    source_rows = [
        unchanged_row,
        speed_row_on_day(1, 5, year=2021),
        *[speed_row_on_day(1, year=2022)] * 3,
        speed_row_on_day(1),
        speed_row_on_day(2, year=2024),
    ]
    stacks_before = open_tile_years(table.spark, table.path).layers.stacks
    assert table.reconcile(source_rows) == {
        2019: ("kept", 1, 0, 0),
        2020: ("rebuilt", 0, 0, 1),
        2021: ("rebuilt", 1, 1, 1),
        2022: ("merged", 3, 2, 0),
        2023: ("rebuilt", 1, 0, 1),
        2024: ("merged", 1, 1, 0),
    }
    table.assert_holds(source_rows)
    stacks_after = open_tile_years(table.spark, table.path).layers.stacks
    files = data_files(table.path)
    assert [
        partition[-4:]
        for partition in stacks_before
        if stacks_before[partition][0] in stacks_after.get(partition, ())
    ] == ["2019", "2022"]
    assert {action for action, *_ in table.reconcile(source_rows).values()} == {
        "kept"
    } and data_files(table.path) == files


def test_reconcile_backfills_ledger_resumes_after_failure_and_preserves_other_years(
    table,
):
    other_year_row = speed_row_on_day(1, year=2019)
    source_rows = [speed_row_on_day(2), speed_row_on_day(3, year=2024)]
    table.build(
        [other_year_row, speed_row_on_day(1, year=2022), speed_row_on_day(1)],
        ledger=False,
    )
    assert table.audit(source_rows[:1]) == {
        ("fixed", 2023, date(2023, 4, 2)): (1, None, None)
    }
    with stopping_at(versioned.VersionedTable, "_publish", after=True):
        table.reconcile(source_rows, "2022,2023,2024")
    assert table.reconcile(source_rows, "2022,2023,2024") == {
        2023: ("kept", 1, 0, 0),
        2024: ("merged", 1, 1, 0),
    }
    table.assert_holds([other_year_row, *source_rows])
