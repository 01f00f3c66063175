"""Tests for time travel, change data, revert and restore on the stored tile table."""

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
    tile_files,
)
from tests.test_ledger import KEY, TableHarness, speed_row_on_day
from tilestats import schemas
from tilestats.filesystem import Folder
from tilestats.operators.rollup import build_tile_years
from tilestats.plans import incremental, recovery
from tilestats.sources import skipping, tile_years
from tilestats.sources.layers import Layers
from tilestats.sources.tile_years import open_tile_years, replace_population

OTHER_KEY = quadkey(900, 5, 16)
EDGE_CASE_ROWS = [
    speed_row("", None, 0),
    speed_row("not a key", 3.0, None, year=2022),
    speed_row(None, 1.0, 1),
]


@pytest.fixture
def table(spark, tmp_path):
    return TableHarness(spark, str(tmp_path / "table"))


def collect_changes(table, *commits):
    changes = collect_by_key(
        recovery.tile_year_changes(table.spark, table.path, *commits), "year", "quadkey"
    )
    return {
        key: (row.change, row.old_avg_d_kbps, row.avg_d_kbps)
        for key, row in changes.items()
    }


def test_table_versions_can_be_read_and_diffed(spark, table):
    initial_rows = [
        speed_row_on_day(1),
        speed_row(KEY, 0.1, 3, year=2021),
        speed_row(OTHER_KEY, 8.0, 1, year=2020),
        *EDGE_CASE_ROWS,
    ]
    new_rows = [speed_row_on_day(3), speed_row(OTHER_KEY, 5.0, 2)]
    table.build(initial_rows)
    table.deliver(new_rows, "later")
    open_tile_years(spark, table.path).compact()
    table.build([*initial_rows[:2], *EDGE_CASE_ROWS, *new_rows])

    merge_changes = {
        (2023, KEY[:13]): ("revised", 10.0, 20.0),
        (2023, OTHER_KEY[:13]): ("added", None, 5.0),
    }
    assert (
        collect_changes(table, 0, 1) == merge_changes
        and collect_changes(table, 1, 2) == collect_changes(table, 3) == {}
    )
    assert collect_changes(table, 0) == merge_changes | {
        (2020, OTHER_KEY[:13]): ("removed", 8.0, None)
    }
    expected_df = build_tile_years(speed_tiles(spark, initial_rows), table.population)
    assert_same_rows(recovery.earlier_tile_years(spark, table.path, 0), expected_df)
    commits = recovery.list_tile_commits(spark, table.path, last=3).collect()
    assert len(commits) == 3 and commits[0] == (
        1,
        "later",
        ["d_type=fixed/year=2023"],
        5,
        True,
    )


def test_diff_of_small_merge_scans_only_two_files(table, monkeypatch):
    monkeypatch.setattr(
        tile_years, "BY_QUADKEY", skipping.BY_QUADKEY._replace(rows_per_file=20)
    )
    table.build([speed_row(quadkey(x, 9) + "000", 10.0, 1) for x in range(0, 4000, 10)])
    table.deliver([speed_row(quadkey(2000, 9) + "111", 30.0, 1)], "one tile")

    scanned_files, original_load = set(), Layers._load

    def load_spy(layers, entries):
        df = original_load(layers, entries)
        scanned_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(Layers, "_load", load_spy)
    assert collect_changes(table, 0) == {
        (2023, quadkey(2000, 9)): ("revised", 10.0, 20.0)
    }
    assert len(scanned_files) == 2 and len(tile_files(table.path)) > 20


def test_revert_removes_merge_from_tiles_and_ledger_and_keeps_later_merges(
    spark, table
):
    good_rows = [speed_row_on_day(1), speed_row_on_day(2), speed_row_on_day(4)]
    bad_rows = [
        speed_row_on_day(1),
        speed_row_on_day(3, 500),
        speed_row(OTHER_KEY, 1.0, 1, year=2019),
    ]
    table.build(good_rows[:2])
    table.deliver(bad_rows, "faulty")
    table.deliver(good_rows[2:], "sound")
    files_before = data_files(table.path)
    with stopping_at(Folder, "write_json", call=2):
        recovery.revert_tile_merge(spark, table.path, 1)
    recovery.revert_tile_merge(spark, table.path, 1)
    recovery.revert_tile_merge(spark, table.path, 1)
    table.deliver(bad_rows, "faulty")

    assert (
        data_files(table.path) == files_before
        and open_tile_years(spark, table.path).commits == 4
    )
    table.assert_holds(good_rows)
    table.offer([*good_rows, *bad_rows[1:]])
    table.assert_holds([*good_rows, *bad_rows[1:]])


def test_restore_recovers_ledger_and_population(spark, table):
    rows = [speed_row_on_day(1), speed_row_on_day(2), *EDGE_CASE_ROWS]
    table.build(rows[:1])
    table.offer(rows)
    replace_population(
        create_df(spark, [(KEY[:13], 99.0)], schemas.POPULATION), table.path
    )
    for _ in range(2):
        recovery.restore_tile_years(spark, table.path, 0)
    assert open_tile_years(spark, table.path).commits == 4
    table.assert_holds(rows[:1])
    table.offer(rows)
    table.assert_holds(rows)


def test_recovery_rejects_invalid_or_expired_commits(spark, table):
    table.build([speed_row_on_day(1)])
    table.deliver([speed_row_on_day(2)], "folded since")
    incremental.clean_tile_years(spark, table.path)

    for job, commit, error_pattern in [
        (recovery.revert_tile_merge, 1, "folded or replaced"),
        (recovery.revert_tile_merge, 2, "no merge"),
        (recovery.revert_tile_merge, 3, "no commit"),
        (recovery.restore_tile_years, -1, "no commit"),
        (recovery.restore_tile_years, 0, "removed"),
        (recovery.earlier_tile_years, 1, "removed"),
        (recovery.tile_year_changes, 0, "removed"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            job(spark, table.path, commit)
    assert [
        row.is_readable
        for row in recovery.list_tile_commits(spark, table.path).collect()
    ] == [False, False, True]
