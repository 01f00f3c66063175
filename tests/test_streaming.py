"""Test that each stream matches the batch result after failing at a critical point and restarting."""

import math
import random

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.faults import stopping_at
from tests.rows import (
    arrow_table,
    collect_by_key,
    data_files,
    append_input_files,
    source_path,
    speed_row,
    speed_tiles,
    tile_files,
    utc,
    write_tables,
)
from tilestats import schemas
from tilestats.filesystem import Folder
from tilestats.operators.rollup import rollup_zoom
from tilestats.plans import builds, incremental
from tilestats.plans.inputs import Inputs
from tilestats.sources.tables import table_path
from tilestats.sources.tile_years import scan_tile_years
from tilestats.sources.versioned import LEDGER_FOLDER, VersionedTable
from tilestats.streaming import ingest, latest, tile_years


@pytest.fixture
def deliveries(small_world):
    """Shuffle the sample dataset's speed tiles and split them into three batches."""
    rows = pq.read_table(table_path(small_world, "speed_tiles"))
    indices = random.Random(1).sample(range(len(rows)), len(rows))
    return [rows.take(indices[offset::3]) for offset in range(3)]


@pytest.fixture
def stream(deliveries, tmp_path):
    return {
        "landing": append_input_files(tmp_path / "landing", deliveries),
        "target": str(tmp_path / "table"),
        "files_per_batch": 1,
    }


def test_incremental_merge_is_idempotent_and_matches_full_rebuild(
    spark, small_world, deliveries, tmp_path
):
    target = str(tmp_path / "table")
    first, second, third = (
        append_input_files(tmp_path / str(i), [rows])
        for i, rows in enumerate(deliveries)
    )
    incremental.merge_late_tiles(spark, small_world, first, target)
    with stopping_at(VersionedTable, "_publish"):
        incremental.merge_late_tiles(spark, small_world, second, target)
    for landing in (second, third, first, third):
        merged = incremental.merge_late_tiles(spark, small_world, landing, target)
    assert_same_rows(
        merged.drop("last_received_at"), Inputs(spark, small_world).tile_years()
    )


def test_merge_writes_only_affected_tiles(spark, small_world, tmp_path):
    inputs = Inputs(spark, small_world)
    tile_years.merge_tiles(
        inputs.tiles(), inputs.population(), str(tmp_path), "history"
    )
    files_before = data_files(tmp_path)
    late_tiles = speed_tiles(
        spark, [speed_row("0" * 16, 10, 1, "mobile", 2019, received_at=utc(2030, 1, 1))]
    )
    tile_years.merge_tiles(late_tiles, inputs.population(), str(tmp_path), "late")
    ledger_file, tile_file = sorted(data_files(tmp_path) - files_before)
    assert LEDGER_FOLDER in ledger_file.parts and LEDGER_FOLDER not in tile_file.parts
    for file in (ledger_file, tile_file):
        assert (file.parts[-3:-1], pq.read_metadata(file).num_rows) == (
            ("d_type=mobile", "year=2019"),
            1,
        )


def test_table_stays_consistent_across_build_merge_stream_rebuild_and_cleanup(
    spark, small_world, deliveries, tmp_path
):
    target = str(tmp_path / "table")
    inputs = Inputs(spark, small_world)
    builds.store_tile_years(
        spark.createDataFrame(deliveries[0]), inputs.population(), target
    )
    incremental.merge_late_tiles(
        spark,
        small_world,
        append_input_files(tmp_path / "late", deliveries[1:2]),
        target,
    )
    streamed = incremental.stream_country_summary(
        spark,
        small_world,
        append_input_files(tmp_path / "live", deliveries[2:]),
        target,
    )
    summary = inputs.summary().toArrow()
    assert_same_rows(streamed, summary)

    assert_same_rows(
        builds.rebuild_one_slice(spark, small_world, target), inputs.tile_years()
    )
    assert {
        row.removed for row in incremental.clean_tile_years(spark, target).collect()
    } == {True}
    assert_same_rows(
        builds.country_summary(spark, small_world, tile_years=target), summary
    )
    stored_row_count = sum(
        pq.read_metadata(file).num_rows for file in tile_files(target)
    )
    assert stored_row_count == scan_tile_years(spark, target).count()


def test_backlog_rerun_merges_new_and_backdated_rows(spark, tmp_path):
    def merge_and_count_tests(*days):
        rows = [speed_row("0", 10, 1, received_at=utc(2023, 4, day)) for day in days]
        data_dir = write_tables(tmp_path / "tables", speed_tiles=rows)
        return (
            incremental.merge_backlog(spark, data_dir, str(tmp_path / "table"))
            .first()
            .tests
        )

    assert [
        merge_and_count_tests(2),
        merge_and_count_tests(2, 5, 5),
        merge_and_count_tests(2, 5, 5),
        merge_and_count_tests(2, 3, 5, 5),
    ] == [1, 3, 3, 4]


def test_backlog_merge_does_not_restore_rows_rejected_by_correction(spark, tmp_path):
    valid = speed_row("0" * 16, 10, 2)
    invalid = speed_row("0" * 16, None, 7, received_at=utc(2023, 9, 9))
    data_dir = write_tables(tmp_path / "tables", speed_tiles=[valid, valid, invalid])
    target = str(tmp_path / "table")
    builds.build_tile_years(spark, data_dir, target)
    for job in (builds.correct_slice, incremental.merge_backlog):
        assert job(spark, data_dir, target).select(
            "quadkey", "avg_d_kbps", "tests"
        ).collect() == [("0" * 13, 10, 2)]


def test_backlog_splits_on_utc_year_boundaries(spark):
    timestamps = [
        utc(2024, 1, 1),
        utc(2023, 12, 31, 23, 59, 59),
        utc(2023, 1, 1),
        utc(2026, 5, 5),
    ]
    backlog = speed_tiles(
        spark,
        [
            speed_row("0", 1, 1, received_at=ts)
            for ts in [*timestamps, utc(2022, 12, 31, 23)]
        ],
    )
    counts = [
        (name, df.count())
        for name, df in tile_years.split_by_arrival_year(backlog, 2023).items()
    ]
    assert counts == [
        ("received-before-2023", 1),
        ("received-2023", 2),
        ("received-2024", 1),
        ("received-2026", 1),
    ]


def test_backlog_merge_resumes_after_failure(spark, small_world, tmp_path):
    with stopping_at(VersionedTable, "_publish", call=2):
        incremental.merge_backlog(spark, small_world, str(tmp_path), since=2025)
    merged = incremental.merge_backlog(spark, small_world, str(tmp_path), since=2025)
    assert_same_rows(
        merged.drop("last_received_at"), Inputs(spark, small_world).tile_years()
    )


def test_ingest_stores_each_row_exactly_once(
    spark, small_world, deliveries, stream, tmp_path
):
    with stopping_at(Folder, "rename", call=10):
        incremental.stream_ingest_tiles(spark, **stream)
    assert len(data_files(stream["target"])) == 9
    with stopping_at(ingest, "append_new_rows", call=2, after=True):
        incremental.stream_ingest_tiles(spark, **stream)
    append_input_files(tmp_path / "landing", deliveries[:1])
    report = incremental.stream_ingest_tiles(spark, **stream)

    distinct_tiles = Inputs(spark, small_world).tiles().distinct()
    stored = ingest.scan_ingested_tiles(spark, stream["target"])
    assert stored.exceptAll(distinct_tiles).isEmpty()
    assert_same_rows(report, ingest.arrival_report(distinct_tiles))


def test_deduplication_key_includes_received_at(spark, tmp_path):
    target = str(tmp_path / "new table")
    row, later_row = (
        speed_row(None, math.nan, None, received_at=utc(2023, 4, day)) for day in (1, 2)
    )
    ingest.append_new_rows(speed_tiles(spark, [row, row]), target)
    ingest.append_new_rows(speed_tiles(spark, [row, later_row]), target)
    assert ingest.scan_ingested_tiles(spark, target).count() == 2


def test_streamed_tile_years_match_full_rebuild(spark, small_world, stream):
    with stopping_at(VersionedTable, "append", call=2, after=True):
        incremental.stream_tile_years(spark, small_world, **stream)
    streamed = incremental.stream_tile_years(spark, small_world, **stream)
    assert_same_rows(streamed, Inputs(spark, small_world).tile_years())


def test_streamed_summary_matches_batch_summary(spark, small_world, tmp_path):
    rows = pq.read_table(table_path(small_world, "speed_tiles")).sort_by("year")
    landing = append_input_files(
        tmp_path / "landing", [rows[:2000], rows[2000:4000], rows[4000:]]
    )
    target = tmp_path / "table"
    with stopping_at(tile_years, "write_summary", call=2):
        incremental.stream_country_summary(
            spark, small_world, landing, str(target), files_per_batch=1
        )
    assert ",2019,fixed" in (target / "country_summary.csv").read_text()
    streamed = incremental.stream_country_summary(
        spark, small_world, landing, str(target), files_per_batch=1
    )
    assert_same_rows(streamed, Inputs(spark, small_world).summary())


def test_streamed_summary_reflects_tile_updates_after_failure_between_table_commits(
    spark, small_world, stream
):
    with stopping_at(VersionedTable, "commit", call=2):
        incremental.stream_country_summary(spark, small_world, **stream)
    streamed = incremental.stream_country_summary(spark, small_world, **stream)
    assert_same_rows(streamed, Inputs(spark, small_world).summary())


def test_newer_file_version_replaces_rows_and_older_version_is_ignored(spark, tmp_path):
    fixed_path = source_path("fixed", 2023, 1)
    mobile_path = source_path("mobile", 2025, 2)
    listing = [
        (7, fixed_path, 1, utc(2023, 4, 1)),
        (2, fixed_path, 1, utc(2023, 5, 1)),
        (3, fixed_path, 1, utc(2023, 6, 1)),
        (4, mobile_path, 1, utc(2025, 7, 1)),
        (5, mobile_path, 1, utc(2025, 7, 1)),
        (6, "notes.txt", 1, utc(2025, 7, 1)),
    ]
    data_dir = write_tables(tmp_path / "tables", tile_files=listing)

    def process_batches(*batches):
        files = [
            [(file_id, key, kbps, None, None, "1", None) for file_id, key, kbps in rows]
            for rows in batches
        ]
        landing = append_input_files(
            tmp_path / "landing",
            [arrow_table(rows, schemas.TILE_FILE_ROWS) for rows in files],
        )
        tiles = incremental.stream_republished_quarters(
            spark, data_dir, landing, str(tmp_path / "table"), 1
        )
        return sorted(
            tiles.select("quadkey", "file_id", "tests", "avg_d_kbps").collect()
        )

    assert process_batches(
        [(7, "0", "10"), (7, "1", "10"), (4, "", "5"), (6, "2", "1"), (99, "2", "1")]
    ) == [
        ("", 4, 1, 5),
        ("0", 7, 1, 10),
        ("1", 7, 1, 10),
    ]
    with stopping_at(VersionedTable, "commit", after=True):
        process_batches([(2, "0", "30")])
    assert process_batches([(2, "0", "bad"), (7, "3", "10")], [(6, "2", "1")]) == [
        ("", 4, 1, 5),
        ("0", 2, 2, 15),
    ]
    assert process_batches([(5, None, "1")], [(4, "2", "5")]) == [("0", 2, 2, 15)]


def test_latest_speeds_match_last_two_measured_quarters(spark, small_world, stream):
    with stopping_at(VersionedTable, "append", call=2, after=True):
        incremental.stream_latest_tile_speed(spark, **stream)
    streamed = collect_by_key(
        incremental.stream_latest_tile_speed(spark, **stream), "d_type", "quadkey"
    )

    expected = {}
    for row in (
        rollup_zoom(Inputs(spark, small_world).tiles())
        .filter("tests > 0")
        .orderBy("year", "quarter")
        .collect()
    ):
        year, quarter, _, kbps, *_ = expected.get(
            (row.d_type, row.quadkey), (None,) * 4
        )
        expected[row.d_type, row.quadkey] = (
            row.year,
            row.quarter,
            row.tests,
            row.avg_d_kbps,
            year,
            quarter,
            kbps,
        )
    assert {key: row[2:] for key, row in streamed.items()} == expected
    assert len(Folder(spark, stream["target"]).names(latest.CHANGES_FOLDER)) == 3


def test_only_changed_tiles_are_published(spark, tmp_path):
    def apply_batch(batch_id, *rows):
        latest.merge_latest(speed_tiles(spark, rows), str(tmp_path), batch_id)
        changes = spark.read.parquet(f"{tmp_path}/changes/batch={batch_id}")
        return sorted(
            changes.select(
                "quadkey", "quarter", "avg_d_kbps", "prev_avg_d_kbps"
            ).collect()
        )

    initial_rows = [
        speed_row(key, 10, 1, quarter=quarter) for key in "012" for quarter in (2, 4)
    ]
    assert apply_batch("first", *initial_rows) == [(key, 4, 10, 10) for key in "012"]
    stale_row = speed_row("0", 99, 1)
    revised_row = speed_row("1", 30, 1, quarter=2)
    untested_row = speed_row("2", 99, 0, year=2024)
    assert apply_batch("second", stale_row, revised_row, untested_row) == [
        ("1", 4, 10, 20)
    ]
