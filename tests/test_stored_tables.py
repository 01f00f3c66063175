"""Test syncing, rebuilding and resuming stored tables, covering idempotency and recovery from interrupted runs."""

import logging
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.faults import stopping_at
from tests.rows import (
    arrow_table,
    data_files,
    create_df,
    source_path,
    speed_row,
    tile_files,
    utc,
    write_tables,
)
from tests.small_world import write_sample_dataset
from tilestats import schemas
from tilestats.filesystem import Folder
from tilestats.operators.rollup import rollup_year
from tilestats.plans import builds, geography, intake, studies
from tilestats.sources import sync, versioned
from tilestats.sources.population import scan_population
from tilestats.sources.quarter_files import file_name
from tilestats.sources.versioned import VersionedTable

FIRST = source_path("fixed", 2023, 1)
SECOND = source_path("mobile", 2023, 2)
VERSIONS = {
    1: (FIRST, 100, utc(2023, 4, 1)),
    2: (SECOND, 100, utc(2023, 7, 1)),
    3: (FIRST, 100, utc(2023, 4, 1, 0, 0, 0, 1)),
    4: (SECOND, 10, utc(2024, 1, 1)),
}


@pytest.fixture
def run_sync(spark, tmp_path):
    """Provide a function that syncs the given file versions and returns the loaded paths and stored rows' file IDs."""
    rows = create_df(
        spark,
        [(file_id, "0", "1", "1", "1", "1", "1") for file_id in (1, 1, 2, 3)],
        schemas.TILE_FILE_ROWS,
    )

    def run(*file_ids):
        listing = create_df(
            spark,
            [(n, *VERSIONS[n]) for n in file_ids],
            schemas.INPUT_TABLES["tile_files"],
        )
        loaded_paths = sync.ingest_tiles(listing, rows, str(tmp_path))
        return loaded_paths, sorted(
            row.file_id
            for row in sync.scan_raw_quarters(spark, str(tmp_path)).collect()
        )

    return run


def test_sync_loads_only_changed_files(run_sync, tmp_path):
    assert run_sync(1, 2) == ([FIRST, SECOND], [1, 1, 2])
    files_before = data_files(tmp_path)
    assert run_sync(1, 2) == ([], [1, 1, 2])
    assert data_files(tmp_path) == files_before

    assert run_sync(1, 2, 3) == ([FIRST], [2, 3])
    assert data_files(tmp_path / "d_type=mobile") < files_before
    assert run_sync(1, 2, 3, 4) == ([SECOND], [3])
    assert run_sync(1, 2, 3, 4) == ([], [3])


@pytest.mark.parametrize(
    ("listed_afterwards", "expected"), [((1, 2, 3), [2, 3]), ((1, 2), [1, 1, 2])]
)
def test_sync_recovers_from_failure_after_data_write(
    run_sync, listed_afterwards, expected
):
    run_sync(1, 2)
    with stopping_at(sync, "replace_partitions", after=True):
        run_sync(1, 2, 3)
    assert run_sync(*listed_afterwards) == ([FIRST], expected)


def test_sync_from_directory_detects_republished_file(spark, tmp_path):
    def write_source_file(path, kbps, mtime):
        file = tmp_path / "source" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table([("0123", kbps, 1, 1, 2, 1)], schemas.TILE_FILE), file
        )
        os.utime(file, (mtime, mtime))

    def sync_and_collect():
        df = intake.sync_tile_files(
            spark, str(tmp_path), str(tmp_path / "raw"), source=str(tmp_path / "source")
        )
        return sorted(df.select("d_type", "quarter", "avg_d_kbps", "tests").collect())

    write_source_file(FIRST, 10, 1000)
    write_source_file(SECOND, 20, 1000)
    # Simulate a partially written temporary file.
    (tmp_path / "source" / f"{FIRST}.tmp").write_text("not Parquet")
    assert sync_and_collect() == [("fixed", 1, 10, 2), ("mobile", 2, 20, 2)]
    mobile_files = data_files(tmp_path / "raw" / "d_type=mobile")
    write_source_file(FIRST, 11, 999)
    assert sync_and_collect() == [("fixed", 1, 11, 2), ("mobile", 2, 20, 2)]
    assert data_files(tmp_path / "raw" / "d_type=mobile") == mobile_files

    yearly = rollup_year(sync.scan_raw_quarters(spark, str(tmp_path / "raw")))
    assert "RLIKE" not in yearly._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError, match="folder of their own"):
        intake.sync_tile_files(
            spark, write_tables(tmp_path / "as text"), str(tmp_path / "raw")
        )


def test_slice_rebuild_preserves_other_partitions(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tilestats")
    slices = [("fixed", 2022), ("fixed", 2023), ("mobile", 2023)]
    target = tmp_path / "tile_years"

    def write_inputs(kbps):
        return write_tables(
            tmp_path / str(kbps),
            speed_tiles=[speed_row("0" * 16, kbps, 1, *key) for key in slices],
        )

    builds.build_tile_years(spark, write_inputs(10), str(target))
    files_before = data_files(target)
    assert all(file.name.endswith(".gz.parquet") for file in tile_files(target))
    assert "mobile 2022 Q1" in caplog.text and "fixed 2022 Q1" not in caplog.text

    for _ in range(2):
        stored = builds.rebuild_one_slice(spark, write_inputs(99), str(target))
        assert [row.avg_d_kbps for row in sorted(stored.collect())] == [10, 99, 10]
    assert {file.parts[-3:-1] for file in files_before ^ data_files(target)} == {
        ("d_type=fixed", "year=2023")
    }
    assert (
        "d_type=fixed/year=2023, which begins" in caplog.text
        and "avg_d_kbps=99" in caplog.text
    )

    remaining = builds.rebuild_one_slice(
        spark, write_tables(tmp_path / "nothing"), str(target)
    )
    assert sorted(remaining.select("d_type", "year").collect()) == [
        slices[0],
        slices[2],
    ]


def test_invalid_arguments_are_rejected_before_writing(spark, small_world, tmp_path):
    target = tmp_path / "tile_years"
    with pytest.raises(ValueError, match="Connection types"):
        builds.rebuild_one_slice(spark, small_world, str(target), d_type="satellite")
    with pytest.raises(ValueError, match="Zoom"):
        builds.tile_pyramid(spark, small_world, str(target), zoom=14)
    assert not target.exists()

    builds.rebuild_one_slice(spark, small_world, str(target))
    files_before = data_files(target)
    with pytest.raises(ValueError, match="folder of their own"):
        builds.rebuild_one_slice(spark, small_world, str(target), zoom=9)
    assert data_files(target) == files_before


@pytest.mark.parametrize(
    ("stored_as", "kind"), [("double", int), ("integer", int), ("text", str)]
)
def test_builds_tile_years_from_download_directory(spark, tmp_path, stored_as, kind):
    data_dir = write_tables(tmp_path / "tables", population_tiles=[("0" * 13, 7)])
    for quarter, kbps in ((1, 10), (4, 30)):
        table = arrow_table(
            [("0" * 16, *map(kind, (kbps, 1, 1, 2, 1)))], schemas.TILE_FILES[stored_as]
        )
        pq.write_table(table, tmp_path / file_name("fixed", 2020, quarter))
    result = builds.build_tile_years(
        spark, data_dir, downloads=str(tmp_path), stored_as=stored_as
    )
    assert result.collect() == [("fixed", 2020, "0" * 13, 20, 1, 1, 4, 2, 7)]


def test_summary_from_stored_tiles_matches_summary_from_raw_rows(
    spark, small_world, tmp_path
):
    builds.build_tile_years(spark, small_world, str(tmp_path))
    actual = builds.country_summary(
        spark, small_world, years="2020,2021", types="mobile", tile_years=str(tmp_path)
    )
    assert_same_rows(
        actual,
        builds.country_summary(spark, small_world).filter(
            "year = 2020 AND d_type = 'mobile'"
        ),
    )


def test_studies_run_from_stored_tiles_without_raw_rows(spark, small_world, tmp_path):
    stored_dir = str(tmp_path / "stored")
    coarse_dir = str(tmp_path / "coarse")
    empty_dir = write_tables(tmp_path / "tables")
    builds.build_tile_years(spark, small_world, stored_dir)
    for study in (studies.tile_yoy_change, studies.pool_sparse_tiles):
        assert_same_rows(
            study(spark, empty_dir, tile_years=stored_dir), study(spark, small_world)
        )

    builds.rebuild_one_slice(spark, small_world, coarse_dir, zoom=9)
    with pytest.raises(ValueError, match="zoom 9"):
        studies.pool_sparse_tiles(spark, empty_dir, tile_years=coarse_dir)


def test_directory_with_unrelated_files_is_not_overwritten(
    spark, small_world, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    for job in (
        geography.prepare_boundaries,
        geography.refresh_population,
        builds.build_tile_years,
    ):
        with pytest.raises(FileExistsError):
            job(spark, small_world, str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_sync_and_aggregate_stages_run_independently(spark, small_world, tmp_path):
    raw_dir = tmp_path / "raw"
    target = tmp_path / "tile_years"
    builds.update_tile_years(
        spark, small_world, str(raw_dir), str(target), sync=True, aggregate=False
    )
    assert not target.exists()
    synced_files = data_files(raw_dir)
    yearly = builds.update_tile_years(
        spark, small_world, str(raw_dir), str(target), years="2019,2020,2023,2024"
    )
    assert data_files(raw_dir) == synced_files
    assert_same_rows(yearly, builds.sync_and_aggregate(spark, small_world))


def test_release_resumes_after_failure_and_reruns_stages_with_changed_inputs(
    spark, tmp_path
):
    data_dir = write_sample_dataset(tmp_path / "tables")
    target = tmp_path / "release"
    expected = builds.raw_files_to_summary(spark, data_dir).toArrow()

    def list_stage_files():
        return [
            data_files(target / stage)
            for stage in ("raw_quarters", "population", "tile_years")
        ]

    with stopping_at(builds, "write_tile_years", after=True):
        builds.raw_files_to_summary(spark, data_dir, str(target))
    files_after_failure = list_stage_files()
    assert_same_rows(
        builds.raw_files_to_summary(spark, data_dir, str(target)), expected
    )
    files_after_resume = list_stage_files()
    assert [
        old == new for old, new in zip(files_after_failure, files_after_resume)
    ] == [True, True, False]

    builds.raw_files_to_summary(spark, data_dir, str(target))
    assert list_stage_files() == files_after_resume

    write_tables(tmp_path / "tables", population_cells=[])
    assert {
        row.avg_d_mbps_w
        for row in builds.raw_files_to_summary(spark, data_dir, str(target)).collect()
    } == {None}
    assert [old == new for old, new in zip(files_after_resume, list_stage_files())] == [
        True,
        False,
        False,
    ]


def test_population_refresh_is_atomic_and_idempotent(spark, tmp_path):
    tables_dir = tmp_path / "tables"
    target = str(tmp_path / "population")
    first_tile, last_tile = "0" * 13, "3" * 13
    data_dir = write_tables(
        tables_dir, population_tiles=[(first_tile, 5)], population_cells=[(180, -90, 2)]
    )
    expected = [(first_tile, "kept", 5, 5), (last_tile, "inserted", 2, None)]
    for _ in range(2):
        assert (
            sorted(geography.refresh_population(spark, data_dir, target).collect())
            == expected
        )

    write_tables(tables_dir, population_cells=[(-180, 90, 0)])
    with stopping_at(Folder, "write_json"):
        geography.refresh_population(spark, data_dir, target)
    population_after_failure = scan_population(spark, target)
    assert sorted(population_after_failure.collect()) == [
        (first_tile, 5),
        (last_tile, 2),
    ]
    refreshed = geography.refresh_population(spark, data_dir, target)
    assert sorted(refreshed.collect()) == [
        (first_tile, "updated", 0, 5),
        (last_tile, "kept", 2, 2),
    ]
    assert sorted(scan_population(spark, target).collect()) == [
        (first_tile, 0),
        (last_tile, 2),
    ]


def test_versioned_table_overwrites_only_specified_partitions(spark, tmp_path):
    schema = "part INT, x INT"
    table = VersionedTable(spark, str(tmp_path), schema, ["part"])
    assert table.read().collect() == []
    table.commit("first", create_df(spark, [(1, 1), (2, 1)], schema), [(1,), (2,)])
    snapshot = VersionedTable(spark, str(tmp_path), schema, ["part"])
    table.commit("second", create_df(spark, [(2, 2), (3, 2)], schema), [(2,), (3,)])

    assert sorted(table.read().collect()) == [(1, 1), (2, 2), (3, 2)]
    assert sorted(snapshot.read().collect()) == [(1, 1), (2, 1)]
    assert [folder.rpartition("/")[2] for folder in table.obsolete_folders()] == [
        "part=2"
    ]
    with pytest.raises(ValueError, match="already been applied"):
        table.commit("second", create_df(spark, [], schema), [])
    with pytest.raises(ValueError, match="part=4"):
        table.commit("stray rows", create_df(spark, [(4, 4)], schema), [(1,)])
    with pytest.raises(FileExistsError):
        snapshot.commit(
            "from a stale writer", create_df(spark, [(1, 9)], schema), [(1,)]
        )

    table.commit("third", create_df(spark, [], schema), [(1,)])
    assert sorted(table.read().collect()) == [(2, 2), (3, 2)]
    (active_dir,) = {str(folder) for folder in tmp_path.glob("version=*")} - set(
        table.obsolete_folders()
    )
    assert all(active_dir in file for file in table.read().inputFiles())


def make_counter_table(spark, table_dir):
    def sum_counts(layers):
        return layers.groupBy("part", "id").agg(F.sum("n").alias("n"))

    return VersionedTable(
        spark, str(table_dir), "part INT, id BIGINT, n BIGINT", ["part"], sum_counts
    )


def test_layer_count_and_commit_size_stay_bounded_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 3)
    table = make_counter_table(spark, tmp_path)
    table.append("base", spark.range(50_000).selectExpr("1 AS part", "id", "1 AS n"))
    base_files = set(table.read().inputFiles())
    for batch_id in range(10):
        table.append(
            f"batch {batch_id}", spark.range(1).selectExpr("1 AS part", "id", "1 AS n")
        )

    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= len(base_files) + 2
    )
    assert max(file.stat().st_size for file in tmp_path.glob("commit-*")) < 400
    assert table.read().filter("n > 1").collect() == [(1, 0, 11)]
    assert all(
        make_counter_table(spark, tmp_path).append(name, table.read()) is None
        for name in ("base", "batch 4", "batch 9")
    )


def test_expire_removes_only_obsolete_directories_from_current_run(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    increments = spark.range(2).selectExpr("id AS part", "0 AS id", "1 AS n")
    table.append("both", increments)
    table.append("second", increments.filter("part = 1"))
    other_run_dir = tmp_path / "version=00000001_of_another_run"
    other_run_dir.mkdir()
    (tmp_path / "notes.txt").write_text("keep me")
    assert table.expire() == []

    table.compact()
    assert len(table.expire()) == 2
    assert (
        table.obsolete_folders() == [str(other_run_dir)]
        and (tmp_path / "notes.txt").exists()
    )
    assert len(data_files(tmp_path)) == 2 and sorted(table.read().collect()) == [
        (0, 0, 1),
        (1, 0, 2),
    ]
