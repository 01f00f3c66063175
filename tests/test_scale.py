"""Test query plan properties that only matter at data volumes too large to run in tests."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_same_rows, shared_tables_dir
from tilestats import workspace
from tilestats.plans import geography, modelling, publishing, reports, studies
from tilestats.plans.inputs import Inputs


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_pre_shuffle_plan(df) -> str:
    """Return the part of the physical plan between the raw tile scan and its first shuffle."""
    return (
        get_physical_plan(df)
        .partition("FileScan parquet [quadkey")[0]
        .rpartition("Exchange")[2]
    )


def test_summary_uses_partial_aggregation_and_column_pruning(spark, small_world):
    summary_df = Inputs(spark, small_world).summary()
    assert "partial_sum" in get_pre_shuffle_plan(summary_df)
    assert not [
        name
        for name in ("avg_u_kbps", "avg_lat_ms", "devices", "received_at")
        if name in get_physical_plan(summary_df)
    ]


@pytest.mark.parametrize(
    "job",
    [
        studies.speed_tier_shares,
        geography.area_weighted_summary,
        studies.summary_by_zoom,
        studies.pool_sparse_tiles,
        geography.assign_tiles_to_countries,
    ],
)
def test_quadkeys_are_validated_after_aggregation(spark, small_world, job):
    plan = get_pre_shuffle_plan(job(spark, small_world))
    assert "HashAggregate" in plan and "RLIKE" not in plan


def test_spatial_index_is_not_broadcast_before_its_size_is_known(spark):
    assigned_df = Inputs(spark, shared_tables_dir("sf0.001")).placed()
    (join_line,) = [
        line
        for line in get_physical_plan(assigned_df).splitlines()
        if "Join [_sought" in line
    ]
    assert "BuildRight" not in join_line


@pytest.mark.parametrize(
    "job", [studies.weighting_gap_drivers, studies.largest_untested_tiles]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_world, job):
    plan_lines = get_physical_plan(job(spark, small_world)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


@pytest.mark.parametrize(
    "job", [studies.region_summary, studies.tile_speed_ranks, studies.speed_inequality]
)
def test_results_are_unchanged_with_auto_broadcast_disabled(
    spark, small_world, job, configure, request
):
    expected = job(spark, small_world).toArrow()
    request.getfixturevalue("many_tasks")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(job(spark, small_world), expected)


@pytest.mark.parametrize(
    "job",
    [
        studies.population_coverage,
        studies.largest_untested_tiles,
        studies.fill_untested_tiles,
        studies.gap_filled_summary,
        modelling.predict_untested_speeds,
    ],
)
def test_coverage_jobs_scan_raw_rows_once(
    spark, small_world, job, monkeypatch, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plans, original_write = [], workspace._written
    monkeypatch.setattr(
        workspace,
        "_written",
        lambda df, *args: plans.append(get_physical_plan(df))
        or original_write(df, *args),
    )
    plans.append(get_physical_plan(job(spark, small_world)))
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("speed_tiles" in line for line in scans) == 1


def test_summary_from_country_index_avoids_polygon_splitting_and_tile_shuffle(
    spark, small_world, monkeypatch
):
    inputs = Inputs(spark, small_world)
    tiles_df = workspace.materialize(inputs.tile_years())
    country_index = publishing.build_country_index(inputs.boundaries())
    monkeypatch.setattr(publishing, "materialize", lambda df: df)
    metrics_df = publishing.compute_country_metrics(tiles_df, country_index)
    assert "Window" not in get_physical_plan(
        metrics_df
    ) and "hashpartitioning(_sought" not in get_physical_plan(metrics_df)
    assert_same_rows(metrics_df.drop("n_tiles", "population"), inputs.summary())


def test_fine_splits_resets_on_exit_and_respects_session_config(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "rows")
    config_key = "spark.sql.files.minPartitionNum"
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.range(20_000, numPartitions=1).write.parquet(path)

    def count_partitions() -> int:
        return session.read.parquet(path).rdd.getNumPartitions()

    with workspace.fine_splits(session):
        fine_partition_count = count_partitions()
    assert (
        fine_partition_count > count_partitions()
        and session.conf.get(config_key, None) is None
    )
    session.conf.set(config_key, "1")
    with workspace.fine_splits(session):
        assert count_partitions() == 1
    assert session.conf.get(config_key) == "1"


def test_yoy_leaderboard_pushes_down_two_year_filter(spark, small_world, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert "In(year, [2022,2023])" in get_physical_plan(
        reports.yoy_leaderboard(spark, small_world, year=2023)
    )


def test_pooling_sorts_once_per_six_zoom_levels(spark, small_world):
    assert (
        get_physical_plan(studies.pool_sparse_tiles(spark, small_world)).count("Sort [")
        == 2
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(workspace.SHARED_FOLDER_SETTING) in file for file in files
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with workspace.short_lived(spark):
        scoped_file = workspace.materialize(spark.range(3)).inputFiles()[0]
    unscoped_file = workspace.materialize(spark.range(3)).inputFiles()[0]
    assert [
        Path(file.removeprefix("file:")).exists()
        for file in (scoped_file, unscoped_file)
    ] == [False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(session)
