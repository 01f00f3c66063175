"""Check that each job with a reference SQL statement returns the same rows as that statement."""

import pytest

from tests.compare import assert_same_rows, run_sql, shared_tables_dir
from tests.rows import write_tables
from tilestats.plans import builds, geography, intake, publishing, reports, studies
from tilestats.plans.sql import load_statement

STATEMENTS = {
    intake.sync_plan: "sync_plan",
    intake.sync_tile_files: "current_file_rows",
    intake.republished_file_changes: "republished_file_changes",
    intake.coerce_tile_measures: "coerced_measures",
    intake.validate_tiles: "tile_verdicts",
    geography.prepare_boundaries: "boundary_attributes",
    geography.load_geojson_features: "districts",
    geography.export_feature_collections: "numbered_districts",
    geography.reproject_equal_earth: "equal_earth_vertices",
    geography.population_to_tiles: "gridded_population",
    geography.population_rollup: "population_rollup",
    geography.refresh_population: "refreshed_population",
    geography.locate_tiles: "located_tiles",
    geography.assign_tiles_to_countries: "tile_lookup",
    geography.placement_audit: "placement_audit",
    geography.anchor_sensitivity: "anchor_sensitivity",
    geography.border_tile_shares: "border_tile_shares",
    geography.nearest_country_offshore: "nearest_country_offshore",
    geography.country_population: "country_population",
    geography.area_weighted_summary: "area_weighted_summary",
    builds.build_tile_years: "tile_years",
    builds.quarterly_tile_rollup: "tile_quarters",
    builds.tile_pyramid: "tile_pyramid",
    builds.country_summary: "country_summary",
    builds.sync_and_aggregate: "synced_tile_years",
    builds.raw_files_to_summary: "summary_from_files",
    reports.leaderboard: "leaderboard",
    reports.yoy_leaderboard: "yoy_leaderboard",
    reports.rank_series: "rank_series",
    reports.quantile_map: "quantile_map",
    reports.decile_map: "decile_map",
    reports.publish_tier_maps: "tier_maps",
    reports.map_legends: "map_legends",
    reports.weighting_impact: "weighting_impact",
    reports.weighting_histogram: "weighting_histogram",
    reports.features_with_summary: "features_with_summary",
    reports.filter_choices: "filter_choices",
    reports.selection_leaderboards: "selection_leaderboards",
    reports.selection_rank_series: "selection_rank_series",
    publishing.restate_from_grid: "restated_summary",
    publishing.publish_geojson_layer: "layer_with_figures",
    studies.district_summary: "district_summary",
    studies.region_summary: "region_summary",
    studies.summary_by_zoom: "summary_by_zoom",
    studies.country_quarterly_series: "country_quarterly_series",
    studies.tile_yoy_change: "tile_yoy_change",
    studies.tile_speed_ranks: "tile_speed_ranks",
    studies.tile_decile_classes: "tile_decile_classes",
    studies.tile_speed_histogram: "tile_speed_histogram",
    studies.weighting_gap_drivers: "weighting_gap_drivers",
    studies.resident_speed_quantiles: "resident_speed_quantiles",
    studies.speed_inequality: "speed_inequality",
    studies.speed_population_regression: "speed_population_regression",
    studies.fixed_mobile_gap: "fixed_mobile_gap",
    studies.same_tile_growth: "same_tile_growth",
    studies.late_row_revisions: "late_row_revisions",
    studies.speed_tier_shares: "speed_tier_shares",
    studies.urban_rural_speeds: "urban_rural_speeds",
    studies.population_coverage: "population_coverage",
    studies.largest_untested_tiles: "largest_untested_tiles",
    studies.fill_untested_tiles: "filled_tiles",
    studies.gap_filled_summary: "gap_filled_summary",
    studies.slow_area_clusters: "slow_area_clusters",
    studies.pool_sparse_tiles: "pooled_tiles",
    studies.approx_tested_tiles: "tested_source_tiles",
}


@pytest.fixture(scope="module", params=["small_world", "empty", "sf0.01"])
def data_dir(request, tmp_path_factory):
    if request.param == "small_world":
        return request.getfixturevalue("small_world")
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return shared_tables_dir(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, side_by_side):
    def run_job(job):
        result_df = job(spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    return side_by_side(run_job, "job")


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(job, results, data_dir):
    rows, plan = results[job,].result()
    assert_same_rows(rows, run_sql(load_statement(STATEMENTS[job]), data_dir))
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
