"""Test reports using a summary small enough to verify by hand."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.rows import boundaries, box, collect_by_key, feature, create_df
from tilestats import schemas
from tilestats.operators import slices
from tilestats.plans import builds, reports
from tilestats.plans.inputs import Inputs
from tilestats.plans.sql import load_statement
from tilestats.reports import impact, leaderboards, maps, selections

VIEW = {"year": 2023, "d_type": "fixed", "region": "North"}


def create_summary_df(spark, means, k_tests=2.0):
    rows = [
        (name, *speeds, k_tests, year, "fixed")
        for (name, year), speeds in means.items()
    ]
    return create_df(spark, rows, schemas.SUMMARY)


@pytest.fixture
def summary(spark):
    means = {
        ("A", 2022): (20, 20),
        ("B", 2022): (30, 25),
        ("C", 2022): (25, 10),
        ("A", 2023): (50, 30),
        ("B", 2023): (40, 35),
        ("C", 2023): (40, 45),
        ("D", 2023): (10, None),
        ("D", 2020): (5, 5),
    }
    return create_summary_df(spark, means).unionByName(
        create_summary_df(spark, {("E", 2023): (99, 99)}, k_tests=0.9)
    )


@pytest.fixture
def countries(spark):
    return boundaries(
        spark,
        [feature(i, name, [[box(i, 0, i + 1, 1)]]) for i, name in enumerate("ABCDEF")],
    )


def column(df, name, key="country"):
    return [row[name] for _, row in sorted(collect_by_key(df, key).items())]


def test_leaderboard_is_sorted_by_rank(summary, countries):
    leaderboard_df = leaderboards.leaderboard(summary, countries, **VIEW)
    assert leaderboard_df.select(
        "country", "rank", "rank_w", "rank_shift", "tests_per_1000"
    ).collect() == [
        ("A", 1, 3, 2, 2.0),
        ("B", 2, 2, 0, 2.0),
        ("C", 3, 1, -2, 2.0),
        ("D", 4, 4, 0, 2.0),
    ]


def test_top_n_limit_is_applied_after_ranking(summary, countries):
    leaderboard_df = leaderboards.leaderboard(
        summary, countries, 2023, "Fixed Internet", "World", top_n=1
    )
    assert leaderboard_df.select("country", "rank_w").collect() == [("A", 3)]


def test_unknown_connection_type_is_rejected(summary, countries):
    with pytest.raises(ValueError, match="Connection types"):
        leaderboards.leaderboard(summary, countries, d_type="satellite")


def test_yoy_leaderboard_reports_rank_changes(summary, countries):
    leaderboard_df = leaderboards.yoy_leaderboard(summary, countries, **VIEW)
    test_weighted_df = leaderboard_df.filter("metric = 'tests'")
    pop_weighted_df = leaderboard_df.filter("metric = 'population'")
    assert sorted(
        test_weighted_df.select(
            "country", "rank", "rank_change", "direction", "shade", "pct_of_max"
        ).collect()
    ) == [
        ("A", 1, 2, "up", 4, 100),
        ("B", 2.5, -1, "down", 3, 80),
        ("C", 2.5, 0, "same", 3, 80),
        ("D", 4, 0, "same", 0, 20),
    ]
    assert sorted(
        pop_weighted_df.select("country", "rank", "rank_change", "shade").collect()
    ) == [
        ("A", 3, -1, 0),
        ("B", 2, -1, 1),
        ("C", 1, 2, 4),
        ("D", None, 0, None),
    ]


def test_shade_is_clamped_after_eleventh_row(spark):
    names = [f"N{i:02d}" for i in range(21)]
    means = {(name, 2023): ((21 - i) / 10, 7) for i, name in enumerate(names)}
    features_df = boundaries(spark, [feature(i, name) for i, name in enumerate(names)])
    leaderboard_df = leaderboards.yoy_leaderboard(
        create_summary_df(spark, means), features_df, **VIEW
    )
    assert (
        column(leaderboard_df.filter("metric = 'tests'"), "shade")
        == [4] * 5 + [3] * 4 + [2] * 12
    )
    assert (
        column(leaderboard_df.filter("metric = 'population'"), "shade") == [None] * 21
    )


def test_rank_series_ranks_each_feature_unless_deduplicated(spark, summary):
    features_df = boundaries(
        spark, [feature(0, "A"), feature(1, "A"), feature(2, "D"), feature(3, "B")]
    )

    def collect_series(**options):
        series_df = leaderboards.rank_series(
            summary,
            features_df,
            ["A", "D"],
            "fixed",
            "World",
            weighted=False,
            **options,
        )
        return sorted(
            series_df.select("year", "rank", "country", "is_latest").collect()
        )

    historical_rows = [(2020, 1, "D", False), (2022, 1, "A", False)]
    assert collect_series(dedupe=True) == [
        *historical_rows,
        (2023, 1, "A", True),
        (2023, 2, "D", True),
    ]
    assert collect_series()[-3:] == [
        (2023, 1, "A", True),
        (2023, 2, "A", True),
        (2023, 3, "D", True),
    ]


def test_decile_map_masks_small_samples_and_drops_duplicate_edges(summary, countries):
    deciles = maps.decile_map(summary, countries, **VIEW)
    assert deciles.edges.filter("metric = 'tests'").first().edges == [
        10,
        19,
        28,
        37,
        40,
        41,
        44,
        47,
        50,
    ]
    assert column(deciles.classes().filter("metric = 'tests'"), "bin") == [
        7,
        3,
        3,
        0,
        None,
    ]
    assert column(deciles.legend().filter("metric = 'tests'"), "n_features", "bin") == [
        1,
        0,
        0,
        2,
        0,
        0,
        0,
        1,
    ]


def test_quantile_map_keeps_features_without_data(summary, countries):
    binned_df = maps.with_speed_text(
        maps.quantile_map(summary, countries, **VIEW, weighted=True).classes()
    )
    assert sorted(
        binned_df.select("country", "bin", "label", "speed_text").collect()
    ) == [
        ("A", 1, "30-31 Mbps", "30 Mbps"),
        ("B", 4, "34-37 Mbps", "35 Mbps"),
        ("C", 9, "44-45 Mbps", "45 Mbps"),
        ("D", None, None, "No Data"),
        ("E", None, None, "No Data"),
        ("F", None, None, "No Data"),
    ]


@pytest.mark.parametrize("kind", [maps.quantile_map, maps.decile_map])
def test_dedupe_computes_edges_from_one_feature_per_country(
    spark, summary, countries, kind
):
    multi_feature_df = countries.unionByName(boundaries(spark, [feature(9, "A")]))

    def collect_edges(features_df, **options):
        return column(
            kind(summary, features_df, **VIEW, **options).edges, "edges", "metric"
        )

    assert (
        collect_edges(multi_feature_df, dedupe=True)
        == collect_edges(countries)
        != collect_edges(multi_feature_df)
    )


def test_weighting_impact_and_histogram(summary, countries):
    impact_df = impact.weighting_impact(summary, countries, **VIEW)
    assert sorted(
        impact_df.select(
            "country", "deviation", "pct_diff", "label", "axis_max"
        ).collect()
    ) == [
        ("A", 20, -40, "A (-40%)", 50),
        ("B", 5, -12.5, "B (-12%)", 50),
        ("C", 5, 12.5, "C (12%)", 50),
        ("D", None, None, None, 50),
    ]
    counts = column(impact.weighting_histogram(summary, countries, **VIEW), "n", "bin")
    assert counts == [int(bin_index in (0, 10, 19)) for bin_index in range(20)]


def test_feature_join_keeps_unmatched_summary_rows(spark, summary):
    joined_rows = selections.features_with_summary(
        summary, boundaries(spark, [feature(0, "F")])
    ).collect()
    assert len(joined_rows) == 10
    assert {(row.feature_id, row.internet_type) for row in joined_rows} == {
        (0, None),
        (None, "Fixed Internet"),
    }


def test_unknown_type_label_falls_back_to_code(spark):
    labelled_df = slices.recode_type(
        create_df(spark, [("mobile",), ("radio",)], "d_type STRING"), "internet_type"
    )
    assert slices.recode_type(labelled_df, "d_type").collect() == [
        ("mobile", "Mobile Internet"),
        (None, "radio"),
    ]


def test_rejected_selections_are_written_with_reason(spark, small_world, tmp_path):
    reports.selection_leaderboards(spark, small_world, str(tmp_path / "rejected"))
    assert sorted(spark.read.parquet(str(tmp_path / "rejected")).collect()) == [
        (4, "no year"),
        (5, "unknown internet_type"),
        (6, "no region"),
        (8, "unknown top_n"),
    ]


def test_map_jobs_write_each_geometry_with_its_bins(spark, small_world, tmp_path):
    boundaries_by_id = collect_by_key(
        Inputs(spark, small_world).boundaries(), "feature_id"
    )
    reports.quantile_map(spark, small_world, str(tmp_path / "degrees"), **VIEW)
    reports.decile_map(spark, small_world, str(tmp_path / "metres"), **VIEW)
    geographic, projected = (
        collect_by_key(spark.read.parquet(str(tmp_path / name)), "feature_id")
        for name in ("degrees", "metres")
    )
    assert all(
        row.geometry == boundaries_by_id[key].geometry and len(row.classes) == 2
        for key, row in geographic.items()
    )
    assert projected[20].geometry[0][0][0][0] == pytest.approx(
        -0.15 / 180 * 17_243_959, rel=1e-4
    )


@pytest.fixture(scope="module")
def published(spark, small_world, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("published") / "summary.csv")
    builds.country_summary(spark, small_world, path)
    return path


@pytest.mark.parametrize(
    "job", [reports.filter_choices, reports.map_legends, reports.features_with_summary]
)
def test_reports_from_published_summary_match_reference_sql(
    spark, small_world, published, job
):
    assert_same_rows(
        job(spark, small_world, published=published),
        run_sql(load_statement(job.__name__), small_world),
    )
