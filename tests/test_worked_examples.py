"""Test the analysis jobs against hand-calculated results on a small dataset.

The border between West and East lies a quarter of the way into tile column 4110. All tiles are in one row just north
of the equator:

====== ====== ========== =========================== ========== ===========
tile   column population fixed 2023 (Mbps x tests)   fixed 2022 mobile 2023
====== ====== ========== =========================== ========== ===========
CITY   4100   60,000     90 x 300, then 110 x 300    50 x 1000  20 x 10
TOWN   4101   10,000     20 x 300 (late-arriving)               40 x 10
FARM   4102   2,000      5 x 100
WOODS  4103   3,000      a row with zero tests       10 x 1000
HILLS  4106   5,000
BORDER 4110   unknown    40 x 1000
PORT   4112   unknown    8 x 250
SEA    4130   7          1 x 3
====== ====== ========== =========================== ========== ===========
"""

import json
import random
from itertools import product

import numpy as np
import pytest

from tests.rows import (
    box,
    feature,
    create_df,
    point,
    quadkey,
    source_path,
    speed_row,
    speed_tiles,
    utc,
    write_tables,
)
from tilestats.analysis import tiles
from tilestats.operators.ranking import with_rank_movement
from tilestats.operators.rollup import rollup_year
from tilestats.plans import builds, geography, intake, reports, studies
from tilestats.plans.inputs import Inputs

TILE_COLUMNS = (4100, 4101, 4102, 4103, 4106, 4110, 4112, 4130)
CITY, TOWN, FARM, WOODS, HILLS, BORDER, PORT, SEA = (
    quadkey(column, 4090) for column in TILE_COLUMNS
)

CURRENT_SLICE_FILTER = "year = 2023 AND d_type = 'fixed'"
WEST = [
    (0, 0, 3000),
    (5, 100, 2000),
    (20, 300, 10_000),
    (40, 1000, 0),
    (100, 600, 60_000),
]
MEASURED = [(100, 60_000), (20, 10_000), (5, 2_000)]
RESIDENT_MBPS = 100 * 60_000 + 20 * 10_000 + 5 * 2_000
WEIGHTED_PAIRWISE_DIFF_SUM = sum(
    abs(a - b) * m * n for (a, m), (b, n) in product(MEASURED, repeat=2)
)
LOG_POPULATION_AND_SPEED = np.log(
    [(population, 1000 * mbps) for mbps, population in MEASURED]
).T
TEST_WEIGHTED_MEAN = (100 * 600 + 20 * 300 + 5 * 100 + 40 * 1000) / 2000
POPULATION_WEIGHTED_MEAN = RESIDENT_MBPS / 75_000


def strip(x_min, x_max):
    return [[box(point(x_min, 0)[0], -1, point(x_max, 0)[0], 2)]]


def file_row(file_id, key, kbps):
    return (file_id, key, kbps, None, "1", "1", "1")


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    q1_path, q2_path, q3_path = (
        source_path("fixed", 2023, quarter) for quarter in (1, 2, 3)
    )
    geometry = {"type": "MultiPolygon", "coordinates": strip(4099, 4102)}
    district = {"properties": {"NAME_EN": "Centre"}, "geometry": geometry}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        boundaries=[
            feature(0, "West", strip(4090, 4110.25), pop_est=160_000),
            feature(1, "East", strip(4110.25, 4120), "South"),
        ],
        population_tiles=[
            (CITY, 60_000),
            (TOWN, 10_000),
            (FARM, 2_000),
            (WOODS, 3_000),
            (HILLS, 5_000),
            (SEA, 7),
        ],
        speed_tiles=[
            speed_row(CITY + "000", 90_000, 300),
            speed_row(CITY + "001", 110_000, 300, quarter=2, up=3000),
            speed_row(TOWN + "000", 20_000, 300, received_at=utc(2024, 6, 1)),
            speed_row(FARM + "000", 5_000, 100),
            speed_row(WOODS + "000", 77_000, 0),
            speed_row(BORDER + "000", 40_000, 1000),
            speed_row(PORT + "000", 8_000, 250),
            speed_row(SEA + "000", 1_000, 3),
            speed_row("x", 1_000, 9),
            speed_row(CITY + "000", 50_000, 1000, year=2022),
            speed_row(WOODS + "000", 10_000, 1000, year=2022),
            speed_row(CITY + "000", 20_000, 10, "mobile"),
            speed_row(TOWN + "000", 40_000, 10, "mobile"),
        ],
        district_features=[(7, json.dumps(district))],
        report_selections=[
            (1, None, "Fixed Internet", "World", None, True, ["West", "East", "West"]),
            (2, None, "Fixed Internet", "South", None, False, ["West"]),
        ],
        tile_files=[
            (9, q1_path, 5, utc(2023, 4, 1)),
            (2, q1_path, 6, utc(2023, 5, 1)),
            (3, q2_path, 7, utc(2023, 7, 1)),
        ]
        + [(4, q3_path, 8, utc(2023, 10, 1)), (5, "notes.txt", 1, utc(2023, 1, 1))],
        local_files=[
            (q1_path.rpartition("/")[2], 6, utc(2023, 6, 1)),
            (q2_path.rpartition("/")[2], 7, utc(2023, 7, 1)),
            ("own.txt", 1, utc(2023, 1, 1)),
        ],
        tile_file_rows=[file_row(9, key, "12") for key in "0123"]
        + [file_row(2, key, "12.0" if key == "1" else "12") for key in "01224"],
    )


WORKED_EXAMPLES = [
    (
        intake.sync_plan,
        "action, file_id, bytes_to_copy",
        "true",
        [
            ("changed", 2, 6),
            ("local_only", None, 0),
            ("new", 4, 8),
            ("unchanged", 3, 0),
        ],
    ),
    (
        intake.republished_file_changes,
        "quadkey, change, rows_before, rows_after",
        "true",
        [
            ("1", "revised", 1, 1),
            ("2", "revised", 1, 2),
            ("3", "removed", 1, 0),
            ("4", "added", 0, 1),
        ],
    ),
    (
        builds.tile_pyramid,
        "zoom, avg_d_kbps, tests, pop_2020",
        f"{CURRENT_SLICE_FILTER} AND quadkey IN ('{CITY[:1]}', '{CITY[:11]}', '{CITY[:12]}')",
        [
            (1, 108_503_000 / 2253, 2253, 80_007),
            (11, 66_500, 1000, 75_000),
            (12, 66e6 / 900, 900, 70_000),
        ],
    ),
    (
        reports.filter_choices,
        "kind, position, choice, preselected",
        "region = 'World'",
        [("country", 1, "East", True), ("country", 2, "West", True)]
        + [
            ("region", 1, "World", False),
            ("region", 2, "North", False),
            ("region", 3, "South", False),
        ]
        + [("year", 1, "2022", False), ("year", 2, "2023", True)],
    ),
    (
        reports.selection_rank_series,
        "selection_id, country, year, value, rank, is_latest",
        "true",
        [(1, "West", 2022, 48.1, 1, False), (1, "West", 2023, 82.8, 1, True)],
    ),
    (
        geography.anchor_sensitivity,
        "country, corner_mbps, centre_mbps, centre_mbps_w, tiles_gained, tiles_lost",
        CURRENT_SLICE_FILTER,
        [
            ("East", 8, 42_000 / 1250, None, 1, 0),
            ("West", TEST_WEIGHTED_MEAN, 66.5, POPULATION_WEIGHTED_MEAN, 0, 1),
        ],
    ),
    (
        geography.placement_audit,
        "outcome, n_tiles, tests, population",
        CURRENT_SLICE_FILTER,
        [("bad_key", 1, 9, 0), ("no_country", 1, 3, 7), ("once", 6, 2250, 75_000)],
    ),
    (
        geography.country_population,
        "country, n_tiles, population, ratio",
        "true",
        [("East", 0, 0, 0), ("West", 5, 80_000, 0.5)],
    ),
    (
        geography.area_weighted_summary,
        "year, country, tests, avg_d_mbps, avg_d_mbps_w",
        "d_type = 'fixed'",
        [
            (2022, "West", 2000, 30, 3_030_000 / 63_000),
            (2023, "East", 1000, (40 * 750 + 8 * 250) / 1000, None),
            (2023, "West", 1250, (66_500 + 40 * 250) / 1250, POPULATION_WEIGHTED_MEAN),
        ],
    ),
    (
        studies.district_summary,
        "district_id, name_en, n_tiles, avg_d_mbps, avg_d_mbps_w",
        CURRENT_SLICE_FILTER,
        [(7, "Centre", 2, 66_000 / 900, 6_200_000 / 70_000)],
    ),
    (
        studies.region_summary,
        "region, n_tiles, avg_d_mbps, avg_d_mbps_w",
        CURRENT_SLICE_FILTER,
        [
            ("North", 5, TEST_WEIGHTED_MEAN, POPULATION_WEIGHTED_MEAN),
            ("South", 1, 8, None),
            ("World", 6, 108_500 / 2250, POPULATION_WEIGHTED_MEAN),
        ],
    ),
    (
        studies.summary_by_zoom,
        "zoom, n_tiles, avg_d_mbps, avg_d_mbps_w",
        f"{CURRENT_SLICE_FILTER} AND country = 'West'",
        [
            (9, 1, TEST_WEIGHTED_MEAN, TEST_WEIGHTED_MEAN),
            (11, 2, TEST_WEIGHTED_MEAN, 66.5),
            (13, 5, TEST_WEIGHTED_MEAN, POPULATION_WEIGHTED_MEAN),
        ],
    ),
    (
        studies.country_quarterly_series,
        "quarter, tests, avg_d_mbps, avg_u_mbps, avg_d_mbps_w, avg_lat_ms_w",
        f"{CURRENT_SLICE_FILTER} AND country = 'West'",
        [
            (1, 1700, 73_500 / 1700, 1, 5_610_000 / 75_000, 20 * 72 / 75),
            (2, 300, 110, 3, 110, 20),
        ],
    ),
    (
        studies.tile_yoy_change,
        "quadkey, year, avg_d_kbps_last, tests_last, speed_ratio",
        "tests_last IS NOT NULL",
        [(CITY, 2023, 50_000, 1000, 2), (WOODS, 2023, 10_000, 1000, None)],
    ),
    (
        studies.weighting_gap_drivers,
        "mbps, test_share, pop_share, contribution",
        CURRENT_SLICE_FILTER,
        [
            (
                mbps,
                tests / 2000,
                population / 75_000,
                (population / 75_000 - tests / 2000) * (mbps - TEST_WEIGHTED_MEAN),
            )
            for mbps, tests, population in WEST
        ],
    ),
    (
        studies.resident_speed_quantiles,
        "population, p10_mbps, p50_mbps, p90_mbps",
        CURRENT_SLICE_FILTER,
        [(72_000, 20, 100, 100)],
    ),
    (
        studies.speed_inequality,
        "n_tiles, mean_mbps, gini",
        CURRENT_SLICE_FILTER,
        [
            (
                3,
                RESIDENT_MBPS / 72_000,
                WEIGHTED_PAIRWISE_DIFF_SUM / (2 * 72_000 * RESIDENT_MBPS),
            )
        ],
    ),
    (
        studies.speed_population_regression,
        "slope, intercept, r_squared",
        CURRENT_SLICE_FILTER,
        [
            (
                *np.polyfit(*LOG_POPULATION_AND_SPEED, 1),
                np.corrcoef(LOG_POPULATION_AND_SPEED)[0, 1] ** 2,
            )
        ],
    ),
    (
        studies.fixed_mobile_gap,
        "year, n_tiles, fixed_mbps_w, mobile_mbps_w, mobile_faster_share",
        "true",
        [(2023, 2, 620 / 7, 160 / 7, 1 / 7)],
    ),
    (
        studies.same_tile_growth,
        "year, d_type, all_tile_ratio, n_matched, same_tile_ratio",
        "true",
        [(2023, "fixed", POPULATION_WEIGHTED_MEAN / (3_030_000 / 63_000), 1, 2)],
    ),
    (
        studies.population_coverage,
        "year, d_type, n_tiles, n_tested, coverage",
        "true",
        [
            (2022, "fixed", 5, 2, 63 / 80),
            (2023, "fixed", 5, 3, 72 / 80),
            (2023, "mobile", 5, 2, 70 / 80),
        ],
    ),
    (
        studies.largest_untested_tiles,
        "d_type, rank, quadkey",
        "year = 2023",
        [
            ("fixed", 1, HILLS),
            ("fixed", 2, WOODS),
            ("mobile", 1, HILLS),
            ("mobile", 2, WOODS),
            ("mobile", 3, FARM),
        ],
    ),
    (
        studies.approx_tested_tiles,
        "period, tests, n_fine_tiles",
        "country = 'West' AND d_type = 'fixed'",
        [("2022", 2000, 2), ("2023", 2000, 5), ("all", 4000, 6)],
    ),
    (
        studies.speed_tier_shares,
        "population, share_10_mbps, share_25_mbps, share_100_mbps, untested_population",
        CURRENT_SLICE_FILTER,
        [(72_000, 70 / 72, 60 / 72, 60 / 72, 8_000)],
    ),
    (
        studies.urban_rural_speeds,
        "settlement, avg_d_mbps_w, test_share, pop_share, untested_population",
        "year = 2022",
        [
            ("city", 50, 0.5, 60 / 63, 0),
            ("rural", 10, 0.5, 3 / 63, 7_000),
            ("town", None, 0, 0, 10_000),
        ],
    ),
    (
        studies.gap_filled_summary,
        "measured_share, estimated_share, published_mbps_w, measured_mbps_w, filled_mbps_w",
        CURRENT_SLICE_FILTER,
        [
            (
                72 / 80,
                3 / 80,
                POPULATION_WEIGHTED_MEAN,
                RESIDENT_MBPS / 72_000,
                (RESIDENT_MBPS + 5 * 3_000) / 75_000,
            )
        ],
    ),
    (
        studies.late_row_revisions,
        "tests, late_tests, on_time_mbps, final_mbps, on_time_mbps_w, final_mbps_w",
        f"{CURRENT_SLICE_FILTER} AND country = 'West'",
        [
            (
                2000,
                300,
                100_500 / 1700,
                TEST_WEIGHTED_MEAN,
                6_010_000 / 65_000,
                POPULATION_WEIGHTED_MEAN,
            )
        ],
    ),
]


@pytest.fixture(scope="module")
def results(spark, world, side_by_side):
    def run_job(job, columns, chosen):
        return sorted(
            map(
                tuple,
                job(spark, world).where(chosen).select(columns.split(", ")).collect(),
            )
        )

    return side_by_side(run_job, "job", "columns", "chosen")


@pytest.mark.parametrize(
    ("job", "columns", "chosen", "expected"),
    WORKED_EXAMPLES,
    ids=[case[0].__name__ for case in WORKED_EXAMPLES],
)
def test_job_matches_hand_calculated_results(results, job, columns, chosen, expected):
    assert results[job, columns, chosen].result() == [
        pytest.approx(row) for row in expected
    ]


def test_pyramid_preserves_test_totals_at_every_zoom(spark, small_world):
    pyramid = builds.tile_pyramid(spark, small_world).toArrow().to_pandas()
    totals = pyramid.groupby(["d_type", "year", "zoom"]).tests.sum()
    assert set(
        totals.groupby(["d_type", "year"])
        .agg(["size", "nunique"])
        .itertuples(index=False)
    ) == {(13, 1)}


def test_pooling_matches_iterative_reference_implementation(spark, small_world):
    yearly = Inputs(spark, small_world).tile_years().toArrow().to_pandas()
    unpooled = yearly[yearly.quadkey.str.fullmatch("[0-3]{13}") & (yearly.tests > 0)]
    expected = []
    for zoom in range(13, 0, -1):
        for key, group in unpooled.groupby(
            ["d_type", "year", unpooled.quadkey.str[:zoom]]
        ):
            if group.tests.sum() >= 1000 or zoom == 1:
                expected.append(
                    (
                        *key,
                        len(group),
                        group.pop_2020.sum(),
                        np.average(group.avg_d_kbps, weights=group.tests),
                    )
                )
                unpooled = unpooled.drop(group.index)
    pooled = studies.pool_sparse_tiles(spark, small_world).drop("zoom", "tests")
    assert sorted(map(tuple, pooled.collect())) == [
        pytest.approx(row) for row in sorted(expected)
    ]


def test_equal_fractional_means_tie_regardless_of_test_count(spark):
    rng = random.Random(3)
    speeds = [rng.uniform(1, 1e6) for _ in range(5000)]
    rows = [
        speed_row(quadkey(i, j), kbps, n)
        for i, kbps in enumerate(speeds)
        for j, n in enumerate((1, 3, 49))
    ]
    ranks = {
        row.quadkey: row
        for row in tiles.tile_speed_ranks(
            rollup_year(speed_tiles(spark, rows))
        ).collect()
    }
    for position, i in enumerate(np.argsort(speeds)[::-1].tolist()):
        tied_rows = [ranks[quadkey(i, j)] for j in range(3)]
        assert [row.rank_ordinal - 3 * position for row in tied_rows] == [1, 2, 3]
        assert {row.rank_average for row in tied_rows} == {3 * position + 2}


def test_rank_movement_adds_direction_and_magnitude(spark):
    movements = with_rank_movement(
        create_df(spark, [(-2,), (0,), (3,)], "rank_change INT")
    )
    assert movements.collect() == [(-2, "down", 2), (0, "same", None), (3, "up", 3)]
