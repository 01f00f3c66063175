"""Data skipping must limit the files that lookups and small batches scan without dropping matching rows."""

import math
import random
from itertools import product
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    arrow_table,
    boundaries,
    box,
    feature,
    create_df,
    grid_position,
    append_input_files,
    point,
    quadkey,
    speed_row,
    speed_tiles,
    tile_files,
    write_tables,
)
from tilestats import schemas
from tilestats.analysis.locations import look_up_speeds
from tilestats.operators.cover import covering_ranges
from tilestats.plans import builds, incremental, serving
from tilestats.plans.inputs import Inputs
from tilestats.plans.sql import load_statement
from tilestats.sources import skipping, tile_years
from tilestats.sources.layers import Layers
from tilestats.streaming import latest
from tilestats.streaming.tile_years import merge_tiles

GRID = [(x, y) for x in range(4100, 4500, 10) for y in range(3700, 4000, 10)]
HISTORY = [
    speed_row(quadkey(x, y) + "000", x + y, 2, year=year)
    for x, y in GRID
    for year in (2022, 2023)
]
ONE_TILE = speed_row(quadkey(4300, 3800) + "111", 99_000, 1000, quarter=3)
SPAN = st.lists(st.integers(0, 30), min_size=2, max_size=2).map(sorted)


@pytest.fixture(autouse=True)
def small_files(monkeypatch):
    for module in (tile_years, latest):
        monkeypatch.setattr(
            module, "BY_QUADKEY", skipping.BY_QUADKEY._replace(rows_per_file=80)
        )


@pytest.fixture
def opened(monkeypatch):
    """Record the input files of every scan planned on a stored table."""
    scanned_files, original_load = set(), Layers._load

    def load_spy(layers, entries):
        df = original_load(layers, entries)
        scanned_files.update(
            Path(unquote(urlparse(file).path)) for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(Layers, "_load", load_spy)
    return scanned_files


@settings(database=None)
@given(st.lists(SPAN), st.lists(SPAN, min_size=1))
def test_selects_exactly_the_files_overlapping_a_key_range(file_ranges, key_ranges):
    expected = [
        file_id
        for file_id, (low, high) in enumerate(file_ranges)
        if any(a <= high and low <= b for a, b in key_ranges)
    ]
    assert (
        skipping.find_overlapping_files(dict(enumerate(file_ranges)), key_ranges)
        == expected
    )


def test_summary_stream_scans_one_stored_file_for_single_tile_batch(
    spark, tmp_path, opened
):
    tables = {
        "speed_tiles": [*HISTORY, ONE_TILE],
        "boundaries": [feature(0, "Land", [[box(0, 0, 30, 30)]])],
    }
    data_dir = write_tables(tmp_path / "tables", **tables)
    target = str(tmp_path / "table")

    def run_stream(rows):
        landing_dir = append_input_files(
            tmp_path / "landing", [arrow_table(rows, schemas.SPEED_TILES)]
        )
        return incremental.stream_country_summary(spark, data_dir, landing_dir, target)

    run_stream(HISTORY)
    stored_files = tile_files(target)
    opened.clear()
    assert_same_rows(run_stream([ONE_TILE]), Inputs(spark, data_dir).summary())
    assert len(stored_files) >= 30 and len(opened & stored_files) == 1


def test_merge_latest_scans_one_stored_file_for_single_tile_batch(
    spark, tmp_path, opened
):
    latest.merge_latest(speed_tiles(spark, HISTORY), str(tmp_path), "history")
    stored_files = tile_files(tmp_path)
    opened.clear()
    latest.merge_latest(speed_tiles(spark, [ONE_TILE]), str(tmp_path), "one")
    (change,) = spark.read.parquet(f"{tmp_path}/changes/batch=one").collect()
    assert (change.avg_d_kbps, change.prev_year, change.prev_avg_d_kbps) == (
        99_000,
        2023,
        8100,
    )
    assert len(stored_files) >= 30 and len(opened & stored_files) == 1


def test_lookup_matches_full_scan_for_any_number_of_keys(
    spark, tmp_path, many_tasks, opened
):
    edge_case_keys = ["", "0", "3" * 13, " 12", "区", "￿", "😀", "z" * 13]
    path = str(tmp_path / "a table")
    population_df = create_df(spark, [], schemas.POPULATION)
    builds.store_tile_years(
        speed_tiles(spark, HISTORY + [speed_row(key, 1, 1) for key in edge_case_keys]),
        population_df,
        path,
    )
    merge_tiles(speed_tiles(spark, HISTORY[::97]), population_df, path, "late")
    table = tile_years.open_tile_years(spark, path)
    rng = random.Random(41)
    all_rows = table.read().collect()
    missing_keys = [
        quadkey(rng.randrange(8192), rng.randrange(8192)) for _ in range(200)
    ]
    for keys in (
        [],
        [None, *edge_case_keys],
        [*missing_keys, *(quadkey(*position) for position in rng.choices(GRID, k=600))],
    ):
        matched_df = table.read_matching(
            create_df(spark, [(key,) for key in keys], "quadkey STRING")
        )
        assert sorted(matched_df.collect()) == sorted(
            row for row in all_rows if row.quadkey in keys
        )

    opened.clear()
    locations_df = create_df(
        spark,
        [point(x + 0.5, y + 0.5) for x, y in GRID[::500]],
        "lon DOUBLE, lat DOUBLE",
    )
    speeds = look_up_speeds(locations_df, table).filter("d_type = 'fixed'").collect()
    assert sorted((row.year, row.avg_d_kbps) for row in speeds) == sorted(
        (2023, x + y) for x, y in GRID[::500]
    )
    base_files = {file for file in tile_files(path) if "version=00000000" in str(file)}
    assert (
        len(base_files) >= 30 and len(opened & base_files) == len(speeds) * 2
    ), "one file per location and year"


def test_location_lookup_returns_latest_tested_year_and_preserves_input_columns(
    spark, tmp_path
):
    tested_key = quadkey(4200, 4000)
    adjacent_key = quadkey(4201, 4000)
    corner_key = "3" * 13
    rows = [
        speed_row(tested_key, 10, 1, year=2020),
        speed_row(tested_key, 20, 1, year=2022),
        speed_row(tested_key, 99, 0, year=2024),
    ]
    rows += [
        speed_row(tested_key, 5, 4, "mobile", 2019),
        speed_row(tested_key[:12], 99, 1),
        speed_row(corner_key, 7, 1, "mobile"),
    ]
    population_df = create_df(spark, [], schemas.POPULATION)
    builds.store_tile_years(speed_tiles(spark, rows), population_df, str(tmp_path))
    merge_tiles(
        speed_tiles(spark, [speed_row(tested_key, 40, 3, year=2022)]),
        population_df,
        str(tmp_path),
        "late",
    )

    location_rows = [
        *[("school", *point(4200.5, 4000.5))] * 2,
        ("farm", *point(4201.5, 4000.5)),
        ("pole", 180.0, -90.0),
    ]
    location_rows += [
        ("lost", math.nan, 1.0),
        ("off", 181.0, 0.0),
        ("unknown", 1.0, None),
    ]
    locations_df = create_df(
        spark, location_rows, "location STRING, lon DOUBLE, lat DOUBLE"
    )
    input_df = locations_df.selectExpr(
        "*", "'own' AS year", "double('inf') AS `a.b`", "'own' AS fixed"
    )
    result_df = look_up_speeds(
        input_df, tile_years.open_tile_years(spark, str(tmp_path))
    )
    assert result_df.columns == [
        *input_df.columns,
        "d_type",
        "quadkey",
        "avg_d_kbps",
        "avg_u_kbps",
        "avg_lat_ms",
        "tests",
    ]

    rows, nulls = result_df.collect(), (None, None, None)
    expected = [
        ("school", "fixed", tested_key, 2022, 35, 4),
        ("school", "mobile", tested_key, 2019, 5, 4),
    ] * 2
    expected += [
        ("pole", "fixed", corner_key, *nulls),
        ("pole", "mobile", corner_key, 2023, 7, 1),
    ]
    for name, key in (
        ("farm", adjacent_key),
        ("lost", None),
        ("off", None),
        ("unknown", None),
    ):
        expected += [(name, d_type, key, *nulls) for d_type in ("fixed", "mobile")]
    assert sorted(
        (r.location, r.d_type, r.quadkey, r.year, r.avg_d_kbps, r.tests) for r in rows
    ) == sorted(expected)
    assert {(r.lon, r["a.b"], r.fixed) for r in rows if r.location == "lost"} == {
        (None, None, "own")
    }


@pytest.mark.parametrize(
    "sides",
    [
        (-1, -1, 1, 1),
        (-200, -90, 200, 90),
        (170, -89, 180, -60),
        (-91, 3, 44, 67),
        (10, 10, 10.1, 80),
    ],
)
def test_covering_ranges_include_every_tile_with_corner_in_bbox_at_any_zoom(
    spark, sides
):
    west, south, east, north = map(float, sides)
    features_df = boundaries(
        spark,
        [feature(0, "Box", [[box(west, south, east, north)]]), feature(1, "Nowhere")],
    )
    ranges = covering_ranges(features_df, 6).collect()
    assert 1 <= len(ranges) <= 81
    for key in (
        "".join(digits)
        for zoom in range(1, 7)
        for digits in product("0123", repeat=zoom)
    ):
        lon, lat = point(*grid_position(key), len(key))
        if west < lon < east and south < lat < north:
            assert any(low <= key <= high for low, high in ranges), key


def test_clipping_to_country_of_distant_islands_scans_few_files(
    spark, tmp_path, opened
):
    def create_island(x, y):
        (west, north), (east, south) = point(x - 12.5, y - 12.5), point(
            x + 12.5, y + 12.5
        )
        return [box(west, south, east, north)]

    late_rows = [ONE_TILE, speed_row(quadkey(4304 // 8, 3808 // 8, 10), 7, 1)]
    islands = [create_island(4300, 3800), create_island(4120, 3970)]
    features = [feature(0, "Land", [[box(0, 0, 30, 30)]]), feature(1, "Isles", islands)]
    data_dir = write_tables(
        tmp_path / "tables", speed_tiles=HISTORY + late_rows, boundaries=features
    )
    inputs = Inputs(spark, data_dir)
    path = str(tmp_path / "table")
    builds.store_tile_years(
        speed_tiles(spark, HISTORY), inputs.population(), path, ledger=False
    )
    stored_files = tile_files(path)
    merge_tiles(speed_tiles(spark, late_rows), inputs.population(), path, "late")

    opened.clear()
    clipped_df = serving.clip_tile_years(spark, data_dir, path, ["Isles"], years=[2023])
    assert_same_rows(
        clipped_df, inputs.placed().filter("country = 'Isles' AND year = 2023")
    )
    assert (
        clipped_df.count() == 2 * 9 + 1
        and len(stored_files) >= 30
        and len(opened & stored_files) <= 5
    )
    speeds_df = serving.look_up_area_speeds(spark, data_dir, path, ["Isles"])
    assert_same_rows(speeds_df, inputs.summary().filter("country = 'Isles'"))
    opened.clear()
    assert (
        serving.clip_tile_years(spark, data_dir, path, ["Unknown"]).isEmpty()
        and not opened
    )


def test_clipping_to_edge_case_boundaries_matches_reference_sql(
    spark, small_world, tmp_path
):
    builds.build_tile_years(spark, small_world, str(tmp_path), ledger=False)
    clipped_df = serving.clip_tile_years(spark, small_world, str(tmp_path))
    assert_same_rows(
        clipped_df, run_sql(load_statement("clipped_tile_years"), small_world)
    )
