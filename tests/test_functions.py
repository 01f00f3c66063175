import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import box, create_df, grid_position, point, quadkey, utc
from tilestats.functions import calendar, labels, numeric, quadkeys
from tilestats.functions.projection import equal_earth
from tilestats.operators.cleaning import coerce_numeric
from tilestats.operators.spatial import locate_tiles
from tilestats.schemas import GEOMETRY


def evaluate(spark, column, values, sql_type):
    return [
        row[0]
        for row in create_df(spark, [(value,) for value in values], f"x {sql_type}")
        .select(column)
        .collect()
    ]


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, 0.0, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, numeric.finite_or_null("x"), values, "DOUBLE") == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_coerce_numeric_parses_only_decimal_strings(spark):
    valid_cases = {
        " 12 ": 12,
        "\t\x0b3\r\n": 3,
        "+12": 12,
        "007": 7,
        "12.": 12,
        ".5": 0.5,
        "-1": -1,
        "1E-2": 0.01,
    }
    # Synthetic malformed values.
    invalid_cases = [
        "",
        ".",
        "e3",
        "1e",
        "NaN",
        "inf",
        "1d",
        "1f",
        "1,000",
        "0x1F",
        "１２",
        "1e999",
        "1 2",
        " 1",
        None,
    ]
    df = create_df(
        spark, [(text,) for text in [*valid_cases, *invalid_cases]], "x STRING"
    )
    assert [row.x for row in coerce_numeric(df, ["x"]).collect()] == [
        *valid_cases.values(),
        *[None] * len(invalid_cases),
    ]


def test_parse_integer_does_not_truncate_or_overflow(spark):
    texts = ["005", "-99", "1.5", "n/a", "3000000000"]
    assert evaluate(spark, numeric.parse_integer("x", "INT"), texts, "STRING") == [
        5,
        -99,
        None,
        None,
        None,
    ]


def test_round_to_tenth_matches_numpy(spark):
    values = np.arange(20_000) / 1000
    assert evaluate(spark, numeric.round_to_tenth("x"), values, "DOUBLE") == list(
        np.rint(np.arange(20_000) / 100) / 10
    )


def test_round_to_tenth_treats_values_near_midpoint_as_ties(spark):
    values = [0.25 + 5e-10, 0.35 - 5e-10, 0.25 + 2e-9, 0.35 - 2e-9, -0.01]
    rounded = evaluate(spark, numeric.round_to_tenth("x"), values, "DOUBLE")
    assert list(map(str, rounded)) == ["0.2", "0.4", "0.3", "0.3", "0.0"]


@settings(max_examples=5, deadline=None, database=None)
@given(
    keys=st.lists(st.text("0123", min_size=1, max_size=23), min_size=20, max_size=60)
)
def test_locate_tiles_matches_reference_implementation(spark, keys):
    for row in locate_tiles(
        create_df(spark, [(key,) for key in [*keys, "3" * 23]], "quadkey STRING")
    ).collect():
        x, y = grid_position(row.quadkey)
        assert (row.zoom, row.tile_x, row.tile_y) == (len(row.quadkey), x, y)
        assert [row.lon, row.lat] == pytest.approx(point(x, y, row.zoom))
        assert [row.centre_lon, row.centre_lat] == pytest.approx(
            point(x + 0.5, y + 0.5, row.zoom)
        )


def test_invalid_quadkeys_have_null_coordinates(spark):
    # Synthetic malformed quadkeys.
    keys = ["", "4", "01 ", "01\n", "-1", "０", "0" * 24, "3" * 700, None]
    located_df = locate_tiles(
        create_df(spark, [(key,) for key in keys], "quadkey STRING")
    )
    assert {row[1:] for row in located_df.collect()} == {(None,) * 7}


@pytest.mark.parametrize("zoom", [1, 13, 23])
def test_to_quadkey_encodes_tile_coordinates(spark, zoom):
    rng = random.Random(zoom)
    cells = [
        (0, 0),
        (2**zoom - 1, 2**zoom - 1),
        *((rng.randrange(2**zoom), rng.randrange(2**zoom)) for _ in range(50)),
    ]
    quadkeys_df = create_df(spark, cells, "x BIGINT, y BIGINT").select(
        quadkeys.to_quadkey("x", "y", zoom)
    )
    assert [row[0] for row in quadkeys_df.collect()] == [
        quadkey(x, y, zoom) for x, y in cells
    ]


def test_tile_areas_sum_to_earth_area_within_mercator_bounds(spark):
    areas = evaluate(spark, quadkeys.tile_area_km2("x", 5), range(32), "INT")
    assert 32 * sum(areas) == pytest.approx(
        510_065_600 * math.sin(math.radians(quadkeys.MAX_LATITUDE)), rel=1e-6
    )


def test_equal_earth_matches_published_extent_and_preserves_area(spark):
    def ring_area(ring):
        return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))) / 2

    geometries = [
        [
            [[[180.0, 0.0], [0.0, 90.0]]],
            [box(0, 0, 0.01, 0.01), box(100, 0, 100.01, 0.01)],
        ],
        None,
    ]
    (extent, cells), null_geometry = evaluate(
        spark, equal_earth("x"), geometries, GEOMETRY
    )
    assert extent[0][0] + extent[0][1] == pytest.approx(
        [17_243_959.06, 0, 0, 8_392_927.60], abs=0.01
    )
    assert [ring_area(cell) for cell in cells] == pytest.approx(
        [1113.19 * 1105.74] * 2, rel=1e-4
    )
    assert null_geometry is None


def test_labels_round_half_to_even(spark):
    assert evaluate(
        spark, labels.speed_text("x"), [12.5, 40.0, 1e7, None], "DOUBLE"
    ) == [
        "12.5 Mbps",
        "40 Mbps",
        "10000000 Mbps",
        "No Data",
    ]
    gap_labels = evaluate(
        spark,
        labels.gap_label("'A'", "x"),
        [-37.2, 2.5, 3.5, -0.5, 0.0, None],
        "DOUBLE",
    )
    assert gap_labels == ["A (-37%)", "A (2%)", "A (4%)", "A (-0%)", "A (0%)", None]
    assert evaluate(
        spark, labels.range_label("x", "x", "{} to {}"), [2.5, None], "DOUBLE"
    ) == ["2 to 2", None]
    assert evaluate(
        spark, labels.range_label("x", "x", "{}-{}", decimals=1), [0.25], "DOUBLE"
    ) == ["0.2-0.2"]


def test_arrival_timestamps_are_interpreted_in_utc(spark):
    timestamps = [utc(2023, 12, 31, 23, 59, 59, 999_999), utc(2024, 1, 1)]
    assert evaluate(spark, calendar.utc_year("x"), timestamps, "TIMESTAMP") == [
        2023,
        2024,
    ]
    assert evaluate(
        spark, calendar.is_late("x", "2023", "3"), timestamps, "TIMESTAMP"
    ) == [False, True]
    assert evaluate(
        spark,
        calendar.is_late("x", "2023", "4"),
        [utc(2024, 3, 31), utc(2024, 4, 1)],
        "TIMESTAMP",
    ) == [
        False,
        True,
    ]
