"""Validate the spatial joins against brute-force implementations that check every point and edge."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException

from tests.rows import (
    boundaries,
    box,
    collect_by_key,
    feature,
    create_df,
    grid_position,
    point,
    quadkey,
)
from tilestats.operators import spatial
from tilestats.operators.nearest import nearest_feature
from tilestats.operators.overlay import join_area_shares
from tilestats.operators.population import population_to_tiles, filter_valid_cells
from tilestats.plans import geography
from tilestats.plans.inputs import Inputs

ZOOM = 5
STEP = 360 / 2**ZOOM


def make_star_ring(seed, lon, lat, radius):
    rng = random.Random(seed)
    polar_coords = [
        (2 * math.pi * i / 25, radius * rng.uniform(0.4, 1)) for i in range(25)
    ]
    ring = [
        [lon + length * math.cos(angle), lat + length * math.sin(angle)]
        for angle, length in polar_coords
    ]
    return ring + ring[:1]


VALID_SHAPES = [
    [[box(0, 0, 4 * STEP, 50), box(STEP, 15, 3 * STEP, 35)]],
    [[box(-4 * STEP, -50, 0, 0)[::-1]]],
    [[[[-90, 0], [-45, 40], [0, 0], [-45, -40], [-90, 0]]]],
    [
        [
            [
                [50, -30],
                [80, -30],
                [90, 0],
                [100, -30],
                [140, -30],
                [140, 30],
                [112.5, 0],
                [50, 30],
                [50, -30],
            ]
        ]
    ],
    [
        [
            [
                [-170, -20],
                [-140, -20],
                [-140, 0],
                [-115, 0],
                [-115, -20],
                [-95, -20],
                [-95, 20],
                [-170, 20],
                [-170, -20],
            ]
        ]
    ],
    [[box(160, -89, 180, 90)], [box(-180, 60, -150, 88)]],
    [[[[-260, -80], [250, -75], [240, -62], [-260, -80]]]],
    [
        [make_star_ring(1, 20, -10, 60), make_star_ring(2, 20, -10, 20)],
        [make_star_ring(3, 20, -10, 7)[::-1]],
    ],
    [[box(1, 1, 2, 2)]],
    None,
    [],
]
EDGE_CASE_SHAPES = [
    [[box(-60, -60, 60, 60)], [box(-2 * STEP, -30, 30, 30)]],
    [
        [
            box(-60, -60, 60, 60),
            box(-40, -40, 40, 40),
            box(-20, -20, 20, 20),
            box(70, -20, 110, 20),
        ]
    ],
    [[[[-50, -50], [50, 51], [50, -50], [-50, 50], [-50, 50], [-50, -50]]]],
    [[box(-1e30, 70, 1e30, 1e30)], [box(1e20, -10, 1e21, 10)]],
]
SHAPES = VALID_SHAPES + EDGE_CASE_SHAPES


def create_boundaries_df(spark, shapes):
    return boundaries(
        spark, [feature(i, f"shape {i}", shape) for i, shape in enumerate(shapes)]
    )


def all_keys(zoom):
    return [quadkey(x, y, zoom) for x in range(2**zoom) for y in range(2**zoom)]


def locate_point_in_ring(lon, lat, ring):
    """Classify a point as 'on', 'in' or 'out' relative to a ring, using exact arithmetic."""
    inside = False
    for start, end in pairwise(ring):
        if min(start[1], end[1]) <= lat <= max(start[1], end[1]):
            x1, y1, x2, y2, x, y = map(Fraction, (*start, *end, lon, lat))
            cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if cross_product == 0 and min(x1, x2) <= x <= max(x1, x2):
                return "on"
            inside ^= (y1 > y) != (y2 > y) and (cross_product > 0) == (y2 > y1)
    return "in" if inside else "out"


def contains(shape, lon, lat):
    locations = [
        [locate_point_in_ring(lon, lat, ring) for ring in polygon]
        for polygon in shape or []
    ]
    return not any("on" in polygon for polygon in locations) and any(
        p[0] == "in" and "in" not in p[1:] for p in locations
    )


@pytest.mark.parametrize(
    ("anchor", "sections"),
    [("corner", 1), ("corner", 8), ("corner", 100), ("centre", 3)],
)
def test_join_within_matches_brute_force(spark, anchor, sections):
    keys = all_keys(ZOOM) + all_keys(2)
    offset = 0.5 if anchor == "centre" else 0
    # Synthetic malformed quadkeys.
    invalid_keys = ["", "x", "0 ", "0" * 30, None]
    expected = [(key, None) for key in invalid_keys]
    for key in keys:
        x, y = grid_position(key)
        feature_ids = [
            i
            for i, shape in enumerate(SHAPES)
            if contains(shape, *point(x + offset, y + offset, len(key)))
        ]
        expected += [(key, feature_id) for feature_id in feature_ids or [None]]

    tiles = create_df(spark, [(key,) for key in keys + invalid_keys], "quadkey STRING")
    joined = spatial.join_within(
        tiles,
        create_boundaries_df(spark, SHAPES),
        zoom=ZOOM,
        anchor=anchor,
        sections=sections,
    )
    assert Counter(
        (row.quadkey, row.feature_id) for row in joined.collect()
    ) == Counter(expected)


def test_join_within_rejects_tiles_finer_than_index_zoom(spark):
    tiles = create_df(spark, [("0" * (ZOOM + 1),)], "quadkey STRING")
    with pytest.raises(PySparkException, match="finer"):
        spatial.join_within(
            tiles, create_boundaries_df(spark, SHAPES), zoom=ZOOM
        ).collect()


def test_join_points_within_matches_brute_force(spark):
    rng = random.Random(4)
    coords = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(500)]
    coords += [
        (float(lon), float(lat))
        for lon in range(-180, 181, 10)
        for lat in range(-60, 61, 10)
    ]
    expected = [
        (*coord, i)
        for coord in coords
        for i, shape in enumerate(SHAPES)
        if contains(shape, *coord)
    ]

    points = create_df(
        spark,
        [*coords, (None, 0), (0, math.nan), (math.inf, 5)],
        "lon DOUBLE, lat DOUBLE",
    )
    joined = spatial.join_points_within(
        points, create_boundaries_df(spark, SHAPES), "inner", band_degrees=2
    )
    assert Counter(
        (row.lon, row.lat, row.feature_id) for row in joined.collect()
    ) == Counter(expected)


def test_misplaced_population_matches_brute_force(spark, small_world):
    inputs = Inputs(spark, small_world)
    cells = inputs.table("population_cells")
    features = spatial.filter_named_features(inputs.boundaries()).collect()

    def sum_population_by_country(points):
        totals = Counter()
        for lon, lat, pop in points:
            for boundary in features:
                totals[boundary.country] += pop * contains(boundary.geometry, lon, lat)
        return +totals

    tiles = [
        (*point(*grid_position(row.quadkey)), row.pop_2020)
        for row in population_to_tiles(cells).collect()
    ]
    result = geography.misplaced_population(spark, small_world).collect()
    valid_cells = filter_valid_cells(cells).collect()
    assert {row.country: row.cell_population for row in result} == pytest.approx(
        sum_population_by_country(valid_cells)
    )
    assert {row.country: row.tile_population for row in result} == pytest.approx(
        sum_population_by_country(tiles)
    )


def clipped_area(ring, west, south, east, north):
    """Return the area of a ring within a rectangle, using Sutherland-Hodgman clipping."""
    vertices = ring[:-1]
    for axis, limit, sign in (
        (0, west, 1),
        (0, east, -1),
        (1, south, 1),
        (1, north, -1),
    ):
        clipped = []
        for a, b in pairwise(vertices + vertices[:1]):
            a_in, b_in = (sign * (vertex[axis] - limit) >= 0 for vertex in (a, b))
            if a_in:
                clipped.append(a)
            if a_in != b_in:
                t = (limit - a[axis]) / (b[axis] - a[axis])
                clipped.append([a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])])
        vertices = clipped
    return (
        abs(
            sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(vertices + vertices[:1]))
        )
        / 2
    )


def test_area_shares_match_polygon_clipping(spark):
    expected = {}
    for key in all_keys(ZOOM):
        x, y = grid_position(key)
        west, south, east, north = tile_bounds = (
            *point(x, y + 1, ZOOM),
            *point(x + 1, y, ZOOM),
        )
        for i, shape in enumerate(VALID_SHAPES):
            areas = [
                [clipped_area(ring, *tile_bounds) for ring in polygon]
                for polygon in shape or []
            ]
            share = sum(exterior - sum(holes) for exterior, *holes in areas) / (
                (east - west) * (north - south)
            )
            if share >= 1e-4:
                expected[key, i] = share

    tiles = create_df(spark, [(key,) for key in all_keys(ZOOM)], "quadkey STRING")
    shares = collect_by_key(
        join_area_shares(tiles, create_boundaries_df(spark, VALID_SHAPES), zoom=ZOOM),
        "quadkey",
        "feature_id",
    )
    assert {key: row.share for key, row in shares.items()} == pytest.approx(
        expected, abs=1e-10
    )
    assert all(
        shares[key].share == 1 for key, share in expected.items() if share > 1 - 1e-10
    )


def distance_to_edge(coord, start, end):
    p, a, b = (complex(*vertex) for vertex in (coord, start, end))
    t = 0 if a == b else min(max(((p - a) / (b - a)).real, 0), 1)
    return abs(a + t * (b - a) - p)


@pytest.mark.parametrize("radius", [3, 20])
def test_nearest_feature_matches_brute_force(spark, radius):
    rng = random.Random(radius)
    coords = [
        (0.0, 0.0),
        (-10.0, 0.0),
        *((rng.uniform(-180, 180), rng.uniform(-85, 85)) for _ in range(300)),
    ]
    points = create_df(
        spark,
        [(i, *coord) for i, coord in enumerate(coords)],
        "id INT, lon DOUBLE, lat DOUBLE",
    )
    actual = collect_by_key(
        nearest_feature(points, create_boundaries_df(spark, SHAPES), radius, "id"), "id"
    )

    edges = [
        (i, edge)
        for i, shape in enumerate(SHAPES)
        for part in shape or []
        for r in part
        for edge in pairwise(r)
    ]
    for point_id, coord in enumerate(coords):
        distance, nearest_id = min(
            (round(distance_to_edge(coord, *edge), 10), i) for i, edge in edges
        )
        expected = (
            (nearest_id, pytest.approx(distance, abs=1e-9))
            if distance <= radius
            else (None, None)
        )
        assert (actual[point_id].feature_id, actual[point_id].distance_deg) == expected
