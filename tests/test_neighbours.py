"""Check neighbour operators against an in-memory graph search, using small blocks so paths cross many blocks."""

import random
from statistics import fmean

import pytest

from tests.rows import collect_by_key, create_df, quadkey
from tilestats.operators.neighbours import impute_from_neighbours, with_connected_area

ZOOM = 6
GRID_SIZE = 2**ZOOM


def find_neighbours(cell, candidates):
    return [
        neighbour
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
        if (neighbour := (cell[0] + dx, cell[1] + dy)) in candidates
    ]


def scatter(seed, density):
    rng = random.Random(seed)
    return {
        (x, y)
        for x in range(GRID_SIZE)
        for y in range(GRID_SIZE)
        if rng.random() < density
    }


PATTERNS = {
    "sparse": scatter(1, 0.25),
    "dense": scatter(2, 0.42),
    "snake": {
        (x, y)
        for x in range(GRID_SIZE)
        for y in range(GRID_SIZE)
        if y % 2 == 0 or x == (GRID_SIZE - 1) * (y % 4 == 1)
    },
    "both ends of the map": {
        (0, 5),
        (GRID_SIZE - 1, 5),
        (GRID_SIZE - 1, 4),
        (0, 0),
        (0, GRID_SIZE - 1),
    },
}


@pytest.mark.parametrize("block_side", [1, 5, 16, 512])
def test_connected_components_match_flood_fill(spark, block_side):
    expected = {}
    for name, cells in PATTERNS.items():
        for start in sorted(cells, key=lambda cell: quadkey(*cell, ZOOM)):
            frontier = [start]
            while frontier:
                cell = frontier.pop()
                if (name, quadkey(*cell, ZOOM)) not in expected:
                    expected[name, quadkey(*cell, ZOOM)] = quadkey(*start, ZOOM)
                    frontier += find_neighbours(cell, cells)

    tiles_df = create_df(spark, list(expected), "pattern STRING, quadkey STRING")
    areas = collect_by_key(
        with_connected_area(tiles_df, ["pattern"], ZOOM, block_side),
        "pattern",
        "quadkey",
    )
    assert {key: row.area_id for key, row in areas.items()} == expected


@pytest.mark.parametrize("block_side", [3, 16, 512])
def test_imputation_matches_breadth_first_search(spark, block_side):
    rng, max_hops, rows, expected = random.Random(3), 4, [], {}
    for name, cells in PATTERNS.items():
        known = {
            cell: (0, rng.uniform(0, 100))
            for cell in sorted(cells)
            if rng.random() < 0.03
        }
        rows += [
            (name, quadkey(*cell, ZOOM), known.get(cell, (None, None))[1])
            for cell in cells
        ]
        for hop in range(1, max_hops + 1):
            known_neighbours = {
                cell: find_neighbours(cell, known) for cell in cells - known.keys()
            }
            known |= {
                cell: (hop, fmean(known[neighbour][1] for neighbour in neighbours))
                for cell, neighbours in known_neighbours.items()
                if neighbours
            }
        expected |= {
            (name, quadkey(*cell, ZOOM)): known.get(cell, (None, None))
            for cell in cells
        }

    tiles_df = create_df(spark, rows, "pattern STRING, quadkey STRING, speed DOUBLE")
    imputed = collect_by_key(
        impute_from_neighbours(tiles_df, "speed", ["pattern"], max_hops, block_side),
        "pattern",
        "quadkey",
    )
    assert {hops for hops, _ in expected.values()} == {None, 0, 1, 2, 3, 4}
    assert {key: row.hops for key, row in imputed.items()} == {
        key: hops for key, (hops, _) in expected.items()
    }
    assert {key: row.speed for key, row in imputed.items()} == pytest.approx(
        {k: v for k, (_, v) in expected.items()}
    )
