"""A small sample dataset around longitude 0 on the equator, where tile corners fall exactly on boundaries.

All locations, measurements and malformed strings are synthetic test data.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from tests.rows import box, feature, quadkey, source_path, utc, write_tables

NAN, INF = math.nan, math.inf
TILE_DEGREES = 360 / 8192

_TILE_KEYS = [quadkey(4096 + x, 4096 + y) for x in range(-8, 8) for y in range(-6, 6)]
_EDGE_CASE_KEYS = [
    None,
    "",
    "3",
    "30000000",
    " " + "3" * 16,
    "3" + "0" * 15 + "\n",
    "300x" * 4,
    "é" * 20,
    "0" * 600,
]
_EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    " 12 ",
    "\t7",
    "+5",
    "3.",
    ".5",
    "1e2",
    "NaN",
    "inf",
    "12d",
    "1,000",
    "0x1F",
    "１２",
    "1e999",
]


def _make_boundary_rows() -> list[tuple]:
    step = 4 * TILE_DEGREES
    names = [
        "Ada",
        "ada",
        "Édra",
        'Bo, "Free"',
        " Pad ",
        "Cyr",
        "Cyr",
        "Dun",
        "Eld",
        "Fen",
        "Gal",
        "Hob",
        "Ith",
        "Jor",
    ]
    regions = ["North", "South", None]
    features = []
    for index, name in enumerate([*names, None]):
        west = (index % 4 - 2) * step
        south = (index // 4 - 2) * 0.125
        ring = box(west, south, west + step, south + 0.125)
        geometry = [[ring[::-1] if index % 2 else ring]]
        features.append(
            feature(
                index,
                name,
                geometry,
                regions[index % 3],
                [80_000, 0, None, 3_000][index % 4],
            )
        )
    return [
        *features,
        feature(
            20,
            "Cyr",
            [[box(-0.15, -0.11, 0.1, 0.1), box(-0.05, -0.05, 0.05, 0.05)]],
            "North",
        ),
        feature(
            21,
            "Kor",
            [[[[-0.3, 0.0], [-0.2, 0.2], [-0.1, 0.0], [-0.2, -0.2], [-0.3, 0.0]]]],
            "South",
        ),
        feature(22, "Nowhere", None, "South"),
        feature(
            23,
            "Abroad",
            [[box(100.0, 10.0, 101.0, 11.0)], [box(179.0, 10.0, 180.0, 11.0)]],
            "East",
        ),
    ]


def _make_speed_rows(rng: random.Random) -> list[tuple]:
    def maybe_inject_edge_case(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    rows = []
    for _ in range(6000):
        tile_key = (
            _TILE_KEYS[100]
            if rng.random() < 1 / 3
            else rng.choice([*_TILE_KEYS[:170], quadkey(4110, 4096), "0" * 13])
        )
        year = rng.choice([2019, 2020, 2022, 2023, 2024])
        quarter = rng.choice([1, 2, 4])
        delay = timedelta(days=maybe_inject_edge_case(3, 95, 400, 900))
        rows.append(
            (
                maybe_inject_edge_case(
                    tile_key + rng.choice(["000", "013", "333"]), *_EDGE_CASE_KEYS
                ),
                maybe_inject_edge_case(
                    float(rng.choice([10_000, 20_000, rng.randrange(1_000, 90_000)])),
                    None,
                    NAN,
                    INF,
                    0.0,
                ),
                maybe_inject_edge_case(float(rng.randrange(500, 9_000)), None, NAN),
                maybe_inject_edge_case(float(rng.randrange(5, 90)), None, INF),
                maybe_inject_edge_case(rng.choice([1, 50, 200, 900]), None, 0),
                maybe_inject_edge_case(rng.randrange(1, 9), None),
                rng.choice(["fixed", "mobile"]),
                year,
                quarter,
                utc(year, 3 * quarter, 28) + delay,
            )
        )
    return rows + rows[:100] + rows[:1] * 20


def _make_file_rows(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    listing = [
        (9, source_path("fixed", 2023, 1), 100, utc(2023, 4, 2)),
        (3, source_path("fixed", 2023, 1), 100, utc(2024, 2, 2)),
        (4, source_path("fixed", 2023, 2), 100, utc(2023, 7, 2)),
        (5, source_path("fixed", 2023, 2), 120, utc(2023, 7, 2)),
        (6, source_path("mobile", 2020, 4), 100, utc(2021, 1, 2)),
        (7, source_path("mobile", 2020, 4), 10, utc(2024, 1, 1)),
        (8, source_path("mobile", 2025, 1), 100, utc(2025, 4, 2)),
        (10, source_path("mobile", 2024, 3), 100, utc(2024, 10, 2)),
        (11, source_path("mobile", 2024, 3) + "\n", 100, utc(2024, 11, 2)),
        (
            12,
            source_path("mobile", 2024, 3).replace("quarter=3", "quarter=2"),
            100,
            utc(2024, 11, 2),
        ),
        (13, "old/" + source_path("fixed", 2021, 1), 100, utc(2021, 4, 2)),
    ]

    def make_numeric_string(value: int) -> str | None:
        return (
            rng.choice(_EDGE_CASE_NUMERIC_STRINGS) if rng.random() < 0.1 else str(value)
        )

    row_pool = [
        (
            key,
            *(
                make_numeric_string(rng.randrange(1, upper_bound))
                for upper_bound in (90_000, 9_000, 90, 900, 9)
            ),
        )
        for key in [tile_key + "012" for tile_key in _TILE_KEYS[::2]] + _EDGE_CASE_KEYS
    ]
    rows = [
        (file_id, *row)
        for file_id in (3, 4, 5, 6, 8, 9, 10, 11, 12, 13, 99)
        for row in rng.choices(row_pool, k=90)
    ]
    return listing, rows


def _make_district_rows() -> list[tuple]:
    def make_feature_json(geometry_type, coordinates, **properties) -> str:
        geometry = geometry_type and {"coordinates": coordinates, "type": geometry_type}
        return json.dumps(
            {"geometry": geometry, "type": "Feature", "properties": properties}
        )

    square = box(0.0, 0.0, 0.2, 0.2)
    raw_features = [
        make_feature_json(
            "Polygon",
            [square],
            NAME_EN="Vále",
            REGION_WB="North",
            POP_EST=12,
            GDP_MD_EST=1.5,
            ISO_N3="005",
        ),
        make_feature_json(
            "Polygon",
            [[[*vertex, 3] for vertex in box(0.1, -0.1, 0.3, 0.1)]],
            NAME_EN="Vále",
            ISO_N3="n/a",
        ),
        make_feature_json(
            "MultiPolygon",
            [[box(-0.3, -0.2, -0.1, 0.2), box(-0.25, -0.1, -0.15, 0.1)], [square]],
            NOTE="x",
        ),
        make_feature_json("Polygon", [square[:-1]], NAME_EN="Open"),
        make_feature_json("Polygon", [], NAME_EN="Empty"),
        make_feature_json("Point", [0.1, 0.1], POP_EST=1.5),
        make_feature_json(None, None, WB_A3="XAA"),
        make_feature_json("Polygon", [square])[:-9],
        None,
    ]
    return list(enumerate(raw_features))


def write_sample_dataset(directory: Path) -> str:
    """Write all input tables to a directory."""
    rng = random.Random(7)
    listing, file_rows = _make_file_rows(rng)
    cell_centres = [(index + 0.5) / 120 for index in range(-40, 40, 3)]
    cells = [
        (lon, lat, rng.uniform(0, 90)) for lon in cell_centres for lat in cell_centres
    ]
    edge_case_cells = [
        (180.0, 90.0, 1.0),
        (-180.0, -90.0, 0.0),
        (181.0, 0.0, 5.0),
        (None, 0.0, 5.0),
        (0.0, NAN, 5.0),
    ]
    edge_case_cells += [(0.1, 0.1, pop) for pop in (-99999.0, None, NAN, INF)] + [
        (0.0, 0.0, 2.0),
        (-1e-5, 1e-5, 2.0),
    ]
    file_names = [path.rpartition("/")[2] for _, path, _, _ in listing]
    return write_tables(
        directory,
        speed_tiles=_make_speed_rows(rng),
        tile_files=listing,
        tile_file_rows=file_rows,
        local_files=[
            (file_names[1], 100, utc(2024, 2, 2)),
            (file_names[3], 100, utc(2023, 7, 2)),
            (file_names[5], 10, utc(2026, 1, 1)),
            (file_names[6], 100, utc(2025, 4, 2)),
        ],
        population_tiles=[
            (
                tile_key,
                (
                    rng.choice([None, NAN, INF, 0.0, 50.0, 50.0])
                    if rng.random() < 0.2
                    else rng.lognormvariate(7, 2)
                ),
            )
            for tile_key in _TILE_KEYS[20:]
        ],
        population_cells=cells + cells[:9] + edge_case_cells,
        boundaries=_make_boundary_rows(),
        district_features=_make_district_rows(),
        report_selections=[
            (
                1,
                2023,
                "Fixed Internet",
                "World",
                "Top 10",
                True,
                ["Cyr", "Cyr", None, "Ada", "ADA", "Kor"],
            ),
            (2, 2023, "Mobile Internet", "North", "All", None, None),
            (3, 2021, "Fixed Internet", "South", "All", False, []),
            (4, None, "Fixed Internet", "World", "All", False, None),
            (5, 2023, "fixed internet", "World", "All", False, ["Cyr"]),
            (6, 2023, "Fixed Internet", None, "All", False, ["Cyr"]),
            (7, 2023, "Fixed Internet", "Atlantis", "All", False, None),
            (8, 2023, "Fixed Internet", "South", "Top 5", True, ["Kor", "Ada"]),
        ],
    )
