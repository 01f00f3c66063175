"""Test outputs built from stored tables: quarterly summary updates, Parquet exports and maps with custom bins."""

import math

import pyarrow.parquet as pq
import pytest

from tests.faults import stopping_at
from tests.rows import (
    box,
    data_files,
    feature,
    create_df,
    quadkey,
    source_path,
    speed_row,
    speed_tiles,
    utc,
    write_tables,
)
from tilestats import cli, schemas
from tilestats.plans import builds, publishing, reports, serving
from tilestats.streaming import release
from tilestats.streaming.tile_years import merge_tiles

WEST = quadkey(4200, 4000)
EAST = quadkey(4400, 4000)
COUNTRIES = [
    feature(0, "West", [[box(0, 0, 10, 10)]]),
    feature(1, "East", [[box(10, 0, 20, 10)]]),
]

# Quarterly file versions in publication order, each with its tiles and speeds.
VERSIONS = [
    (("fixed", 2022, 1), [(WEST, 10)]),
    (("fixed", 2023, 1), [(WEST, 20), (EAST, 5)]),
    (("mobile", 2023, 4), [(EAST, 8)]),
    (("fixed", 2023, 2), [(WEST, 40)]),
    (("fixed", 2023, 1), [(WEST, 60)]),
    (("mobile", 2023, 4), []),
]
REVISED_ROWS = [("West", 2022, "fixed", 10, False), ("West", 2023, "fixed", 50, True)]


@pytest.fixture
def update(spark, tmp_path):
    """Return a function that updates the release from the first `num_versions` source file versions."""

    def run_update(num_versions, countries=COUNTRIES):
        versions = list(enumerate(VERSIONS[:num_versions], 1))
        listing = [
            (n, source_path(*quarter), 1, utc(2024, 1, n))
            for n, (quarter, _) in versions
        ]
        rows = [
            (n, key, f"{mbps}000", "1", "1", "1000", "1")
            for n, (_, tiles) in versions
            for key, mbps in tiles
        ]
        data_dir = write_tables(
            tmp_path / "tables",
            tile_files=listing,
            tile_file_rows=rows,
            boundaries=countries,
        )
        summary_df = publishing.publish_quarterly_update(
            spark, data_dir, str(tmp_path / "release")
        )
        return sorted(
            summary_df.select(
                "country", "year", "d_type", "avg_d_mbps", "rebuilt"
            ).collect()
        )

    return run_update


def test_update_recomputes_only_partitions_with_new_republished_or_withdrawn_files(
    update, tmp_path
):
    assert [row[3:] for row in update(3)] == [
        (5, True),
        (8, True),
        (10, True),
        (20, True),
    ]
    files_before = data_files(tmp_path / "release")
    assert update(6) == REVISED_ROWS
    files_after = data_files(tmp_path / "release")
    assert files_before != files_after and all(
        "year=2023" in file.parts for file in files_before ^ files_after
    )

    assert update(6) == [(*row[:4], False) for row in REVISED_ROWS]
    assert data_files(tmp_path / "release") == files_after
    assert update(6, [feature(0, "Renamed", COUNTRIES[0][-1])]) == [
        ("Renamed", *row[1:4], True) for row in REVISED_ROWS
    ]
    assert all(
        "summary_slices" in file.parts
        for file in data_files(tmp_path / "release") ^ files_after
    )


def test_update_resumes_after_failure_at_each_stage(update, tmp_path):
    update(3)
    for stage in ("ingest_tiles", "write_tile_years"):
        with stopping_at(release, stage, after=True):
            update(6)
    with stopping_at(release, "write_summary"):
        update(6)
    assert "East" in (tmp_path / "release" / "country_summary.csv").read_text()
    assert [row[:4] for row in update(6)] == [row[:4] for row in REVISED_ROWS]


def test_export_has_one_row_per_tile_and_rerun_overwrites_only_selected_partitions(
    spark, tmp_path
):
    table_path = str(tmp_path / "table")
    export_dir = tmp_path / "out"
    population_df = create_df(spark, [(WEST, 7)], schemas.POPULATION)

    def read_export(d_type):
        return pq.read_table(
            export_dir / f"internet_speed_{d_type}_2023_by_quadkey_13.parquet.gz"
        )

    rows = [speed_row(WEST, 10, 1), speed_row("007", 1, 1, "mobile")]
    builds.store_tile_years(speed_tiles(spark, rows), population_df, table_path)
    report = sorted(
        serving.export_tile_years(spark, table_path, str(export_dir)).collect()
    )
    assert [(row.path, row.n_tiles) for row in report] == [
        (str(path), 1) for path in sorted(export_dir.iterdir())
    ]

    merge_tiles(
        speed_tiles(spark, [speed_row(WEST, 30, 1), rows[1]]),
        population_df,
        table_path,
        "late",
    )
    paths_before = set((tmp_path / "table").rglob("*"))
    cli.main(["export-tile-years", table_path, str(export_dir), "--types", "fixed"])
    expected_metrics = {
        "avg_d_kbps": 20,
        "avg_u_kbps": 1000,
        "avg_lat_ms": 20,
        "tests": 2,
        "devices": 2,
        "pop_2020": 7,
    }
    assert [list(row.items()) for row in read_export("fixed").to_pylist()] == [
        [("quadkey", WEST), *expected_metrics.items()]
    ]
    assert read_export("mobile").select(["quadkey", "tests"]).to_pylist() == [
        {"quadkey": "007", "tests": 1}
    ]
    assert set((tmp_path / "table").rglob("*")) == paths_before
    assert all(file.name.endswith(".gz.parquet") for file in data_files(export_dir))

    builds.store_tile_years(
        speed_tiles(spark, []), population_df, table_path, types="mobile"
    )
    serving.export_tile_years(spark, table_path, str(export_dir))
    assert (len(read_export("fixed")), len(read_export("mobile"))) == (1, 0)
    with pytest.raises(ValueError, match="inside the table"):
        serving.export_tile_years(spark, table_path, f"{table_path}/out")


def test_custom_bin_edges_apply_to_all_maps_with_shared_legend(spark, tmp_path):
    speeds = {2019: 0.9, 2020: 1.0, 2021: 2.5, 2022: 40.0, 2023: 40.1}
    lines = [f"West,{mbps},,1.0,{year},fixed" for year, mbps in speeds.items()] + [
        "East,2.0,2.0,0.9,2020,fixed"
    ]
    (tmp_path / "summary.csv").write_text(
        "\n".join(["country,avg_d_mbps,avg_d_mbps_w,k_tests,year,d_type", *lines])
    )
    data_dir = write_tables(tmp_path / "tables", boundaries=COUNTRIES)
    options = [
        "--published",
        str(tmp_path / "summary.csv"),
        "--target",
        str(tmp_path / "out"),
        "--decimals",
        "1",
    ]
    cli.main(["publish-comparable-maps", data_dir, "1", "2.5", "10", "40", *options])

    assert [
        tuple(row.values())
        for row in pq.read_table(tmp_path / "out" / "legend").to_pylist()
    ] == [
        (0, 1, 2.5, "1.0 to 2.5"),
        (1, 2.5, 10, "2.5 to 10.0"),
        (2, 10, 40, "10.0 to 40.0"),
        (None, None, None, "No data"),
    ]
    east, west = pq.read_table(tmp_path / "out" / "maps").sort_by("country").to_pylist()
    west_bins = {(row["value"], row["bin"], row["lo"]) for row in west["classes"]}
    assert west_bins == {
        (0.9, None, None),
        (1, 0, 1),
        (2.5, 0, 1),
        (40, 2, 10),
        (40.1, None, None),
        (None,) * 3,
    }
    assert {row["value"] for row in east["classes"]} == {None} and east["geometry"][0][
        0
    ][0][0] > 900_000


@pytest.mark.parametrize(
    "edges", [None, [], [5], [1, 1], [2, 1], [0, None], [0, math.nan], [0, math.inf]]
)
def test_invalid_bin_edges_are_rejected_before_writing(
    spark, small_world, tmp_path, edges
):
    with pytest.raises(ValueError, match="Class edges"):
        reports.publish_comparable_maps(
            spark, small_world, edges, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
