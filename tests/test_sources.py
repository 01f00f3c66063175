"""Test file readers, writers and round trips."""

import csv
import json
import math

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows
from tests.rows import (
    arrow_table,
    box,
    collect_by_key,
    feature,
    create_df,
    speed_row,
    speed_tiles,
    write_tables,
)
from tilestats import schemas
from tilestats.analysis.source_tiles import quarter_file_report
from tilestats.operators.cleaning import coerce_numeric
from tilestats.plans import geography, intake
from tilestats.plans.inputs import Inputs
from tilestats.sources import quarter_files
from tilestats.sources.boundaries import scan_boundaries
from tilestats.sources.geojson import parse_features
from tilestats.sources.population import scan_population
from tilestats.sources.summary_csv import scan_summary, write_summary

SPARK_ERRORS = (PySparkException, Py4JJavaError)
SQUARE = box(0, 0, 1, 1)


def test_partitioned_layout_round_trips_with_partition_pruning(
    spark, small_world, tmp_path
):
    tiles_df = Inputs(spark, small_world).tiles()
    root = tmp_path / "source"
    quarter_files.write_partitioned_tiles(tiles_df, str(root))
    # Add a synthetic corrupt file to a partition that should be pruned.
    (root / "type=fixed/year=2023/quarter=1/damaged.parquet").write_text("not Parquet")

    pruned_df = quarter_files.scan_partitioned_tiles(
        spark, str(root), years="2019,2020,2021", types=["fixed"]
    )
    assert_same_rows(
        pruned_df,
        coerce_numeric(tiles_df.filter("year < 2022 AND d_type = 'fixed'")).select(
            pruned_df.columns
        ),
    )


def test_flat_layout_round_trips_and_reports_missing_quarters(
    spark, small_world, tmp_path, caplog
):
    tiles_df = Inputs(spark, small_world).tiles()
    source_dir = str(tmp_path / "my downloads")
    quarter_files.write_quarter_files(tiles_df, source_dir)
    loaded_df = quarter_files.scan_quarter_files(spark, source_dir)
    assert_same_rows(loaded_df, coerce_numeric(tiles_df).select(loaded_df.columns))
    assert "fixed 2021 Q1" in caplog.text

    report = collect_by_key(
        quarter_file_report(
            quarter_files.list_quarter_files(spark, source_dir), loaded_df
        ),
        "file_name",
    )
    assert (len(report), sum(row.n_rows for row in report.values())) == (
        48,
        tiles_df.count(),
    )
    assert report["2020-07-01_performance_mobile_tiles.parquet"][1:] == (
        "mobile",
        2020,
        3,
        "skipped",
        0,
        0,
    )
    with pytest.raises(FileExistsError):
        quarter_files.write_quarter_files(tiles_df, source_dir)


def test_scan_reads_single_files_and_raises_on_corrupt_file(spark, tmp_path):
    table = arrow_table([("0123", " 12 ", "x", None, "3", "1")], schemas.TEXT_TILE_FILE)
    pq.write_table(table, tmp_path / quarter_files.file_name("mobile", 2020, 4))
    # Add a synthetic corrupt file.
    (tmp_path / quarter_files.file_name("mobile", 2021, 1)).write_text("not Parquet")

    def scan_year(year):
        return quarter_files.scan_quarter_files(
            spark, str(tmp_path), [year], schema=schemas.TEXT_TILE_FILE
        ).collect()

    assert scan_year(2020) == [("mobile", 2020, 4, "0123", 12, None, None, 3, 1)]
    assert scan_year(2019) == []
    with pytest.raises(SPARK_ERRORS):
        scan_year(2021)
    with pytest.raises(FileNotFoundError):
        quarter_files.scan_quarter_files(spark, str(tmp_path / "absent"))


def test_population_is_read_from_gzip_file(spark, tmp_path):
    path = tmp_path / "population.parquet.gz"
    pq.write_table(
        arrow_table([("00", 1.5), ("01", math.nan)], schemas.POPULATION),
        path,
        compression="gzip",
    )
    assert scan_population(spark, str(path)).collect() == [("00", 1.5), ("01", None)]


def test_summary_is_single_csv_file_and_overwritten_on_rerun(spark, tmp_path):
    names = [
        "",
        " Pad ",
        "#1",
        "A, B",
        'Bo "Free"',
        "Côte",
        "NULL",
        "back\\slash",
        "two\nlines",
    ]
    summary_df = create_df(
        spark,
        [(name, 12.5, None, 1.0, 2023, "fixed") for name in names],
        schemas.SUMMARY,
    )
    path = tmp_path / "out" / "summary.csv"
    write_summary(summary_df.limit(1), str(path))
    write_summary(summary_df.repartition(3), str(path))

    with path.open(encoding="utf-8", newline="") as file:
        header, *rows = csv.reader(file)
    assert header == [
        "country",
        "avg_d_mbps",
        "avg_d_mbps_w",
        "k_tests",
        "year",
        "d_type",
    ]
    assert rows == [[name, "12.5", "", "1.0", "2023", "fixed"] for name in names]
    assert_same_rows(
        scan_summary(spark, str(path)).select(summary_df.columns), summary_df
    )


def test_scan_summary_rejects_mismatched_csv_header(spark, tmp_path):
    path = tmp_path / "other.csv"
    path.write_text(
        "country,avg_d_mbps_w,avg_d_mbps,k_tests,year,d_type\nA,1,2,3,2023,fixed\n"
    )
    with pytest.raises(SPARK_ERRORS):
        scan_summary(spark, str(path)).collect()


def geojson(geometry_type="Polygon", coordinates=(SQUARE,), **properties):
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return json.dumps(
        {"type": "Feature", "properties": properties, "geometry": geometry}
    )


def test_parse_features_assigns_validation_status(spark):
    # Synthetic GeoJSON inputs, including deliberately malformed ones, keyed by expected status.
    cases = {
        "ok": [
            geojson(),
            f" {geojson()}\n",
            geojson("MultiPolygon", [[SQUARE, SQUARE], [SQUARE]]),
        ],
        "bad_json": [
            None,
            "",
            "null",
            "12",
            f"[{geojson()}]",
            geojson()[:-1],
            geojson() + " x",
            geojson() + "]",
            geojson() + geojson(),
            f"{geojson()},{geojson()}",
            geojson().replace('"', "'"),
        ],
        "bad_geometry": [
            "{}",
            '{"geometry": "round", "properties": [1]}',
            json.dumps({"geometry": json.dumps(json.loads(geojson())["geometry"])}),
            geojson(coordinates=json.dumps([SQUARE])),
            geojson("MultiPolygon", json.dumps([[SQUARE]])),
            geojson(coordinates=[SQUARE, json.dumps(SQUARE)]),
            geojson("Point", [0, 0]),
            geojson("polygon"),
            geojson("MultiPolygon"),
            geojson("MultiPolygon", []),
            geojson("MultiPolygon", [[SQUARE], []]),
            geojson("MultiPolygon", [[SQUARE], None]),
            geojson(coordinates=None),
            geojson(coordinates=[[SQUARE]]),
            geojson(coordinates=[SQUARE, []]),
            geojson(coordinates=[SQUARE[:-1]]),
            geojson(coordinates=[[[0, 0], [1, 1], [0, 0]]]),
            *(
                geojson(coordinates=[[[0, 0], bad_vertex, [1, 1], [0, 0]]])
                for bad_vertex in ([1], [1, None], [1, "0"], None, 7)
            ),
        ],
    }
    raw_df = create_df(
        spark,
        [(status, text) for status in cases for text in cases[status]],
        "due STRING, geojson STRING",
    )
    for row in parse_features(raw_df).collect():
        assert (row.status, row.geometry is not None) == (
            row.due,
            row.due == "ok",
        ), row.geojson


def test_parse_features_casts_properties_and_drops_z_coordinates(spark):
    coordinates_3d = [[[*vertex, 9] for vertex in SQUARE]]
    raw_features = [
        geojson(
            coordinates=coordinates_3d,
            NAME_EN='Vá"le 区',
            POP_EST="12",
            GDP_MD_EST=3,
            ISO_N3="005",
            name_en="no",
        ),
        geojson(
            POP_EST=1.5, GDP_MD_EST="many", ISO_N3=-99, WB_A3="XAA", REGION_WB=None
        ),
        json.dumps(
            json.loads(geojson())
            | {"properties": json.dumps({"NAME_EN": "in a string"})}
        ),
        json.dumps(json.loads(geojson()) | {"properties": [{"NAME_EN": "in a list"}]}),
    ]
    parsed_df = parse_features(
        create_df(spark, [(text,) for text in raw_features], "geojson STRING")
    ).drop("geojson")
    assert parsed_df.collect() == [
        ("ok", 'Vá"le 区', None, 12, 3.0, 5, None, [[SQUARE]]),
        ("ok", None, None, None, None, -99, "XAA", [[SQUARE]]),
        *[("ok", None, None, None, None, None, None, [[SQUARE]])] * 2,
    ]


def test_invalid_districts_are_quarantined_with_raw_geojson(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", district_features=[(1, geojson()), (2, "{")]
    )
    geography.load_geojson_features(spark, data_dir, str(tmp_path / "out"))
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/out/lot={lot}")
        for lot in ("accepted", "quarantine")
    )
    assert accepted_df.select("district_id", "geometry").collect() == [(1, [[SQUARE]])]
    assert quarantine_df.select("district_id", "geojson", "status").collect() == [
        (2, "{", "bad_json")
    ]


def test_boundaries_are_read_from_feature_collection_and_geojson_lines(spark, tmp_path):
    features = [
        geojson(NAME_EN="B", ISO_N3="-99"),
        geojson("Point", [0, 0], NAME_EN="A", ISO_N3="004"),
    ]
    geojson_path = tmp_path / "countries.geojson"
    geojson_path.write_text(
        f'{{"type": "FeatureCollection",\n"features": [{",".join(features)}]}}'
    )
    geojson_df = scan_boundaries(spark, str(geojson_path)).select(
        "feature_id", "country", "iso_n3", "geometry"
    )
    assert sorted(geojson_df.collect()) == [
        (0, "B", -99, [[SQUARE]]),
        (1, "A", 4, None),
    ]

    geojsonl_path = tmp_path / "countries.geojsonl"
    geojsonl_path.write_text("\n".join([*features, "", geojson(NAME_EN="No code")]))
    geojsonl_df = scan_boundaries(spark, str(geojsonl_path)).select(geojson_df.columns)
    assert sorted(geojsonl_df.collect()) == [
        *sorted(geojson_df.collect()),
        (2, "No code", None, [[SQUARE]]),
    ]


def test_non_integer_country_code_raises(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        boundaries=[feature(0, "A"), (1, "B", None, None, None, "5.5", None, None)],
    )
    with pytest.raises(SPARK_ERRORS, match="iso_n3 is not an integer: 5.5"):
        geography.prepare_boundaries(spark, data_dir)


def test_validation_preserves_all_rows_and_rerun_clears_quarantine(
    spark, small_world, tmp_path
):
    tiles_df = Inputs(spark, small_world).tiles()
    target = str(tmp_path / "out")
    intake.validate_tiles(spark, small_world, target)
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{target}/lot={lot}") for lot in ("accepted", "quarantine")
    )
    output_df = accepted_df.unionByName(quarantine_df).select(tiles_df.columns)
    assert (
        output_df.exceptAll(tiles_df).isEmpty()
        and tiles_df.exceptAll(output_df).isEmpty()
    )
    assert (
        accepted_df.filter("verdict != 'ok'").isEmpty()
        and quarantine_df.filter("verdict = 'ok'").isEmpty()
    )

    clean_data_dir = write_tables(
        tmp_path / "clean", speed_tiles=[speed_row("0" * 16, 10, 2)]
    )
    assert intake.validate_tiles(spark, clean_data_dir, target).collect() == [
        ("fixed", 2023, 1, "ok", 1, 2)
    ]


def test_validation_raises_on_missing_column(spark, tmp_path):
    speed_tiles(spark, [speed_row("0", 1, 1)]).drop("devices").write.parquet(
        str(tmp_path / "speed_tiles.parquet")
    )
    with pytest.raises(ValueError, match="devices"):
        intake.validate_tiles(spark, str(tmp_path))
