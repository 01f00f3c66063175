"""Tests that a FeatureCollection yields the same rows regardless of input splits. Malformed files are synthetic."""

import gzip
import json
import random

import pytest

from tests.rows import box
from tilestats.plans import geography
from tilestats.sources import feature_collection
from tilestats.sources.boundaries import scan_boundaries

JSON_EDGE_CASES = [
    "{",
    "}",
    "[",
    "]",
    ",",
    '"',
    "\\",
    '\\"',
    "},{",
    '"features":[{',
    "]}",
    "区",
    "😀",
    "\n",
    " ",
    " ",
]


def make_synthetic_features(count):
    rng, features = random.Random(42), []
    for index in range(count):
        name = "".join(rng.choices(JSON_EDGE_CASES, k=rng.choice([0, 3, 9, 150])))
        geometry = {
            "type": rng.choice(["Polygon", "Polygon", "Point"]),
            "coordinates": [box(index, 0, index + 1, 1)],
        }
        features.append(
            {
                "geometry": geometry,
                "properties": {"NAME_EN": name, "features": [{}, {"a": []}]},
            }
        )
    return [*features, features[0], {}]


def to_expected_rows(features):
    for feature_id, feature in enumerate(features):
        is_valid = feature.get("geometry", {}).get("type") == "Polygon"
        geometry = [feature["geometry"]["coordinates"]] if is_valid else None
        yield feature_id, "ok" if is_valid else "bad_geometry", feature.get(
            "properties", {}
        ).get("NAME_EN"), geometry


def collect_features(spark, path):
    features_df = feature_collection.scan_feature_collection(spark, str(path))
    return sorted(
        features_df.select("feature_id", "status", "name_en", "geometry").collect()
    )


@pytest.mark.parametrize(
    ("split_bytes", "chunk_bytes", "encoding", "style"),
    [
        (10**8, 10**6, "utf-8", {}),
        (997, 1, "utf-8", {"separators": (",", ":"), "ensure_ascii": False}),
        (3001, 200, "utf-8-sig", {"indent": "\t", "ensure_ascii": False}),
    ],
)
def test_rows_are_independent_of_splits_whitespace_and_other_members(
    spark, tmp_path, configure, monkeypatch, split_bytes, chunk_bytes, encoding, style
):
    configure("spark.sql.files.maxPartitionBytes", str(split_bytes))
    monkeypatch.setattr(feature_collection, "CHUNK_BYTES", chunk_bytes)
    features = make_synthetic_features(40)
    ignored_features = make_synthetic_features(2)
    path = tmp_path / "layer.geojson"
    members = {
        "name": "".join(JSON_EDGE_CASES) * 3,
        "links": ignored_features,
        "crs": {"features": ignored_features},
        "features": features,
    }
    members |= {"bbox": [0, 0, 1, 1], "type": "FeatureCollection"}
    path.write_text(f" {json.dumps(members, **style)}\n", encoding)

    splits = set()
    original_starting_states = feature_collection._starting_states

    def spy_starting_states(chunks_df, n_files):
        states = original_starting_states(chunks_df, n_files)
        splits.update(split for _, split, _ in states)
        configure("spark.sql.files.maxPartitionBytes", "128MB")
        return states

    monkeypatch.setattr(feature_collection, "_starting_states", spy_starting_states)
    assert collect_features(spark, path) == list(to_expected_rows(features))
    assert len(splits) >= path.stat().st_size // split_bytes


@pytest.mark.parametrize(("content", "count"), [("", 0), (" \n", 0), ("{}", 1)])
def test_accepts_empty_collection_and_escaped_features_key(
    spark, tmp_path, content, count
):
    (tmp_path / "layer.json").write_text(f'{{"f\\u0065atures":[{content}]}}')
    assert len(collect_features(spark, tmp_path / "layer.json")) == count


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b'{"features":[{}]',
        b'{"features":[{"name":"cut]}',
        b'{"features":[{}]}{',
        b'{"features":[{}]} and more',
        b'{"features":[{},]}',
        b'{"features":[{} {}]}',
        b'{"features":[{"name":"\xff"}]}',
        b'{"features":{}}',
        b"[{},{}]",
    ],
)
def test_malformed_file_raises_and_writes_no_output(spark, tmp_path, content):
    (tmp_path / "layer.geojson").write_bytes(content)
    with pytest.raises(ValueError, match="as a FeatureCollection"):
        geography.import_feature_collection(
            spark, str(tmp_path / "layer.geojson"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_import_assigns_ids_by_position_and_quarantines_invalid_features(
    spark, tmp_path, caplog
):
    features = make_synthetic_features(6)
    (tmp_path / "layer.txt").write_text(json.dumps({"features": features}))
    geography.import_feature_collection(
        spark, str(tmp_path / "layer.txt"), str(tmp_path / "out")
    )
    accepted_df = scan_boundaries(spark, f"{tmp_path}/out/lot=accepted").select(
        "feature_id", "country", "geometry"
    )
    quarantined_rows = (
        spark.read.parquet(f"{tmp_path}/out/lot=quarantine")
        .select("feature_id", "status")
        .collect()
    )
    assert sorted(accepted_df.collect()) == [
        (key, *rest)
        for key, status, *rest in to_expected_rows(features)
        if status == "ok"
    ]
    assert sorted(quarantined_rows) == [
        row[:2] for row in to_expected_rows(features) if row[1] != "ok"
    ]
    assert f"{len(quarantined_rows)} features are unusable" in caplog.text


def test_feature_ids_are_sequential_across_files_including_empty_and_gzipped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_collection, "CHUNK_BYTES", 300)
    features = make_synthetic_features(20)
    files = {
        "a.json": features[:7],
        "b.json": [],
        "c/d e.json.gz": features[7:-1],
        "f.json": features[-1:],
    }
    (tmp_path / "c").mkdir()
    for name, file_features in files.items():
        content = json.dumps(
            {"links": [], "features": file_features}, indent=1
        ).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    assert collect_features(spark, tmp_path) == list(to_expected_rows(features))

    for content, expected_error in [
        ("", "is empty"),
        ('{"features":[', "b.json is cut off"),
        ("{}", "b.json, it is no"),
    ]:
        (tmp_path / "b.json").write_text(content)
        with pytest.raises(ValueError, match=expected_error):
            collect_features(spark, tmp_path)


def test_export_writes_small_geojson_files_that_round_trip_in_order(spark, tmp_path):
    features = make_synthetic_features(40)
    input_path = tmp_path / "layer.geojson"
    output_dir = tmp_path / "sheets"
    input_path.write_text(json.dumps({"features": features}))
    exported_df = geography.export_feature_collections(
        spark, "", str(output_dir), str(input_path), sheet_bytes=900, gzip=True
    )
    expected = list(to_expected_rows(features))
    assert (
        sorted(
            exported_df.select("feature_id", "status", "name_en", "geometry").collect()
        )
        == expected
    )
    assert scan_boundaries(spark, f"{output_dir}/*.geojson.gz").count() == len(features)

    file_contents = [
        gzip.decompress(file.read_bytes())
        for file in sorted(output_dir.glob("sheet-*"))
    ]
    written = [
        (feature["id"], feature["properties"]["NAME_EN"])
        for content in file_contents
        for feature in json.loads(content)["features"]
    ]
    assert written == [(key, name) for key, _, name, _ in expected]
    assert len(file_contents) > 10 and max(map(len, file_contents)) < 2000
    with pytest.raises(FileExistsError):
        geography.export_feature_collections(
            spark, "", str(output_dir), str(input_path)
        )
