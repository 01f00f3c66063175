"""Published reports and layers, and summaries from tables of the user's choice."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.rows import box, data_files, feature, point, quadkey, speed_row, write_tables
from tilestats import cli
from tilestats.plans import builds, geography, publishing, reports
from tilestats.sources.tables import ChosenTables

SLOW = quadkey(4200, 4000)
FAST = quadkey(4201, 4000)
OUTLINE = {"type": "Polygon", "coordinates": [box(0, 0, 10, 10)]}
DISTRICT = {
    "type": "Feature",
    "properties": {"NAME_EN": 'Vá"le 区'},
    "geometry": OUTLINE,
}


@pytest.fixture
def two_tiles(tmp_path):
    """10 and 50 Mbps. Three quarters of the residents are in the slow tile, and one quarter after a refresh."""
    return write_tables(
        tmp_path / "tables",
        speed_tiles=[speed_row(SLOW, 10_000, 1000), speed_row(FAST, 50_000, 1000)],
        population_tiles=[(SLOW, 30), (FAST, 10)],
        population_cells=[(*point(4201.5, 4000.5), 90)],
        boundaries=[feature(0, "Land", [OUTLINE["coordinates"]])],
        district_features=[(1, json.dumps(DISTRICT)), (2, "{")],
    )


def test_a_stored_population_and_any_boundary_source_reach_the_summary(
    spark, two_tiles, tmp_path
):
    def stored(job):
        job(spark, two_tiles, str(tmp_path / job.__name__))
        return str(tmp_path / job.__name__)

    def summary(**chosen):
        figures = builds.country_summary(spark, ChosenTables(two_tiles, **chosen))
        return figures.select("country", "avg_d_mbps_w").first()

    assert summary(boundaries=stored(geography.prepare_boundaries)) == ("Land", 20)
    assert summary(boundaries=stored(geography.load_geojson_features)) == (
        'Vá"le 区',
        20,
    )
    assert summary(population=stored(geography.population_to_tiles)) == ("Land", 50)

    layer = tmp_path / "layer.geojson"
    published = tmp_path / "summary.csv"
    layer.write_text(json.dumps({"type": "FeatureCollection", "features": [DISTRICT]}))
    choices = [
        "--population",
        stored(geography.refresh_population),
        "--boundaries",
        str(layer),
    ]
    cli.main(["country-summary", two_tiles, *choices, "--target", str(published)])
    assert (
        published.read_text(encoding="utf-8").splitlines()[1]
        == '"Vá""le 区",30.0,40.0,2.0,2023,fixed'
    )


def test_restating_needs_no_raw_rows_and_changes_nothing_the_second_time(
    spark, two_tiles, tmp_path
):
    target = tmp_path / "restated"
    first = publishing.restate_from_grid(spark, two_tiles, str(target)).collect()
    assert first == [("Land", 2023, "fixed", 30, 40, 2, 120, 1, 20, 40, 1)]
    write_tables(tmp_path / "tables", speed_tiles=[])
    paths = [str(target / "population"), str(target / "tile_years"), str(target)]
    again = publishing.restate_with_new_population(spark, two_tiles, *paths).collect()
    assert again == [("Land", 2023, "fixed", 30, 40, 2, 120, 1, 40, 120, 1)]


def test_a_layer_is_plain_geojson_that_a_rerun_replaces(
    spark, two_tiles, tmp_path, caplog
):
    for _ in range(2):
        publishing.publish_geojson_layer(spark, two_tiles, str(tmp_path / "layer"))
    (line,) = [
        line
        for file in data_files(tmp_path / "layer" / "features")
        for line in file.open(encoding="utf-8")
    ]
    written = json.loads(line)
    assert written["geometry"] == {
        "type": "MultiPolygon",
        "coordinates": [OUTLINE["coordinates"]],
    }
    assert (
        written["properties"].items()
        >= {"name_en": 'Vá"le 区', "pop_est": None, "avg_d_mbps_w": 20}.items()
    )
    assert "1 features as bad_json" in caplog.text


def test_all_reports_are_written_in_reading_order_with_the_chosen_classes(
    spark, small_world, tmp_path
):
    listed = (
        publishing.publish_print_reports(spark, small_world, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    published = str(tmp_path / "country_summary.csv")
    lists = ["region", "d_type", "metric"]
    for name, rows in listed.groupby("report"):
        options = {"classes": 7, "decimals": 1} if name == "decile_map" else {}
        alone = getattr(reports, name)(
            spark, small_world, published=published, **options
        )
        stored = pq.read_table(tmp_path / name)
        assert_same_rows(stored.select(alone.columns), alone)
        stored = stored.to_pandas()
        order = [
            *lists,
            "year",
            *(["feature_id"] if name == "decile_map" else ["rank", "country"]),
        ]
        assert stored.equals(stored.sort_values(order)) and len(stored) == len(rows)
        assert list(stored.position) == list(stored.groupby(lists).cumcount() + 1)

    legends = pq.read_table(tmp_path / "map_legends").to_pandas()
    chosen = (
        "region == 'World' and year == 2023 and d_type == 'fixed' and metric == 'tests'"
    )
    values = listed.query(f"report == 'decile_map' and {chosen}").value.dropna()
    edges = np.unique(np.percentile(values, np.linspace(0, 100, 8)).round(8))
    labels = (
        legends.query(f"map_kind == 'decile' and {chosen}").sort_values("bin").label
    )
    assert list(labels) == [
        f"{low:.1f} to {high:.1f}" for low, high in zip(edges, edges[1:])
    ]
    assert all(
        data_files(tmp_path / name)
        for name in ("quantile_map", "weighting_impact", "weighting_histogram")
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("report", [reports.yoy_leaderboard, reports.rank_series])
def test_rankings_are_delivered_by_year_and_rank(spark, small_world, report):
    for _, rows in (
        report(spark, small_world)
        .toArrow()
        .to_pandas()
        .groupby(["region", "d_type", "metric"])
    ):
        in_order = rows.sort_values(["year", "rank", "country"])
        assert list(in_order.index) == list(range(rows.index[0], rows.index[-1] + 1))
