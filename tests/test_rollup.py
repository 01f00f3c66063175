import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import (
    boundaries,
    box,
    collect_by_key,
    feature,
    create_df,
    speed_row,
    speed_tiles,
)
from tilestats import schemas
from tilestats.operators import cleaning, population, rollup, summary
from tilestats.operators.spatial import assign_countries
from tilestats.plans import geography
from tilestats.plans.inputs import Inputs


@pytest.fixture
def worked_example(spark):
    tile_rows = [
        speed_row("1222222121121000", 10_000, 300),
        speed_row("1222222121121001", 30_000, 100),
        speed_row("1222222121121000", 40_000, 100, quarter=3),
        speed_row("1222212112112000", 100_000, 450),
        speed_row("1222221112221000", 5_000, 10),
        speed_row("1222222020020000", 7_000, 10),
        speed_row("1222333130120000", 40_000, 100),
        speed_row("1222333130120001", math.nan, 100),
        speed_row("1223233031020000", 20_000, 50, quarter=3),
        speed_row(None, 1, 5),
    ]
    population_rows = [
        ("1222222121121", 900),
        ("1222212112112", 100),
        ("1222221222122", 5000),
    ]
    features = [
        feature(0, "Alpha", [[box(0, 0, 10, 10), box(4, 4, 6, 6)]]),
        feature(1, "Beta", [[box(20, 0, 25, 5)]]),
        feature(2, "Beta", [[box(30, 0, 35, 5)]]),
        feature(3, "Gamma", [[box(40, 0, 45, 5)], [box(50, 0, 55, 5)]]),
    ]
    tile_years_df = rollup.build_tile_years(
        speed_tiles(spark, tile_rows),
        create_df(spark, population_rows, schemas.POPULATION),
    )
    return tile_years_df, boundaries(spark, features)


def test_country_summary_matches_worked_example(worked_example):
    assert sorted(summary.country_summary(*worked_example).collect()) == [
        ("Alpha", 2023, "fixed", 57.9, 28.0, 1.0),
        ("Beta", 2023, "fixed", 20.0, None, 0.2),
    ]


def test_centre_anchor_includes_border_tile(worked_example):
    assert (
        collect_by_key(
            summary.country_summary(*worked_example, anchor="centre"), "country"
        )["Alpha"].avg_d_mbps
        == 57.4
    )


def test_union_summaries_adds_type_and_year_columns(worked_example):
    summary_df = summary.to_report_units(
        summary.summarise(assign_countries(*worked_example), ["country"]), ["country"]
    )
    union_df = summary.union_summaries(
        {("fixed", 2023): summary_df, ("mobile", 2019): summary_df}
    )
    assert Counter((row.d_type, row.year) for row in union_df.collect()) == {
        ("fixed", 2023): 2,
        ("mobile", 2019): 2,
    }


def test_missing_measures_count_as_zero_and_missing_tests_give_null_mean(spark):
    rows = [
        speed_row("00", 100, 1),
        speed_row("00", None, 3),
        speed_row("01", math.inf, 2),
        speed_row("02", 100, 0),
        speed_row("03", 100, None),
    ]
    tiles_by_quadkey = collect_by_key(
        rollup.rollup_zoom(speed_tiles(spark, rows)), "quadkey"
    )
    assert {
        key: (row.avg_d_kbps, row.tests) for key, row in tiles_by_quadkey.items()
    } == {
        "00": (25, 4),
        "01": (0, 2),
        "02": (None, 0),
        "03": (None, 0),
    }


def test_quarterly_then_yearly_rollup_matches_direct_rollup(spark, small_world):
    tiles_df = Inputs(spark, small_world).tiles()
    quarterly_df = rollup.union_quarters(
        rollup.rollup_zoom(tiles_df.filter(f"quarter = {q}")) for q in (1, 2, 3, 4)
    )
    assert_same_rows(
        rollup.rollup_year(quarterly_df),
        rollup.rollup_year(tiles_df.repartition(5), 13),
    )


def test_population_rolls_up_with_tiles_to_coarser_zoom(spark):
    population_df = create_df(
        spark,
        [("0" * 13, 1), ("0" * 12 + "1", 2), ("0" * 12 + "2", math.nan)],
        schemas.POPULATION,
    )
    tiles_df = speed_tiles(spark, [speed_row("0" * 16, 10, 1)])
    assert rollup.build_tile_years(tiles_df, population_df, zoom=9).select(
        "quadkey", "pop_2020"
    ).collect() == [("0" * 9, 3)]
    with pytest.raises(ValueError, match="Zoom"):
        rollup.build_tile_years(tiles_df, population_df, zoom=14)
    with pytest.raises(ValueError, match="Zoom"):
        population.rollup_population(population_df, 14)
    with pytest.raises(ValueError, match="Zoom"):
        rollup.tile_pyramid(tiles_df, population_df, [13, 14])


def test_total_population_is_preserved_from_cells_to_any_zoom(
    spark, small_world, caplog
):
    cells_df = Inputs(spark, small_world).table("population_cells")
    tiles_df = geography.population_to_tiles(spark, small_world)
    rollup_df = population.rollup_population(
        population.rollup_population(tiles_df, 9), 3
    )
    expected = population.filter_valid_cells(cells_df).agg(F.sum("pop")).first()[0]
    assert rollup_df.agg(F.sum("pop_2020")).first()[0] == pytest.approx(expected)
    assert f"Dropped 7 of {cells_df.count()} population cells" in caplog.text
    assert all(file.endswith(".gz.parquet") for file in tiles_df.inputFiles())


def test_flag_duplicates_spreads_hot_key_across_partitions(spark):
    df = create_df(
        spark,
        [("hot", math.nan)] * 1000 + [("pair", None)] * 2 + [("single", 1.0)],
        "key STRING, x DOUBLE",
    )
    flagged_rows = (
        cleaning.flag_duplicates(df, copies_per_task=30)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter((row.key, row.is_repeat) for row in flagged_rows) == {
        ("hot", False): 1,
        ("hot", True): 999,
        ("pair", False): 1,
        ("pair", True): 1,
        ("single", False): 1,
    }
    assert len({row.task for row in flagged_rows if row.key == "hot"}) >= min(
        2, spark.sparkContext.defaultParallelism
    )
