"""Test ranks, running totals, bin edges and histograms against pandas and NumPy."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.rows import collect_by_key, create_df, speed_row, speed_tiles
from tilestats.analysis.tiles import tile_decile_classes, tile_speed_ranks
from tilestats.operators import binning, ordering, ranking
from tilestats.operators.rollup import rollup_year

SCHEMA = "part STRING, id INT, x DOUBLE"

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data: a large group where half the rows share a value, plus small, constant and single-row groups."""
    rng = random.Random(1)
    values = [
        ("big", 50.0 if rng.random() < 0.5 else float(rng.randrange(100)))
        for _ in range(2001)
    ]
    values += (
        [("small", rng.randrange(1000) / 8) for _ in range(14)]
        + [("flat", 3.0)] * 4
        + [("one", 7.0)]
    )
    return pd.DataFrame(
        [(part, i, x) for i, (part, x) in enumerate(values)],
        columns=["part", "id", "x"],
    )


def to_spark_df(spark, pdf):
    return create_df(spark, pdf.itertuples(index=False), SCHEMA)


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values("id", ignore_index=True)


@pytest.mark.parametrize("ranges", [1, 8, 40])
def test_distributed_ranks_match_pandas(spark, skewed, configure, ranges):
    configure("spark.sql.shuffle.partitions", str(ranges))
    ranked_pdf = to_sorted_pandas(
        ordering.with_ranks(to_spark_df(spark, skewed), "x", ["part"], ["id"])
    )
    assert list(ranked_pdf.rank_ordinal) == list(
        skewed.groupby("part").x.rank(method="first")
    )
    assert list(ranked_pdf.rank_average) == list(skewed.groupby("part").x.rank())


def test_window_ranks_match_pandas(spark, skewed):
    pdf_with_nulls = skewed.assign(x=skewed.x.where(skewed.id % 7 > 0))
    df = to_spark_df(spark, pdf_with_nulls).withColumn("x", F.expr("nanvl(x, NULL)"))
    ranked_pdf = to_sorted_pandas(
        ranking.rank_ordinal(
            ranking.rank_average(df, "x", ["part"]), "x", ["part"], ["id"], "place"
        )
    )
    groups = pdf_with_nulls.groupby("part").x
    np.testing.assert_array_equal(ranked_pdf["rank"], groups.rank(ascending=False))
    assert list(ranked_pdf.place) == list(
        groups.rank(method="first", ascending=False, na_option="bottom")
    )


def test_running_totals_match_pandas_and_split_skewed_group_across_partitions(
    spark, skewed
):
    totals_df = ordering.with_running_total(
        to_spark_df(spark, skewed), "x + 1", ["part"], ["x", "id"]
    )
    result = to_sorted_pandas(totals_df.withColumn("task", F.spark_partition_id()))
    weights = (skewed.sort_values(["x", "id"]).x + 1).groupby(skewed.part)
    assert list(result.running) == list(weights.cumsum().sort_index())
    assert list(result.group_total) == list(weights.transform("sum").sort_index())
    assert result[(result.part == "big") & (result.x == 50)].task.nunique() > 1


@pytest.mark.parametrize("ranked", [False, True])
def test_bin_edges_and_assignments_match_numpy_and_pandas(spark, skewed, ranked):
    df = to_spark_df(spark, skewed)
    if ranked:
        edges_df = binning.ranked_quantile_edges(
            df, "x", binning.evenly_spaced_percentiles(8), ["part"], ["id"]
        )
    else:
        edges_df = binning.equal_frequency_edges(df, "x", ["part"], 8)
    edges_by_part = collect_by_key(edges_df, "part")
    binned_pdf = to_sorted_pandas(binning.assign_bins(df, "x", edges_df, ["part"]))
    for part, group in skewed.groupby("part"):
        expected_edges = np.unique(np.percentile(group.x, np.linspace(0, 100, 9)))
        assert edges_by_part[part].edges == pytest.approx(expected_edges)
        expected_bins = (
            pd.cut(group.x, expected_edges, labels=False, include_lowest=True)
            if len(expected_edges) > 1
            else np.nan
        )
        np.testing.assert_array_equal(binned_pdf.bin[group.index], expected_bins)


def test_out_of_range_values_get_null_bin(spark):
    values_df = create_df(
        spark,
        [("a", i, x) for i, x in enumerate([0.9, 1, 2, 2.1, 3, 3.1, None])]
        + [("b", 7, 2)],
        SCHEMA,
    )
    edges_df = create_df(spark, [("a", [1, 2, 3])], "part STRING, edges ARRAY<DOUBLE>")
    binned_df = binning.assign_bins(
        values_df, "x", edges_df, ["part"], first_bin=1
    ).orderBy("id")
    assert [row.bin for row in binned_df.collect()] == [
        None,
        1,
        1,
        2,
        2,
        None,
        None,
        None,
    ]


def test_histogram_matches_numpy(spark, skewed):
    bins = (
        binning.histogram(to_spark_df(spark, skewed), "x", ["part"], {"n": "1"}, 16)
        .orderBy("bin")
        .collect()
    )
    for part, group in skewed.groupby("part"):
        expected_counts, expected_edges = np.histogram(group.x, 16)
        group_bins = [row for row in bins if row.part == part]
        assert [row.n for row in group_bins] == list(expected_counts)
        assert [row.lo for row in group_bins] + [group_bins[-1].hi] == pytest.approx(
            expected_edges
        )


def test_value_on_edge_falls_in_upper_bin_despite_rounding_error(spark):
    values_df = create_df(spark, [("a", i, (3 + i) / 10) for i in range(21)], SCHEMA)
    histogram_df = binning.histogram(values_df, "x", ["part"], {"n": "1"}).orderBy(
        "bin"
    )
    assert [row.n for row in histogram_df.collect()] == [1] * 19 + [2]


def test_means_differing_only_by_rounding_error_are_tied(spark):
    rows = [
        speed_row("0", 0.1, 1),
        speed_row("1", 0.1, 3),
        speed_row("2", 0.05, 1),
        speed_row("3", 9, 0),
    ]
    tile_years_df = rollup_year(speed_tiles(spark, rows))
    ranks_df = (
        tile_speed_ranks(tile_years_df)
        .orderBy("quadkey")
        .select("rank_ordinal", "rank_average")
    )
    assert ranks_df.collect() == [(1, 1.5), (2, 1.5), (3, 3), (4, None)]
    assert [
        row.bin
        for row in tile_decile_classes(tile_years_df).orderBy("quadkey").collect()
    ] == [4, 4, 0, None]
