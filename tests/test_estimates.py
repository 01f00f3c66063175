"""Tests for approximate quantiles, sampling and bootstrap estimates against reference values."""

import math
import random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    boundaries,
    collect_by_key,
    feature,
    create_df,
    speed_row,
    speed_tiles,
)
from tilestats.analysis import source_tiles, uncertainty
from tilestats.operators.resampling import bootstrap_means, systematic_sample
from tilestats.plans import reports, studies

PLACED_SCHEMA = "country STRING, year INT, d_type STRING, feature_id BIGINT, quadkey STRING, avg_d_kbps DOUBLE, tests BIGINT, "
PLACED_SCHEMA += "pop_2020 DOUBLE"


def test_approx_bin_edges_are_within_rank_error_bound(spark):
    rng = np.random.default_rng(0)
    speeds = np.where(rng.random(40_000) < 1 / 3, 5000, rng.lognormal(9, 1, 40_000))
    rows = [
        speed_row(None, kbps, 1, up=None, latency=math.nan)
        for kbps in [*speeds, None, math.inf]
    ]
    edges = (
        source_tiles.approx_map_edges(speed_tiles(spark, rows).repartition(7))
        .orderBy("pct")
        .collect()
    )

    assert {(row.measure, row.n_values) for row in edges} == {
        ("avg_d_kbps", len(speeds))
    }
    assert (edges[0].edge, edges[-1].edge, len(edges)) == (
        speeds.min(),
        speeds.max(),
        10,
    )
    for row in edges:
        assert row.edge in speeds
        assert (
            (speeds < row.edge).mean() - 0.001
            <= row.pct / 100
            <= (speeds <= row.edge).mean() + 0.001
        )


@pytest.mark.usefixtures("many_tasks")
def test_systematic_sample_has_exact_size_and_is_unbiased(spark):
    sizes = [1e-12, 0.3, 2.2, 7.5, 10, 30, 50]
    rows = [
        (group, i, size) for group in range(2000) for i, size in enumerate(sizes)
    ] + [(-1, 0, 0.1)]
    df = create_df(spark, rows, "part INT, id INT, size DOUBLE")
    sample = (
        systematic_sample(df, "size", 100, ["part"], ["id"], seed=3)
        .toArrow()
        .to_pandas()
    )

    assert (sample.groupby("part").draws.sum() == 100).all()
    assert sample.draws.between(
        np.floor(sample.expected_draws), np.ceil(sample.expected_draws)
    ).all()
    assert list(sample[sample.part >= 0].groupby("id").draws.mean()) == pytest.approx(
        sizes, abs=0.04
    )


def test_tile_sample_is_deterministic_for_a_given_seed(spark, small_world, tmp_path):
    sample_df = studies.sample_tiles_by_population(
        spark, small_world, str(tmp_path / "sites"), seed=1
    )
    assert_same_rows(
        sample_df, studies.sample_tiles_by_population(spark, small_world, seed=1)
    )
    assert (
        sample_df.exceptAll(
            studies.sample_tiles_by_population(spark, small_world, seed=2)
        ).count()
        > 0
    )

    selected_df = sample_df.where("draws > 0").drop("expected_draws")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sites")).select(selected_df.columns),
        selected_df,
    )


def test_standard_errors_match_numpy_bootstrap(spark):
    rng = np.random.default_rng(1)
    rows = []
    expected = {}
    for n in (1, 9, 10, 30, 300, 5000):
        mbps, population = rng.lognormal(3, 0.7, n), rng.lognormal(5, 1.5, n)
        mbps[0] = 0
        rows += [
            (
                f"c{n}",
                2023,
                "fixed",
                0,
                str(i),
                1000 * mbps[i] or None,
                1,
                population[i],
            )
            for i in range(n)
        ]
        rows += [
            (f"c{n}", 2023, "fixed", 0, "uninhabited", 1e9, 1, pop) for pop in (0, None)
        ]
        draws = rng.integers(n, size=(2000, n))
        std_error = (
            (mbps * population)[draws].sum(axis=1) / population[draws].sum(axis=1)
        ).std()
        mean = pytest.approx(np.average(mbps, weights=population))
        expected[f"c{n}"] = (
            n,
            mean,
            pytest.approx(std_error, rel=0.2) if n >= 10 else None,
        )

    errors_df = uncertainty.bootstrap_mean_errors(create_df(spark, rows, PLACED_SCHEMA))
    assert {
        name: row[3:] for name, row in collect_by_key(errors_df, "country").items()
    } == expected
    assert_same_rows(
        errors_df,
        uncertainty.bootstrap_mean_errors(
            create_df(spark, rows[::-1], PLACED_SCHEMA).repartition(3)
        ),
    )


def test_bootstrap_draw_counts_are_poisson_distributed_in_large_group(spark):
    tiles_df = spark.range(20_000).selectExpr(
        "0 AS country", "id", "IF(id = 7, 20000, 0) AS speed"
    )
    means_df = bootstrap_means(
        tiles_df, "speed", {"mean": "1"}, ["country"], ["id"], replicates=1000
    ).where("replicate > 0")
    draws = np.array([round(row.mean) for row in means_df.collect()])
    assert [(draws == count).mean() for count in range(4)] == pytest.approx(
        [0.368, 0.368, 0.184, 0.061], abs=0.05
    )


def test_rank_intervals_distinguish_significant_shifts_from_noise(spark):
    """Weighting always swaps the top two countries, while the bottom two differ only by random noise."""
    rng = random.Random(2)
    names = ["Skewed", "Steady", "Twin", "Other twin"]
    rows = []
    for i in range(200):
        tiles = [
            (200_000, 900, 100) if i % 10 == 0 else (50_000, 1, 100),
            (100_000, 10, 100),
        ]
        tiles += [
            (10_000 + 100 * i, rng.randrange(9, 12), rng.uniform(9, 11))
            for _ in range(2)
        ]
        rows += [
            (names[feature_id], 2023, "fixed", feature_id, str(i), *tile)
            for feature_id, tile in enumerate(tiles)
        ]
    countries_df = boundaries(
        spark, [feature(feature_id, name) for feature_id, name in enumerate(names)]
    )
    intervals_df = uncertainty.bootstrap_rank_intervals(
        create_df(spark, rows, PLACED_SCHEMA), countries_df
    )
    ranks_by_country = collect_by_key(intervals_df.where("region = 'World'"), "country")

    skewed = ranks_by_country["Skewed"]
    tied = ranks_by_country["Twin"]
    assert (skewed.rank_lo, skewed.rank_hi, skewed.rank_w_lo, skewed.rank_w_hi) == (
        1,
        1,
        2,
        2,
    )
    assert (tied.rank_lo, tied.rank_hi, tied.rank_w_lo, tied.rank_w_hi) == (3, 4, 3, 4)
    assert [ranks_by_country[name].shift_is_significant for name in names] == [
        True,
        True,
        False,
        False,
    ]


def test_rank_intervals_cover_every_leaderboard_rank(spark, small_world):
    intervals_df = studies.bootstrap_rank_intervals(spark, small_world)
    assert all(
        (row.shift_is_significant is None) == (row.n_tiles < 10)
        for row in intervals_df.collect()
    )
    covered_df = intervals_df.where(
        "rank BETWEEN rank_lo AND rank_hi AND rank_w BETWEEN rank_w_lo AND rank_w_hi"
    )
    columns = ["region", "year", "d_type", "country", "rank", "rank_w", "rank_shift"]
    assert_same_rows(
        covered_df.select(columns),
        reports.leaderboard(spark, small_world).select(columns),
    )
