"""Validate the models against direct solutions, synthetic ground truth and holdout data."""

import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, shared_tables_dir
from tests.rows import (
    collect_by_key,
    create_df,
    quadkey,
    speed_row,
    speed_tiles,
    write_tables,
)
from tilestats import schemas, workspace
from tilestats.defaults import MEANS, ZOOM
from tilestats.models import anomalies, forecast, prediction, profiles, speed_index
from tilestats.operators.population import attach_population
from tilestats.operators.rollup import rollup_year, rollup_zoom
from tilestats.plans import modelling, studies
from tilestats.plans.inputs import Inputs


@pytest.mark.usefixtures("many_tasks")
def test_speed_index_matches_least_squares_with_tile_fixed_effects(spark, small_world):
    tiles_pdf = Inputs(spark, small_world).tiles().toArrow().to_pandas()
    tiles_pdf = tiles_pdf[
        tiles_pdf.quadkey.notna()
        & (tiles_pdf.tests > 0)
        & (tiles_pdf.avg_d_kbps > 0)
        & np.isfinite(tiles_pdf.avg_d_kbps)
    ]
    index_rows = (
        modelling.mix_adjusted_speed_index(spark, small_world)
        .orderBy("year", "quarter")
        .collect()
    )
    for d_type, group_pdf in tiles_pdf.groupby("d_type"):
        quarter_dummies = pd.get_dummies(4 * group_pdf.year + group_pdf.quarter)
        design_matrix = np.hstack(
            [quarter_dummies.iloc[:, 1:], pd.get_dummies(group_pdf.quadkey.str[:13])]
        )
        sqrt_weights = np.sqrt(group_pdf.tests.to_numpy())
        effects = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None],
            np.log(group_pdf.avg_d_kbps) * sqrt_weights,
            rcond=None,
        )[0]
        actual = [row for row in index_rows if row.d_type == d_type]
        assert [row.speed_index for row in actual] == pytest.approx(
            [100, *100 * np.exp(effects[: len(actual) - 1])]
        )
        assert [row.n_rows for row in actual] == list(quarter_dummies.sum())


def test_speed_index_links_only_quarters_connected_by_shared_tiles(spark):
    observations = [
        ("0", 10, 1),
        ("0", 20, 2),
        ("1", 500, 2),
        ("1", 1500, 3),
        ("2", 7, 4),
    ]
    rows = [
        speed_row(key, kbps, 1, quarter=quarter) for key, kbps, quarter in observations
    ] + [speed_row("2", 7, 1, "mobile")]
    index_df = speed_index.mix_adjusted_speed_index(speed_tiles(spark, rows)).orderBy(
        "d_type", "quarter"
    )
    assert [row.speed_index for row in index_df.collect()] == pytest.approx(
        [100, 200, 600, None, 100]
    )


@pytest.fixture(scope="module", params=["planted", "sf0.01"])
def learnable_tables(request, tmp_path_factory):
    """Provide tables with a learnable signal. Synthetic speeds vary by town and rise with population and year."""
    if request.param != "planted":
        return shared_tables_dir(request.param)
    rng = random.Random(6)
    rows = []
    population_rows = []
    for town in range(30):
        base_kbps = rng.lognormvariate(9, 1)
        for i in range(16):
            key, population = quadkey(
                256 * town + i % 4, 64 * town + i // 4
            ), rng.lognormvariate(5, 1)
            population_rows.append(
                (
                    key,
                    (
                        rng.choice([None, 0, math.nan])
                        if rng.random() < 0.05
                        else population
                    ),
                )
            )
            for year in rng.sample(range(2019, 2025), 5):
                kbps = (
                    base_kbps
                    * population**0.2
                    * 1.3 ** (year - 2019)
                    * rng.lognormvariate(0, 0.2)
                )
                rows.append(
                    speed_row(
                        key + "000",
                        kbps if rng.random() < 0.95 else None,
                        rng.randrange(30),
                        year=year,
                    )
                )
    rows += [speed_row(key, 1e9, 1, "mobile") for key in (None, "", "x")]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        speed_tiles=rows,
        population_tiles=population_rows,
    )


def test_predictions_beat_slice_mean_baseline_on_holdout(
    spark, learnable_tables, tmp_path
):
    result_df = modelling.predict_untested_speeds(
        spark, learnable_tables, str(tmp_path / "out")
    )
    result_pdf = result_df.toArrow().to_pandas()
    log_actual = np.log(result_pdf.actual_kbps)
    baseline = (
        log_actual.where(result_pdf.split == "train")
        .groupby([result_pdf.d_type, result_pdf.year])
        .transform("mean")
    )
    is_holdout = result_pdf.split == "holdout"
    model_error, baseline_error = (
        math.sqrt(((log_predicted - log_actual)[is_holdout] ** 2).mean())
        for log_predicted in (np.log(result_pdf.predicted_kbps), baseline)
    )
    assert model_error < 0.75 * baseline_error
    assert json.loads(
        (tmp_path / "out" / modelling.ACCURACY_FILE).read_text()
    ) == pytest.approx(
        {
            "n_rows": is_holdout.sum(),
            "model_error": model_error,
            "baseline_error": baseline_error,
        }
    )


def test_holdout_measurements_do_not_leak_into_predictions(spark, small_world):
    inputs = Inputs(spark, small_world)
    altered_df = inputs.tiles().withColumn(
        "avg_d_kbps", F.expr("IF(substring(quadkey, 13, 1) = '3', 0, avg_d_kbps)")
    )
    original_predictions, altered_predictions = (
        prediction.predict_untested_speeds(yearly_df, inputs.population())
        .drop("split", "actual_kbps")
        .toArrow()
        for yearly_df in (inputs.measurements(), rollup_year(altered_df, ZOOM))
    )
    assert_same_rows(original_predictions, altered_predictions)
    assert all(
        0 < kbps < math.inf
        for kbps in original_predictions["predicted_kbps"].to_pylist()
    )


def test_forecasts_beat_last_value_baseline(spark, learnable_tables, tmp_path):
    result_pdf = (
        modelling.forecast_tile_speeds(spark, learnable_tables, str(tmp_path / "out"))
        .toArrow()
        .to_pandas()
    )
    model_error, baseline_error = (
        np.log(predicted / result_pdf.actual_kbps).abs().mean()
        for predicted in (result_pdf.forecast_kbps, result_pdf.last_kbps)
    )
    assert model_error < 0.9 * baseline_error
    assert json.loads(
        (tmp_path / "out" / modelling.ACCURACY_FILE).read_text()
    ) == pytest.approx(
        {
            "n_rows": result_pdf.actual_kbps.count(),
            "model_error": model_error,
            "baseline_error": baseline_error,
        }
    )


def test_target_year_does_not_leak_into_forecast(spark, small_world):
    yearly_df = Inputs(spark, small_world).yearly_speeds()
    with_target_df, without_target_df = (
        forecast.forecast_tile_speeds(input_df).drop("actual_kbps")
        for input_df in (yearly_df, yearly_df.where("year < 2024"))
    )
    assert_same_rows(with_target_df, without_target_df)

    history_pdf = (
        yearly_df.where("year < 2024 AND avg_d_kbps > 0")
        .toArrow()
        .to_pandas()
        .sort_values("year")
    )
    latest = {
        (row.d_type, row.quadkey): (row.year, row.avg_d_kbps)
        for row in history_pdf.itertuples()
    }
    assert {
        key: (row.last_year, row.last_kbps)
        for key, row in collect_by_key(with_target_df, "d_type", "quadkey").items()
    } == latest


@pytest.mark.parametrize(
    ("history", "expected"), [({2020: 100}, 100), ({2022: 100, 2023: 200}, 400)]
)
def test_forecast_with_minimal_history(spark, history, expected):
    tiles_df = speed_tiles(
        spark, [speed_row("0", kbps, 5, year=year) for year, kbps in history.items()]
    )
    assert forecast.forecast_tile_speeds(
        rollup_year(tiles_df)
    ).first().forecast_kbps == pytest.approx(expected)


def test_forecast_is_stable_when_training_tiles_have_one_prior_year(spark):
    rng, rows = random.Random(8), []
    for i in range(200):
        kbps = rng.lognormvariate(9, 1)
        rows += [
            speed_row(
                quadkey(i, 9 * i),
                kbps * rng.uniform(0.8, 1.25),
                rng.randrange(1, 99),
                year=year,
            )
            for year in (2022, 2023)
        ]
    forecasts = forecast.forecast_tile_speeds(
        rollup_year(speed_tiles(spark, rows))
    ).collect()
    assert all(0.8 < row.forecast_kbps / row.last_kbps < 1.25 for row in forecasts)


def test_forecast_trains_on_earliest_years_and_is_not_capped(spark):
    history = {2019: 10, 2020: 200}
    early_rows = [
        speed_row(quadkey(i, 0), kbps, 5, year=year)
        for i in range(20)
        for year, kbps in history.items()
    ]
    outlier_rows = [
        speed_row("1", 10, 5, year=2019),
        speed_row("1", 1e30, 5, year=2020),
    ]
    tiles_df = rollup_year(
        speed_tiles(
            spark, [*early_rows, *outlier_rows, speed_row("2", 50, 5, year=2023)]
        )
    )
    assert collect_by_key(forecast.forecast_tile_speeds(tiles_df), "quadkey")[
        "2"
    ].forecast_kbps == pytest.approx(1000, rel=0.05)


def test_clustering_raises_when_not_converged(spark, small_world):
    with pytest.raises(RuntimeError, match="not settled"):
        profiles.tile_profile_clusters(
            Inputs(spark, small_world).yearly_speeds(), max_steps=1
        )


def test_clusters_converge_are_ordered_and_beat_quantile_bins(spark, small_world):
    clusters_pdf = (
        modelling.tile_profile_clusters(spark, small_world).toArrow().to_pandas()
    )
    log_features = np.log(clusters_pdf[list(MEANS)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(clusters_pdf.cluster).mean()
    nearest_cluster = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert list(centroids.index) == list(range(6))
    assert centroids.avg_d_kbps.is_monotonic_increasing
    assert (nearest_cluster == clusters_pdf.cluster).mean() >= 0.98
    assert compute_inertia(clusters_pdf.cluster) <= compute_inertia(
        pd.qcut(clusters_pdf.avg_d_kbps.rank(method="first"), 6, labels=False)
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_no_empty_clusters_when_one_point_dominates(spark, distinct):
    rows = [
        speed_row(quadkey(i, 0), 100, 1, up=10.0 * (i + 1 if i < distinct else 1))
        for i in range(300)
    ]
    clusters_df = profiles.tile_profile_clusters(rollup_year(speed_tiles(spark, rows)))
    assert {row.cluster for row in clusters_df.collect()} == set(range(distinct))


def test_flags_injected_anomalies_but_not_town_wide_upgrade(spark):
    rng, rows = random.Random(5), []
    keys = {
        (town, i): quadkey(64 * town + i % 4, i // 4)
        for town in range(10)
        for i in range(12)
    }
    anomaly_factors = {(keys[1, 3], 2021, 2): 30, (keys[2, 5], 2023, 4): 1 / 30}
    for (town, _), key in keys.items():
        base_kbps = 5000 * (town + 1) * rng.lognormvariate(0, 0.3)
        for year, quarter in (
            (year, quarter) for year in range(2020, 2024) for quarter in (1, 2, 3, 4)
        ):
            factor = anomaly_factors.get(
                (key, year, quarter), 8 if town == 0 and year == 2023 else 1
            )
            kbps = (
                base_kbps * 1.2 ** (year - 2020) * factor * rng.lognormvariate(0, 0.15)
            )
            rows.append(
                speed_row(key, kbps, rng.randrange(1, 40), year=year, quarter=quarter)
            )
    new_tile_key = quadkey(64 * 3 + 9, 9)
    rows += [
        speed_row(new_tile_key, 3e6, 2),
        speed_row("bad key", 1e9, 1),
        speed_row(keys[4, 0], 0, 5, year=2019),
    ]

    population_df = create_df(
        spark, [(key, 1000) for key in keys.values()], schemas.POPULATION
    )
    scored_df = anomalies.anomalous_tile_quarters(
        attach_population(rollup_zoom(speed_tiles(spark, rows)), population_df)
    )
    flagged = collect_by_key(
        scored_df.where("is_anomalous"), "quadkey", "year", "quarter"
    )
    assert flagged.keys() == {
        *anomaly_factors,
        (new_tile_key, 2023, 1),
        (keys[4, 0], 2019, 1),
    }
    assert flagged[keys[4, 0], 2019, 1].distortion == pytest.approx(
        -flagged[keys[4, 0], 2019, 1].expected_kbps
    )
    for key, factor in anomaly_factors.items():
        assert flagged[key].avg_d_kbps / flagged[key].expected_kbps == pytest.approx(
            factor, rel=0.5
        )
        assert (flagged[key].distortion > 0) == (factor > 1)


def test_anomaly_scoring_bounds_rows_per_task(spark, monkeypatch):
    keys = [quadkey(16 * town, 0) for town in range(500)]
    rows = [
        speed_row(key, 900.0 * quarter + i, 5, quarter=quarter)
        for i, key in enumerate(keys)
        for quarter in (1, 2)
    ]
    quarterly_df = workspace.materialize(rollup_zoom(speed_tiles(spark, rows)))
    expected = anomalies._with_residuals(quarterly_df).toArrow()
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 25, raising=False)
    residuals = (
        anomalies._with_residuals(quarterly_df)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert np.bincount(residuals["task"]).max() <= 75
    assert_same_rows(residuals.drop_columns("task"), expected)


@pytest.mark.parametrize("usual_quarters", [1, 2, 3])
def test_flags_spike_in_tile_without_neighbours(spark, usual_quarters):
    key = quadkey(5, 5)
    rows = [
        speed_row(key, 20_000, 9, quarter=quarter + 1)
        for quarter in range(usual_quarters)
    ]
    quarterly_df = rollup_zoom(
        speed_tiles(spark, [*rows, speed_row(key, 2e9, 9, quarter=4)])
    )
    population_df = create_df(spark, [(key, 1e6)], schemas.POPULATION)
    scored_df = anomalies.anomalous_tile_quarters(
        attach_population(quarterly_df, population_df)
    )
    (spike,) = scored_df.where("is_anomalous").collect()
    assert (spike.quarter, spike.expected_kbps) == (4, pytest.approx(20_000))


@pytest.mark.parametrize(
    "job",
    [
        modelling.mix_adjusted_speed_index,
        modelling.predict_untested_speeds,
        modelling.forecast_tile_speeds,
        modelling.tile_profile_clusters,
        modelling.anomalous_tile_quarters,
        studies.approx_map_edges,
        studies.sample_tiles_by_population,
        studies.bootstrap_mean_errors,
        studies.bootstrap_rank_intervals,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
