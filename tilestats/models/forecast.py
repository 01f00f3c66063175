"""Forecast next year's download speed for each tile.

A linear model predicts the change in log speed since the tile's last measurement. It is trained with all earlier years
as targets, using only data from before each target year to avoid leakage. Huber loss keeps every example in the fit
while limiting the influence of outliers.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import YEARS
from tilestats.models.accuracy import Accuracy
from tilestats.workspace import materialize

FORECAST_YEAR = YEARS[-1]

_AREA_ZOOM = 7

# A year with this many tests gets half the weight of a well-tested one. Weights also decay with a one-year half-life.
_HALF_WEIGHT_TESTS = 10

# The loss is quadratic for log-speed errors up to this threshold and linear beyond it.
_HUBER_DELTA = 0.5
_RIDGE_PENALTY = 1e-4

# The fit has converged when an iteration reduces the mean loss by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-4

# Log values are clipped to this bound so that exp() does not overflow.
_MAX_LOG_VALUE = 700

_FEATURES = {
    "_years_ahead": "_target - last_year",
    "_average_age": "_target - _average_year",
    "_pull_to_average": "_pull",
    "_pull_if_thinly_tested": "_pull * (1 - _last_trust)",
    "_pull_of_area": "_area_pull",
}


def _build_examples(tile_years: DataFrame, year: int) -> DataFrame:
    """Build one row per tile and ``_target`` year, with features from earlier years and ``actual_kbps`` if measured."""
    history_filter = "FILTER (WHERE year < _target)"
    reliability = f"tests / (tests + {_HALF_WEIGHT_TESTS})"
    weight = f"{reliability} * pow(0.5D, _target - year)"
    tiles = materialize(
        tile_years.filter(f"avg_d_kbps > 0 AND year <= {year}")
        .repartition("d_type", "quadkey")
        .selectExpr("*", f"explode(sequence(year, {year})) AS _target")
        .groupBy("d_type", "quadkey", "_target")
        .agg(
            F.expr(f"max(year) {history_filter} AS last_year"),
            F.expr(f"max_by(avg_d_kbps, year) {history_filter} AS last_kbps"),
            F.expr(f"max_by({reliability}, year) {history_filter} AS _last_trust"),
            F.expr(
                f"sum({weight} * ln(avg_d_kbps)) {history_filter} / sum({weight}) {history_filter} AS _average"
            ),
            F.expr(
                f"sum({weight} * year) {history_filter} / sum({weight}) {history_filter} AS _average_year"
            ),
            F.expr("max(avg_d_kbps) FILTER (WHERE year = _target) AS actual_kbps"),
        )
        .filter("last_year IS NOT NULL")
    ).selectExpr(
        "*",
        "_average - ln(last_kbps) AS _pull",
        f"substring(quadkey, 1, {_AREA_ZOOM}) AS _area",
    )
    area_keys = ["d_type", "_area", "_target"]
    areas = materialize(
        tiles.groupBy(*area_keys).agg(
            F.expr("sum(_pull) / (count(*) + 2) AS _area_pull")
        )
    )
    return tiles.join(areas, area_keys).selectExpr(
        "*", *(f"double({sql}) AS {name}" for name, sql in _FEATURES.items())
    )


def _fit_log_speed_change(training: DataFrame) -> str:
    """Fit the change in log speed and return it as a SQL expression. An empty training set predicts no change.

    Uses iteratively reweighted least squares, with one aggregation per iteration to compute the normal equations.
    """
    terms = ["1D", *_FEATURES]
    label = "(ln(actual_kbps) - ln(last_kbps))"
    products = ", ".join(
        f"avg(_weight * {left} * {right})"
        for left in terms
        for right in [*terms, label]
    )
    ridge = np.diag([0, *[_RIDGE_PENALTY] * len(_FEATURES)])
    change_sql, prev_loss = "0D", np.inf
    while True:
        weighted = training.selectExpr(
            "*", f"abs({label} - ({change_sql})) AS _error"
        ).selectExpr(
            "*", f"{_HUBER_DELTA}D / greatest(_error, {_HUBER_DELTA}D) AS _weight"
        )
        loss, moments = weighted.selectExpr(
            "avg(_error * _error * _weight * (2 - _weight))", f"array({products})"
        ).first()
        if loss is None or loss >= prev_loss * (1 - _CONVERGENCE_TOLERANCE):
            return change_sql
        equations = np.reshape(moments, (len(terms), -1))
        coefs = np.linalg.solve(equations[:, :-1] + ridge, equations[:, -1])
        change_sql = " + ".join(
            f"{coef}D * {term}" for coef, term in zip(coefs.tolist(), terms)
        )
        prev_loss = loss


def forecast_tile_speeds(tile_years: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return ``forecast_kbps`` in ``year`` for every previously measured tile, with its last and actual speeds."""
    examples = _build_examples(tile_years, year)
    change_sql = _fit_log_speed_change(
        examples.filter(f"_target < {year} AND actual_kbps IS NOT NULL")
    )
    forecast_sql = f"exp(least(greatest(ln(last_kbps) + {change_sql}, -{_MAX_LOG_VALUE}), {_MAX_LOG_VALUE}))"
    return examples.filter(f"_target = {year}").selectExpr(
        "d_type",
        "quadkey",
        "last_year",
        "last_kbps",
        "actual_kbps",
        f"{forecast_sql} AS forecast_kbps",
    )


def forecast_accuracy(forecasts: DataFrame) -> Accuracy:
    """Compute the mean absolute log error of the forecast and of a last-value baseline, on tiles with actuals."""
    errors = (
        f"avg(abs(ln({column} / actual_kbps)))"
        for column in ("forecast_kbps", "last_kbps")
    )
    return Accuracy(*forecasts.selectExpr("count(actual_kbps)", *errors).first())
