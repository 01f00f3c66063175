"""Predict download speeds for inhabited tiles without measurements.

Log speed is modelled as the sum of an intercept per year and type, a linear term in log population, an area effect
and a tile effect. Area effects are nested from a continent down to a town in a single year. Each is the area's mean
residual, shrunk toward its parent area's effect, with stronger shrinkage for areas with fewer measurements.

One tile in four is held out across all years, and its measurements are used only for evaluation.
"""

from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.analysis.coverage import with_measurements
from tilestats.defaults import SLICE
from tilestats.functions.windows import over
from tilestats.models.accuracy import Accuracy
from tilestats.operators.population import filter_inhabited_tiles
from tilestats.workspace import materialize, spread

# Area levels from coarsest to finest, as (zoom, additional partition keys). The coarsest contains at most
# 4,096 towns per slice, which bounds the window partition size.
_CONTINENT_ZOOM, _TOWN_ZOOM = 3, 9
_AREA_LEVELS = (
    (_CONTINENT_ZOOM, ()),
    (5, ()),
    (7, ()),
    (7, ("d_type",)),
    (_TOWN_ZOOM, ("d_type",)),
    (_TOWN_ZOOM, SLICE),
)

# The number of measurements at which an area or tile has the same weight as its parent area.
_PRIOR_ROWS = 3


def _aggregate_by_town(examples: DataFrame) -> DataFrame:
    """Aggregate training rows per town and slice into sufficient statistics for the trend and area effects."""
    return examples.groupBy(*SLICE, "_town").agg(
        F.expr("count(_known) AS n"),
        F.expr("sum(_known) AS speed"),
        F.expr("sum(_size) FILTER (WHERE _known IS NOT NULL) AS size"),
        F.expr("regr_sxy(_known, _size) AS products"),
        F.expr("regr_sxx(_known, _size) AS squares"),
    )


def _fit_trend(town_stats: DataFrame) -> Column:
    """Fit an intercept per slice and a shared slope on ``_size``. The slope uses only within-town variation."""
    sums = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("n", "speed", "size", "products", "squares")
    ]
    slice_stats = town_stats.filter("n > 0").groupBy(*SLICE).agg(*sums).collect()
    if not slice_stats:
        return F.lit(0.0)
    slope = sum(row.products for row in slice_stats) / (
        sum(row.squares for row in slice_stats) + _PRIOR_ROWS
    )
    intercepts = {
        f"{row.d_type} {row.year}": (row.speed - slope * row.size) / row.n
        for row in slice_stats
    }
    intercept_map = F.map_from_arrays(
        F.lit(list(intercepts)), F.lit(list(intercepts.values()))
    )
    intercept = F.coalesce(
        F.try_element_at(intercept_map, F.concat_ws(" ", *SLICE)),
        F.lit(fmean(intercepts.values())),
    )
    return intercept + slope * F.col("_size")


def _area_effects(town_stats: DataFrame, trend: Column) -> DataFrame:
    """Compute the nested area ``_effect`` for every town and slice."""
    with_trend = town_stats.selectExpr("*", "try_divide(size, n) AS _size").withColumn(
        "_trend", trend
    )
    residuals = with_trend.selectExpr("*", "speed - n * _trend AS _sum")
    effect = "0D"
    for zoom, extra_keys in _AREA_LEVELS:
        window = over([f"_area_{zoom}", *extra_keys, f"_area_{_CONTINENT_ZOOM}"])
        effect = f"(coalesce(sum(_sum) {window}, 0) + {_PRIOR_ROWS} * {effect}) / (sum(n) {window} + {_PRIOR_ROWS})"
    prefixes = [
        f"substring(_town, 1, {zoom}) AS _area_{zoom}" for zoom in dict(_AREA_LEVELS)
    ]
    by_continent = spread(
        residuals.selectExpr("*", *prefixes), f"_area_{_CONTINENT_ZOOM}"
    )
    return by_continent.selectExpr(*SLICE, "_town", f"{effect} AS _effect")


def predict_untested_speeds(yearly: DataFrame, population: DataFrame) -> DataFrame:
    """Return ``predicted_kbps`` for every inhabited tile and slice, with its ``split``: train, holdout or untested."""
    split = "CASE WHEN actual_kbps IS NULL THEN 'untested' WHEN endswith(quadkey, '3') THEN 'holdout' ELSE 'train' END"
    inhabited_tiles = materialize(
        with_measurements(filter_inhabited_tiles(population), yearly).selectExpr(
            *SLICE,
            "quadkey",
            "ln(pop_2020) AS _size",
            "IF(avg_d_kbps > 0, avg_d_kbps, NULL) AS actual_kbps",
        )
    )
    examples = inhabited_tiles.selectExpr(
        "*",
        f"{split} AS split",
        f"IF({split} = 'train', ln(actual_kbps), NULL) AS _known",
        f"substring(quadkey, 1, {_TOWN_ZOOM}) AS _town",
    )
    town_stats = materialize(_aggregate_by_town(examples))
    trend = _fit_trend(town_stats)
    residuals = examples.withColumn("_trend", trend).selectExpr(
        "*", "_known - _trend AS _residual"
    )
    window = over(["d_type", "quadkey"])
    tile_effect = f"coalesce(sum(_residual - _effect) {window}, 0) / (count(_residual) {window} + {_PRIOR_ROWS})"
    return residuals.join(
        materialize(_area_effects(town_stats, trend)), [*SLICE, "_town"]
    ).selectExpr(
        *SLICE,
        "quadkey",
        "split",
        "actual_kbps",
        f"exp(_trend + _effect + {tile_effect}) AS predicted_kbps",
    )


def holdout_accuracy(predictions: DataFrame) -> Accuracy:
    """Compute the holdout RMSE in log speed for the model and a baseline that predicts each slice's training mean."""
    holdout_filter = "FILTER (WHERE split = 'holdout')"
    bias = f"avg(ln(actual_kbps)) {holdout_filter} - coalesce(avg(ln(actual_kbps)) FILTER (WHERE split = 'train'), 0)"
    slice_stats = predictions.groupBy(*SLICE).agg(
        F.expr(f"count(*) {holdout_filter} AS n"),
        F.expr(
            f"avg(pow(ln(predicted_kbps / actual_kbps), 2)) {holdout_filter} AS model"
        ),
        F.expr(
            f"var_pop(ln(actual_kbps)) {holdout_filter} + pow({bias}, 2) AS baseline"
        ),
    )
    errors = (
        f"sqrt(try_divide(sum(n * {name}), sum(n)))" for name in ("model", "baseline")
    )
    return Accuracy(*slice_stats.selectExpr("coalesce(sum(n), 0)", *errors).first())
