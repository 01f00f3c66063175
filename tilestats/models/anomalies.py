"""Detect anomalous quarterly tile speeds.

Population weighting gives a few tests in a densely populated tile high leverage, so one bad quarter can skew a
country's mean. The expected log speed of each tile-quarter is refined hierarchically from the global level for that
quarter, the regional offset, the other tiles in the town, the tile's other quarters, and the neighbours' deviation
from their own baselines in the same quarter. Each step shrinks the estimate toward a median of *other* rows, more
strongly the more rows there are. As a result, an outlier cannot mask itself, a tile without history or neighbours
falls back to a wider area, and a town-wide change, such as a new network, is not flagged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import QUARTER
from tilestats.functions.windows import over
from tilestats.operators.rollup import filter_valid_quadkeys
from tilestats.workspace import in_bounded_tasks, materialize

# A quarter is flagged when it deviates by at least MIN_SCORE robust standard deviations and a factor of MIN_FACTOR.
MIN_SCORE = 5.0
MIN_FACTOR = 3.0

# Neighbours are tiles in the same town. A town has at most 256 tiles, which bounds the window partitions below.
_TOWN_ZOOM = 9
_REGION_ZOOM = 5

# The row count at which a group's own estimate has the same weight as its prior.
_WORLD_PRIOR_WEIGHT = 10
_REGION_PRIOR_WEIGHT = 3
_SPREAD_PRIOR_WEIGHT = 30

# The median absolute deviation (MAD) of a standard normal distribution.
_MAD_SCALE = 0.6745


def _shrinkage_sql(
    estimate: str, prior: str, sample_size: str, prior_weight: float
) -> str:
    return f"{prior} + ({estimate} - {prior}) * ({sample_size}) / ({sample_size} + {prior_weight})"


def _pooled_medians(
    rows: DataFrame, value: str, by: Sequence[str], prior_weight: float
) -> DataFrame:
    """Compute the ``_median`` of ``value`` per type and ``by``, shrinking small groups toward the type's median."""
    median = F.expr(f"percentile_approx({value}, 0.5)")
    group_medians = rows.groupBy("d_type", *by).agg(
        median.alias("_own"), F.expr(f"count({value}) AS _n")
    )
    type_medians = F.broadcast(rows.groupBy("d_type").agg(median.alias("_pooled")))
    shrunk_median = f"coalesce({_shrinkage_sql('_own', '_pooled', '_n - 1', prior_weight)}, _pooled, 0) AS _median"
    return materialize(
        group_medians.join(type_medians, "d_type").selectExpr(
            "d_type", *by, shrunk_median
        )
    )


def _shrink_to_peer_median(
    rows: DataFrame, start: str, value: str, by: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` by shrinking ``start`` toward the group's leave-one-out median of ``value``.

    With ``n`` peers, the adjustment is capped at ``n * n`` and scaled by ``n / (n + 0.5)``. This limits the influence
    of one or two peers, which may be outliers themselves. For even ``n``, the median is the point nearest to ``start``
    between the two middle values.
    """
    group_window = over(by)
    ranked = rows.selectExpr(
        "*",
        f"row_number() {over(by, [f'{value} NULLS LAST'])} AS _place",
        f"count({value}) {group_window} AS _size",
    )
    # The leave-one-out median depends only on the three middle values of the full group.
    middle_values = ", ".join(
        f"max(IF(_place = _size DIV 2 + {i}, {value}, NULL)) {group_window}"
        for i in range(3)
    )
    with_peers = ranked.selectExpr(
        "*",
        f"array({middle_values}) AS _middle",
        f"_size - int({value} IS NOT NULL) AS _n",
    )
    low, high = (
        f"get(_middle, int({rank} + int({rank} >= _place) - _size DIV 2))"
        for rank in ("(_n + 1) DIV 2", "(_n + 2) DIV 2")
    )
    adjustment = f"least(greatest(least(greatest({start}, {low}), {high}) - {start}, -_n * _n), _n * _n)"
    return with_peers.selectExpr(
        *rows.columns, f"{start} + {adjustment} * _n / (_n + 0.5D) AS {name}"
    )


def _with_residuals(quarters: DataFrame) -> DataFrame:
    """Add each quarter's ``expected_kbps`` and its ``_residual`` in log speed, which is null for a speed of 0."""
    quarter_medians = F.broadcast(
        _pooled_medians(
            quarters, "ln(avg_d_kbps)", ["year", "quarter"], _WORLD_PRIOR_WEIGHT
        )
    )
    levels = quarters.join(quarter_medians, list(QUARTER)).selectExpr(
        "*",
        "ln(avg_d_kbps) - _median AS _level",
        f"left(quadkey, {_TOWN_ZOOM}) AS _town",
        f"left(quadkey, {_REGION_ZOOM}) AS _region",
    )
    region_keys = ["d_type", "_region"]
    town_keys = ["d_type", "_town"]
    tile_keys = [*town_keys, "quadkey"]
    town_quarter_keys = [*town_keys, "year", "quarter"]
    tiles = (
        levels.filter("_level IS NOT NULL")
        .groupBy(*region_keys, "quadkey")
        .agg(F.avg("_level").alias("_level"))
    )
    region_effect = _shrinkage_sql(
        "percentile_approx(_level, 0.5)", "0D", "count(*) - 1", _REGION_PRIOR_WEIGHT
    )
    regions = materialize(
        tiles.groupBy(*region_keys).agg(F.expr(f"{region_effect} AS _regional"))
    )
    # The remaining windows all fall within a town, so they share one shuffle. Each still re-sorts its partition.
    return (
        levels.join(regions, region_keys, "left")
        .transform(in_bounded_tasks, quarters.count(), *town_keys)
        .transform(
            _shrink_to_peer_median,
            "coalesce(_regional, 0)",
            "_level",
            town_quarter_keys,
            "_local",
        )
        .transform(_shrink_to_peer_median, "_local", "_level", tile_keys, "_usual")
        .selectExpr(
            "*",
            "_level - _usual AS _off",
            f"count(_level) {over(tile_keys)} AS _quarters",
        )
        .transform(_shrink_to_peer_median, "0D", "_off", town_quarter_keys, "_shared")
        .selectExpr(
            *quarters.columns,
            f"tests / sum(tests) {over([*tile_keys, 'year'])} AS _share_of_year",
            "exp(_median + _usual + _shared) AS expected_kbps",
            "_off - _shared AS _residual",
            "floor(log2(_quarters + 1)) AS _history_class",
            "floor(log2(tests)) AS _tests_class",
        )
    )


def anomalous_tile_quarters(
    tile_quarters: DataFrame,
    min_score: float = MIN_SCORE,
    min_factor: float = MIN_FACTOR,
) -> DataFrame:
    """Compute an anomaly score for every tile-quarter with tests. The input must include ``pop_2020``.

    ``score`` is a robust z-score against ``expected_kbps``, scaled using tiles with similar test counts and history
    lengths. A speed of 0, which results from missing measurements, is scored as 1 kbps, always flagged, and excluded
    when estimating expected speeds. ``distortion`` is the deviation's contribution to the tile's yearly speed in Mbps,
    times its population. Dividing it by a country's tested population gives the error in that country's weighted mean.
    """
    tested = filter_valid_quadkeys(tile_quarters).filter("tests > 0")
    quarters = materialize(
        tested.selectExpr(*QUARTER, "quadkey", "tests", "pop_2020", "avg_d_kbps")
    )
    residuals = materialize(_with_residuals(quarters))

    peer_keys = ["_tests_class", "_history_class"]
    mad_by_class = F.broadcast(
        _pooled_medians(residuals, "abs(_residual)", peer_keys, _SPREAD_PRIOR_WEIGHT)
    )
    robust_stddev = (
        f"greatest(_median / {_MAD_SCALE}D, ln({min_factor}D) / {min_score}D)"
    )
    return (
        residuals.join(mad_by_class, ["d_type", *peer_keys])
        .selectExpr(
            "*", f"coalesce(_residual, -ln(expected_kbps)) / {robust_stddev} AS score"
        )
        .selectExpr(
            *quarters.columns,
            "expected_kbps",
            "score",
            f"_residual IS NULL OR abs(score) >= {min_score}D AS is_anomalous",
            "(avg_d_kbps - expected_kbps) / 1000 * _share_of_year * coalesce(pop_2020, 0) AS distortion",
        )
    )
