"""Speed distributions per country, and decomposition of the gap between test- and population-weighted means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import COUNTRY_SLICE
from tilestats.functions.numeric import total
from tilestats.operators import summary
from tilestats.operators.binning import HISTOGRAM_BINS, histogram
from tilestats.operators.ordering import with_running_total
from tilestats.operators.ranking import top_n
from tilestats.workspace import materialize

LISTED_TILES = 15


def tile_speed_histogram(
    country_tiles: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Aggregate tile count, tests and population into equal-width download speed bins per country and slice."""
    measured_tiles = country_tiles.filter("avg_d_kbps IS NOT NULL").selectExpr(
        *COUNTRY_SLICE, "avg_d_kbps", "tests", "pop_2020"
    )
    sum_exprs = {"n_tiles": "1", "tests": "tests", "population": "pop_2020"}
    return histogram(
        materialize(measured_tiles), "avg_d_kbps", COUNTRY_SLICE, sum_exprs, bins
    )


def gap_contributions(country_tiles: DataFrame) -> DataFrame:
    """Compute each tile's ``contribution`` to its country's gap: population-weighted minus test-weighted mean.

    The contribution is positive when a tile's population share exceeds its test share and it is faster than the mean,
    or when both are reversed. The contributions within a country and slice sum to its gap.
    """
    tiles = materialize(
        country_tiles.groupBy(*COUNTRY_SLICE, "quadkey").agg(
            F.expr("coalesce(max(avg_d_kbps) / 1000, 0) AS mbps"),
            total("tests").alias("tests"),
            total("pop_2020").alias("pop_2020"),
        )
    )
    country_stats = tiles.groupBy(*COUNTRY_SLICE).agg(
        F.expr("sum(tests) AS _tests"),
        F.expr("sum(pop_2020) AS _residents"),
        summary.test_weighted_mean("mbps").alias("_mean"),
    )
    contribution_expr = "(pop_share - test_share) * (mbps - _mean)"
    return (
        tiles.join(
            materialize(country_stats.filter("_tests > 0 AND _residents > 0")),
            list(COUNTRY_SLICE),
        )
        .selectExpr(
            "*", "tests / _tests AS test_share", "pop_2020 / _residents AS pop_share"
        )
        .selectExpr(
            *COUNTRY_SLICE,
            "quadkey",
            "mbps",
            "test_share",
            "pop_share",
            f"IF(abs({contribution_expr}) < 1e-9, 0D, {contribution_expr}) AS contribution",
        )
    )


def weighting_gap_drivers(
    country_tiles: DataFrame, limit: int = LISTED_TILES
) -> DataFrame:
    """Return the top ``limit`` tiles per country and slice by absolute contribution to the weighting gap."""
    return top_n(
        gap_contributions(country_tiles),
        limit,
        COUNTRY_SLICE,
        ["abs(contribution) DESC", "quadkey"],
    )


def _with_cumulative_population(country_tiles: DataFrame) -> DataFrame:
    """Return measured, inhabited tiles with a ``running`` population total per country and slice, slowest first."""
    tiles = country_tiles.filter("avg_d_kbps IS NOT NULL AND pop_2020 > 0").selectExpr(
        *COUNTRY_SLICE, "avg_d_kbps / 1000 AS mbps", "quadkey", "pop_2020"
    )
    return with_running_total(
        materialize(tiles), "pop_2020", COUNTRY_SLICE, ["mbps", "quadkey"]
    )


def resident_speed_quantiles(
    country_tiles: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute population-weighted speed percentiles per country and slice, as ``p<n>_mbps``.

    Each is the lowest tile speed at which the cumulative population share reaches that percentile.
    """
    quantile_exprs = [
        F.expr(
            f"min(mbps) FILTER (WHERE running / group_total > {percentile} / 100 - 1e-12) AS p{percentile}_mbps"
        )
        for percentile in percentiles
    ]
    return (
        _with_cumulative_population(country_tiles)
        .groupBy(*COUNTRY_SLICE)
        .agg(total("pop_2020").alias("population"), *quantile_exprs)
    )


def speed_inequality(country_tiles: DataFrame) -> DataFrame:
    """Compute the population-weighted Gini coefficient of download speed per country and slice.

    With tiles sorted by speed, each speed is added once per resident below it and subtracted once per resident above
    it. This gives the mean pairwise difference without a self-join.
    """
    below_minus_above = "(running - pop_2020) - (group_total - running)"
    gini_expr = f"try_divide(sum(pop_2020 * mbps * ({below_minus_above})), sum(pop_2020) * sum(pop_2020 * mbps))"
    return (
        _with_cumulative_population(country_tiles)
        .groupBy(*COUNTRY_SLICE)
        .agg(
            F.expr("count(*) AS n_tiles"),
            summary.population_weighted_mean("mbps").alias("mean_mbps"),
            F.expr(f"IF({gini_expr} < 1e-9, 0D, {gini_expr}) AS gini"),
        )
    )


def speed_population_regression(country_tiles: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log speed on log population per country and slice.

    The fit is null unless there are at least three distinct tiles and two distinct population values. If all speeds
    are equal, the slope is 0 and ``r_squared`` is null.
    """
    regression_args = "ln(avg_d_kbps), ln(pop_2020)"
    fits = (
        country_tiles.filter("avg_d_kbps > 0 AND pop_2020 > 0")
        .groupBy(*COUNTRY_SLICE)
        .agg(
            F.expr("count(*) AS n_tiles"),
            F.expr(
                "count(DISTINCT quadkey) >= 3 AND min(pop_2020) < max(pop_2020) AS _defined"
            ),
            F.expr("max(avg_d_kbps) <= min(avg_d_kbps) * (1 + 1e-14) AS _flat"),
            F.expr(f"regr_slope({regression_args}) AS _slope"),
            F.expr(f"regr_intercept({regression_args}) AS _intercept"),
            F.expr(f"regr_r2({regression_args}) AS _r_squared"),
        )
    )
    return fits.selectExpr(
        *COUNTRY_SLICE,
        "n_tiles",
        "IF(_defined, IF(_flat, 0D, _slope), NULL) AS slope",
        "IF(_defined, _intercept, NULL) AS intercept",
        "IF(_defined AND NOT _flat, _r_squared, NULL) AS r_squared",
    )
