"""Bootstrap estimates of the sampling uncertainty in country means and ranks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import COUNTRY_SLICE, REGION_SLICE
from tilestats.functions.numeric import weighted_mean
from tilestats.functions.windows import over
from tilestats.operators.ranking import weighting_rank_shift
from tilestats.operators.resampling import REPLICATES, bootstrap_means
from tilestats.operators.summary import summarise, to_report_units
from tilestats.reports.leaderboards import get_eligible_countries, compute_rankings
from tilestats.workspace import materialize

# Bootstrap error estimates are unreliable with fewer tiles than this.
MIN_TILES = 10

_MBPS_EXPR = "coalesce(avg_d_kbps, 0) / 1000"
_TILE_KEY_COLUMNS = ("quadkey", "feature_id", "year", "d_type")


def bootstrap_mean_errors(
    country_tiles: DataFrame, replicates: int = REPLICATES, seed: int = 0
) -> DataFrame:
    """Compute each country's population-weighted mean and its bootstrap ``std_error`` over inhabited tiles.

    Replicates that draw fewer tiles have higher variance, so each is weighted by its sample size. This gives the
    standard error for resamples of exactly ``n_tiles``.
    """
    inhabited_tiles = country_tiles.filter("pop_2020 > 0")
    replicate_means = bootstrap_means(
        inhabited_tiles,
        _MBPS_EXPR,
        {"mbps_w": "pop_2020"},
        COUNTRY_SLICE,
        _TILE_KEY_COLUMNS,
        replicates,
        seed,
    )
    window = over(COUNTRY_SLICE)
    deviations = replicate_means.selectExpr(
        "*", "IF(replicate = 0, 0, n_drawn) AS _size"
    ).selectExpr(
        "*",
        f"mbps_w - try_divide(sum(mbps_w * _size) {window}, sum(_size) {window}) AS _off",
    )
    return deviations.groupBy(*COUNTRY_SLICE).agg(
        F.expr("max(n_rows) AS n_tiles"),
        F.expr("max(mbps_w) FILTER (WHERE replicate = 0) AS avg_d_mbps_w"),
        F.when(
            F.max("n_rows") >= MIN_TILES, F.sqrt(weighted_mean("_off * _off", "_size"))
        ).alias("std_error"),
    )


def bootstrap_rank_intervals(
    country_tiles: DataFrame,
    boundaries: DataFrame,
    confidence: float = 0.9,
    replicates: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Compute bootstrap confidence intervals for the test- and population-weighted leaderboard ranks.

    Both means use the same resampled tiles, so the ``rank_shift`` interval is that of a paired difference.
    ``shift_is_significant`` is true when that interval excludes zero, and null when ``n_tiles``, the country's
    inhabited tile count, is below ``MIN_TILES``. Intervals always include the published value. A country falls back to
    its published mean in any replicate where its total sampled weight is zero.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"Confidence must lie between 0 and 1, got {confidence}")
    tiles = materialize(
        country_tiles.selectExpr(
            "country", *_TILE_KEY_COLUMNS, "avg_d_kbps", "tests", "pop_2020"
        )
    )
    country_stats = materialize(
        summarise(tiles, COUNTRY_SLICE, F.expr("count_if(pop_2020 > 0) AS _inhabited"))
    )
    tile_counts = country_stats.selectExpr(*COUNTRY_SLICE, "_inhabited AS n_tiles")
    rankings = compute_rankings(
        get_eligible_countries(to_report_units(country_stats), boundaries)
    )
    leaderboard = materialize(rankings.join(tile_counts, list(COUNTRY_SLICE)))

    weights = {"mbps": "tests", "mbps_w": "pop_2020"}
    replicate_means = bootstrap_means(
        tiles, _MBPS_EXPR, weights, COUNTRY_SLICE, _TILE_KEY_COLUMNS, replicates, seed
    ).filter("replicate > 0")
    published_means = leaderboard.selectExpr(
        "region",
        *COUNTRY_SLICE,
        "feature_id",
        *(f"{name} AS _{name}" for name in weights),
    )
    filled_means = replicate_means.join(
        published_means, list(COUNTRY_SLICE)
    ).withColumns({name: F.coalesce(name, f"_{name}") for name in weights})
    replicate_ranks = weighting_rank_shift(filled_means, [*REGION_SLICE, "replicate"])

    rank_cols = ("rank", "rank_w", "rank_shift")
    tail_prob = (1 - confidence) / 2
    key_cols = [*REGION_SLICE, "country"]
    intervals = replicate_ranks.groupBy(*key_cols).agg(
        *(
            F.expr(
                f"percentile({name}, array({tail_prob}D, {1 - tail_prob}D)) AS _{name}"
            )
            for name in rank_cols
        )
    )
    interval_exprs = [
        expr
        for name in rank_cols
        for expr in (
            name,
            f"least(int(floor(_{name}[0])), {name}) AS {name}_lo",
            f"greatest(int(ceil(_{name}[1])), {name}) AS {name}_hi",
        )
    ]
    is_significant = (
        f"IF(n_tiles < {MIN_TILES}, NULL, rank_shift_lo > 0 OR rank_shift_hi < 0)"
    )
    return (
        leaderboard.join(intervals, key_cols)
        .selectExpr(*key_cols, "n_tiles", "mbps", "mbps_w", *interval_exprs)
        .selectExpr("*", f"{is_significant} AS shift_is_significant")
    )
