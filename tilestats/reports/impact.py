"""Reports on the impact of population weighting on each country's mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import REGION_SLICE
from tilestats.functions.labels import gap_label
from tilestats.functions.windows import over
from tilestats.operators.binning import HISTOGRAM_BINS, histogram
from tilestats.operators.ranking import rank_ordinal
from tilestats.reports.leaderboards import get_eligible_countries

TOP_DEVIATION_COUNT = 15


def with_weighting_gap(summary: DataFrame) -> DataFrame:
    """Add the absolute (``deviation``) and percentage (``pct_diff``) change in the mean due to population weighting.

    The means are rounded to integer tenths so that floating-point error does not break ties between equal gaps.
    """
    mean_tenths = "rint(avg_d_mbps * 10)"
    weighted_tenths = "rint(avg_d_mbps_w * 10)"
    return summary.selectExpr(
        "*",
        f"abs({weighted_tenths} - {mean_tenths}) / 10 AS deviation",
        f"try_divide(100 * ({weighted_tenths} - {mean_tenths}), {mean_tenths}) AS pct_diff",
    )


def mark_top_deviations(
    gaps: DataFrame, group_cols: Sequence[str], top_n: int = TOP_DEVIATION_COUNT
) -> DataFrame:
    """Add an ``is_top`` flag for the ``top_n`` rows with the largest gap in Mbps in each group."""
    ranked = rank_ordinal(gaps, "deviation", group_cols, name="_place")
    return ranked.selectExpr("* EXCEPT (_place)", f"_place <= {int(top_n)} AS is_top")


def weighting_impact(
    summary: DataFrame,
    boundaries: DataFrame,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Return scatter plot data comparing the two means, with the axis maximum and labels for the largest gaps."""
    gaps = with_weighting_gap(
        get_eligible_countries(summary, boundaries, year, d_type, region)
    )
    labelled = mark_top_deviations(gaps, REGION_SLICE).withColumn(
        "label", F.when(F.col("is_top"), gap_label("country", "pct_diff"))
    )
    return labelled.selectExpr(
        *REGION_SLICE,
        "country",
        "avg_d_mbps AS mbps",
        "avg_d_mbps_w AS mbps_w",
        "deviation",
        "pct_diff",
        "is_top",
        "label",
        f"max(greatest(avg_d_mbps, avg_d_mbps_w)) {over(REGION_SLICE)} AS axis_max",
    )


def weighting_histogram(
    summary: DataFrame,
    boundaries: DataFrame,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Return the country count ``n`` for each bin of the percentage gap. Scans the summary twice."""
    gaps = with_weighting_gap(
        get_eligible_countries(summary, boundaries, year, d_type, region)
    )
    return histogram(gaps, "pct_diff", REGION_SLICE, {"n": "1"}, bins)
