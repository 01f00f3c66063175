"""Tile-level year-over-year changes, global ranks and quantile bins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import SLICE
from tilestats.operators import binning
from tilestats.operators.ordering import with_ranks, with_tie_value
from tilestats.operators.ranking import with_previous_year
from tilestats.workspace import materialize

_SPEED_COLUMNS = (*SLICE, "quadkey", "avg_d_kbps")


def tile_yoy_change(tile_years: DataFrame) -> DataFrame:
    """Return each tile's speed and tests with the previous calendar year's values and the ratio of the speeds."""
    speeds = tile_years.selectExpr(*_SPEED_COLUMNS, "tests")
    yoy_tiles = with_previous_year(
        speeds, ["avg_d_kbps", "tests"], ["d_type", "quadkey"]
    )
    return yoy_tiles.selectExpr(
        "*", "try_divide(avg_d_kbps, avg_d_kbps_last) AS speed_ratio"
    )


def tile_speed_ranks(tile_years: DataFrame) -> DataFrame:
    """Compute each tile's ordinal rank, average rank and percentage of the maximum download speed within its slice."""
    speeds = materialize(tile_years.selectExpr(*_SPEED_COLUMNS))
    speeds_with_sort_key = with_tie_value(
        speeds, "avg_d_kbps", SLICE, "_speed"
    ).selectExpr(*_SPEED_COLUMNS, "coalesce(-_speed, double('inf')) AS _slowness")
    slice_extents = F.broadcast(binning.value_extent(speeds, ["avg_d_kbps"], SLICE))
    return (
        with_ranks(speeds_with_sort_key, "_slowness", SLICE, ["quadkey"])
        .join(slice_extents, list(SLICE))
        .selectExpr(
            *_SPEED_COLUMNS,
            "rank_ordinal",
            "IF(avg_d_kbps IS NULL, NULL, rank_average) AS rank_average",
            "try_divide(100 * avg_d_kbps, highest) AS pct_of_max",
        )
    )


def tile_decile_classes(tile_years: DataFrame, bins: int = 10) -> DataFrame:
    """Assign each tile to one of up to ``bins`` exact quantile bins within its slice, and include the bin edges."""
    speeds = materialize(tile_years.selectExpr(*_SPEED_COLUMNS))
    edges = binning.ranked_quantile_edges(
        speeds,
        "avg_d_kbps",
        binning.evenly_spaced_percentiles(bins),
        SLICE,
        ["quadkey"],
    )
    return binning.assign_bins(speeds, "avg_d_kbps", edges, SLICE)
