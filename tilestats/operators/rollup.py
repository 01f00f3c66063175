"""Spatial and temporal tile rollups.

Every rollup first computes additive *totals*: tests, devices, and each mean multiplied by its test count. Spark can
partially aggregate these before the shuffle, which avoids skew from hot tiles, and late-arriving rows can be added to
stored totals. Means are computed last.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import COUNTS, MEANS, QUARTER, SLICE, ZOOM, validate_zoom
from tilestats.functions.numeric import total
from tilestats.functions.quadkeys import MAX_ZOOM, is_quadkey, parent_tile
from tilestats.operators.cleaning import coerce_numeric
from tilestats.operators.population import attach_population, clean_population

MEAN_TO_TOTAL_COLUMN = {
    "avg_d_kbps": "total_d_kbps",
    "avg_u_kbps": "total_u_kbps",
    "avg_lat_ms": "total_lat_ms",
}
TOTAL_COLUMNS = (*MEAN_TO_TOTAL_COLUMN.values(), *COUNTS)

# Pyramid input is partitioned by ancestor tile at this zoom. Each block has at most 4,096 tiles per slice.
_PYRAMID_BLOCK_ZOOM = 7


def with_parent_tile(df: DataFrame, zoom: int) -> DataFrame:
    """Replace ``quadkey`` with its ancestor at ``zoom``."""
    return df.withColumn(
        "quadkey", parent_tile("quadkey", validate_zoom(zoom, MAX_ZOOM))
    )


def sum_totals(totals: DataFrame, by: Sequence[str], *extra_aggs: str) -> DataFrame:
    """Sum totals per ``by`` and quadkey. ``extra_aggs`` are additional aliased SQL aggregate expressions."""
    sums = [total(name).alias(name) for name in TOTAL_COLUMNS]
    return totals.groupBy(*by, "quadkey").agg(*sums, *map(F.expr, extra_aggs))


def tile_totals(
    tiles: DataFrame,
    by: Sequence[str],
    *extra_aggs: str,
    zoom: int | None = ZOOM,
    keep_unkeyed: bool = False,
) -> DataFrame:
    """Aggregate raw rows into totals per ``by`` and ancestor tile at ``zoom``, without deduplicating.

    Rows with a null quadkey are dropped, or aggregated under a null key if ``keep_unkeyed`` is set.
    """
    df = coerce_numeric(tiles if keep_unkeyed else tiles.filter("quadkey IS NOT NULL"))
    if zoom is not None:
        df = with_parent_tile(df, zoom)
    weighted_exprs = [
        f"double({mean}) * tests AS {total_col}"
        for mean, total_col in MEAN_TO_TOTAL_COLUMN.items()
    ]
    return sum_totals(df.selectExpr("*", *weighted_exprs), by, *extra_aggs)


def with_means(totals: DataFrame) -> DataFrame:
    """Add test-weighted means computed from the totals. Means are null for tiles with no tests."""
    return totals.selectExpr(
        "*",
        *(
            f"try_divide({total_col}, tests) AS {mean}"
            for mean, total_col in MEAN_TO_TOTAL_COLUMN.items()
        ),
    )


def rollup_zoom(
    tiles: DataFrame,
    zoom: int | None = ZOOM,
    by: Sequence[str] = QUARTER,
    extra_aggs: Sequence[str] = (),
    keep_unkeyed: bool = False,
) -> DataFrame:
    """Compute test-weighted means, summed counts and ``extra_aggs`` per ``by`` and ancestor tile at ``zoom``.

    A row with tests but a null measure biases that mean toward 0, since its tests still count in the denominator.
    """
    columns = [*by, "quadkey", *MEANS, *COUNTS]
    extra_columns = (
        f"* EXCEPT ({', '.join([*columns, *MEAN_TO_TOTAL_COLUMN.values()])})"
    )
    return with_means(
        tile_totals(tiles, by, *extra_aggs, zoom=zoom, keep_unkeyed=keep_unkeyed)
    ).selectExpr(*columns, extra_columns)


def rollup_year(quarters: DataFrame, zoom: int | None = None) -> DataFrame:
    """Aggregate quarters into years, weighted by tests. If ``zoom`` is set, roll up to it in the same shuffle."""
    return rollup_zoom(quarters, zoom, SLICE)


def filter_valid_quadkeys(tiles: DataFrame, zoom: int = ZOOM) -> DataFrame:
    """Keep rolled-up tiles that have a valid quadkey at exactly ``zoom``."""
    # `tests` is never NaN. Referencing it blocks predicate pushdown, which would run the check on every raw row.
    return tiles.filter(is_quadkey("quadkey", zoom) | F.isnan("tests"))


def union_quarters(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union quarters that were read or rolled up separately, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def build_tile_years(
    tiles: DataFrame,
    population: DataFrame,
    zoom: int = ZOOM,
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Build the yearly tile table: means, counts, population and any ``extra_aggs`` per type, year and tile."""
    return attach_population(
        rollup_zoom(tiles, validate_zoom(zoom), SLICE, extra_aggs), population, zoom
    )


def tile_pyramid(
    tiles: DataFrame, population: DataFrame, zooms: Iterable[int]
) -> DataFrame:
    """Build yearly tiles at each zoom level. ``pop_2020`` is a tile's total population, including untested areas."""
    zoom_levels = ", ".join(str(validate_zoom(zoom)) for zoom in sorted(set(zooms)))
    if not zoom_levels:
        raise ValueError("At least one zoom is required")

    def explode_zooms(df: DataFrame) -> DataFrame:
        # Co-locate neighbouring tiles so the exploded rows are partially aggregated before the next shuffle.
        return (
            df.repartition(parent_tile("quadkey", _PYRAMID_BLOCK_ZOOM))
            .selectExpr("*", f"explode(array({zoom_levels})) AS zoom")
            .withColumn("quadkey", parent_tile("quadkey", "zoom"))
        )

    base_totals = filter_valid_quadkeys(tile_totals(tiles, SLICE))
    speeds = with_means(sum_totals(explode_zooms(base_totals), ("zoom", *SLICE)))
    pop_totals = (
        explode_zooms(clean_population(population))
        .groupBy("quadkey")
        .agg(F.expr("sum(pop_2020) AS pop_2020"))
    )
    return speeds.join(pop_totals, "quadkey", "left").selectExpr(
        "zoom", *SLICE, "quadkey", *MEANS, *COUNTS, "pop_2020"
    )
