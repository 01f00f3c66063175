"""Spatial clustering and adaptive aggregation of tiles, independent of administrative boundaries."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import MIN_K_TESTS, SLICE, ZOOM
from tilestats.functions.numeric import total
from tilestats.functions.windows import over
from tilestats.operators import summary
from tilestats.operators.neighbours import with_connected_area
from tilestats.operators.rollup import filter_valid_quadkeys

SLOW_KBPS = 25_000
POOLED_TESTS = 1000 * MIN_K_TESTS

# Roll up six zoom levels per stage, so that a block holds at most 4,096 areas per slice.
_POOLING_STAGES = (ZOOM, 7, 1)

_COUNT_COLUMNS = ("n_tiles", "tests", "population")


def slow_area_clusters(
    tile_years: DataFrame, slow_kbps: float = SLOW_KBPS
) -> DataFrame:
    """Return tile count, tests, population and mean speed per contiguous cluster of tiles below ``slow_kbps``."""
    slow_tiles = filter_valid_quadkeys(tile_years).filter(
        f"avg_d_kbps > 0 AND avg_d_kbps < {slow_kbps}D"
    )
    clustered_tiles = with_connected_area(
        slow_tiles.selectExpr(*SLICE, "quadkey", "avg_d_kbps", "tests", "pop_2020"),
        SLICE,
    )
    return clustered_tiles.groupBy(*SLICE, "area_id").agg(
        F.expr("count(*) AS n_tiles"),
        total("tests").alias("tests"),
        total("pop_2020").alias("population"),
        summary.test_weighted_mean().alias("avg_d_kbps"),
    )


def _roll_up_sparse_areas(
    areas: DataFrame, max_zoom: int, min_zoom: int, min_tests: int
) -> DataFrame:
    """Merge areas with fewer than ``min_tests`` into parent tiles, from ``max_zoom`` to no coarser than ``min_zoom``.

    Areas stay within their ancestor tile at ``min_zoom`` and the window partitions are nested, so all zoom levels
    share one shuffle and one sort. Areas that already meet the threshold each get their own block.
    """
    zooms = range(min_zoom + 1, max_zoom)
    meets_threshold = f"tests >= {min_tests}"
    areas = areas.selectExpr(
        "*",
        f"IF({meets_threshold}, quadkey, NULL) AS _area",
        f"IF({meets_threshold}, quadkey, substring(quadkey, 1, {min_zoom})) AS _block",
        *(f"ascii(substring(quadkey, {zoom}, 1)) AS _digit_{zoom}" for zoom in zooms),
    ).repartition(*SLICE, "_block")
    for zoom in reversed(zooms):
        window = over(
            [*SLICE, "_block", *(f"_digit_{level}" for level in zooms if level <= zoom)]
        )
        parent_meets_threshold = (
            f"sum(IF(_area IS NULL, tests, 0)) {window} >= {min_tests}"
        )
        areas = areas.withColumn(
            "_area",
            F.expr(
                f"coalesce(_area, IF({parent_meets_threshold}, substring(quadkey, 1, {zoom}), NULL))"
            ),
        )
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in (*_COUNT_COLUMNS, "_total_kbps")
    ]
    return (
        areas.groupBy(*SLICE, "_block", F.expr("coalesce(_area, _block) AS quadkey"))
        .agg(*sum_exprs)
        .drop("_block")
    )


def pool_sparse_tiles(
    tile_years: DataFrame, min_tests: int = POOLED_TESTS
) -> DataFrame:
    """Roll up tested tiles into parent tiles until each area has at least ``min_tests`` or reaches zoom 1."""
    areas = filter_valid_quadkeys(tile_years.filter("tests > 0")).selectExpr(
        *SLICE,
        "quadkey",
        "1L AS n_tiles",
        "tests",
        "coalesce(pop_2020, 0) AS population",
        "avg_d_kbps * tests AS _total_kbps",
    )
    for max_zoom, min_zoom in pairwise(_POOLING_STAGES):
        areas = _roll_up_sparse_areas(areas, max_zoom, min_zoom, int(min_tests))
    return areas.selectExpr(
        *SLICE,
        "quadkey",
        "length(quadkey) AS zoom",
        *_COUNT_COLUMNS,
        "_total_kbps / tests AS avg_d_kbps",
    )
