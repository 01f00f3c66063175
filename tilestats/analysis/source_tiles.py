"""Statistics on raw source rows, using mergeable aggregates that are combined map-side before the shuffle."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import MEANS, MEASURES, QUARTER, SLICE, SOURCE_ZOOM, ZOOM
from tilestats.functions.numeric import total
from tilestats.functions.quadkeys import parent_tile
from tilestats.operators.cleaning import coerce_numeric
from tilestats.operators.ranking import top_n
from tilestats.operators.spatial import index_features, filter_named_features
from tilestats.reports.maps import QUANTILE_PERCENTS
from tilestats.sources.sync import get_latest_versions

# KLL sketch size that keeps the rank error below 0.04% with 99% confidence.
SKETCH_SIZE = 8192

# Each input split builds its own sketches. They are merged into this many groups per slice before the final merge.
_MERGE_GROUPS = 256


def count_rows(
    tiles: DataFrame, group_cols: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Compute ``n_rows`` and total ``tests`` per group, plus any extra SQL aggregates."""
    return tiles.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_rows"),
        total("tests").alias("tests"),
        *map(F.expr, extra_aggs),
    )


def quarter_file_report(file_listing: DataFrame, tiles: DataFrame) -> DataFrame:
    """Report the number of rows and tests read from each expected quarterly file."""
    file_counts = file_listing.join(
        count_rows(tiles, QUARTER), list(QUARTER), "left"
    ).fillna(0, ["n_rows", "tests"])
    return file_counts.selectExpr(*file_listing.columns, "n_rows", "tests")


def approx_map_edges(
    tiles: DataFrame,
    percentiles: Sequence[int] = QUANTILE_PERCENTS,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Estimate quantile bin edges for download, upload and latency per slice, in one pass over the raw rows.

    Uses KLL sketches. Every edge is an observed value, and percentiles 0 and 100 are the exact minimum and maximum.
    """
    sketch_structs = ", ".join(
        f"""struct('{name}' AS measure, count({name}) AS n_values, min({name}) AS _lowest, max({name}) AS _highest,
                   kll_sketch_agg_double(double({name}), {sketch_size}) AS _sketch)"""
        for name in MEANS
    )
    partial_sketches = (
        coerce_numeric(tiles.selectExpr(*SLICE, *MEANS), MEANS)
        .selectExpr("*", f"spark_partition_id() % {_MERGE_GROUPS} AS _group")
        .groupBy(*SLICE, "_group")
        .agg(F.expr(f"array({sketch_structs}) AS _measures"))
        .selectExpr(*SLICE, "inline(_measures)")
        .filter("n_values > 0")
    )
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    merged_sketch_expr = f"kll_merge_agg_double(_sketch, {sketch_size})"
    quantiles = partial_sketches.groupBy("year", "d_type", "measure").agg(
        F.expr("sum(n_values) AS n_values"),
        F.expr("min(_lowest) AS _lowest"),
        F.expr("max(_highest) AS _highest"),
        F.expr(
            f"kll_sketch_get_quantile_double({merged_sketch_expr}, array({probabilities})) AS _edges"
        ),
    )
    edge_expr = (
        "CASE pct WHEN 0 THEN _lowest WHEN 100 THEN _highest ELSE _edges[_index] END"
    )
    return quantiles.selectExpr(
        "*", f"posexplode(array({', '.join(map(str, percentiles))})) AS (_index, pct)"
    ).selectExpr("year", "d_type", "measure", "pct", "n_values", f"{edge_expr} AS edge")


def count_tested_tiles(tiles: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Count the distinct source tiles tested in each country, per year and over ``all`` years.

    A tile at the working zoom contains 64 source tiles, so a 64-bit bitmask records which were tested. Bitmasks are
    mergeable like sketches, but are smaller and give an exact count.
    """
    suffixes = ",".join(map("".join, product("0123", repeat=SOURCE_ZOOM - ZOOM)))
    # Slot 0 marks an invalid suffix. The prefix is validated later, once per tile, in the spatial join.
    bitmasks = (
        tiles.filter("tests > 0")
        .selectExpr(
            "*", f"find_in_set(substring(quadkey, {ZOOM + 1}), '{suffixes}') AS _slot"
        )
        .groupBy("d_type", "year", parent_tile("quadkey", ZOOM).alias("quadkey"))
        .agg(
            F.expr("sum(tests) FILTER (WHERE _slot > 0) AS tests"),
            F.expr(
                "bit_or(shiftleft(1L, _slot - 1)) FILTER (WHERE _slot > 0) AS _seen"
            ),
        )
        .filter("_seen IS NOT NULL")
    )
    yearly_expr = (
        "collect_list(struct(string(year) AS period, tests, bit_count(_seen) AS n))"
    )
    overall_expr = (
        "struct('all' AS period, sum(tests) AS tests, bit_count(bit_or(_seen)) AS n)"
    )
    period_counts = bitmasks.groupBy("d_type", "quadkey").agg(
        F.expr(f"array_append({yearly_expr}, {overall_expr}) AS _periods")
    )
    country_tiles = (
        index_features(filter_named_features(boundaries)).stored().join(period_counts)
    )
    deduplicated = top_n(
        country_tiles, 1, ["d_type", "quadkey", "country"], ["feature_id"]
    )
    return (
        deduplicated.selectExpr("country", "d_type", "inline(_periods)")
        .groupBy("country", "d_type", "period")
        .agg(F.expr("sum(tests) AS tests"), F.expr("sum(n) AS n_fine_tiles"))
    )


def republished_file_changes(file_listing: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Return the tiles added, removed or revised between the latest two versions of each quarterly file.

    A tile is unchanged only if both versions have identical rows for it, compared as strings and counting duplicates.
    """
    latest_versions = get_latest_versions(file_listing, 2)
    republished = latest_versions.join(
        latest_versions.filter("age = 2").selectExpr(*QUARTER),
        list(QUARTER),
        "left_semi",
    )
    row_counts = (
        raw_rows.filter("quadkey IS NOT NULL")
        .join(republished.selectExpr("file_id", *QUARTER, "age"), "file_id")
        .groupBy(*QUARTER, "quadkey", *MEASURES)
        .agg(
            F.expr("count_if(age = 2) AS _before"),
            F.expr("count_if(age = 1) AS _after"),
        )
    )
    change_type_expr = "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'revised' END"
    return (
        row_counts.groupBy(*QUARTER, "quadkey")
        .agg(
            F.expr("sum(_before) AS rows_before"),
            F.expr("sum(_after) AS rows_after"),
            F.expr("bool_or(_before != _after) AS _differs"),
        )
        .filter("_differs")
        .selectExpr(
            *QUARTER,
            "quadkey",
            f"{change_type_expr} AS change",
            "rows_before",
            "rows_after",
        )
    )
