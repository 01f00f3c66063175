"""Speed bins and legends for country choropleth maps.

Each map is keyed by region, year, connection type and metric. These reports scan the summary several times, so pass a
materialized one.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilestats.defaults import REGION_SLICE
from tilestats.functions.labels import range_label, speed_text
from tilestats.functions.windows import over
from tilestats.operators import binning, regions, slices

MAP_KEYS = (*REGION_SLICE, "metric")

# Percentiles used as bin edges for quantile maps, more closely spaced in the tails.
QUANTILE_PERCENTS = (0, 10, 20, 40, 60, 70, 80, 90, 95, 100)
DECILES = 10

# Common broadband targets in Mbps, used as bin edges.
SPEED_TIERS = (0, 10, 25, 50, 100, 250)

_RANGE_LABEL_FORMAT = "{} to {}"


@dataclass(frozen=True)
class ClassifiedMaps:
    """Feature values and per-map bin edges for all maps that use one classification scheme."""

    kind: str
    values: DataFrame
    edges: DataFrame
    first_bin: int
    label_template: str
    decimals: int = 0

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "label", range_label("lo", "hi", self.label_template, self.decimals)
        )

    def classes(self, with_bounds: bool = False) -> DataFrame:
        """Return one row per map and feature. ``bin`` and ``label`` are null for values that match no bin."""
        binned = binning.assign_bins(
            self.values, "value", self.edges, MAP_KEYS, self.first_bin
        )
        bound_cols = ("lo", "hi") if with_bounds else ()
        return self._labelled(binned).selectExpr(
            *MAP_KEYS, "feature_id", "country", "value", "bin", *bound_cols, "label"
        )

    def legend(self) -> DataFrame:
        """Return one row per map and bin with its bounds, label and feature count, including empty bins."""
        counts = (
            self.classes()
            .groupBy(*MAP_KEYS, "bin")
            .agg(F.expr("count(*) AS n_features"))
        )
        legend = self._labelled(
            binning.bin_legend(self.edges, MAP_KEYS, self.first_bin)
        )
        return legend.join(counts, [*MAP_KEYS, "bin"], "left").selectExpr(
            f"'{self.kind}' AS map_kind",
            *MAP_KEYS,
            "bin",
            "lo",
            "hi",
            "label",
            "coalesce(n_features, 0) AS n_features",
        )


def quantile_map(
    summary: DataFrame,
    boundaries: DataFrame,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
    weighted: bool | None = None,
    dedupe: bool = False,
) -> ClassifiedMaps:
    """Build quantile maps with up to nine bins, numbered from 1, retaining features that have no data.

    When computing the edges, a country with k features in the region has weight k * k, or 1 with ``dedupe``.
    """
    country_window = over(["region", "country"])
    weight_expr = (
        f"int(feature_id = min(feature_id) {country_window})"
        if dedupe
        else f"count(*) {country_window}"
    )
    features = regions.features_by_region(boundaries).selectExpr(
        "*", f"{weight_expr} AS _copies"
    )
    map_features = regions.join_map_features(
        features, slices.filter_min_tests(summary), summary
    )
    values = slices.select_metric(
        slices.filter_slice(map_features, year, d_type, region), weighted
    )
    edges = binning.quantile_edges(
        values, "value", QUANTILE_PERCENTS, MAP_KEYS, "_copies"
    )
    return ClassifiedMaps(
        "quantile", values, edges, first_bin=1, label_template="{}-{} Mbps"
    )


def _summarised_features(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    map_features = regions.attach_regions(
        regions.features_by_region(boundaries), slices.mask_low_sample(summary)
    )
    return map_features.filter("year IS NOT NULL")


def decile_map(
    summary: DataFrame,
    boundaries: DataFrame,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
    dedupe: bool = False,
    classes: int = DECILES,
    decimals: int = 0,
) -> ClassifiedMaps:
    """Build maps with up to ``classes`` equal-frequency bins, numbered from 0, for features that have a summary row.

    Values are masked for countries with too few tests. Edges are computed from one value per feature, or one per
    country with ``dedupe``. Labels use ``decimals`` decimal places.
    """
    if classes < 1 or decimals < 0:
        raise ValueError(
            f"A map needs at least one class and no negative decimals, got {classes} and {decimals}"
        )
    values = slices.select_metric(
        slices.filter_slice(
            _summarised_features(summary, boundaries), year, d_type, region
        )
    )
    binning_input = regions.first_per_country(values, MAP_KEYS) if dedupe else values
    edges = binning.equal_frequency_edges(binning_input, "value", MAP_KEYS, classes)
    return ClassifiedMaps(
        "decile",
        values,
        edges,
        first_bin=0,
        label_template=_RANGE_LABEL_FORMAT,
        decimals=decimals,
    )


def validate_edges(edges: Iterable[float] | None, decimals: int = 0) -> list[float]:
    """Validate that there are at least two finite, strictly increasing bin edges and return them as floats."""
    parsed_edges = [
        math.nan if edge is None else float(edge)
        for edge in (() if edges is None else edges)
    ]
    if len(parsed_edges) < 2 or not all(
        -math.inf < low < high < math.inf for low, high in pairwise(parsed_edges)
    ):
        raise ValueError(
            f"Class edges must be two or more finite numbers in strictly rising order, got {edges}"
        )
    if decimals < 0:
        raise ValueError(f"Labels cannot have {decimals} decimals")
    return parsed_edges


def fixed_scale_map(
    summary: DataFrame, boundaries: DataFrame, edges: Iterable[float], decimals: int = 0
) -> ClassifiedMaps:
    """Bin the same features as :func:`decile_map` using fixed ``edges`` for all maps. Empty bins keep their index."""
    values = slices.select_metric(_summarised_features(summary, boundaries))
    edges_df = (
        values.select(*MAP_KEYS)
        .distinct()
        .withColumn("edges", F.lit(validate_edges(edges, decimals)))
    )
    return ClassifiedMaps(
        "comparable",
        values,
        edges_df,
        first_bin=0,
        label_template=_RANGE_LABEL_FORMAT,
        decimals=decimals,
    )


def fixed_scale_legend(
    spark: SparkSession, edges: Iterable[float], decimals: int = 0
) -> DataFrame:
    """Return the shared fixed-scale legend (``bin``, ``lo``, ``hi``, ``label``) sorted by bin, with ``No data`` last."""
    bins = binning.bin_legend(
        spark.range(1).select(F.lit(validate_edges(edges, decimals)).alias("edges")), ()
    )
    labelled = bins.withColumn(
        "label", range_label("lo", "hi", _RANGE_LABEL_FORMAT, decimals)
    )
    legend = labelled.unionByName(
        spark.sql("SELECT 'No data' AS label"), allowMissingColumns=True
    )
    return legend.coalesce(1).sortWithinPartitions(F.asc_nulls_last("bin"))


def with_speed_text(classes: DataFrame) -> DataFrame:
    """Add the ``speed_text`` column shown in each feature's pop-up."""
    return classes.withColumn("speed_text", speed_text("value"))


def map_legends(
    summary: DataFrame,
    boundaries: DataFrame,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
    classes: int = DECILES,
    decimals: int = 0,
) -> DataFrame:
    """Return the quantile and decile map legends. ``classes`` and ``decimals`` apply only to the decile maps."""
    quantile = quantile_map(summary, boundaries, year, d_type, region)
    decile = decile_map(
        summary, boundaries, year, d_type, region, classes=classes, decimals=decimals
    )
    return quantile.legend().unionByName(decile.legend())


def map_layer(classes: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return one row per feature for rendering, with its geometry and an array of its ``classes`` across all maps."""
    classes_by_feature = classes.groupBy("feature_id").agg(
        F.expr("sort_array(collect_list(struct(*))) AS classes")
    )
    return boundaries.selectExpr("feature_id", "country", "geometry").join(
        classes_by_feature, "feature_id"
    )
