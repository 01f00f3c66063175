"""Joins and lookups between boundary features, countries and regions.

A country is identified by name and may have multiple features, possibly in different regions. The ``World`` region
includes every feature. When a single feature must represent a country, the first one in the boundary file is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import SLICE, WORLD
from tilestats.operators.geometry import drop_geometry
from tilestats.operators.ranking import top_n
from tilestats.operators.slices import cross_join_slices

DEFAULT_COUNTRY_COUNT = 5


def features_by_region(boundaries: DataFrame) -> DataFrame:
    """Explode each feature's attributes by ``region``: one row for ``World`` and one for its own region, if any."""
    regions = f"array_distinct(array_compact(array('{WORLD}', region_wb)))"
    return drop_geometry(boundaries).selectExpr("*", f"explode({regions}) AS region")


def first_per_country(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row with the lowest ``feature_id`` for each country within each group."""
    first_features = features.groupBy(*by, "country").agg(
        F.expr("min_by(struct(*), feature_id) AS _first")
    )
    return first_features.selectExpr("_first.*")


def attach_regions(features: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join feature attributes to the summary on country. Unmatched features keep one row."""
    return drop_geometry(features).join(summary, "country", "left")


def outer_join_boundaries(boundaries: DataFrame, summary: DataFrame) -> DataFrame:
    """Full outer join features, including their geometry, to the summary on country."""
    return boundaries.join(summary, "country", "full")


def join_map_features(
    features: DataFrame, metrics: DataFrame, slice_source: DataFrame
) -> DataFrame:
    """Cross join features with the slices in ``slice_source``, then left join the country metrics."""
    return cross_join_slices(features, slice_source).join(
        metrics, ["country", *SLICE], "left"
    )


def dimension_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null values of a column within each group."""
    return df.filter(f"{column} IS NOT NULL").selectExpr(*by, column).distinct()


def default_countries(
    features: DataFrame, count: int = DEFAULT_COUNTRY_COUNT
) -> DataFrame:
    """Return the first ``count`` countries per ``region`` in code point order, whether or not they have data."""
    return top_n(
        dimension_values(features, "country", ["region"]),
        count,
        ["region"],
        ["country"],
    )
