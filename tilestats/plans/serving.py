"""Read-only jobs that serve queries and exports directly from the yearly tile table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tilestats.analysis.extracts import clip_tiles, summarise_areas
from tilestats.analysis.locations import look_up_speeds
from tilestats.defaults import TYPES, YEARS, validate_slices
from tilestats.plans.inputs import Inputs
from tilestats.sources.export import export_slices
from tilestats.sources.tables import Tables
from tilestats.sources.tile_years import stored_tile_years


def export_tile_years(
    spark: SparkSession,
    tile_years: str,
    target: str,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
) -> DataFrame:
    """Export the yearly tile table as plain Parquet by type and year, and return each partition's output path."""
    return export_slices(spark, tile_years, target, validate_slices(years, types))


def look_up_point_speeds(
    spark: SparkSession, tile_years: str, locations: str
) -> DataFrame:
    """Enrich a table of locations with the latest local fixed and mobile speeds."""
    return look_up_speeds(
        spark.read.parquet(locations), stored_tile_years(spark, tile_years)
    )


def _load_areas(
    spark: SparkSession, data_dir: Tables, countries: Sequence[str] | None
) -> DataFrame:
    features_df = Inputs(spark, data_dir).boundaries()
    return (
        features_df
        if countries is None
        else features_df.filter(features_df.country.isin(list(countries)))
    )


def clip_tile_years(
    spark: SparkSession,
    data_dir: Tables,
    tile_years: str,
    countries: Sequence[str] | None = None,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
) -> DataFrame:
    """Return the yearly tiles clipped to the given areas (default: all), reading only the relevant files."""
    table = stored_tile_years(spark, tile_years)
    return clip_tiles(
        _load_areas(spark, data_dir, countries), table, validate_slices(years, types)
    )


def look_up_area_speeds(
    spark: SparkSession,
    data_dir: Tables,
    tile_years: str,
    countries: Sequence[str] | None = None,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
) -> DataFrame:
    """Compute test- and population-weighted means for the given areas (default: all), reading only relevant files."""
    table = stored_tile_years(spark, tile_years)
    return summarise_areas(
        _load_areas(spark, data_dir, countries), table, validate_slices(years, types)
    )
