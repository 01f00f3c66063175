"""Input tables and derived datasets shared by the jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tilestats import schemas
from tilestats.defaults import SLICE, ZOOM
from tilestats.operators.geometry import prepare_boundaries
from tilestats.operators.population import attach_population
from tilestats.operators.rollup import build_tile_years, rollup_year, rollup_zoom
from tilestats.operators.spatial import assign_countries
from tilestats.operators.summary import country_summary
from tilestats.sources.boundaries import scan_boundaries
from tilestats.sources.population import scan_population
from tilestats.sources.sync import list_source_folder, scan_source_rows
from tilestats.sources.tables import ChosenTables, Tables, read_table, table_path
from tilestats.sources.tile_years import scan_tile_years
from tilestats.workspace import materialize


@dataclass(frozen=True)
class Inputs:
    """Source and derived tables for a data directory, exposed as lazy DataFrames.

    If ``stored_tile_years`` is set, yearly tiles are read from that path instead of being computed from raw rows.
    """

    spark: SparkSession
    data_dir: Tables
    stored_tile_years: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def tiles(self) -> DataFrame:
        """Read the raw quarterly rows."""
        return self.table("speed_tiles")

    def quarter_files(
        self, source_dir: str | None, storage_type: str
    ) -> tuple[DataFrame, DataFrame]:
        """Read the quarterly file listing and rows from ``source_dir`` if given, otherwise from the input tables."""
        if not source_dir:
            return self.table("tile_files"), self.table("tile_file_rows")
        rows_df = scan_source_rows(
            self.spark, source_dir, schemas.TILE_FILES[storage_type]
        )
        return list_source_folder(self.spark, source_dir), rows_df

    def population(self) -> DataFrame:
        """Read the population per tile."""
        return scan_population(
            self.spark, table_path(self.data_dir, "population_tiles")
        )

    def boundaries(self) -> DataFrame:
        """Return the prepared country boundary features."""
        if isinstance(self.data_dir, ChosenTables) and self.data_dir.boundaries:
            return scan_boundaries(self.spark, self.data_dir.boundaries)
        return prepare_boundaries(self.table("boundaries"))

    def yearly_speeds(self) -> DataFrame:
        """Return yearly tiles without population."""
        if self.stored_tile_years:
            return scan_tile_years(self.spark, self.stored_tile_years, zoom=ZOOM).drop(
                "pop_2020"
            )
        return rollup_year(self.tiles(), ZOOM)

    def measurements(self) -> DataFrame:
        """Return materialized :meth:`yearly_speeds`, keeping unkeyed rows under a null key so no partition is lost."""
        if self.stored_tile_years:
            return self.yearly_speeds()
        yearly_df = rollup_zoom(self.tiles(), ZOOM, SLICE, keep_unkeyed=True)
        return materialize(
            yearly_df.selectExpr(*SLICE, "quadkey", "avg_d_kbps", "tests")
        )

    def tile_years(self, zoom: int | None = ZOOM) -> DataFrame:
        """Return yearly tiles with population. Stored tiles must match ``zoom`` and keep their population unless overridden."""
        if not self.stored_tile_years:
            return build_tile_years(self.tiles(), self.population())
        if isinstance(self.data_dir, ChosenTables) and self.data_dir.population:
            return attach_population(self.yearly_speeds(), self.population())
        return scan_tile_years(self.spark, self.stored_tile_years, zoom=zoom)

    def tile_quarters(self) -> DataFrame:
        """Return quarterly tiles with population."""
        return attach_population(rollup_zoom(self.tiles()), self.population())

    def placed(self) -> DataFrame:
        """Spatially join yearly tiles to the named features that contain them, returning one row per match."""
        return assign_countries(self.tile_years(), self.boundaries())

    def summary(self) -> DataFrame:
        """Compute the summary metrics by country, year and type."""
        return country_summary(self.tile_years(), self.boundaries())
