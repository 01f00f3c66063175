"""Storage for the yearly tile table and the tile pyramid, as gzip Parquet partitioned by slice (type and year).

Build, merge and streaming jobs all write yearly tiles to one :class:`~tilestats.sources.versioned.VersionedTable`
sorted by quadkey, so :func:`scan_tile_years` can read the output of any of them. The table records which version of the
population data its tiles use, and tracks their source rows in its :mod:`~tilestats.sources.ledger`.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tilestats import schemas
from tilestats.defaults import SLICE, ZOOM, checked_types, checked_years, validate_zoom
from tilestats.filesystem import Folder
from tilestats.operators.population import attach_population, population_edition
from tilestats.operators.rollup import rollup_zoom
from tilestats.operators.slices import filter_slices
from tilestats.sources.ledger import LEDGER_LAYOUT
from tilestats.sources.partitions import (
    cluster_for_write,
    replace_partitions,
    scan_partitions,
)
from tilestats.sources.skipping import BY_QUADKEY
from tilestats.sources.versioned import VersionedTable, latest_commit

Slice = tuple[str, int]

_PYRAMID_KEYS = ("zoom", *SLICE)
_LAYER_MERGE_AGGREGATES = (
    "max(pop_2020) AS pop_2020",
    "max(last_received_at) AS last_received_at",
)


def build_tile_year_rows(
    tiles: DataFrame,
    population: DataFrame,
    zoom: int = ZOOM,
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Aggregate raw rows into yearly tiles with population, ``last_received_at`` and any ``extra_aggs``."""
    last_received_sql = (
        "max(received_at)" if "received_at" in tiles.columns else "timestamp(NULL)"
    )
    yearly_df = rollup_zoom(
        tiles,
        validate_zoom(zoom),
        SLICE,
        [f"{last_received_sql} AS last_received_at", *extra_aggs],
    )
    return attach_population(yearly_df, population, zoom)


def _merge_layers(layers: DataFrame) -> DataFrame:
    return rollup_zoom(layers, None, SLICE, _LAYER_MERGE_AGGREGATES)


def open_tile_years(
    spark: SparkSession, path: str, **required: int | bool
) -> VersionedTable:
    """Open a new or existing table at ``path``. Its ``zoom`` and ``fractional_counts`` must match ``required``."""
    stored = (latest_commit(spark, path) or {}).get("shape", {})
    props = {
        "zoom": stored.get("zoom", ZOOM),
        "fractional_counts": stored.get("fractional_counts", False),
    } | required
    if props["zoom"] != stored.get("zoom", props["zoom"]):
        raise ValueError(
            f"{path} holds tiles of zoom {stored['zoom']}; others need a folder of their own"
        )
    base_schema = (
        schemas.FRACTIONAL_TILE_YEARS
        if props["fractional_counts"]
        else schemas.TILE_YEARS
    )
    schema = f"{base_schema}, last_received_at TIMESTAMP"
    return VersionedTable(
        spark,
        path,
        schema,
        SLICE,
        _merge_layers,
        props,
        "gzip",
        BY_QUADKEY,
        LEDGER_LAYOUT,
    )


def stored_tile_years(
    spark: SparkSession, path: str, **required: int | bool
) -> VersionedTable:
    """Open a table for reading. Unlike :func:`open_tile_years`, this raises if ``path`` does not exist."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(path)
    return open_tile_years(spark, path, **required)


def slice_named(path: str) -> Slice:
    """The slice of a path that begins like ``d_type=fixed/year=2023``."""
    d_type, year = (segment.partition("=")[2] for segment in path.split("/")[:2])
    return d_type, int(year)


def stored_slices(table: VersionedTable) -> dict[Slice, Sequence[str]]:
    """Map each non-empty slice to its layer names, which change whenever its tiles do."""
    return {
        slice_named(partition): versions
        for partition, versions in table.layers.stacks.items()
    }


def build_population_metadata(
    table: VersionedTable, population: DataFrame, replaced_slices: Iterable[Slice] = ()
) -> dict[str, str]:
    """The note of an update that uses ``population``. Tiles of another edition must not outlast it."""
    version = population_edition(population)
    if (
        table.notes.get("population", version) != version
        and stored_slices(table).keys() - replaced_slices
    ):
        raise ValueError(
            f"{table.path} holds another edition of the population; name that one, or restate the table first"
        )
    return {"population": version}


def write_tile_years(
    tile_years: DataFrame,
    path: str,
    slices: Sequence[Slice],
    population: DataFrame,
    zoom: int = ZOOM,
    entries: DataFrame | None = None,
    notes: Mapping | None = None,
) -> set[Slice]:
    """Atomically overwrite ``slices`` with rows from :func:`build_tile_year_rows` and return the non-empty ones.

    ``entries`` replaces the ledger for those slices. Files in all other slices are left untouched.
    """
    is_fractional = dict(tile_years.dtypes)["tests"] == "double"
    table = open_tile_years(
        tile_years.sparkSession, path, zoom=zoom, fractional_counts=is_fractional
    )
    table.commit(
        None,
        tile_years,
        slices,
        entries,
        {**build_population_metadata(table, population, slices), **(notes or {})},
    )
    return stored_slices(table).keys() & slices


def scan_tile_years(
    spark: SparkSession,
    path: str,
    years: str | Iterable[int] | None = None,
    types: str | Iterable[str] | None = None,
    zoom: int | None = None,
    with_arrival: bool = False,
    commit: int | None = None,
) -> DataFrame:
    """Read yearly tiles, optionally filtered by year and type. Missing slices yield no rows.

    If ``zoom`` is given, it must match the table's zoom. ``with_arrival`` includes each tile's ``last_received_at``.
    ``commit`` reads the snapshot as of that commit instead of the latest one.
    """
    table = stored_tile_years(spark, path, **({} if zoom is None else {"zoom": zoom}))
    df = (table if commit is None else table.as_of(commit).readable()).read()
    return filter_slices(
        df if with_arrival else df.drop("last_received_at"), years, types
    )


def replace_population(population: DataFrame, path: str) -> None:
    """Update every stored tile's population from ``population`` in one commit, leaving its measures unchanged."""
    table = stored_tile_years(population.sparkSession, path)
    updated_df = attach_population(
        table.read().drop("pop_2020"), population, table.properties["zoom"]
    )
    table.restate(
        updated_df, build_population_metadata(table, population, stored_slices(table))
    )


def write_pyramid(
    pyramid: DataFrame,
    path: str,
    zooms: Iterable[int],
    years: str | Iterable[int],
    types: str | Iterable[str],
) -> None:
    """Overwrite the pyramid's partitions for the given zooms, years and types."""
    partitions = product(zooms, checked_types(types), checked_years(years))
    replace_partitions(
        cluster_for_write(pyramid, _PYRAMID_KEYS),
        path,
        _PYRAMID_KEYS,
        partitions,
        "gzip",
    )


def scan_pyramid(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored pyramid. Filtering on ``zoom`` prunes the partitions of other levels."""
    return scan_partitions(spark, path, f"zoom INT, {schemas.TILE_YEARS}")
