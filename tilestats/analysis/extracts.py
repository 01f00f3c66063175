"""Extract stored tiles for areas of interest, such as one country or an operator's service areas.

Geometries are first converted to quadkey ranges, so the cost scales with the areas rather than the table size.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tilestats.defaults import SLICE
from tilestats.operators.cover import covering_ranges
from tilestats.operators.spatial import filter_named_features, assign_countries
from tilestats.operators.summary import country_summary
from tilestats.sources.partitions import partition_name
from tilestats.sources.skipping import BY_QUADKEY, merge_ranges_by_cell
from tilestats.sources.tile_years import Slice
from tilestats.sources.versioned import VersionedTable


def _read_candidate_tiles(
    boundaries: DataFrame, table: VersionedTable, slices: Iterable[Slice]
) -> DataFrame:
    """Read a superset of the current tiles whose corner lies in a named feature.

    Files that cannot contain a matching tile are skipped. False positives may therefore be missing values from some
    layers, and must be removed with a spatial join.
    """
    key_ranges = merge_ranges_by_cell(
        covering_ranges(filter_named_features(boundaries), table.properties["zoom"]),
        BY_QUADKEY,
    )
    rows = table.layers.scan_spans(
        {
            partition_name(SLICE, slice_key): key_ranges
            for slice_key in slices
            if key_ranges
        }
    )
    return table.combined(rows).drop("last_received_at")


def clip_tiles(
    boundaries: DataFrame, table: VersionedTable, slices: Iterable[Slice]
) -> DataFrame:
    """Return yearly tiles with ``feature_id`` and ``country``, one row per named feature containing the tile corner."""
    return assign_countries(
        _read_candidate_tiles(boundaries, table, slices), boundaries
    )


def summarise_areas(
    boundaries: DataFrame, table: VersionedTable, slices: Iterable[Slice]
) -> DataFrame:
    """Compute the country summary metrics for the given features."""
    return country_summary(_read_candidate_tiles(boundaries, table, slices), boundaries)
