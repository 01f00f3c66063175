"""Commit history and snapshot diffs for the yearly tiles table.

Layers are immutable, so two snapshots can differ only in the tiles of the layers that they do not share. Those layers
are scanned in full, and their tiles are looked up in the shared ones. The data read by a diff therefore scales with
the updates between the snapshots, not with the size of the table.
"""

from pyspark.sql import DataFrame, SparkSession

from tilestats.defaults import COUNTS, MEANS, MEASURES, SLICE
from tilestats.sources.layers import Layers
from tilestats.sources.versioned import VersionedTable
from tilestats.workspace import materialize

DEFAULT_COMMIT_LIMIT = 50

_TILE_KEYS = [*SLICE, "quadkey"]
_VALUE_COLUMNS = (*MEASURES, "pop_2020")
_COMMIT_SCHEMA = (
    "commit INT, batch STRING, slices ARRAY<STRING>, n_layers INT, is_readable BOOLEAN"
)

# Compaction sums the same values in a different order; the rounding differences must not count as revisions.
_FLOAT_TOLERANCE = 1e-12
_IS_UNCHANGED = " AND ".join(
    [
        *(f"{name} <=> old_{name}" for name in (*COUNTS, "pop_2020")),
        *(
            f"coalesce(abs({name} - old_{name}) <= {_FLOAT_TOLERANCE} * abs({name}), {name} <=> old_{name})"
            for name in MEANS
        ),
    ]
)


def list_commits(
    spark: SparkSession, table: VersionedTable, limit: int = DEFAULT_COMMIT_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` commits, oldest first, reading only the commit files.

    Each row has the commit's ``batch`` name if any, the ``slices`` whose layers changed and the resulting ``n_layers``.
    ``is_readable`` becomes false once a cleanup has removed any of those layers.
    """

    def describe_commit(commit: int) -> tuple:
        snapshot = table.as_of(commit)
        before = snapshot.previous().layers
        after = snapshot.layers
        changed = {*after.apart_from(before).stacks, *before.apart_from(after).stacks}
        return (
            commit,
            snapshot.batch,
            sorted(changed),
            sum(map(len, after.stacks.values())),
            after.are_stored(),
        )

    return spark.createDataFrame(
        list(map(describe_commit, range(max(table.commits - limit, 0), table.commits))),
        _COMMIT_SCHEMA,
    )


def diff_tiles(before: VersionedTable, after: VersionedTable) -> DataFrame:
    """Return the tiles that differ between two snapshots, each with its ``change``: added, removed or revised.

    The measures and ``pop_2020`` come from ``after``, and the columns prefixed with ``old_`` from ``before``. Values
    are null on the side where the tile does not exist.
    """
    old_layers = before.readable().layers
    new_layers = after.readable().layers
    removed_layers = old_layers.apart_from(new_layers)
    added_layers = new_layers.apart_from(old_layers)
    changed_layers = removed_layers.under(added_layers)
    shared_layers = old_layers.apart_from(removed_layers).only(changed_layers.stacks)
    shared_rows = materialize(
        shared_layers.scan_matching(changed_layers.scan().select(_TILE_KEYS))
    )

    def read_tile_values(layers: Layers, prefix: str) -> DataFrame:
        tiles = after.combined(shared_rows.unionByName(layers.scan()))
        return tiles.selectExpr(
            *_TILE_KEYS,
            f"true AS {prefix}present",
            *(f"{name} AS {prefix}{name}" for name in _VALUE_COLUMNS),
        )

    change_type = "CASE WHEN old_present IS NULL THEN 'added' WHEN present IS NULL THEN 'removed' ELSE 'revised' END"
    return (
        read_tile_values(added_layers, "")
        .join(read_tile_values(removed_layers, "old_"), _TILE_KEYS, "full")
        .filter(f"NOT (present <=> old_present AND {_IS_UNCHANGED})")
        .selectExpr(
            *_TILE_KEYS,
            f"{change_type} AS change",
            *_VALUE_COLUMNS,
            *(f"old_{name}" for name in _VALUE_COLUMNS),
        )
    )
