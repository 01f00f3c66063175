"""Connected-component labelling and imputation over adjacent tiles.

Iterative self-joins would need one shuffle per hop. Instead, the grid is partitioned into square blocks, whose size
bounds the rows per task regardless of skew, and each block is processed with vectorized array operations. Block
boundaries are handled exactly, either by replicating a halo of tiles or by merging the results of adjacent blocks.

Tiles are adjacent when their columns and rows each differ by at most 1 (8-connectivity). The grid does not wrap at
the antimeridian.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import ZOOM
from tilestats.functions.quadkeys import code_to_quadkey, tile_code
from tilestats.operators.spatial import with_grid_position
from tilestats.workspace import materialize, spread

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block side length in tiles, which limits each group in a task to 262,144 tiles.
BLOCK_SIDE = 512

# Half of the eight directions, so that each adjacent pair is found once.
_FORWARD_OFFSETS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def _adjacent_pairs(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of both tiles in every adjacent pair."""
    stride = 2**32
    positions = block["tile_y"].to_numpy() * stride + block["tile_x"].to_numpy()
    order = np.argsort(positions)
    neighbour_positions = (
        positions[:, None] + [dy * stride + dx for dx, dy in _FORWARD_OFFSETS]
    ).ravel()
    candidate_idx = order[
        np.minimum(
            np.searchsorted(positions[order], neighbour_positions), len(positions) - 1
        )
    ]
    match_idx = np.flatnonzero(positions[candidate_idx] == neighbour_positions)
    return match_idx // len(_FORWARD_OFFSETS), candidate_idx[match_idx]


def _min_connected_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each label to the smallest in its connected component, given edges between ``left`` and ``right`` labels."""
    unique_labels = np.unique(labels)
    left = np.searchsorted(unique_labels, left)
    right = np.searchsorted(unique_labels, right)
    root = np.arange(len(unique_labels))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return unique_labels[root[np.searchsorted(unique_labels, labels)]]


def _replace(table: pa.Table, name: str, values: pa.Array) -> pa.Table:
    return table.set_column(table.schema.get_field_index(name), name, values)


def _label_block(block: pa.Table) -> pa.Table:
    codes = block["_area"].to_numpy()
    left, right = _adjacent_pairs(block)
    return _replace(
        block,
        "_area",
        pa.array(_min_connected_labels(codes, codes[left], codes[right])),
    )


def _merge_across_blocks(links: pa.Table) -> pa.Table:
    labels = links["_area"].to_numpy()
    neighbour_labels = links["_merged"].to_numpy()
    return _replace(
        links,
        "_merged",
        pa.array(_min_connected_labels(labels, labels, neighbour_labels)),
    )


def _apply_per_block(tiles: DataFrame, by: Sequence[str], func) -> DataFrame:
    """Apply a schema-preserving function to each block."""
    keys = [*by, "_block_x", "_block_y"]
    return (
        spread(tiles, *keys)
        .groupBy(*keys)
        .applyInArrow(func, tiles.schema.toNullable())
    )


def with_connected_area(
    tiles: DataFrame, by: Sequence[str], zoom: int = ZOOM, block_side: int = BLOCK_SIDE
) -> DataFrame:
    """Add ``area_id``, the smallest quadkey in each tile's connected component.

    Quadkeys must be valid, at exactly ``zoom`` and unique within a group. Components are labelled within each block,
    then merged across block boundaries. The merge uses only distinct pairs of components that meet at a boundary, so
    its size is limited by the total boundary length: under half a million pairs per group with the defaults.
    """
    block_tiles = (
        with_grid_position(tiles)
        .withColumn("_area", tile_code("quadkey"))
        .selectExpr(
            "*",
            f"tile_x DIV {block_side} AS _block_x",
            f"tile_y DIV {block_side} AS _block_y",
        )
    )
    labelled = materialize(_apply_per_block(block_tiles, by, _label_block))

    border_tiles = labelled.filter(
        f"(tile_x + 1) % {block_side} <= 1 OR (tile_y + 1) % {block_side} <= 1"
    )
    neighbours = ", ".join(
        f"struct(tile_x + {dx} AS tile_x, tile_y + {dy} AS tile_y)"
        for dx, dy in _FORWARD_OFFSETS
    )
    symmetric_pairs = (
        "array(struct(_area, _merged), struct(_merged AS _area, _area AS _merged))"
    )
    links = (
        border_tiles.selectExpr(*by, "_area AS _merged", f"inline(array({neighbours}))")
        .join(border_tiles, [*by, "tile_x", "tile_y"])
        .filter("_area != _merged")
        .selectExpr(*by, f"inline({symmetric_pairs})")
        .distinct()
    )
    merged = (
        links.groupBy(*by)
        .applyInArrow(_merge_across_blocks, links.schema.toNullable())
        .distinct()
    )
    return labelled.join(merged, [*by, "_area"], "left").select(
        *tiles.columns,
        code_to_quadkey("coalesce(_merged, _area)", zoom).alias("area_id"),
    )


def impute_from_neighbours(
    tiles: DataFrame,
    column: str,
    by: Sequence[str],
    max_hops: int,
    block_side: int = BLOCK_SIDE,
) -> DataFrame:
    """Impute nulls in a double ``column`` breadth-first from tiles with known values, and add ``hops``.

    A tile ``hops`` steps from the nearest known value gets the mean of its neighbours that are one hop closer. Tiles
    more than ``max_hops`` away stay null. Quadkeys must be valid, at the same zoom and unique within a group. Values
    depend only on tiles within ``max_hops``, so each block gets a halo of that width and is processed independently.
    """

    def impute_block(block: pa.Table) -> pa.Table:
        left, right = _adjacent_pairs(block)
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        values = block[column].to_numpy().copy()
        hops = np.where(np.isnan(values), -1, 0).astype(np.int32)
        for hop in range(1, max_hops + 1):
            frontier_mask = (hops[src] == hop - 1) & (hops[dst] < 0)
            if not frontier_mask.any():
                break
            targets, target_idx = np.unique(dst[frontier_mask], return_inverse=True)
            values[targets] = np.bincount(
                target_idx, values[src[frontier_mask]]
            ) / np.bincount(target_idx)
            hops[targets] = hop
        imputed = _replace(block, column, pa.array(values, mask=hops < 0))
        return _replace(imputed, "hops", pa.array(hops, mask=hops < 0))

    def explode_nearby_blocks(position: str) -> str:
        low, high = (
            f"floor(({position} {sign} {max_hops}) / {block_side})" for sign in "-+"
        )
        return f"explode(sequence({low}, {high}))"

    replicated = (
        with_grid_position(tiles)
        .withColumn("hops", F.expr("int(NULL)"))
        .selectExpr("*", f"{explode_nearby_blocks('tile_x')} AS _block_x")
        .selectExpr("*", f"{explode_nearby_blocks('tile_y')} AS _block_y")
    )
    return (
        _apply_per_block(replicated, by, impute_block)
        .filter(
            f"_block_x = tile_x DIV {block_side} AND _block_y = tile_y DIV {block_side}"
        )
        .selectExpr(*tiles.columns, "hops")
    )
