"""Tiled vector comparison: a group of any size is split into *comparison groups* of one or two bounded tiles.

The nodes of a group may have a cluster label, ``kin``. Nodes in the same cluster are never compared, because their
links are already known or are counted elsewhere.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import dense_ranks
from tilestats.llm.neighbour_lists import ENTRY_DTYPE, ListCapacity, select_top_entries
from tilestats.llm.texts import binary_array
from tilestats.llm.vectors import group_by_dimension, cosine_similarity_matrix
from tilestats.workspace import Store

_MAX_COMBINED_ENTRIES = 1 << 19


def build_comparison_groups(
    points: DataFrame,
    groups: DataFrame,
    tile_size: int,
    store: Store,
    every_pair: bool = False,
) -> DataFrame:
    """Return the ``members`` of each comparison group, given ``groups`` with a ``node``, ``group`` and ``kin`` per row.

    Each group is split into tiles of about ``tile_size`` nodes. Its ``host`` cluster is the one whose label equals the
    group id, or else the largest. The host gets the last tiles, which are compared only with the non-host (*open*) tiles
    before them. An open tile is also compared with itself, and with the other open tiles only if ``every_pair`` is set.
    Of the host tiles, only the first is flagged ``offered``, which makes its nodes eligible as below-threshold neighbours.
    """
    host_priority = F.expr("members + shiftleft(bigint(kin <=> group), 60)")
    tile_counts = (
        groups.groupBy("group", "kin")
        .agg(F.count("*").alias("nodes"), F.count("kin").alias("members"))
        .groupBy("group")
        .agg(
            F.max_by("kin", host_priority).alias("host"),
            F.ceil(F.max_by("members", host_priority) / tile_size).alias("host_tiles"),
            F.ceil(
                (F.sum("nodes") - F.max_by("members", host_priority)) / tile_size
            ).alias("open_tiles"),
        )
    )
    tile_expr = "IF(kin = host, open_tiles + pmod(xxhash64(node), host_tiles), pmod(xxhash64(node, group), open_tiles))"
    all_tiles = "sequence(0, open_tiles + host_tiles - 1)"
    self_and_host_tiles = "array_append(slice(sequence(open_tiles - 1, open_tiles + host_tiles - 1), 2, host_tiles), tile)"
    partner_tiles = f"IF(kin = host, sequence(0, open_tiles - 1), {all_tiles if every_pair else self_and_host_tiles})"
    assignments = (
        groups.join(store(tile_counts.filter("open_tiles > 0")), "group")
        .withColumn("tile", F.expr(tile_expr))
        .selectExpr(
            "node",
            "group",
            "kin",
            "tile",
            "tile <= open_tiles AS offered",
            f"explode({partner_tiles}) AS partner",
        )
    )
    member = F.struct(
        "node",
        F.coalesce("kin", "node").alias("kin"),
        "copies",
        "offered",
        "tile",
        "vector",
    )
    return (
        assignments.join(points.select("node", "space", "copies", "vector"), "node")
        .groupBy(
            "space", "group", F.least("tile", "partner"), F.greatest("tile", "partner")
        )
        .agg(F.collect_list(member).alias("members"))
        .select("members")
    )


class _VectorTile(NamedTuple):
    node: np.ndarray
    kin: np.ndarray
    copies: np.ndarray
    offered: np.ndarray


def _iter_tile_similarities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_VectorTile, _VectorTile, np.ndarray]]:
    """Yield each comparison group's two tiles (possibly the same) and their cosines, with same-cluster pairs at -inf."""
    for members in (group.values for batch in batches for group in batch["members"]):
        columns = [
            members.field(name).to_numpy(zero_copy_only=False)
            for name in _VectorTile._fields
        ]
        tiles, (_, matrix) = members.field("tile").to_numpy(), next(
            group_by_dimension(members.field("vector"))
        )
        is_left = tiles == tiles.min()
        if is_left.all():
            left = right = _VectorTile(*columns)
            cosines = cosine_similarity_matrix(matrix, matrix)
        else:
            left, right = (
                _VectorTile(*(column[mask] for column in columns))
                for mask in (is_left, ~is_left)
            )
            cosines = cosine_similarity_matrix(matrix[is_left], matrix[~is_left])
        cosines[left.kin[:, None] == right.kin] = -np.inf
        yield left, right, cosines


def _select_nearest_candidates(
    queries: _VectorTile,
    candidates: _VectorTile,
    cosines: np.ndarray,
    threshold: float,
    capacity: ListCapacity,
) -> tuple[np.ndarray, ...]:
    """Select the entries that could enter the query tile's neighbour lists, each paired with its query node."""
    cosines = np.where(candidates.offered | (cosines >= threshold), cosines, -np.inf)
    sorted_cosines = np.sort(cosines, axis=1)
    initial_cutoff, max_capacity_cutoff = (
        sorted_cosines[:, -min(size, cosines.shape[1])] for size in capacity
    )
    row, column = np.nonzero(
        cosines
        >= np.maximum(np.clip(initial_cutoff, -2, threshold), max_capacity_cutoff)[
            :, None
        ]
    )
    entries = np.empty(len(row), ENTRY_DTYPE)
    entries["node"], entries["cosine"] = candidates.node[column], cosines[row, column]
    entries["linked"] = candidates.copies[column] * (cosines[row, column] >= threshold)
    return queries.node[row], entries


def find_neighbour_candidates(
    comparison_groups: DataFrame, threshold: float, capacity: ListCapacity
) -> DataFrame:
    """Return candidate ``entries`` for each ``node``, combined map-side across comparison groups to reduce the shuffle."""

    def combine_candidates(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        query_nodes, entries = map(np.concatenate, zip(*buffer))
        nodes, list_ids = dense_ranks(query_nodes)
        top_entries = select_top_entries(list_ids, entries, len(nodes), capacity)
        return pa.record_batch({"node": nodes, "entries": binary_array(*top_entries)})

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for left, right, cosines in _iter_tile_similarities(batches):
            for direction in [(left, right, cosines)] + [(right, left, cosines.T)] * (
                left is not right
            ):
                buffer.append(
                    _select_nearest_candidates(*direction, threshold, capacity)
                )
                num_buffered += len(buffer[-1][0])
            if num_buffered >= _MAX_COMBINED_ENTRIES:
                yield combine_candidates(buffer)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield combine_candidates(buffer)

    return comparison_groups.mapInArrow(
        generate_candidates, "node long, entries binary"
    )


def _iter_link_masks(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[tuple[_VectorTile, _VectorTile, np.ndarray]]:
    for left, right, cosines in _iter_tile_similarities(batches):
        yield left, right, (
            np.triu(cosines >= threshold) if left is right else cosines >= threshold
        )


def count_links(comparison_groups: DataFrame, threshold: float) -> DataFrame:
    """Count the rows linked to each ``node`` in its comparison groups as ``counted_rows``, without shuffling pairs."""

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for left, right, link_mask in _iter_link_masks(batches, threshold):
            row_counts = np.append(
                (link_mask * right.copies).sum(axis=1),
                (link_mask * left.copies[:, None]).sum(axis=0),
            )
            yield pa.record_batch(
                {"node": np.append(left.node, right.node), "rows": row_counts}
            )

    return (
        comparison_groups.mapInArrow(count_partition_links, "node long, rows long")
        .groupBy("node")
        .agg(F.sum("rows").alias("counted_rows"))
    )


def find_linked_pairs(comparison_groups: DataFrame, threshold: float) -> DataFrame:
    """Return each pair counted by :func:`count_links` once, as ``node`` and ``other``."""

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, link_mask in _iter_link_masks(batches, threshold):
            row, column = np.nonzero(link_mask)
            yield pa.record_batch({"node": left.node[row], "other": right.node[column]})

    return comparison_groups.mapInArrow(emit_pairs, "node long, other long")
