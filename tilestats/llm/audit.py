"""Estimate the recall of a neighbour graph by brute-force comparison of sampled vectors with all others.

In a sparse graph, a fixed-size sample would contain too few links for a reliable estimate. The sample size is therefore
quadrupled until enough sampled vectors have a link, the sample covers the table, or it reaches the broadcast limit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import run_start_mask, sort_with_order
from tilestats.llm.vectors import group_by_dimension, cosine_similarity_matrix

ENOUGH_LINKED = 100

_BLOCK_SIZE = 1024


def _group_by_space(points: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    spaces, order = sort_with_order(points["space"].to_numpy())
    starts = np.flatnonzero(run_start_mask(spaces))
    sorted_points = points.take(order)
    for start, end in zip(starts, [*starts[1:], len(spaces)]):
        yield int(spaces[start]), sorted_points[start:end]


def _blocks(points: pa.RecordBatch) -> list[tuple[np.ndarray, ...]]:
    blocks = (
        points.slice(start, _BLOCK_SIZE) for start in range(0, len(points), _BLOCK_SIZE)
    )
    return [
        (
            block["node"].to_numpy(),
            block["kin"].to_numpy(),
            next(group_by_dimension(block["vector"]))[1],
        )
        for block in blocks
    ]


def _count_links(points_df: DataFrame, sample: pa.Table, threshold: float) -> pa.Table:
    sample_groups = (
        group
        for batch in sample.combine_chunks().to_batches()
        for group in _group_by_space(batch)
    )
    queries_bc = points_df.sparkSession.sparkContext.broadcast(
        {space: _blocks(points) for space, points in sample_groups}
    )

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, points in (
            group
            for batch in batches
            for group in _group_by_space(batch)
            if group[0] in queries_bc.value
        ):
            candidates = _blocks(points)
            for nodes, query_kin, query_vectors in queries_bc.value[space]:
                link_masks = (
                    (cosine_similarity_matrix(query_vectors, vectors) >= threshold)
                    & (query_kin[:, None] != kin)
                    for _, kin, vectors in candidates
                )
                link_counts = sum(mask.sum(axis=1) for mask in link_masks)
                yield pa.record_batch(
                    {
                        "node": nodes[link_counts > 0],
                        "expected": link_counts[link_counts > 0],
                    }
                )

    partial_counts_df = points_df.mapInArrow(
        count_neighbours, "node long, expected long"
    )
    return (
        partial_counts_df.groupBy("node")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )


def true_link_counts(
    points_df: DataFrame, threshold: float, size: int, max_size: int
) -> DataFrame:
    """Return the ground-truth link count (``expected``) for each sampled ``node``.

    Only links outside the node's ``kin`` group are counted, and nodes with none are omitted.
    """
    points_df = points_df.selectExpr(
        "node", "coalesce(kin, node) AS kin", "space", "vector"
    )
    sample = points_df.orderBy(F.xxhash64("vector"), "space").limit(max_size).toArrow()
    while len(
        counts := _count_links(points_df, sample[:size], threshold)
    ) < ENOUGH_LINKED and size < len(sample):
        size *= 4
    return points_df.sparkSession.createDataFrame(counts)


def audited_recall(
    graph_df: DataFrame, true_counts_df: DataFrame
) -> tuple[float | None, int]:
    """Return the mean recall of the audited nodes (``None`` if there are none) and their total expected link count."""
    audited_df = graph_df.join(F.broadcast(true_counts_df), "node")
    return tuple(
        audited_df.selectExpr(
            "avg(size(links) / expected)", "coalesce(sum(expected), 0)"
        ).first()
    )
