"""Detect large groups of near-duplicate vectors without pairwise comparison.

By the triangle inequality, any two vectors within half the threshold angle of a common centroid meet the similarity
threshold. A *clique* of any size can therefore be verified with one cosine similarity per member, and its edges can be
counted instead of enumerated.

Near-duplicates produce oversized cells. The vectors in each oversized cell are compared with a single leader, the
connected components of the matches form clusters, and each cluster's mean direction is used as its centroid.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import run_start_mask, sort_with_order
from tilestats.llm.components import connected_components, with_group_aggregates
from tilestats.llm.texts import list_array, with_computed_columns
from tilestats.llm.vectors import group_by_dimension, l2_normalise
from tilestats.workspace import Store

# Well above floating-point error, so the computed similarity of a pair in a clique never falls below the threshold.
_MARGIN = 1e-9


def _filter_by_cosine(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Keep rows whose equal-length ``vector`` and ``other`` have a cosine similarity of at least ``min_similarity``."""

    def compute_cosines(vectors: pa.Array, others: pa.Array) -> list[np.ndarray]:
        cosines = np.zeros(len(vectors))
        for (rows, left), (_, right) in zip(
            group_by_dimension(vectors), group_by_dimension(others)
        ):
            cosines[rows] = (l2_normalise(left) * l2_normalise(right)).sum(axis=1)
        return [cosines]

    return with_computed_columns(
        pairs, "cosine double", compute_cosines, "vector", "other"
    ).filter(F.col("cosine") >= min_similarity)


def _compute_centroids(clustered: DataFrame) -> DataFrame:
    """Sum the L2-normalised vectors of each ``root`` into ``other``, pre-aggregating each batch before the shuffle."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in group_by_dimension(batch["vector"]):
                roots, order = sort_with_order(batch["root"].to_numpy()[rows])
                run_starts = np.flatnonzero(run_start_mask(roots))
                sums = np.add.reduceat(l2_normalise(matrix)[order], run_starts)
                offsets = matrix.shape[1] * np.arange(len(run_starts) + 1)
                yield pa.record_batch(
                    {
                        "root": roots[run_starts],
                        "sums": list_array(sums.ravel(), offsets),
                    }
                )

    return (
        clustered.select("root", "vector")
        .mapInArrow(compute_partial_sums, "root long, sums array<double>")
        .select("root", F.posexplode("sums").alias("axis", "value"))
        .groupBy("root", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("root")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "other"
            )
        )
    )


def with_cliques(
    points: DataFrame,
    cells: DataFrame,
    max_cell_size: int,
    threshold: float,
    store: Store,
) -> DataFrame:
    """Add ``clique`` (its smallest node id) and ``clique_rows`` (its total ``copies``), or nulls for non-members.

    ``points`` has ``node``, ``space``, ``vector`` and ``copies``. ``cells`` maps each ``node`` to its cells in the
    ``group`` column. Only cells with more than ``max_cell_size`` nodes are searched.
    """
    leader = F.min_by("node", F.xxhash64("node", "group")).alias("leader")
    leaders = store(
        cells.groupBy("group")
        .agg(leader, F.count("*").alias("size"))
        .filter(F.col("size") > max_cell_size)
    )
    if leaders.isEmpty():
        return points.withColumns(
            dict.fromkeys(["clique", "clique_rows"], F.lit(None).cast("long"))
        )

    leader_vectors = store(
        leaders.join(
            points.selectExpr("node AS leader", "space", "vector AS other"), "leader"
        )
    )
    leader_matches = _filter_by_cosine(
        cells.join(leader_vectors, "group").join(points, ["node", "space"]), threshold
    )
    roots = connected_components(leader_matches.select("node", "leader"), store)
    clustered = store(
        points.join(
            roots.union(roots.selectExpr("root AS node", "root").distinct()), "node"
        )
    )

    centroid_matches = _filter_by_cosine(
        clustered.join(store(_compute_centroids(clustered)), "root"),
        math.sqrt((1 + threshold) / 2) + _MARGIN,
    )
    aggregates = F.min("node").alias("clique"), F.sum("copies").alias("clique_rows")
    members = with_group_aggregates(
        store(centroid_matches.select("node", "root", "copies")),
        "root",
        store,
        *aggregates
    )
    return store(
        points.join(members.select("node", "clique", "clique_rows"), "node", "left")
    )
