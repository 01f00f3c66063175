"""Detect near-duplicate vectors with NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector keeps a list of its nearest known neighbours. Each round compares vectors in small *groups* and
merges the resulting candidates into the lists:

* a neighbour of a neighbour is likely a neighbour, so each vector selects two entries of its list as *pivots* and joins
  their groups, which contain the pivot's own neighbours and all other vectors that selected it;
* random-hyperplane LSH cells initialize the lists, and new cells in each round help escape local optima.

Saturated lists grow in steps, up to ``MAX_NEIGHBOURS``. A vector whose links fill a maximum-size list forms a *dense
cluster* with those neighbours, and overlapping clusters merge. From then on, members only compare with and list vectors
outside their cluster. Intra-cluster links are counted at the end by tiled pairwise comparison and are never stored. As
a result, no link is dropped and the graph stays linear in size; only those comparisons are quadratic in cluster size.
A *clique* of near-identical vectors (see :mod:`tilestats.llm.cliques`) starts as a dense cluster and needs no pairwise
comparisons. Exact duplicates collapse into one node.

Rounds continue until the lists converge and an :mod:`~tilestats.llm.audit` confirms the target recall.
"""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import mix
from tilestats.llm.audit import audited_recall, true_link_counts
from tilestats.llm.cliques import with_cliques
from tilestats.llm.components import (
    connected_components,
    with_root,
    with_group_aggregates,
)
from tilestats.llm.meetings import (
    count_links,
    find_linked_pairs,
    build_comparison_groups,
    find_neighbour_candidates,
)
from tilestats.llm.neighbour_lists import ListCapacity, merged_lists
from tilestats.llm.texts import list_array, with_computed_columns
from tilestats.llm.vectors import group_by_dimension
from tilestats.workspace import Store, materialize, scratch

log = logging.getLogger(__name__)

COSINE_THRESHOLD = 0.93
CELL_SIZE = 128
TILE_SIZE = 512
MAX_NEIGHBOURS = 128

_FIRST_TABLES, _LATER_TABLES = 8, 4


class NearDuplicates(NamedTuple):
    """The result of :func:`near_duplicate_vectors`.

    ``vectors`` has one row per input row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``. The other two tables
    identify each distinct vector by its smallest id. In ``cliques``, all ``vec_id`` values in a ``clique`` are pairwise
    linked. ``links`` holds all other linked pairs as ``left_id`` and ``right_id``; pairs within dense clusters are
    computed lazily when it is read.

    Links within dense clusters are exact, so the audit covers only the others. ``audited_links`` is the number of links
    in the audit, and ``recall`` is the mean fraction found per audited vector, or ``None`` if no links were audited.
    """

    vectors: DataFrame
    cliques: DataFrame
    links: DataFrame
    recall: float | None
    audited_links: int


class _ConvergenceCriteria(NamedTuple):
    threshold: float
    recall: float
    audit_size: int
    max_audit_size: int
    max_rounds: int


def _cell_groups(points: DataFrame, num_tables: int, seed: int) -> DataFrame:
    """Assign each node to one cell per LSH table, using enough hyperplanes for cells of about ``CELL_SIZE`` nodes."""

    def hash_vectors(
        vectors: pa.Array, spaces: pa.Array, planes: pa.Array
    ) -> list[pa.Array]:
        signatures = np.zeros((len(vectors), num_tables), np.uint64)
        for rows, matrix in group_by_dimension(vectors):
            normals = np.random.default_rng(seed).standard_normal(
                (matrix.shape[1], 32 * num_tables)
            )
            signatures[rows] = np.packbits(matrix @ normals > 0, axis=1).view("<u4")
        cells = (
            signatures >> (32 - planes.to_numpy().astype(np.uint64))[:, None]
            | np.arange(num_tables, dtype=np.uint64) << 32
        )
        groups = (
            mix(mix(cells) + spaces.to_numpy().view(np.uint64)[:, None]).view(np.int64)
            | -1 << 63
        )
        return [list_array(groups.ravel(), num_tables * np.arange(len(vectors) + 1))]

    hashed = with_computed_columns(
        points, "groups array<long>", hash_vectors, "vector", "space", "planes"
    )
    return hashed.select("node", F.explode("groups").alias("group"))


def _pivot_groups(graph: DataFrame, clusters: DataFrame) -> DataFrame:
    """Group each pivot with its neighbours and the nodes that selected it, and each cluster with its adjacent nodes."""
    selections = graph.select("node", F.explode("pivots").alias("group"))
    pivots = graph.withColumnRenamed("node", "group").join(
        selections.select("group").distinct(), "group"
    )
    pivot_neighbours = pivots.select(
        F.explode(F.concat("links", "others", F.array("group"))).alias("node"), "group"
    )
    outgoing = graph.join(clusters, "node").select(
        F.explode(F.concat("links", F.array("node"))), "kin"
    )
    incoming = graph.selectExpr(
        "node AS outsider", "explode(concat(links, others)) AS node"
    ).join(clusters, "node")
    return (
        selections.union(pivot_neighbours)
        .union(outgoing)
        .union(incoming.select("outsider", "kin"))
        .distinct()
    )


def _expand_dense_clusters(
    clusters: DataFrame, full_lists: DataFrame, store: Store
) -> DataFrame:
    roots = connected_components(
        full_lists.select("node", F.explode("links")).union(clusters), store
    )
    return store(
        roots.union(roots.selectExpr("root AS node", "root").distinct()).toDF(
            "node", "kin"
        )
    )


def _run_nn_descent(
    points: DataFrame,
    capacity: ListCapacity,
    criteria: _ConvergenceCriteria,
    store: Store,
) -> tuple[DataFrame, float | None, int]:
    """Return the converged graph with each node's cluster id in ``kin``, the recall and the audited link count."""
    clusters = points.filter("clique IS NOT NULL").selectExpr("node", "clique AS kin")
    true_counts = None
    graph = points.selectExpr("node", "binary('') AS entries", "array() AS links")
    for iteration in range(criteria.max_rounds):
        groups = _cell_groups(
            points, _LATER_TABLES if iteration else _FIRST_TABLES, iteration
        )
        if iteration:
            groups = groups.union(_pivot_groups(graph, clusters))
        comparison_groups = build_comparison_groups(
            points, store(groups.join(clusters, "node", "left")), TILE_SIZE, store
        )
        candidates = find_neighbour_candidates(
            comparison_groups, criteria.threshold, capacity
        ).withColumn("before", F.lit(0))
        graph = store(
            merged_lists(
                candidates.union(graph.select("node", "entries", F.size("links"))),
                capacity,
                iteration,
            )
        )

        is_full = F.size("links") >= capacity.most
        linked = graph.filter("size(links) > 0")
        num_full, update_rate = linked.select(
            F.count_if(is_full), F.expr("coalesce(avg(int(gained)), 0D)")
        ).first()
        log.info(
            "Round %d: %.2f%% of linked vectors gained, and %d lists are full",
            iteration,
            100 * update_rate,
            num_full,
        )
        if num_full:
            # Reset the cluster members' lists. The next round's cluster comparisons rediscover their external links.
            clusters = _expand_dense_clusters(clusters, graph.filter(is_full), store)
            true_counts = None
            reset_entries = F.expr("IF(kin IS NULL, entries, binary(''))")
            graph = (
                graph.join(clusters, "node", "left")
                .withColumn("entries", reset_entries)
                .drop("kin")
            )
        elif iteration and update_rate <= 1 - criteria.recall:
            if true_counts is None:
                audit_sizes = criteria.audit_size, criteria.max_audit_size
                true_counts = true_link_counts(
                    points.join(clusters, "node", "left"),
                    criteria.threshold,
                    *audit_sizes,
                )
            recall, audited_links = audited_recall(graph, true_counts)
            log.info(
                "The audit of %d links gives a recall of %s", audited_links, recall
            )
            if recall is None or recall >= criteria.recall:
                return graph.join(clusters, "node", "left"), recall, audited_links
    raise RuntimeError(
        f"The neighbour lists did not settle at a recall of {criteria.recall} in {criteria.max_rounds} rounds"
    )


def _deduplicate_vectors(rows: DataFrame, store: Store) -> DataFrame:
    """Return one ``node`` per distinct valid vector and label. Nodes of equal label and dimension share a ``space``."""
    valid_rows = rows.filter(
        "label IS NOT NULL AND exists(vector, x -> x <> 0) AND forall(vector, x -> abs(x) < double('infinity'))"
    )
    deduplicated = valid_rows.groupBy("label", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = store(
        deduplicated.withColumns(
            {"node": F.monotonically_increasing_id(), "dimension": F.size("vector")}
        )
    )
    planes = F.least(
        F.greatest(F.ceil(F.log2(F.count("*") / CELL_SIZE)), F.lit(0)), F.lit(32)
    )
    spaces = nodes.groupBy("label", "dimension").agg(
        F.min("node").alias("space"), planes.alias("planes")
    )
    return store(nodes.join(store(spaces), ["label", "dimension"]))


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    within: str | None = None,
    neighbours: int = 8,
    recall: float = 0.99,
    audit_size: int = 2000,
    max_rounds: int = 100,
    max_audit_size: int = 32_000,
) -> NearDuplicates:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``, computed in double precision.

    If ``within`` is set, only rows with equal, non-null values in that column are compared. Vectors that are null,
    empty or zero, or have a null or non-finite component, are never linked, nor are vectors of different dimensions.
    ``n_links`` counts the other directly linked rows, including exact duplicates; ``component_id`` is the smallest
    ``vec_id`` in the connected component, and ``kept`` is true if it equals the row's id. Rows with a duplicate or null
    id are treated as separate vectors. Other columns are ignored, and an empty input produces no rows.

    ``neighbours`` is the initial list capacity. The audit starts with ``audit_size`` vectors, and collects and
    broadcasts at most ``max_audit_size``. Raises ``RuntimeError`` if ``recall`` is not reached within ``max_rounds``.
    """
    if not -1 <= threshold <= 1 or min(neighbours, audit_size) < 1:
        raise ValueError(
            "The threshold must be a cosine, and lists and audits need at least one vector"
        )
    label = F.col(within) if within else F.lit(0)
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        label.alias("label"),
        F.col("embedding").alias("vector"),
    )
    criteria = _ConvergenceCriteria(
        threshold, recall, audit_size, max(audit_size, max_audit_size), max_rounds
    )
    with scratch(vectors.sparkSession) as store:
        points = _deduplicate_vectors(rows, store)
        points = with_cliques(
            points,
            _cell_groups(points, _LATER_TABLES, 0),
            2 * CELL_SIZE,
            threshold,
            store,
        )
        graph, *audit = _run_nn_descent(
            points,
            ListCapacity(neighbours, max(neighbours, MAX_NEIGHBOURS)),
            criteria,
            store,
        )
        nodes = materialize(
            points.join(graph.select("node", "kin", "links", "linked_rows"), "node")
        )
        edges = nodes.select("node", F.explode("links").alias("other")).filter(
            "other < node"
        )
        clusters = nodes.filter("kin IS NOT NULL").selectExpr(
            "node", "kin AS group", "clique AS kin"
        )
        cluster_groups = build_comparison_groups(
            nodes, clusters, 2 * TILE_SIZE, materialize, every_pair=True
        )

        roots = connected_components(
            edges.union(clusters.select("node", "group")), store
        )
        components = with_group_aggregates(
            with_root(nodes.drop("links"), roots),
            "root",
            store,
            F.min("first_id").alias("smallest"),
        )
        node_stats = components.join(
            count_links(cluster_groups, threshold), "node", "left"
        )
        result = rows.join(node_stats, ["label", "vector"], "left").selectExpr(
            "vec_id",
            "coalesce(linked_rows + coalesce(counted_rows, 0) + coalesce(clique_rows, copies) - 1, 0) AS n_links",
            "coalesce(smallest, vec_id) AS component_id",
        )
        result = materialize(
            result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )

    pairs = edges.union(find_linked_pairs(cluster_groups, threshold))
    for endpoint in ("node", "other"):
        pairs = pairs.join(
            nodes.selectExpr(f"node AS {endpoint}", f"first_id AS {endpoint}_id"),
            endpoint,
        )
    sorted_ids = F.sort_array(F.array("node_id", "other_id"))
    cliques = nodes.filter("clique IS NOT NULL").selectExpr(
        "first_id AS vec_id", "clique"
    )
    return NearDuplicates(
        result,
        cliques,
        pairs.select(sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id")),
        *audit,
    )
