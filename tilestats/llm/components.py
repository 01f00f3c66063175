"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum followed by a join, so a node with millions of edges is partially aggregated before the
shuffle and split by Spark's skew join handling after it. The number of iterations grows logarithmically with component
size, and each iteration is materialized.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.workspace import Store


def with_group_aggregates(
    df: DataFrame, key: str, store: Store, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per ``key`` and join them back to each row.

    They are materialized first: Spark splits a skewed join key only if neither side is an aggregation in the same query.
    """
    return df.join(store(df.groupBy(key).agg(*aggregates)), key)


def _large_star(links: DataFrame, store: Store) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = store(
        links.groupBy("node").agg(F.min("root").alias("smallest"))
    ).withColumnRenamed("node", "root")
    return links.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(links: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_smallest = with_group_aggregates(
        links, "node", store, F.min("root").alias("smallest")
    )
    return with_smallest.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, has_root, is_root)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("sum(has_root) + max(is_root) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``edges`` has two columns of node ids. Nodes that are their own root are omitted from the result.
    """
    endpoint_cols = edges.columns
    links = store(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        ).filter("node > root")
    )
    steps = cycle([_small_star, _large_star])
    while not _has_converged(links):
        links = store(next(steps)(links, store).distinct())
    return links


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself."""
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
