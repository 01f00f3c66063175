"""Cluster tiles into connection profiles using k-means on standardised log download, upload and latency.

Clusters are initialised from download speed quantiles, so the result can only improve on those buckets and does not
depend on a random seed. ``pyspark.ml`` does not accept initial centroids, so the loop is implemented here. Each
iteration is a single aggregation that returns one row per cluster.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tilestats.defaults import MEANS, SLICE
from tilestats.workspace import materialize

NUM_PROFILES = 6

# K-means has converged when at most this fraction of tiles would be reassigned to another cluster.
CONVERGENCE_FRACTION = 0.02

_FEATURE_COLUMNS = ("_download", "_upload", "_latency")

Centroid = Sequence[float]


def _squared_distance(centre: Centroid) -> str:
    return " + ".join(
        f"({col} - {value}D) * ({col} - {value}D)"
        for col, value in zip(_FEATURE_COLUMNS, centre)
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> str:
    distances = f"array({', '.join(map(_squared_distance, centroids))})"
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _standardise_features(tiles: DataFrame, num_profiles: int) -> tuple[DataFrame, str]:
    """Return the tiles with three standardised features, and the SQL that assigns their initial quantile buckets."""
    quantiles = ", ".join(
        f"{bucket / num_profiles}D" for bucket in range(1, num_profiles)
    )
    moments = ", ".join(
        f"struct(avg(ln({name})) AS mean, stddev_pop(ln({name})) AS spread)"
        for name in MEANS
    )
    scales, splits = tiles.selectExpr(
        f"array({moments})", f"percentile_approx(avg_d_kbps, array({quantiles}))"
    ).first()
    feature_exprs = [
        (
            f"(ln({name}) - {scale.mean}D) / {scale.spread}D AS {col}"
            if (scale.spread or 0) > 1e-12
            else f"0D AS {col}"
        )
        for name, col, scale in zip(MEANS, _FEATURE_COLUMNS, scales)
    ]
    bucket_sql = " + ".join(
        ["int(0)", *(f"int(avg_d_kbps > {split}D)" for split in splits or ())]
    )
    return tiles.selectExpr("*", *feature_exprs), bucket_sql


def _summarise_clusters(
    points: DataFrame, assignment_sql: str, prev_assignment_sql: str
) -> list[Row]:
    """Collect each cluster's centroid (``centre``), size (``n``) and count of newly assigned points (``moved``)."""
    clusters = (
        points.selectExpr("*", f"{assignment_sql} AS cluster")
        .groupBy("cluster")
        .agg(
            F.expr(
                f"array({', '.join(f'avg({col})' for col in _FEATURE_COLUMNS)}) AS centre"
            ),
            F.expr("count(*) AS n"),
            F.expr(f"count_if(cluster != {prev_assignment_sql}) AS moved"),
        )
    )
    return sorted(clusters.collect())


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], num_profiles: int
) -> list[Centroid]:
    """Return the centroids, reseeding each empty cluster with the point farthest from its nearest centroid."""
    while 0 < len(centroids) < num_profiles:
        distance = f"array_min(array({', '.join(map(_squared_distance, centroids))}))"
        farthest = points.selectExpr(
            f"max(struct({distance} AS gap, array({', '.join(_FEATURE_COLUMNS)}) AS point))"
        ).first()[0]
        if farthest.gap < 1e-24:
            break
        centroids = [*centroids, farthest.point]
    return centroids


def tile_profile_clusters(
    tile_years: DataFrame, num_profiles: int = NUM_PROFILES, max_steps: int = 1000
) -> DataFrame:
    """Assign a ``cluster`` to every fully measured tile-year, numbering clusters from slowest to fastest.

    Raises ``RuntimeError`` if k-means does not converge within ``max_steps`` iterations.
    """
    if num_profiles < 2:
        raise ValueError(f"At least two profiles are required, got {num_profiles}")
    measured = tile_years.filter(" AND ".join(f"{name} > 0" for name in MEANS))
    tiles = materialize(measured.selectExpr(*SLICE, "quadkey", *MEANS))
    points, assignment_sql = _standardise_features(tiles, num_profiles)

    clusters = _summarise_clusters(points, assignment_sql, assignment_sql)
    for step in count() if clusters else ():
        if step == max_steps:
            raise RuntimeError(f"The profiles have not settled after {max_steps} steps")
        centroids = _reseed_empty_clusters(
            points, [cluster.centre for cluster in clusters], num_profiles
        )
        new_clusters = _summarise_clusters(
            points, _nearest_centroid(centroids), assignment_sql
        )
        moved_fraction = sum(cluster.moved for cluster in new_clusters) / sum(
            cluster.n for cluster in new_clusters
        )
        if len(centroids) == len(clusters) and moved_fraction <= CONVERGENCE_FRACTION:
            break
        assignment_sql, clusters = _nearest_centroid(centroids), new_clusters

    ids_by_speed = ", ".join(
        str(cluster.cluster)
        for cluster in sorted(clusters, key=lambda cluster: cluster.centre)
    )
    rank_sql = f"array_position(CAST(array({ids_by_speed}) AS ARRAY<INT>), {assignment_sql}) - 1"
    return points.selectExpr(*tiles.columns, f"int({rank_sql}) AS cluster")
