"""Compute exact overlaps for candidate set pairs without shuffling both sets for every pair.

Candidates form clusters, such as pages sharing a template, in which a set may be paired with thousands of others.
Each cluster is therefore split into tiles, and all pairs between two tiles go to one *bundle*, along with one copy of
each set they reference. Pairs from small clusters share bundles, and each bundle is verified as a batch in NumPy.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import (
    dense_ranks,
    counts_to_offsets,
    offsets_to_segment_ids,
    range_sums,
    concat_ranges,
)
from tilestats.llm.components import with_group_aggregates
from tilestats.llm.texts import text_bytes
from tilestats.workspace import Store, task_count

TILE_SHINGLES = 1 << 18

# Minimum weight per set, which caps the number of pairs between two tiles at about a million.
_MIN_WEIGHT = 256
_SUFFIX_PARTS = 16
_PROBE_BATCH_SIZE = 1 << 20


class SortedSets:
    """Concatenated sorted sets of unsigned integers. Positions are global, so one search covers any batch of pairs."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends = offsets[:-1], offsets[1:]
        ranks = dense_ranks(values)[1]
        self._keys = offsets_to_segment_ids(offsets) << 32 | ranks
        self._ranks = np.append(ranks, 0)

    def _find(
        self, positions: np.ndarray, sets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the insertion points and search keys in ``sets`` for the elements at ``positions``."""
        keys = sets << 32 | self._ranks[positions]
        return np.searchsorted(self._keys, keys), keys

    def common(
        self, starts: np.ndarray, ends: np.ndarray, other_sets: np.ndarray
    ) -> np.ndarray:
        """Count the elements of each ``[start, end)`` range that also occur in the corresponding other set."""
        indices, keys = self._find(
            concat_ranges(starts, ends - starts), np.repeat(other_sets, ends - starts)
        )
        return range_sums(
            self._keys.take(indices, mode="clip") == keys,
            counts_to_offsets(ends - starts),
        )

    def overlap_bound(
        self, left: np.ndarray, right: np.ndarray, suffix_start: np.ndarray
    ) -> np.ndarray:
        """Upper-bound the overlap of ``left`` with a suffix of ``right``, using segment sizes between pivots."""
        suffix_size = self.ends[right] - suffix_start
        right_pivots = (
            suffix_start[:, None]
            + suffix_size[:, None] * np.arange(_SUFFIX_PARTS + 1) // _SUFFIX_PARTS
        )
        left_pivots = np.column_stack(
            [self._find(right_pivots[:, :-1], left[:, None])[0], self.ends[left]]
        )
        return np.minimum(np.diff(left_pivots), np.diff(right_pivots)).sum(axis=1)

    def overlaps(
        self,
        left: np.ndarray,
        right: np.ndarray,
        prefix: np.ndarray,
        min_overlap: np.ndarray,
    ) -> np.ndarray:
        """Return each pair's overlap, counting only the ``prefix`` of ``right`` if ``min_overlap`` is ruled out."""
        suffix_start = self.starts[right] + prefix
        overlap = self.common(self.starts[right], suffix_start, left)
        feasible = (
            overlap + self.overlap_bound(left, right, suffix_start) >= min_overlap
        )
        overlap[feasible] += self.common(
            suffix_start[feasible], self.ends[right[feasible]], left[feasible]
        )
        return overlap


def bundled(pairs: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Assign each pair a ``bundle``, and return the pairs and the distinct ``node`` values each bundle references.

    ``pairs`` must be materialized, with ``a < b`` and the approximate set ``size``. A set's cluster (``family``) is the
    smallest id in any of its pairs.
    """
    node = F.explode(F.array("a", "b")).alias("node")
    weight = F.expr(f"greatest(max(size), {_MIN_WEIGHT}) AS weight")
    members = store(
        pairs.select(node, "a", "size")
        .groupBy("node")
        .agg(F.min("a").alias("family"), weight)
    )
    tiles = with_group_aggregates(
        members, "family", store, F.ceil(F.sum("weight") / TILE_SHINGLES).alias("tiles")
    )
    for side in "ab":
        tile_expr = f"xxhash64(family, pmod(xxhash64(node), tiles)) AS tile_{side}"
        pairs = pairs.join(tiles.selectExpr(f"node AS {side}", tile_expr), side)
    pairs = store(
        pairs.selectExpr(
            "a", "b", "size", "xxhash64(sort_array(array(tile_a, tile_b))) AS meeting"
        )
    )

    tile_pair_nodes = pairs.select("meeting", node, "size")
    total_weight = (
        tile_pair_nodes.groupBy("meeting", "node")
        .agg(weight)
        .agg(F.sum("weight"))
        .first()[0]
        or 0
    )
    n_bundles = max(
        math.ceil(total_weight / (2 * TILE_SHINGLES)), task_count(pairs.sparkSession)
    )
    bundle = F.pmod("meeting", F.lit(n_bundles)).alias("bundle")
    return (
        pairs.select(bundle, "a", "b"),
        tile_pair_nodes.select(bundle, "node").distinct(),
    )


def verified(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose Jaccard ``similarity`` is at least ``threshold``.

    For each ``node``, ``sets`` holds its ``size``, its sorted ``shingles`` that also occur in other sets, and its
    ``prefix`` length.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def verify_bundle(bundle_pairs: pa.Table, bundle_sets: pa.Table) -> pa.Table:
        data, offsets = text_bytes(bundle_sets["shingles"].combine_chunks())
        shingles = SortedSets(data.copy().view(np.uint64), offsets // 8)
        left, right = (
            pc.index_in(bundle_pairs[side], bundle_sets["node"])
            .to_numpy()
            .astype(np.int64)
            for side in "ab"
        )
        sizes = bundle_sets["size"].to_numpy()
        prefix = bundle_sets["prefix"].to_numpy()[right]
        size_sum = sizes[left] + sizes[right]
        min_overlap = -(-size_sum * numerator // (numerator + denominator))
        cum_probes = np.cumsum(sizes[right] + _SUFFIX_PARTS)
        batches = np.split(
            np.arange(len(left)),
            np.flatnonzero(np.diff(cum_probes // _PROBE_BATCH_SIZE)) + 1,
        )
        overlap = np.concatenate(
            [
                shingles.overlaps(left[idx], right[idx], prefix[idx], min_overlap[idx])
                for idx in batches
            ]
        )
        scored = bundle_pairs.select(["a", "b"]).append_column(
            "similarity", pa.array(overlap / (size_sum - overlap))
        )
        return scored.filter(overlap >= min_overlap)

    pairs, bundle_nodes = bundled(pairs, store)
    cogrouped = pairs.groupBy("bundle").cogroup(
        bundle_nodes.join(sets, "node").groupBy("bundle")
    )
    return cogrouped.applyInArrow(verify_bundle, "a long, b long, similarity double")
