"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from a table of byte n-gram counts.

A byte is coded as eight binary *decisions*, each identified by its preceding bits prefixed with a 1. Every decision has
its own tree, whose nodes at depth ``d`` represent the ``d`` most recent bytes. A node's weighted probability is the
average of its Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities. The ratio of
the two determines the mixing weight of that depth, so each bit's prediction mixes the estimates of all depths.

These probabilities depend only on counts, not on order, so the tree can be partitioned. The partition key is a *stem*:
a context prefix of two or three bytes. Subtrees below each stem are weighted independently, and only the levels above
them are collected to the driver. The alphabet bounds the number of collected nodes: 2 ** 16 for two-byte stems and
2 ** 24 for three-byte stems, few of which occur in text.

A context is *crowded* (skewed) if it has more than ``GRAMS_PER_TASK`` grams. Its stem is then extended one byte at a
time until every subtree fits in a task. The nodes of skewed contexts stay in a table that is joined to their subtrees.

A *gram* is an n-gram packed into an integer: the coded byte is the most significant, followed by its context, most
recent byte first.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import run_start_mask, dense_ranks
from tilestats.llm.blocks import grouped
from tilestats.workspace import Store, materialize, task_count

GRAMS_PER_TASK = 1 << 18

_LOG_GAMMA_TABLE_SIZE = 64
_ROW_BYTES = 40
_SUM_COLUMNS = ("zeros", "ones", "log_children")
_TOTALS_SCHEMA = ", ".join(["node long", *(f"{name} double" for name in _SUM_COLUMNS)])


def _log_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
    """Compute ``lgamma(counts + shift)`` for integer counts, by table lookup if small or else by Stirling's series."""
    table = np.array(
        [math.lgamma(count + shift) for count in range(_LOG_GAMMA_TABLE_SIZE)]
    )
    values = table[np.minimum(counts, _LOG_GAMMA_TABLE_SIZE - 1).astype(np.int64)]
    is_large = counts >= _LOG_GAMMA_TABLE_SIZE
    x = counts[is_large] + shift
    values[is_large] = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return values


def _compute_node_weights(
    counts: np.ndarray, log_children: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's log weighted probability and the mixing weight of its KT estimate, given its bit counts."""
    log_kt = (
        _log_gamma(counts, 0.5).sum(axis=0)
        - _log_gamma(counts.sum(axis=0), 1.0)
        - math.log(math.pi)
    )
    if log_children is None:
        return log_kt, np.ones_like(log_kt)
    log_sum = np.logaddexp(log_kt, log_children)
    return log_sum - math.log(2), np.exp(log_kt - log_sum)


def _kt_estimates(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov probabilities that the next bit is 0 or 1."""
    return (counts + 0.5) / (counts.sum(axis=0) + 1)


def _prefix_length(depth: int) -> int:
    """Return the number of context bytes that identify a subtree, before skewed contexts are split."""
    return 2 if depth < 5 else 3


class _Level(NamedTuple):
    """One level of a bottom-up traversal: its sorted ``nodes``, with each path's index into them in ``place``."""

    nodes: np.ndarray
    place: np.ndarray
    counts: np.ndarray
    log_children: np.ndarray | None


def _move_to_parent_level(level: _Level) -> tuple[np.ndarray, _Level]:
    """Return each path's mixing weight at this level, and the parent level."""
    log_weighted, weights = _compute_node_weights(level.counts, level.log_children)
    is_run_start = run_start_mask(level.nodes >> 8)
    run_starts = np.flatnonzero(is_run_start)
    totals = np.add.reduceat(level.counts, run_starts, axis=1), np.add.reduceat(
        log_weighted, run_starts
    )
    return weights[level.place], _Level(
        level.nodes[run_starts] >> 8,
        (np.cumsum(is_run_start) - 1)[level.place],
        *totals,
    )


def _mix_probabilities(
    bits: np.ndarray, child_probs: np.ndarray | float, level: _Level
) -> tuple[np.ndarray, _Level]:
    """Mix this level's estimate of each path's bit with ``child_probs``. Return the result and the parent level."""
    weights, parent_level = _move_to_parent_level(level)
    return (
        child_probs
        + weights * (_kt_estimates(level.counts)[bits, level.place] - child_probs),
        parent_level,
    )


def _compute_subtree_probabilities(
    table: pa.Table, depth: int, stem: int
) -> Iterator[tuple[np.ndarray, np.ndarray, _Level]]:
    """For each of the eight coded bits, yield its values, their subtree probabilities and the subtrees' parent level."""
    byte, context = np.divmod(table["gram"].to_numpy(), 1 << 8 * depth)
    counts = table["count"].to_numpy().astype(np.float64)
    for bit_index in range(8):
        bits = byte >> 7 - bit_index & 1
        nodes, node_indices = dense_ranks(
            (256 | byte) >> 8 - bit_index << 8 * depth | context
        )
        level = _Level(
            nodes,
            node_indices,
            np.stack(
                [
                    np.bincount(node_indices, counts * (bits == value))
                    for value in (0, 1)
                ]
            ),
            None,
        )
        probability = 0.0
        for _ in range(depth - stem + 1):
            probability, level = _mix_probabilities(bits, probability, level)
        yield bits, probability, level


def _totals_to_level(totals: pa.Table | pa.RecordBatch) -> _Level:
    nodes, zeros, ones, log_children = (
        column.to_numpy()
        for column in totals.select(["node", *_SUM_COLUMNS]).sort_by("node")
    )
    return _Level(nodes, np.arange(len(nodes)), np.stack([zeros, ones]), log_children)


def _levels_to_totals(*levels: _Level) -> pa.Table:
    level_columns = [
        (level.nodes, *level.counts, level.log_children) for level in levels
    ]
    return pa.table(
        list(map(np.concatenate, zip(*level_columns))), ["node", *_SUM_COLUMNS]
    )


def _parent_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial totals for the parents of the given nodes, whose own totals must be fully aggregated."""
    for batch in filter(len, batches):
        yield from _levels_to_totals(
            _move_to_parent_level(_totals_to_level(batch))[1]
        ).to_batches()


def _top_levels(
    totals: pa.Table, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes above the shortest stems, their paths' bit probability contributions and the subtree weights."""
    level = _totals_to_level(totals)
    nodes = level.nodes
    top_probs = 0.0
    subtree_weights = 1.0
    for _ in range(_prefix_length(depth)):
        estimates = _kt_estimates(level.counts)[:, level.place]
        weights, level = _move_to_parent_level(level)
        top_probs = top_probs + weights * (estimates - top_probs)
        subtree_weights = subtree_weights * (1 - weights)
    return nodes, top_probs, subtree_weights


def _with_log10_probability(
    table: pa.Table, crowded: _Level | None, top: Broadcast, depth: int, stem: int
) -> pa.Table:
    """Add each gram's ``log10`` probability by mixing its subtree, skewed ancestors (``crowded``) and ``top`` levels."""
    (nodes, top_probs, subtree_weights), log10 = top.value, 0.0
    for bits, probability, level in _compute_subtree_probabilities(table, depth, stem):
        for _ in range(stem - _prefix_length(depth)):
            skewed_indices = np.searchsorted(crowded.nodes, level.nodes)
            global_level = level._replace(
                counts=crowded.counts[:, skewed_indices],
                log_children=crowded.log_children[skewed_indices],
            )
            probability, level = _mix_probabilities(bits, probability, global_level)
        top_indices = np.searchsorted(nodes, level.nodes)[level.place]
        log10 += np.log10(
            top_probs[bits, top_indices] + subtree_weights[top_indices] * probability
        )
    return table.drop_columns("group").append_column("log10", [log10])


def _context(depth: int, length: int) -> Column:
    """Extract the most recent ``length`` bytes of a gram's context."""
    return F.shiftright("gram", 8 * (depth - length)).bitwiseAND((1 << 8 * length) - 1)


class _Tier(NamedTuple):
    """Grams with stem length ``stem``. ``dealt`` holds them with their subtree's ``group``, in about ``size`` bytes."""

    dealt: DataFrame
    depth: int
    stem: int
    size: int

    def totals(self) -> DataFrame:
        """Compute each group's partial totals for the parent nodes of its subtrees."""
        grams, depth, stem, size = self

        def compute_partial_totals(table: pa.Table) -> pa.Table:
            return _levels_to_totals(
                *(
                    parent_level
                    for _, _, parent_level in _compute_subtree_probabilities(
                        table, depth, stem
                    )
                )
            )

        return grouped(grams, "group", size).applyInArrow(
            compute_partial_totals, _TOTALS_SCHEMA
        )

    def probabilities(
        self, crowded: Mapping[int, DataFrame], top: Broadcast, store: Store
    ) -> DataFrame:
        """Add each gram's ``log10`` probability. ``crowded`` maps context length to the totals of skewed contexts."""
        grams, depth, stem, size = self
        subtrees = grouped(grams, "group", size)
        score_grams = partial(_with_log10_probability, top=top, depth=depth, stem=stem)
        schema = grams.drop("group").withColumn("log10", F.lit(0.0)).schema.toNullable()
        if stem == _prefix_length(depth):
            return subtrees.applyInArrow(lambda table: score_grams(table, None), schema)

        def get_ancestor_totals(length: int) -> DataFrame:
            contexts = grams.select(
                "group", _context(depth, length).alias("context")
            ).distinct()
            return contexts.join(
                crowded[length].withColumn(
                    "context", F.col("node") % (1 << 8 * length)
                ),
                "context",
            )

        ancestors = grouped(
            store(
                reduce(
                    DataFrame.union,
                    map(get_ancestor_totals, range(_prefix_length(depth), stem)),
                )
            ),
            "group",
            size,
        )
        return subtrees.cogroup(ancestors).applyInArrow(
            lambda table, nodes: score_grams(table, _totals_to_level(nodes)), schema
        )


def _split_into_tiers(counts: DataFrame, depth: int, store: Store) -> Iterator[_Tier]:
    """Split the grams into tiers by stem length, shortest first."""
    for stem in range(_prefix_length(depth), depth + 1):
        context = _context(depth, stem)
        context_sizes = counts.groupBy(context.alias("context")).agg(
            F.count("*").alias("grams")
        )
        is_skewed = F.lit(stem < depth) & (F.col("grams") > GRAMS_PER_TASK)
        num_grams, num_skewed = context_sizes.agg(
            F.sum(F.when(~is_skewed, F.col("grams"))), F.count_if(is_skewed)
        ).first()
        tier_counts = counts
        if num_skewed:
            skewed_contexts = store(context_sizes.filter(is_skewed).select("context"))
            tier_counts, counts = [
                counts.join(skewed_contexts, context == F.col("context"), how)
                for how in ("anti", "semi")
            ]
        num_groups = max(
            math.ceil((num_grams or 0) / GRAMS_PER_TASK),
            task_count(counts.sparkSession),
        )
        bucketed = tier_counts.withColumn(
            "group", F.pmod(F.xxhash64(context), F.lit(num_groups))
        )
        yield _Tier(bucketed, depth, stem, (num_grams or 0) * _ROW_BYTES)
        if not num_skewed:
            return


def gram_probabilities(
    counts: DataFrame, depth: int, store: Store = materialize
) -> DataFrame:
    """Add a ``log10`` probability column to a materialized table of distinct ``gram`` values and their ``count``.

    This is the probability of the coded byte given its context of ``depth`` bytes (at least 2), after observing all the
    counts. Use a count of 0 to score a gram without training on it. The result does not depend on which contexts are
    treated as skewed.
    """
    tiers = list(_split_into_tiers(counts, depth, store))
    totals = {}
    for tier in reversed(tiers):
        partial_totals = tier.totals()
        if tier.stem in totals:
            totals[tier.stem] = store(totals[tier.stem])
            partial_totals = partial_totals.union(
                totals[tier.stem].mapInArrow(_parent_totals, _TOTALS_SCHEMA)
            )
        totals[tier.stem - 1] = partial_totals.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
    top = counts.sparkSession.sparkContext.broadcast(
        _top_levels(totals.pop(_prefix_length(depth) - 1).toArrow(), depth)
    )
    return reduce(
        DataFrame.union, (tier.probabilities(totals, top, store) for tier in tiers)
    )
