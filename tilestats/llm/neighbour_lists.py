"""Neighbour lists for NN-descent, stored as packed entries and merged in batches.

A *link* is an entry that meets the similarity threshold. A list containing only links is saturated and may be missing
more, so its capacity doubles until its last entry is below the threshold again. Capacity is capped at a fixed size,
which keeps the graph linear in the number of vectors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import (
    run_start_mask,
    dense_ranks,
    mix,
    counts_to_offsets,
    offsets_to_segment_ids,
    range_sums,
    concat_ranges,
    sort_with_order,
)
from tilestats.llm.blocks import arrow_schema, as_table
from tilestats.llm.texts import binary_array, list_array, text_bytes

# ``linked`` is the number of rows the neighbour represents if it meets the threshold, and 0 otherwise.
ENTRY_DTYPE = np.dtype([("node", "i8"), ("linked", "i8"), ("cosine", "f4")])

_GRAPH_SCHEMA = "node long, entries binary, links array<long>, others array<long>, pivots array<long>, linked_rows long"
_NUM_PIVOTS = 2
_BATCH_SIZE = 1024


class ListCapacity(NamedTuple):
    """The initial (``first``) and maximum (``most``) capacity of a neighbour list."""

    first: int
    most: int


def select_top_entries(
    list_ids: np.ndarray, entries: np.ndarray, num_lists: int, room: ListCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each list and truncate it to capacity, links first and nearest first. Return the entries and offsets."""
    is_unlinked = entries["linked"] == 0
    keys, order = sort_with_order(
        (list_ids * len(entries) + dense_ranks(entries["node"].copy())[1]) << 1
        | is_unlinked
    )
    unique_indices = order[run_start_mask(keys >> 1)]
    distance = ((2 - entries["cosine"][unique_indices]) * (1 << 22)).astype(np.int64)
    unique_indices = unique_indices[
        sort_with_order(
            (list_ids[unique_indices] << 1 | is_unlinked[unique_indices]) << 24
            | distance
        )[1]
    ]

    offsets = counts_to_offsets(
        np.bincount(list_ids[unique_indices], minlength=num_lists)
    )
    doublings = np.frexp(
        range_sums(~is_unlinked[unique_indices], offsets) // room.first
    )[1].astype(np.int64)
    list_sizes = np.minimum(
        np.diff(offsets), np.minimum(room.first << doublings, room.most)
    )
    return entries[
        unique_indices[concat_ranges(offsets[:-1], list_sizes)]
    ], counts_to_offsets(list_sizes)


def _select_pivots(
    nodes: np.ndarray, entries: np.ndarray, offsets: np.ndarray, seed: int
) -> pa.Array:
    """Select up to two pivots from each node and its links, or from its other neighbours if it has no links.

    All nodes rank candidates by the same hash, so similar lists tend to select the same pivots.
    """
    is_link = entries["linked"] > 0
    list_ids = offsets_to_segment_ids(offsets)
    has_link = range_sums(is_link, offsets) > 0
    eligible = is_link | ~has_link[list_ids]
    candidates = np.append(entries["node"][eligible], nodes[has_link])
    list_ids = np.append(list_ids[eligible], np.flatnonzero(has_link))
    hashes = (
        mix(mix(candidates.view(np.uint64)) + np.uint64(seed)) >> np.uint64(32)
    ).view(np.int64)
    sizes = np.bincount(list_ids, minlength=len(nodes))
    selected = concat_ranges(
        counts_to_offsets(sizes)[:-1], np.minimum(sizes, _NUM_PIVOTS)
    )
    return list_array(
        candidates[sort_with_order(list_ids << 32 | hashes)[1][selected]],
        counts_to_offsets(np.minimum(sizes, _NUM_PIVOTS)),
    )


def merged_lists(proposals: DataFrame, room: ListCapacity, seed: int) -> DataFrame:
    """Merge each ``node``'s candidate ``entries`` into a graph. ``gained`` flags nodes with more links than ``before``."""
    schema = f"{_GRAPH_SCHEMA}, before int"
    output_arrow_schema = arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, _BATCH_SIZE)
            for batch in batches
            for start in range(0, len(batch), _BATCH_SIZE)
        ):
            nodes, (data, byte_offsets) = chunk["node"].to_numpy(), text_bytes(
                chunk["found"].flatten()
            )
            list_ids = offsets_to_segment_ids(
                byte_offsets[
                    counts_to_offsets(chunk["found"].value_lengths().to_numpy())
                ]
                // ENTRY_DTYPE.itemsize
            )
            entries, offsets = select_top_entries(
                list_ids, data.view(ENTRY_DTYPE), len(nodes), room
            )
            masks = entries["linked"] > 0, entries["linked"] == 0
            neighbour_arrays = (
                list_array(
                    entries["node"][mask], counts_to_offsets(range_sums(mask, offsets))
                )
                for mask in masks
            )
            derived_columns = (
                *neighbour_arrays,
                _select_pivots(nodes, entries, offsets, seed),
                range_sums(entries["linked"], offsets),
            )
            yield from as_table(
                [
                    nodes,
                    binary_array(entries, offsets),
                    *derived_columns,
                    chunk["before"],
                ],
                output_arrow_schema,
            ).to_batches()

    candidates_by_node = proposals.groupBy("node").agg(
        F.collect_list("entries").alias("found"), F.max("before").alias("before")
    )
    return candidates_by_node.mapInArrow(merge_partition, schema).withColumn(
        "gained", F.size("links") > F.col("before")
    )
