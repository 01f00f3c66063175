"""Exact substring deduplication across documents, using a distributed suffix array.

A *window* is ``min_bytes`` consecutive bytes of one text. The suffixes of the corpus are partitioned so that all
suffixes starting with the same window land in the same shard:

1. Each window's *anchor* is its minimiser, the substring with the smallest hash. Equal windows have equal anchors, and
   adjacent windows usually share one. Blocks exchange anchors to find those that occur in multiple documents, since
   only their windows can be repeats. A shared anchor's *route* is a partition key derived from its first occurrence.
2. Consecutive windows with the same route are shuffled as one text *segment*, so a duplicated passage is shuffled
   about once rather than once per suffix.
3. Each shard sorts its suffixes with the difference-cover algorithm and compares adjacent prefixes. A run of equal
   prefixes contains all occurrences of one window, and those outside its smallest ``doc_id`` are repeats.

A skewed route that is too large for one task, such as a line present in every document, is salted into parts. The
earliest occurrences in each part advance to another round, which repartitions them by window content and merges about
a thousand parts at a time until one remains. Hashes are only used for partitioning; matches always compare bytes.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tilestats.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    dense_ranks,
    low_byte_masks,
    merge_spans,
    mix,
    sliding_uint64,
    counts_to_offsets,
    offsets_to_segment_ids,
    range_sums,
    concat_ranges,
    sort_with_order,
)
from tilestats.llm.blocks import Blocks, arrow_schema, as_table, grouped
from tilestats.llm.exchange import Arrays, Exchange, MessageSpec
from tilestats.llm.suffix_array import suffix_array
from tilestats.llm.texts import binary_array, list_array, text_bytes, to_arrow_arrays
from tilestats.workspace import Store, materialize, scratch, task_count

MIN_BYTES = 50
SHARD_BYTES = 1 << 18
PARTS_PER_ROUND = 1 << 10

_ROW_BYTES = 64
_WINDOW_BATCH_SIZE = 1 << 14
_ROUTE_BYTES = 512
_NUM_POSITIONS = 1 << 15
_SEGMENT_SCHEMA = (
    "block long, doc_id long, route long, bytes binary, starts array<long>"
)
_UNDECIDED_FIELD = f"undecided array<struct<{_SEGMENT_SCHEMA}, part long, parts long>>"
_SHARD_RESULT_SCHEMA = (
    f"block long, starts array<long>, ends array<long>, {_UNDECIDED_FIELD}"
)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, with each run's start, window count, row index and anchor hash."""

    starts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    anchors: np.ndarray


def _anchor_bytes(length: int) -> int:
    """Return the anchor size: about 2/3 of a window, long enough to be rare but short enough for windows to share."""
    return min(length, max(8, length // 12 * 8))


def _minimiser_hashes(chunks: np.ndarray, length: int) -> np.ndarray:
    """Return each window's anchor hash, given the 8-byte chunk at every position."""
    anchor_size = _anchor_bytes(length)
    chunks, count = chunks & low_byte_masks(anchor_size), len(chunks) - anchor_size + 1
    hashes = chunks[:count] * GOLDEN_RATIO_64
    for offset in range(8, anchor_size, 8):
        hashes += chunks[offset : offset + count]
        hashes *= GOLDEN_RATIO_64
    covered = 1
    num_candidates = length - anchor_size + 1
    while step := min(covered, num_candidates - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _anchor_runs(docs: pa.RecordBatch, length: int) -> _AnchorRuns:
    data, offsets = text_bytes(docs["text"])
    chunks = sliding_uint64(data)
    num_windows = max(len(data) - length + 1, 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - length + 1, 0)] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for begin in range(0, num_windows, _WINDOW_BATCH_SIZE):
        end = min(begin + _WINDOW_BATCH_SIZE, num_windows)
        hashes = _minimiser_hashes(chunks[begin : end + length - 1], length)
        run_starts = np.flatnonzero(run_start_mask(hashes) | is_boundary[begin:end])
        starts.append(begin + run_starts)
        anchors.append(hashes[run_starts])
    starts = np.concatenate(starts)
    rows = offsets_to_segment_ids(np.searchsorted(starts, offsets))
    has_id = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    is_valid = (starts + length <= offsets[1:][rows]) & has_id[rows]
    counts = np.diff(starts, append=num_windows)
    return _AnchorRuns(
        starts[is_valid],
        counts[is_valid],
        rows[is_valid],
        mix(np.concatenate(anchors)[is_valid]),
    )


def _distinct_anchors(
    docs: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct anchors and their packed ``place`` values.

    ``place`` is twice the position bucket of the first occurrence, plus 1 if the anchor occurs in multiple rows.
    """
    runs = _anchor_runs(docs, length)
    sorted_anchors, order = sort_with_order(runs.anchors)
    is_run_start = run_start_mask(sorted_anchors)
    anchors = sorted_anchors[is_run_start]
    first = order[is_run_start]
    last = order[np.roll(is_run_start, -1)]
    return anchors, runs.starts[first] // _ROUTE_BYTES % _NUM_POSITIONS * 2 + (
        runs.rows[first] != runs.rows[last]
    )


def _anchor_occurrences(entries: Arrays) -> Arrays:
    """Unpack each block's anchor entries into a document count (capped at 2) and a global first position."""
    position, in_multiple_docs = np.divmod(entries["place"], 2)
    return {
        "holders": in_multiple_docs + 1,
        "first": entries["block"] * _NUM_POSITIONS + position,
    }


def _assign_routes(holders: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Return each anchor's route, or 0 if it occurs in only one document."""
    return np.where(holders > 1, first + 1, 0)


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [
            content[start:end]
            for start, end in zip(starts.tolist(), (starts + sizes).tolist())
        ],
        pa.binary(),
    )


def _find_shared_segments(blocks: Blocks, length: int, store: Store) -> DataFrame:
    spec = MessageSpec(
        "u4",
        {"place": "u2"},
        {"holders": np.add, "first": np.minimum},
        "i8",
        expand=_anchor_occurrences,
    )
    anchors_per_byte = 2 / (length - _anchor_bytes(length) + 2)
    exchange = Exchange(
        blocks,
        spec,
        lambda docs: _distinct_anchors(docs, length),
        anchors_per_byte,
        store,
    )
    lookup_routes = exchange.first.answers_to

    def extract_segments(
        block_id: int, docs: pa.RecordBatch, responses: pa.Table
    ) -> list:
        runs = _anchor_runs(docs, length)
        anchors, anchor_idx = dense_ranks(runs.anchors)
        routes = lookup_routes(anchors, responses)[anchor_idx]
        first = np.flatnonzero(
            run_start_mask(routes, runs.rows, runs.starts // (4 * _WINDOW_BATCH_SIZE))
        )
        sizes = range_sums(runs.counts, np.append(first, len(routes))) + length - 1
        first, sizes = first[routes[first] > 0], sizes[routes[first] > 0]
        content = _slice_bytes(text_bytes(docs["text"])[0], runs.starts[first], sizes)
        starts = list_array(runs.starts[first], np.arange(len(first) + 1))
        return [
            np.full(len(first), block_id),
            docs["doc_id"].take(runs.rows[first]),
            routes[first],
            content,
            starts,
        ]

    return blocks.map_with(
        exchange.answer(_assign_routes), extract_segments, _SEGMENT_SCHEMA
    )


def window_classes(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a class ID per position such that equal windows share an ID, with 0 where no window starts."""
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    ] = True
    suffixes = suffix_array(data)
    suffixes = suffixes[np.flatnonzero(is_window_start[suffixes])]
    chunks = sliding_uint64(data)
    match_idx = np.arange(1, len(suffixes))
    curr, prev = suffixes[1:], suffixes[:-1]
    for offset in range(0, length, 8):
        equal = np.flatnonzero(
            (chunks[offset:][curr] ^ chunks[offset:][prev])
            & low_byte_masks(length - offset)
            == 0
        )
        match_idx = match_idx[equal]
        curr = curr[equal]
        prev = prev[equal]
    is_new_class = np.ones(len(suffixes), np.int64)
    is_new_class[match_idx] = 0
    class_ids = np.zeros(len(data), np.int64)
    class_ids[suffixes] = np.cumsum(is_new_class)
    return class_ids


def _group_by_key(
    keys: np.ndarray, *columns: np.ndarray | pa.Array
) -> tuple[np.ndarray, list[pa.Array]]:
    """Return one representative row index per key, and each column's values collected into a list per key."""
    sorted_keys, order = sort_with_order(keys)
    starts = np.flatnonzero(run_start_mask(sorted_keys))
    return order[starts], [
        list_array(column.take(order), np.append(starts, len(keys)))
        for column in columns
    ]


def _window_hashes(
    data: np.ndarray, positions: np.ndarray, length: int, seeds: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64(data)
    hashes = mix(seeds.view(np.uint64))
    for offset in range(0, length, 8):
        hashes = mix(
            hashes + (chunks[offset:][positions] & low_byte_masks(length - offset))
        )
    return hashes.view(np.int64)


def _compare_shard(shard: pa.Table, length: int, schema: pa.Schema) -> pa.Table:
    """Return the repeated spans per block, plus one row listing the ``undecided`` windows of salted routes."""
    # Deduplicate segments so that the suffixes of identical segments are sorted only once.
    segments = shard["bytes"].combine_chunks().dictionary_encode()
    data, offsets = text_bytes(segments.dictionary)
    starts = shard["starts"].combine_chunks()
    rows = starts.value_parent_indices().to_numpy()
    blocks, ids, part, num_parts = (
        shard[name].to_numpy()[rows] for name in ("block", "doc_id", "part", "parts")
    )
    segment_ids = segments.indices.to_numpy()[rows]
    counts = np.diff(offsets)[segment_ids] - length + 1
    block_shifts = starts.flatten().to_numpy() - offsets[segment_ids]

    positions = concat_ranges(offsets[segment_ids], counts)
    parents = offsets_to_segment_ids(counts_to_offsets(counts))
    class_ids = window_classes(data, offsets, length)[positions]
    window_doc_ids = np.repeat(ids, counts)
    min_doc_ids = np.full(len(data) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, class_ids, window_doc_ids)
    is_repeat = min_doc_ids[class_ids] < window_doc_ids

    is_run_start = run_start_mask(is_repeat, parents)
    first = np.flatnonzero(is_run_start & is_repeat)
    last = np.flatnonzero(np.roll(is_run_start, -1) & is_repeat)
    shift = block_shifts[parents[first]]
    span_blocks = blocks[parents[first]]
    key_idx, spans = _group_by_key(
        span_blocks, positions[first] + shift, positions[last] + shift + length
    )
    decided = as_table([span_blocks[key_idx], *spans, pa.nulls(len(key_idx))], schema)

    # Emit each undecided window once per document, with all of its positions in that document.
    pending = np.flatnonzero(np.repeat(num_parts > 1, counts) & ~is_repeat)
    doc_keys = dense_ranks(
        dense_ranks(blocks)[1] * len(ids) + dense_ranks(ids.view(np.uint64))[1]
    )[1]
    doc_window_keys = doc_keys[parents[pending]] * len(min_doc_ids) + class_ids[pending]
    key_idx, (block_starts,) = _group_by_key(
        doc_window_keys, positions[pending] + block_shifts[parents[pending]]
    )
    source = parents[pending[key_idx]]
    window_starts = positions[pending[key_idx]]
    part = part[source] // PARTS_PER_ROUND
    num_parts = -(-num_parts[source] // PARTS_PER_ROUND)
    routes = _window_hashes(data, window_starts, length, part)
    content = _slice_bytes(data, window_starts, length)
    fields = list(schema.field("undecided").type.value_type)
    columns = to_arrow_arrays(
        [blocks[source], ids[source], routes, content, block_starts, part, num_parts],
        fields,
    )
    undecided = list_array(
        pa.StructArray.from_arrays(columns, fields=fields),
        np.array([0, len(window_starts)]),
    )
    return pa.concat_tables(
        [decided, as_table([[None], [None], [None], undecided], schema)]
    )


def _shard_count(spark: SparkSession, total_bytes: int | None) -> int:
    return max(math.ceil((total_bytes or 0) / SHARD_BYTES), task_count(spark))


def _partition_segments(segments_df: DataFrame, store: Store) -> GroupedData:
    """Group segments by ``shard``, adding the salt (``part``) and the route's number of salt buckets (``parts``)."""
    sized_df = store(
        segments_df.withColumn("size", F.length("bytes") + _ROW_BYTES),
        {"compression": "zstd"},
    )
    num_shards = _shard_count(
        sized_df.sparkSession, sized_df.agg(F.sum("size")).first()[0]
    )
    part_counts_df = sized_df.groupBy("route").agg(
        F.ceil(F.sum("size") / SHARD_BYTES).alias("parts")
    )
    sharded_df = (
        sized_df.join(store(part_counts_df.filter("parts > 1")), "route", "left")
        .fillna(1, ["parts"])
        .withColumn("part", F.pmod(F.xxhash64("block", "doc_id"), "parts"))
        .withColumn("shard", F.pmod(F.xxhash64("route", "part"), F.lit(num_shards)))
        .drop("route", "size")
    )
    return grouped(sharded_df, "shard", num_shards * SHARD_BYTES)


def _partition_undecided(findings: DataFrame, total_bytes: int) -> GroupedData:
    """Group undecided windows by the ``shard`` that their route maps to."""
    num_shards = _shard_count(findings.sparkSession, total_bytes)

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in (batch["undecided"].flatten() for batch in batches):
            shard_ids = windows.field("route").to_numpy() % num_shards
            key_idx, (window_lists,) = _group_by_key(shard_ids, windows)
            yield pa.record_batch(
                {"shard": shard_ids[key_idx], "undecided": window_lists}
            )

    sharded_df = findings.select("undecided").mapInArrow(
        split_by_shard, f"shard long, {_UNDECIDED_FIELD}"
    )
    return grouped(sharded_df, "shard", total_bytes)


def _find_repeated_spans(blocks: Blocks, length: int) -> DataFrame:
    """Return the ``starts`` and ``ends`` of repeated spans in each block's concatenated texts. Spans may overlap."""
    if length < 1:
        raise ValueError(f"A repeat must have at least one byte, not {length}")
    schema = arrow_schema(_SHARD_RESULT_SCHEMA)

    def process_shard(shard: pa.Table) -> pa.Table:
        if "undecided" in shard.column_names:
            shard = pa.Table.from_struct_array(pc.list_flatten(shard["undecided"]))
        return _compare_shard(shard, length, schema)

    with scratch(blocks.table.sparkSession) as store:
        shards, round_dfs = (
            _partition_segments(_find_shared_segments(blocks, length, store), store),
            [],
        )
        while shards is not None:
            round_dfs.append(
                store(shards.applyInArrow(process_shard, _SHARD_RESULT_SCHEMA))
            )
            num_pending = (
                round_dfs[-1].agg(F.sum(F.array_size("undecided.part"))).first()[0]
            )
            shards = (
                _partition_undecided(round_dfs[-1], num_pending * (length + _ROW_BYTES))
                if num_pending
                else None
            )
        return materialize(
            reduce(DataFrame.union, round_dfs)
            .filter("block IS NOT NULL")
            .drop("undecided")
        )


def _merged(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. A temporary one-byte gap between texts prevents merging across them."""
    rows = np.searchsorted(offsets, starts, "right")
    starts, ends = merge_spans(starts + rows, ends + rows)
    rows = np.searchsorted(offsets + np.arange(1, len(offsets) + 1), starts, "right")
    return starts - rows, ends - rows


def _remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Remove the given merged spans, returning each text's remaining bytes and the number of bytes removed."""
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    num_removed = range_sums(ends - starts, np.searchsorted(starts, offsets))
    return (
        binary_array(data[keep_mask], offsets - counts_to_offsets(num_removed)),
        num_removed,
    )


def _flatten_spans(spans: pa.Table) -> list[np.ndarray]:
    return [
        np.array(pc.list_flatten(spans[name]), np.int64) for name in ("starts", "ends")
    ]


def find_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Mark bytes covered by a ``min_bytes``-byte substring that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` as half-open byte ranges, and the ``kept`` bytes.
    Matches are computed on the original input, may overlap, and never cross document boundaries. Null text is treated
    as empty. Rows with the same ID are not deduplicated against each other, and rows with a null ID are excluded from
    matching. All rows are preserved, and empty input gives empty output. Each task needs enough memory for one block
    or one document, whichever is larger.
    """

    def annotate_batch(batch: pa.RecordBatch, spans: pa.Table) -> list:
        data, offsets = text_bytes(batch["text"])
        starts, ends = _merged(offsets, *_flatten_spans(spans))
        deduplicated, num_removed = _remove_spans(data, offsets, starts, ends)
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = offsets[offsets_to_segment_ids(span_offsets)]
        relative_spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return [
            np.diff(offsets),
            num_removed,
            list_array(relative_spans, span_offsets),
            deduplicated,
        ]

    blocks = Blocks(docs, materialize)
    schema = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept binary"
    return blocks.with_columns(
        _find_repeated_spans(blocks, min_bytes), annotate_batch, schema
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, count_column: str = "n_removed"
) -> DataFrame:
    """Remove the spans marked by :func:`find_repeats` from ``text`` and add the removed byte count as ``count_column``.

    Partially marked characters are removed entirely so that the text remains valid UTF-8. Null text stays null.
    """

    def deduplicate(batch: pa.RecordBatch, spans: pa.Table) -> list:
        data, offsets = text_bytes(batch["text"])
        starts, ends = _flatten_spans(spans)
        is_continuation = np.append(data >> 6 == 0b10, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
        deduplicated, num_removed = _remove_spans(
            data, offsets, *_merged(offsets, starts, ends)
        )
        return [
            pc.if_else(batch["text"].is_valid(), deduplicated.view(pa.string()), None),
            num_removed,
        ]

    blocks = Blocks(docs, materialize)
    return blocks.with_columns(
        _find_repeated_spans(blocks, min_bytes),
        deduplicate,
        f"text string, `{count_column}` long",
    )
