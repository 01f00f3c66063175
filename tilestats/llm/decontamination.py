"""Detect benchmark contamination in training documents using suffix arrays.

The corpus is split into shards of a few megabytes, and each shard builds a word-level suffix array once, independently
of the benchmark. Every suffix of every item is then searched in every shard (see :mod:`tilestats.llm.suffix_search`) to
find its longest exact match and all occurrences of that match.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. They are compared as strings,
not hashes. The benchmark is broadcast in parts of about ``PART_BYTES``. Up to ``PARTS_PER_PASS`` parts are searched in
a single scan without a shuffle. For larger benchmarks, the shards are materialized and searched in multiple passes.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import (
    dense_ranks,
    distinct,
    merge_spans,
    counts_to_offsets,
    offsets_to_segment_ids,
    range_sums,
    concat_ranges,
)
from tilestats.llm.blocks import Blocks, arrow_schema, as_table
from tilestats.llm.suffix_search import SuffixIndex
from tilestats.llm.texts import (
    PUNCTUATION_TABLE,
    SLICE_BYTES,
    list_array,
    iter_batch_slices,
    split_words,
    with_computed_columns,
    word_strings,
)
from tilestats.workspace import materialize, scratch

WINDOW_SIZE = 10
PART_BYTES = 4 << 20
PARTS_PER_PASS = 16

_ADDED_SCHEMA = (
    "n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>, "
    "longest_match struct<words: long, start: long, item_id: string, item_start: long>"
)
_SUFFIX_MATCH_SCHEMA = (
    "item_id string, item_start long, words long, doc_id long, start long"
)
_SHARD_WRITE_OPTIONS = {
    "parquet.block.size": "1048576",
    "parquet.page.size.row.check.min": "1",
}


class _Texts(NamedTuple):
    """Dictionary-encoded texts. ``symbols`` holds 1-based indices into ``vocabulary``, with 0 terminating each text."""

    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Texts":
        words = split_words(texts, PUNCTUATION_TABLE)
        encoded = word_strings(words).dictionary_encode()
        symbols = np.insert(encoded.indices.to_numpy() + 1, words.offsets[1:], 0)
        return cls(
            encoded.dictionary, symbols, words.offsets + np.arange(len(words.offsets))
        )

    def in_words_of(self, other: "_Texts") -> np.ndarray:
        """Re-encode the symbols with the vocabulary of ``other``, mapping out-of-vocabulary words to 0."""
        vocab_mapping = pc.fill_null(
            pc.index_in(self.vocabulary, other.vocabulary), -1
        ).to_numpy()
        return np.insert(vocab_mapping + 1, 0, 0)[self.symbols]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert positions in ``symbols`` to row indices and word offsets within those rows."""
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        return rows, positions - self.offsets[rows]


def _shard(texts: pa.Array) -> tuple[_Texts, SuffixIndex]:
    docs = _Texts.of(texts)
    return docs, SuffixIndex.of(docs.symbols)


def _serialize_shard(texts: pa.Array) -> bytes:
    return pickle.dumps(list(map(tuple, _shard(texts))))


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, _Texts, SuffixIndex]]:
    """Yield the key, encoded texts and suffix index from each ``(key, serialized shard)`` row."""
    for key, payload in (row for batch in batches for row in zip(*batch.columns)):
        docs, index = pickle.loads(payload.as_py())
        yield key, _Texts(*docs), SuffixIndex(*index)


class _PartitionedBenchmark:
    """Benchmark items, hash-partitioned into ``count`` parts."""

    def __init__(self, benchmark: DataFrame):
        self._items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
            "text != ''"
        )
        self.count = math.ceil(
            (self._items.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
            / PART_BYTES
        )

    def passes(self) -> Iterator[Broadcast]:
        """Yield one broadcast per pass, with at most ``PARTS_PER_PASS`` parts to bound executor memory."""
        partitioned = self._items.withColumn(
            "part", F.pmod(F.xxhash64("item_id", "text"), F.lit(self.count))
        )
        for first_part in range(0, self.count, PARTS_PER_PASS):
            part_ids = range(first_part, min(first_part + PARTS_PER_PASS, self.count))
            pass_items = (
                partitioned.filter(F.col("part").between(first_part, part_ids[-1]))
                .distinct()
                .toArrow()
            )
            pass_items = pass_items.sort_by(
                [("item_id", "descending"), ("text", "descending")]
            )[::-1]
            parts = (
                pass_items.filter(pc.field("part") == part_id) for part_id in part_ids
            )
            payload = [
                (
                    part["item_id"].combine_chunks(),
                    *_Texts.of(part["text"].combine_chunks()),
                )
                for part in parts
            ]
            yield self._items.sparkSession.sparkContext.broadcast(payload)


def _parts(broadcast: Broadcast) -> list[tuple[pa.Array, _Texts]]:
    return [(ids, _Texts(*items)) for ids, *items in broadcast.value]


def _row_item_pairs(
    rows: np.ndarray, offsets: np.ndarray, range_ids: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Join rows to items on their suffix array range and return the distinct pairs, packed as ``row << 32 | item``."""
    range_rows = distinct(offsets_to_segment_ids(offsets) << 32 | rows)
    range_items = distinct(range_ids << 32 | items)
    offsets = np.searchsorted(range_rows >> 32, np.arange(len(offsets)))
    counts = np.diff(offsets)[range_items >> 32]
    return distinct(
        range_rows[concat_ranges(offsets[range_items >> 32], counts)] << 32
        | np.repeat(range_items & 0xFFFFFFFF, counts)
    )


def _extract_covered_runs(
    symbols: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 0-terminated runs of symbols covered by the windows, and each symbol's original position."""
    run_starts, run_ends = merge_spans(starts, starts + window)
    positions = concat_ranges(run_starts, run_ends - run_starts + 1)
    runs = symbols[positions]
    runs[np.cumsum(run_ends - run_starts + 1) - 1] = 0
    return runs, positions


def _find_longest_matches(
    doc_runs: tuple[np.ndarray, ...], item_runs: tuple[np.ndarray, ...], window: int
) -> list[np.ndarray]:
    """Return the document position, length and item position of the longest match at each hit.

    Each such match consists of matching windows, so only the runs they cover need to be searched.
    """
    (doc_symbols, doc_positions), (item_symbols, item_positions) = doc_runs, item_runs
    index = SuffixIndex.of(item_symbols)
    matches = index.longest_matches(doc_symbols, window, len(doc_symbols))
    return [
        doc_positions[matches.start],
        matches.length,
        item_positions[index.places(matches, np.maximum)],
    ]


def _search_shard(
    docs: _Texts, index: SuffixIndex, ids: pa.Array, items: _Texts, window: int
) -> tuple:
    """Search a shard for one benchmark part. Return the hit spans and each row's matched items and longest match."""
    query = items.in_words_of(docs)
    item_indices = offsets_to_segment_ids(items.offsets)
    required_lengths = np.minimum(np.diff(items.offsets) - 1, window)[item_indices]
    matches = index.longest_matches(query, required_lengths, required_lengths)

    # Suffix array ranges for one match length are identical or disjoint, so each position is listed once per length.
    unique_ranges, range_ids = dense_ranks(matches.length << 32 | matches.low)
    last_match = np.zeros_like(unique_ranges)
    np.maximum.at(last_match, range_ids, np.arange(len(range_ids)))
    offsets = counts_to_offsets((matches.high - matches.low)[last_match])
    starts = index.suffixes[
        concat_ranges(matches.low[last_match], np.diff(offsets))
    ].astype(np.int64)
    match_indices = last_match[offsets_to_segment_ids(offsets)]
    hits = [starts, matches.length[match_indices], matches.start[match_indices]]
    spans = np.stack(merge_spans(starts, starts + hits[1]))
    rows, matched_items = np.divmod(
        _row_item_pairs(
            docs.locate(starts)[0], offsets, range_ids, item_indices[matches.start]
        ),
        1 << 32,
    )

    window_hits = (docs.symbols, starts[hits[1] == window]), (
        query,
        matches.start[matches.length == window],
    )
    extended_hits = _find_longest_matches(
        *(_extract_covered_runs(*side, window) for side in window_hits), window
    )
    starts, lengths, item_positions = map(np.append, hits, extended_hits)
    order = np.lexsort(
        (item_positions, starts, lengths, hit_rows := docs.locate(starts)[0])
    )
    best = order[np.flatnonzero(np.diff(hit_rows[order], append=-1))]
    (row, start), (item, item_start) = docs.locate(starts[best]), items.locate(
        item_positions[best]
    )
    longest = {
        "row": row,
        "words": lengths[best],
        "start": start,
        "item_id": ids.take(item),
        "item_start": item_start,
    }
    return (
        spans,
        pa.table({"row": rows, "item_id": ids.take(matched_items)}),
        pa.table(longest),
    )


def _merge_search_results(docs: _Texts, findings: Iterable[tuple]) -> list:
    """Merge one shard's search results across all benchmark parts."""
    spans, matched_items, longest = zip(*findings)
    span_starts, span_ends = merge_spans(*np.concatenate(spans, axis=1))
    offsets = np.searchsorted(span_starts, docs.offsets)
    start = docs.locate(span_starts)[1]
    all_rows = np.arange(len(docs.offsets))
    hit_spans = list_array(
        pa.StructArray.from_arrays(
            [start, start + span_ends - span_starts], ["start", "end"]
        ),
        offsets,
    )

    matched_items = pa.concat_tables(matched_items).drop_null()
    unique_ids = matched_items["item_id"].unique().sort()
    pairs = distinct(
        matched_items["row"].to_numpy() << 32
        | pc.index_in(matched_items["item_id"], unique_ids).to_numpy()
    )
    item_ids = list_array(
        unique_ids.take(pairs & 0xFFFFFFFF), np.searchsorted(pairs >> 32, all_rows)
    )

    fields = longest[0].column_names[1:]
    ranked = pa.concat_tables(longest).sort_by(
        [("row", "ascending"), *((name, "descending") for name in fields)]
    )
    best = np.searchsorted(ranked["row"].to_numpy(), all_rows)
    matches = pa.StructArray.from_arrays(
        [ranked[name].combine_chunks() for name in fields], fields
    )
    longest_match = matches.take(pa.array(best[:-1], mask=best[:-1] == best[1:]))
    return [
        np.diff(docs.offsets) - 1,
        range_sums(span_ends - span_starts, offsets),
        hit_spans,
        item_ids,
        longest_match,
    ]


def _search_in_multiple_passes(
    docs: DataFrame, benchmark: _PartitionedBenchmark, window: int
) -> DataFrame:
    def run_pass(broadcast: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, *shard in _deserialize_shards(batches):
                findings = [
                    _search_shard(*shard, *part, window) for part in _parts(broadcast)
                ]
                yield pa.record_batch(
                    {"block": [block], "findings": [pickle.dumps(findings)]}
                )

        findings_df = materialize(
            shards.mapInArrow(search_partition, "block long, findings binary")
        )
        broadcast.unpersist()
        return findings_df

    def merge_passes(rows: pa.RecordBatch, pass_results: pa.Table) -> list:
        findings = (
            result
            for payload in pass_results["findings"].to_pylist()
            for result in pickle.loads(payload)
        )
        return _merge_search_results(_Texts.of(rows["text"]), findings)

    blocks = Blocks(docs, materialize)
    with scratch(docs.sparkSession) as store:
        shards = blocks.map(
            lambda block, rows: [[block], [_serialize_shard(rows["text"])]],
            "block long, shard binary",
        )
        shards = store(shards, _SHARD_WRITE_OPTIONS)
        return blocks.with_columns(
            reduce(DataFrame.union, map(run_pass, benchmark.passes())),
            merge_passes,
            _ADDED_SCHEMA,
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """Find where documents contain ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Adds ``n_words``; ``n_hit``, the number of matched words; ``hit_spans``, the merged matches as half-open word
    ranges; ``item_ids``, the distinct matched ids sorted as strings; and ``longest_match``, with its length and start
    offsets in the document and item. ``longest_match`` is the last match on ties, and null if nothing matches.

    A null text has no words, and an item without words matches nothing. Items with a null id count towards hits but are
    omitted from ``item_ids``; duplicate ids are listed once. Texts and items are never truncated, and the search takes
    near-linear time even if they are very long or periodic. Documents are processed independently, so duplicate rows
    are preserved. Existing columns with the output names are overwritten. An empty benchmark produces no hits, and an
    empty corpus produces no rows.
    """
    if window < 1:
        raise ValueError(f"A window must have at least one word, not {window}")
    items = _PartitionedBenchmark(benchmark)
    if items.count > PARTS_PER_PASS:
        return _search_in_multiple_passes(docs, items, window)
    (broadcast,) = items.passes()

    def search_texts(texts: pa.Array) -> list:
        encoded, index = _shard(texts)
        return _merge_search_results(
            encoded,
            (
                _search_shard(encoded, index, *part, window)
                for part in _parts(broadcast)
            ),
        )

    # Each shard is searched for every benchmark suffix, so use larger shards to amortize a larger benchmark.
    return with_computed_columns(
        docs,
        _ADDED_SCHEMA,
        search_texts,
        "text",
        limit=SLICE_BYTES * min(items.count, 4),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """Drop documents in which :func:`find_contamination` finds a match, returning the other rows unchanged."""
    nested_docs = docs.select("text", F.struct("*").alias("document"))
    return (
        find_contamination(nested_docs, benchmark, window)
        .filter("n_hit = 0")
        .select("document.*")
    )


def _best_places(shards: Iterable[tuple], parts: Sequence[_Texts]) -> list[np.ndarray]:
    """Return the lexicographically smallest ``(-match length, doc_id, start)`` for each item suffix in each part."""
    best = [np.zeros((3, len(items.symbols)), np.int64) for items in parts]
    for doc_ids, docs, index in shards:
        for items, part_best in zip(parts, best):
            matches = index.longest_matches(
                items.in_words_of(docs), 1, len(items.symbols)
            )
            rows, starts = docs.locate(index.places(matches, np.minimum))
            new = np.stack([-matches.length, doc_ids.values.to_numpy()[rows], starts])
            old = part_best[:, matches.start]
            is_better = np.take_along_axis(
                new < old, (new != old).argmax(axis=0)[None], axis=0
            )
            part_best[:, matches.start] = np.where(is_better, new, old)
    return best


def longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the longest exact match in the corpus for every suffix of every benchmark item.

    Returns ``item_id``, ``item_start``, the length in ``words``, and the smallest ``doc_id`` and ``start`` where the
    match occurs. Items with the same id, including null, are grouped together and report their best match per offset.
    Suffixes whose first word is not in the corpus are omitted, so the result is empty if either input is. Documents
    with a null id are skipped, and other columns are ignored.
    """
    output_schema = arrow_schema(_SUFFIX_MATCH_SCHEMA)
    items = _PartitionedBenchmark(benchmark)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_rows in (
            batch[rows].sort_by("doc_id")
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            doc_ids = list_array(shard_rows["doc_id"], np.array([0, len(shard_rows)]))
            yield pa.record_batch(
                {"doc_ids": doc_ids, "shard": [_serialize_shard(shard_rows["text"])]}
            )

    def run_pass(broadcast: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts = _parts(broadcast)
            for (ids, texts), best in zip(
                parts,
                _best_places(
                    _deserialize_shards(batches), [texts for _, texts in parts]
                ),
            ):
                matched = np.flatnonzero(best[0])
                item, start = texts.locate(matched)
                yield from as_table(
                    [ids.take(item), start, -best[0, matched], *best[1:, matched]],
                    output_schema,
                ).to_batches()

        return shards.mapInArrow(search_partition, _SUFFIX_MATCH_SCHEMA)

    corpus = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    shards = corpus.mapInArrow(build_shards, "doc_ids array<long>, shard binary")
    if items.count > PARTS_PER_PASS:
        shards = materialize(shards, _SHARD_WRITE_OPTIONS)
    best = F.min_by(
        F.struct("words", "doc_id", "start"),
        F.struct(-F.col("words"), "doc_id", "start"),
    )
    matches = reduce(DataFrame.union, map(run_pass, items.passes()))
    return (
        matches.groupBy("item_id", "item_start")
        .agg(best.alias("best"))
        .select("item_id", "item_start", "best.*")
    )
