"""Exact Jaccard similarity join on word shingles, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Each document's shingle set is sorted by ascending document frequency over the whole corpus. Two similar sets must
share a shingle among their first few, so only these *prefixes* are joined. Shingles unique to one document sort first
and cannot match, so most documents are pruned before the join. A candidate pair must then pass three filters, and is
verified only once (see :mod:`tilestats.llm.overlaps`):

* **length**: the set sizes must be close enough to reach the threshold;
* **position**: enough shingles must remain in both sets from the matching one onward;
* **suffix**: when both sets are partitioned at the same pivots, the partitions must allow enough overlap. The join
  applies this to 512 fixed partitions, using one parity bit per partition size. The filter is applied again before the
  suffixes are merged, with pivots taken from the pair itself.

Identical sets are deduplicated before the join. A group of near duplicates has quadratically many edges, and only a few
are needed to find connected components. Each set is therefore first compared with one leader per prefix shingle, and
after that only with sets in other components.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 56-bit hashes, so the probability of
a collision for a pair of 100,000-word documents is about 1 in 10 million.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sort_with_order,
)
from tilestats.llm.blocks import ROW_BITS, Blocks
from tilestats.llm.components import (
    connected_components,
    with_root,
    with_group_aggregates,
)
from tilestats.llm.exchange import Exchange, MessageSpec
from tilestats.llm.overlaps import verified
from tilestats.llm.texts import (
    WHITESPACE_TABLE,
    binary_array,
    list_array,
    split_words,
    word_hashes,
)
from tilestats.workspace import Store, materialize, scratch

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
POSTINGS_PER_TASK = 256

_DOC_FREQUENCY_SPEC = MessageSpec(
    "u4", {"documents": "u2"}, {"documents": np.add}, "u1"
)
_SHINGLES_PER_BYTE = 1 / 6
_PARITY_COLUMNS = [f"parities_{word}" for word in range(8)]
_SHINGLE_SET_SCHEMA = ", ".join(
    [
        "row long, doc_id long, size long, digest binary, shared long, prefix array<long>, shingles binary"
    ]
    + [f"{name} long" for name in _PARITY_COLUMNS]
)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, row index) pairs in sorted order, as two arrays."""
    words = split_words(texts, WHITESPACE_TABLE)
    word_counts = np.diff(words.offsets)
    # Zero padding stops shingles from spanning two texts, and completes the single shingle of a short text.
    hashes = np.insert(word_hashes(words), np.repeat(words.offsets[1:], width - 1), 0)
    window_hashes = hashes[: len(hashes) - width + 1].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[shift : shift + len(window_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes, order = sort_with_order(
        mix(
            window_hashes[
                concat_ranges(
                    counts_to_offsets(word_counts + width - 1)[:-1], shingle_counts
                )
            ]
        )
    )
    rows = offsets_to_segment_ids(counts_to_offsets(shingle_counts)).astype(np.uint16)[
        order
    ]
    is_first = run_start_mask(sorted_hashes, rows)
    return sorted_hashes[is_first], rows[is_first].astype(np.int64)


def _quantise_doc_frequency(documents: np.ndarray) -> np.ndarray:
    """Quantise document frequencies to a one-byte logarithmic scale, where 0 means exactly one document.

    Shingles with the same bucket and 32-bit key are counted together. Such collisions can only overestimate a frequency.
    """
    return np.minimum(np.ceil(6 * np.log2(documents.astype(np.float32))), 255)


def _parity_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the parity of each set's shingle count per hash partition. A differing bit implies the sets differ there."""
    partition = (shingles % np.uint64(64 * len(_PARITY_COLUMNS))).view(np.int64)
    signatures = np.zeros((len(_PARITY_COLUMNS), len(offsets) - 1), np.int64)
    np.bitwise_xor.at(
        signatures,
        (partition >> 6, offsets_to_segment_ids(offsets)),
        1 << (partition & 63),
    )
    return signatures


def _build_shingle_sets(
    blocks: Blocks, width: int, threshold: Fraction, store: Store
) -> DataFrame:
    """Return one row per document with the ``size`` of its shingle set.

    If the prefix contains a shingle found in another document, the row also has the shared ``shingles`` in ascending
    frequency order, their count (``shared``), those in the ``prefix``, their parity signature, and a ``digest`` that
    matches only for identical sets.
    """

    def count_doc_frequencies(docs: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        hashes, _ = _hash_shingles(docs["text"], width)
        run_starts = np.flatnonzero(run_start_mask(hashes))
        return hashes[run_starts], np.diff(run_starts, append=len(hashes))

    exchange = Exchange(
        blocks, _DOC_FREQUENCY_SPEC, count_doc_frequencies, _SHINGLES_PER_BYTE, store
    )
    lookup_frequencies = exchange.first.answers_to

    def build_block_sets(block: int, docs: pa.RecordBatch, responses: pa.Table) -> list:
        hashes, rows = _hash_shingles(docs["text"], width)
        run_starts = np.flatnonzero(run_start_mask(hashes))
        frequencies = np.repeat(
            lookup_frequencies(hashes[run_starts], responses),
            np.diff(run_starts, append=len(hashes)),
        )
        sizes = np.bincount(rows, minlength=len(docs))
        selected = np.flatnonzero(frequencies)
        shared_counts = np.bincount(rows[selected], minlength=len(docs))
        min_overlap = np.maximum(
            -(-sizes * threshold.numerator // threshold.denominator), 1
        )
        prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)
        selected = selected[prefix_lengths[rows[selected]] > 0]
        selected = selected[
            sort_with_order(rows[selected] << 8 | frequencies[selected])[1]
        ]
        sorted_shingles = frequencies[selected].astype(np.uint64) << np.uint64(
            56
        ) | hashes[selected] >> np.uint64(8)
        offsets = counts_to_offsets(shared_counts * (prefix_lengths > 0))
        prefixes = list_array(
            sorted_shingles[concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64),
            counts_to_offsets(prefix_lengths),
        )
        row_ids = block << ROW_BITS | np.arange(len(docs))
        digests = [None] * len(docs)
        for row in np.flatnonzero(prefix_lengths):
            content = sorted_shingles[offsets[row] : offsets[row + 1]]
            has_unique_shingles = shared_counts[row] < sizes[row]
            digests[row] = (
                row_ids[row].tobytes()
                if has_unique_shingles
                else hashlib.blake2b(content, digest_size=16).digest()
            )
        content = [
            prefixes,
            binary_array(sorted_shingles, offsets),
            *_parity_signatures(sorted_shingles, offsets),
        ]
        return [row_ids, docs["doc_id"], sizes, digests, shared_counts, *content]

    return blocks.map_with(
        exchange.answer(_quantise_doc_frequency), build_block_sets, _SHINGLE_SET_SCHEMA
    )


class _SimilarityJoin:
    """Self-join over a corpus's stored shingle sets. Each distinct set is a ``node``, identified by its first row."""

    def __init__(self, blocks: Blocks, width: int, threshold: float, store: Store):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self.store = store
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.sets = store(_build_shingle_sets(blocks, width, self.threshold, store))
        self.joinable = self.sets.filter("digest IS NOT NULL")
        self.nodes = store(
            self.joinable.groupBy("digest").agg(
                F.min("row").alias("node"), F.min("doc_id").alias("first_id")
            )
        )
        set_metadata = self.joinable.selectExpr(
            "row AS node", "size", "shared", *_PARITY_COLUMNS, "prefix"
        )
        prefixes = store(set_metadata.join(self.nodes, "node", "semi"))
        exploded = prefixes.select(
            "*", F.posexplode("prefix").alias("position", "shingle")
        )
        self.postings = exploded.selectExpr(
            "* EXCEPT (prefix, position)", "shared - position AS remaining"
        )

    def _candidates(
        self, left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Return the distinct pairs ``a < b`` that have different roots and pass the filters, with the larger ``size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        hamming_distance = " + ".join(
            f"bit_count(x.{name} ^ y.{name})" for name in _PARITY_COLUMNS
        )
        return (
            left.alias("x")
            .join(right.alias("y"), keys)
            .filter("x.root <> y.root")
            .filter(
                f"{denominator} * least(x.size, y.size) >= {numerator} * greatest(x.size, y.size)"
            )
            .filter(
                f"{numerator + denominator} * least(x.remaining, y.remaining) >= {numerator} * (x.size + y.size)"
            )
            .filter(
                f"{numerator + denominator} * (x.shared + y.shared - ({hamming_distance})) >= {2 * numerator} * (x.size + y.size)"
            )
            .selectExpr(
                "least(x.node, y.node)",
                "greatest(x.node, y.node)",
                "greatest(x.size, y.size)",
            )
            .toDF("a", "b", "size")
            .distinct()
        )

    def leader_pairs(self) -> DataFrame:
        """Pair each set with the leader of each of its prefix shingles: the set with the fewest shingles before that one."""
        sort_key = F.expr(
            "shiftleft(least(size - remaining, 1000000), 40) + shiftrightunsigned(xxhash64(node), 24)"
        )
        leader_columns = (
            F.min_by(name, sort_key).alias(name)
            for name in self.postings.columns
            if name != "shingle"
        )
        sides = (
            self.postings,
            self.store(self.postings.groupBy("shingle").agg(*leader_columns)),
        )
        return self._candidates(
            *(side.withColumn("root", F.col("node")) for side in sides), ["shingle"]
        )

    def pairs_across(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs among postings with different values of ``root``.

        Each shingle's largest component is left off the probe side, since probes from the others find its sets. In a
        similar pair, the smaller set has the shingle within a shorter prefix, so sets that have it later probe only the
        ``early`` postings. Long posting lists are salted into partitions, and each probe is replicated to all of them.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        component_sizes = postings.groupBy("shingle", "root").count()
        shingle_stats = component_sizes.groupBy("shingle").agg(
            F.max_by("root", "count").alias("largest"),
            F.ceil(F.sum("count") / POSTINGS_PER_TASK).alias("parts"),
            F.count("*").alias("classes"),
        )
        cross_component_postings = self.store(
            postings.join(self.store(shingle_stats.filter("classes > 1")), "shingle")
        ).withColumn(
            "early",
            F.expr(f"{numerator + denominator} * remaining >= {2 * numerator} * size"),
        )
        index_side = cross_component_postings.withColumn(
            "part", F.pmod(F.xxhash64("node"), "parts")
        )
        probe_side = (
            cross_component_postings.filter("root <> largest")
            .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
            .withColumn(
                "early", F.explode(F.expr("if(early, array(true, false), array(true))"))
            )
        )
        return self._candidates(probe_side, index_side, ["shingle", "part", "early"])

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the stored candidate pairs that meet the threshold, with their ``similarity``."""
        sets = self.joinable.selectExpr(
            "row AS node", "size", "size(prefix) AS prefix", "shingles"
        )
        return verified(pairs, sets, self.threshold, self.store)

    def roots(self) -> DataFrame:
        """Compute the connected components of the nodes."""
        leader_candidates = self.store(self.leader_pairs())
        roots = connected_components(
            self.verify(leader_candidates).select("a", "b"), self.store
        )
        remaining_candidates = self.store(
            self.pairs_across(with_root(self.postings, roots)).join(
                leader_candidates, ["a", "b"], "anti"
            )
        )
        if not remaining_candidates.count():
            return roots
        return connected_components(
            roots.union(self.verify(remaining_candidates).select("a", "b")), self.store
        )

    def members(self) -> DataFrame:
        """Return the ``row``, ``doc_id``, ``size`` and ``root`` of every document included in the join."""
        components = with_root(self.nodes, self.roots())
        return self.store(
            self.joinable.join(components, "digest").select(
                "row", "doc_id", "size", "root"
            )
        )


def near_duplicate_classes(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document is represented by its distinct shingles of ``words`` words. A shorter text is one shingle; a null or blank
    text has none and matches nothing. Two documents are connected if their Jaccard similarity is at least ``threshold``,
    compared using integer arithmetic. Rows with a duplicate or null id are separate documents, and ``component_id`` is
    null only if no member has an id. Other columns are ignored, and empty input returns no rows.
    """
    with scratch(docs.sparkSession) as store:
        join = _SimilarityJoin(
            Blocks(docs.select("doc_id", "text"), store), words, threshold, store
        )
        members = join.members()
        components = with_group_aggregates(
            members, "root", store, F.min("doc_id").alias("component_id")
        )
        singletons = join.sets.filter("digest IS NULL").selectExpr(
            "doc_id", "size AS n_shingles", "doc_id AS component_id"
        )
        return materialize(
            singletons.union(components.select("doc_id", "size", "component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`near_duplicate_classes`.

    The row with the smallest ``doc_id`` is kept. Nulls sort last, and ties are broken by read order.
    """
    blocks = Blocks(docs, materialize)
    with scratch(docs.sparkSession) as store:
        members = _SimilarityJoin(blocks, words, threshold, store).members()
        first_row = F.expr("min_by(row, struct(isnull(doc_id), doc_id, row)) AS first")
        duplicates = materialize(
            with_group_aggregates(members, "root", store, first_row)
            .filter("row <> first")
            .select("row")
        )

    def filter_block(
        block: int, batch: pa.RecordBatch, block_duplicates: pa.Table
    ) -> list[pa.Array]:
        keep_mask = np.ones(len(batch), bool)
        keep_mask[block_duplicates["row"].to_numpy() - (block << ROW_BITS)] = False
        return batch.filter(keep_mask).columns

    return blocks.map_with(
        duplicates.withColumn("block", F.shiftright("row", ROW_BITS)),
        filter_block,
        docs.schema,
    )


def similar_pairs(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return every edge of :func:`near_duplicate_classes`, without enumerating pairs of identical sets.

    The first DataFrame has ``left_id``, ``right_id`` and ``similarity`` for each similar pair of distinct sets, each
    identified by its smallest id. The second maps every ``doc_id`` to that ``representative`` id. Nulls, blank texts and
    duplicate ids are handled as in that function. Other columns are ignored, and empty input returns two empty DataFrames.
    """
    with scratch(docs.sparkSession) as store:
        join = _SimilarityJoin(
            Blocks(docs.select("doc_id", "text"), store), words, threshold, store
        )
        edges = join.verify(
            store(join.pairs_across(join.postings.withColumn("root", F.col("node"))))
        )
        for endpoint in "ab":
            edges = edges.join(
                join.nodes.selectExpr(
                    f"node AS {endpoint}", f"first_id AS id_{endpoint}"
                ),
                endpoint,
            )
        sorted_ids = F.sort_array(F.array("id_a", "id_b"))
        singletons = join.sets.filter("digest IS NULL").selectExpr(
            "doc_id", "doc_id AS representative"
        )
        return (
            materialize(
                edges.select(
                    sorted_ids[0].alias("left_id"),
                    sorted_ids[1].alias("right_id"),
                    "similarity",
                )
            ),
            materialize(
                singletons.union(
                    join.joinable.join(join.nodes, "digest").select(
                        "doc_id", "first_id"
                    )
                )
            ),
        )
