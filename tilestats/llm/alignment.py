"""Aligning the tokens of two tokenizers, as distillation and vocabulary transfer between their models need it.

Both tokenizations spell the same bytes. The offsets at which both end a token cut them into *groups* of equal text.
They are found by intersecting the cumulative ends in a hash table from end to token index. Each group then expands into
*links*: the pairs of an A token and a B token whose bytes overlap.

Many tokenizers put a space before the text, so both are made to see one. A text that is null or empty, or whose tokens
on either side do not spell it exactly, has no tokens at all. Texts are aligned whole and independently, so repeated
rows stay and each counts as a document. Added columns replace those of the same name; an empty table gives no rows.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import (
    run_start_mask,
    distinct,
    counts_to_offsets,
    offsets_to_segment_ids,
    range_sums,
    concat_ranges,
)
from tilestats.llm.blocks import Blocks
from tilestats.llm.components import with_group_aggregates
from tilestats.llm.texts import (
    binary_array,
    list_array,
    iter_batch_slices,
    text_bytes,
    with_computed_columns,
)
from tilestats.llm.tokenizing import Tokenizer, prepend_space
from tilestats.workspace import materialize, scratch

# At 17 bytes a pair, 68 MB.
BROADCAST_PAIRS = 4_000_000

# A record of ``id_pairs``: an A id above the 23 bits of a B id, and how many of the text's links have these two.
ID_PAIR_DTYPE = np.dtype([("pair", "<i8"), ("links", "<u4")])

_SLICE_BYTES = 1 << 20
_PAIR_SLICE_BYTES = 16 << 20
_PAIR_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SUPPORT_SCHEMA = "n_best long, count_sum long"
_DICTIONARY_ENTRIES = 1 << 12
_ID_BITS = 23
_PAIR_KEY_EXPR = f"shiftleft(bigint(a_id), {_ID_BITS}) | b_id AS pair"


class _Tokens(NamedTuple):
    """One side of several texts: all ``ids``, the ``offsets`` of each text's, and the byte at which each one ends."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray

    def only(self, texts: np.ndarray) -> "_Tokens":
        """Leave the tokens of the chosen texts, and none for the others."""
        if texts.all():
            return self
        counts = np.diff(self.offsets)
        kept = np.repeat(texts, counts)
        return _Tokens(
            self.ids[kept],
            counts_to_offsets(counts * texts),
            np.cumsum(np.diff(self.ends, prepend=0)[kept]),
        )


def _tokenize(texts: pa.Array, tokenizer: Tokenizer) -> tuple[_Tokens, np.ndarray]:
    """The tokens of each text behind its space, and whether they spell exactly that."""
    encoder = tokenizer.load()
    spaced = prepend_space(texts)
    ids, offsets = encoder.encode(texts if encoder.adds_space else spaced)
    spelled, borders = text_bytes(encoder.token_bytes.take(ids))
    faithful = pc.equal(binary_array(spelled, borders[offsets]), spaced)
    return _Tokens(ids, offsets, borders[1:]), faithful.to_numpy(zero_copy_only=False)


def _index_by_end(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The token that stops at each ``wanted`` byte, or -1. Each dictionary covers a stretch, to fit the CPU's cache."""
    firsts = np.arange(0, len(ends), _DICTIONARY_ENTRIES)
    found = [np.empty(0, np.int64)]
    for first, own in zip(
        firsts, np.split(wanted, np.searchsorted(wanted, ends[firsts[1:]]))
    ):
        index = pc.fill_null(
            pc.index_in(own, pa.array(ends[first : first + _DICTIONARY_ENTRIES])), -1
        ).to_numpy()
        found.append(np.where(index < 0, -1, index + first))
    return np.concatenate(found)


class _Alignment:
    """Several texts aligned in a row, which works because both sides end a token wherever a text ends.

    Group ``g`` has the tokens from ``a_cuts[g]`` and ``b_cuts[g]`` up to the next cuts. ``a_links`` and ``b_links`` are
    the two tokens of each link. ``group_offsets`` and ``link_offsets`` say where each text's begin.
    """

    def __init__(self, texts: pa.Array, first: Tokenizer, second: Tokenizer):
        (a, a_faithful), (b, b_faithful) = _tokenize(texts, first), _tokenize(
            texts, second
        )
        a, b = self.a, self.b = [side.only(a_faithful & b_faithful) for side in (a, b)]

        index_in_b = _index_by_end(a.ends, b.ends)
        common = np.flatnonzero(index_in_b >= 0)
        self.a_cuts = np.append(0, common + 1)
        self.b_cuts = np.append(0, index_in_b[common] + 1)
        self.group_offsets = np.searchsorted(self.a_cuts, a.offsets)

        # Inside a group an A token ends within a B token, which the next A token therefore shares.
        inner = np.flatnonzero(index_in_b < 0)
        first_b = np.empty(len(a.ids), np.int64)
        last_b = index_in_b
        first_b[self.a_cuts[:-1]] = self.b_cuts[:-1]
        first_b[inner + 1] = last_b[inner] = np.searchsorted(b.ends, a.ends[inner])
        spans = last_b - first_b + 1
        links_before = counts_to_offsets(spans)
        self.a_links = offsets_to_segment_ids(links_before)
        self.b_links = concat_ranges(first_b, spans)
        self.link_offsets = links_before[a.offsets]

    def id_pairs(self) -> pa.Array:
        """Each text's different pairs of linked ids, in order, as the bytes of ``ID_PAIR`` records."""
        links = (
            offsets_to_segment_ids(self.link_offsets) << _ID_BITS
            | self.a.ids[self.a_links]
        ) << _ID_BITS
        links |= self.b.ids[self.b_links]
        links.sort()
        first = np.flatnonzero(run_start_mask(links))
        records = np.empty(len(first), ID_PAIR_DTYPE)
        records["pair"], records["links"] = links[first] & (
            1 << 2 * _ID_BITS
        ) - 1, np.diff(first, append=len(links))
        return binary_array(records, np.searchsorted(first, self.link_offsets))

    def groups(self) -> pa.Array:
        sides = [
            list_array(self.a.ids, self.a_cuts),
            list_array(self.b.ids, self.b_cuts),
        ]
        return list_array(
            pa.StructArray.from_arrays(sides, ["a_ids", "b_ids"]), self.group_offsets
        )

    def group_ends(self) -> pa.Array:
        """The byte of its own text, without the space before it, at which each group ends."""
        borders = np.append(0, self.a.ends)
        starts = borders[self.a.offsets[offsets_to_segment_ids(self.group_offsets)]]
        return list_array(borders[self.a_cuts[1:]] - starts - 1, self.group_offsets)

    def groups_text(self) -> pa.Array:
        def spelled(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
            decimals = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
            return pc.binary_join(list_array(decimals.take(ids), cuts), ",")

        sides = spelled(self.a.ids, self.a_cuts), spelled(self.b.ids, self.b_cuts)
        return pc.binary_join(
            list_array(pc.binary_join_element_wise(*sides, "|"), self.group_offsets),
            ";",
        )

    def links(self) -> pa.Array:
        text = offsets_to_segment_ids(self.link_offsets)
        sides = [
            self.a_links - self.a.offsets[text],
            self.b_links - self.b.offsets[text],
        ]
        return list_array(
            pa.StructArray.from_arrays(sides, ["a_index", "b_index"]), self.link_offsets
        )

    def link_bytes(self) -> pa.Array:
        """How many bytes the two tokens of each link share. Links follow each other without a gap."""
        ends = np.minimum(self.a.ends[self.a_links], self.b.ends[self.b_links])
        return list_array(np.diff(ends, prepend=0), self.link_offsets)


# What can be asked for per document: each column's type, and how it follows from the alignment.
COLUMNS: dict[str, tuple[str, Callable]] = {
    "a_ids": ("array<int>", lambda found: list_array(found.a.ids, found.a.offsets)),
    "b_ids": ("array<int>", lambda found: list_array(found.b.ids, found.b.offsets)),
    "groups": (
        "array<struct<a_ids: array<int>, b_ids: array<int>>>",
        _Alignment.groups,
    ),
    "group_ends": ("array<long>", _Alignment.group_ends),
    "groups_text": ("string", _Alignment.groups_text),
    "links": ("array<struct<a_index: long, b_index: long>>", _Alignment.links),
    "link_bytes": ("array<long>", _Alignment.link_bytes),
    "id_pairs": ("binary", _Alignment.id_pairs),
    "n_a": ("long", lambda found: np.diff(found.a.offsets)),
    "n_b": ("long", lambda found: np.diff(found.b.offsets)),
    "n_groups": ("long", lambda found: np.diff(found.group_offsets)),
    "n_links": ("long", lambda found: np.diff(found.link_offsets)),
}


def _build_schema(columns: Sequence[str]) -> str:
    if unknown := set(columns) - COLUMNS.keys():
        raise ValueError(
            f"Unknown columns {sorted(unknown)}; choose from {', '.join(COLUMNS)}"
        )
    return ", ".join(f"{name} {COLUMNS[name][0]}" for name in columns)


def align_tokens(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    columns: Sequence[str] = ("a_ids", "b_ids", "groups", "links"),
) -> DataFrame:
    """Add the chosen ``COLUMNS`` for each ``text``, without a shuffle.

    ``links`` index into ``a_ids`` and ``b_ids``. ``groups_text`` spells the ``groups`` as ``a1,a2|b1;a3|b2,b3``.
    ``group_ends`` are the groups' ends in the UTF-8 bytes of the text. ``link_bytes`` are the sizes of the overlaps, by
    which a loss or a label of one side's tokens can be shared out among the other's.
    ``id_pairs`` holds all that :func:`count_links` and :func:`score_links` need to know of a text.
    """

    def compute(texts: pa.Array) -> list:
        found = _Alignment(texts, a, b)
        return [COLUMNS[name][1](found) for name in columns]

    return with_computed_columns(
        docs, _build_schema(columns), compute, "text", limit=_SLICE_BYTES
    )


def store_alignments(aligned: DataFrame) -> DataFrame:
    """Keep rows with ``id_pairs`` for :func:`count_links` and :func:`score_links`, so that no text is encoded twice."""
    return materialize(aligned, _PAIR_WRITE_OPTIONS)


def _unpack_id_pairs(id_pairs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The records of all documents in a row, and the offsets of each one's."""
    data, offsets = text_bytes(id_pairs)
    return data.view(ID_PAIR_DTYPE), offsets // ID_PAIR_DTYPE.itemsize


def count_links(aligned: DataFrame) -> DataFrame:
    """The stored map between the vocabularies: each linked ``a_id`` and ``b_id``, with the ``documents`` that link it.

    It is counted from the ``id_pairs`` of :func:`align_tokens`. ``is_best`` marks the pairs with the highest count of
    their ``a_id``, ties included. Counts are combined before the shuffle, and there is at most a row per pair of ids
    however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for id_pairs in (
            batch[0][rows]
            for batch in batches
            for rows in iter_batch_slices(batch[0], _PAIR_SLICE_BYTES)
        ):
            pairs = np.sort(_unpack_id_pairs(id_pairs)[0]["pair"])
            first = np.flatnonzero(run_start_mask(pairs))
            a_id, b_id = (
                side.astype(np.int32) for side in np.divmod(pairs[first], 1 << _ID_BITS)
            )
            yield pa.record_batch(
                {
                    "a_id": a_id,
                    "b_id": b_id,
                    "documents": np.diff(first, append=len(pairs)),
                }
            )

    partial = aligned.select("id_pairs").mapInArrow(
        count, "a_id int, b_id int, documents long"
    )
    with scratch(aligned.sparkSession) as store:
        counts = store(
            partial.groupBy("a_id", "b_id").agg(F.sum("documents").alias("documents"))
        )
        ranked = with_group_aggregates(
            counts, "a_id", store, F.max("documents").alias("highest")
        )
        return materialize(
            ranked.selectExpr(
                "a_id", "b_id", "documents", "documents = highest AS is_best"
            )
        )


def _compute_support(id_pairs: pa.Array, counts: pa.Table) -> list[np.ndarray]:
    """Each text's best links and the sum of its links' counts. ``counts`` is sorted by ``pair``."""
    records, offsets = _unpack_id_pairs(id_pairs)
    linked = pa.array(records["pair"].copy()).dictionary_encode()
    known = counts["pair"].to_numpy()
    first, beyond = (
        np.searchsorted(known, linked.dictionary.to_numpy(), side)
        for side in ("left", "right")
    )
    rows = counts.take(pa.array(first, mask=first == beyond))
    values = (
        pc.fill_null(rows[name].cast(pa.int64()), 0).to_numpy()
        for name in ("is_best", "documents")
    )
    return [
        range_sums(value[linked.indices.to_numpy()] * records["links"], offsets)
        for value in values
    ]


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Say how usual each document's links are under the ``counts`` of :func:`count_links`, from any corpus.

    ``id_pairs`` makes way for ``n_best``, the links that are best pairs, and ``count_sum``, the total of all links'
    counts, to which an unknown pair adds 0. Up to ``BROADCAST_PAIRS`` pairs are broadcast and no document is shuffled.
    With more, the documents are stored in blocks, and each block is joined with the pairs that it holds.
    """
    counts = counts.selectExpr(_PAIR_KEY_EXPR, "documents", "is_best")
    if counts.count() <= BROADCAST_PAIRS:
        shared = aligned.sparkSession.sparkContext.broadcast(
            counts.toArrow().sort_by("pair").combine_chunks()
        )
        scored = with_computed_columns(
            aligned,
            _SUPPORT_SCHEMA,
            lambda id_pairs: _compute_support(id_pairs, shared.value),
            "id_pairs",
            limit=_PAIR_SLICE_BYTES,
        )
        return scored.drop("id_pairs")

    def ask(block: int, rows: pa.RecordBatch) -> list[np.ndarray]:
        pairs = distinct(_unpack_id_pairs(rows["id_pairs"])[0]["pair"])
        return [np.full(len(pairs), block), pairs]

    blocks = Blocks(aligned, materialize, "id_pairs")
    answers = blocks.map(ask, "block long, pair long").join(counts, "pair")
    scored = blocks.with_columns(
        answers,
        lambda rows, own: _compute_support(rows["id_pairs"], own.sort_by("pair")),
        _SUPPORT_SCHEMA,
    )
    return scored.drop("id_pairs")
