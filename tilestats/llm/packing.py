"""Pack documents into training sequences, splitting only those that are too long (Ding et al., 2024).

Chunks of equal length are interchangeable, so the whole corpus is packed as one bin-packing problem over a length
histogram (see :mod:`tilestats.llm.patterns`). Each chunk is then assigned a slot by its rank within its length.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.llm.arrays import (
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tilestats.llm.blocks import arrow_schema, as_table
from tilestats.llm.patterns import PackingPattern, plan_patterns
from tilestats.llm.texts import (
    binary_array,
    list_array,
    text_bytes,
    with_computed_columns,
)
from tilestats.llm.tokenizing import Tokenizer
from tilestats.operators.ordering import with_position
from tilestats.workspace import scratch

log = logging.getLogger(__name__)

MAX_SEQUENCE_LENGTH = 1024

_CHUNK_FIELDS = {"piece": "int", "start": "long", "length": "long", "tokens": "binary"}
_SLOT_SCHEMA = "length long, first_rank long, last_rank long, first_sequence long, sequences long, first_offset long"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and return one row per chunk of at most ``capacity`` tokens.

    Only a document's first chunk can be shorter. ``text`` is replaced by ``piece`` (zero-based chunk index), ``start``
    (token offset in the document), ``length`` and ``tokens`` (little-endian uint32 ids). Existing columns with these
    names are overwritten. Null or empty text yields a single one-token chunk, duplicate rows are preserved, and empty
    input returns no rows.
    """
    if capacity < 1 or end_id < 0:
        raise ValueError(
            f"Pieces need room for a token and an end id that is not negative, not {capacity}, {end_id}"
        )

    def chunk_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = tokenizer.load().encode(texts)
        doc_lengths = np.diff(offsets) + 1
        n_chunks = -(-doc_lengths // capacity)
        list_offsets = counts_to_offsets(n_chunks)
        chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        ends = ((doc_lengths - 1) % capacity + 1)[
            offsets_to_segment_ids(list_offsets)
        ] + chunk_index * capacity
        lengths = np.minimum(ends, capacity)
        tokens = binary_array(
            np.insert(ids.astype("<u4"), offsets[1:], end_id),
            counts_to_offsets(lengths),
        )
        fields = [chunk_index.astype(np.int32), ends - lengths, lengths, tokens]
        return [
            list_array(
                pa.StructArray.from_arrays(fields, list(_CHUNK_FIELDS)), list_offsets
            )
        ]

    temp_col = f"pieces_{uuid.uuid4().hex}"
    fields_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in _CHUNK_FIELDS.items())
    chunks = with_computed_columns(
        docs, f"{temp_col} array<struct<{fields_ddl}>>", chunk_batch, "text"
    ).drop("text")
    return (
        chunks.withColumn(temp_col, F.explode(temp_col))
        .withColumns({name: F.col(temp_col)[name] for name in _CHUNK_FIELDS})
        .drop(temp_col)
    )


def _length_counts(chunks: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    return counts


def _iter_slots(plan: Sequence[PackingPattern]) -> Iterator[tuple]:
    """Yield a slot row for each length in each pattern, with the range of chunk ranks assigned to it."""
    assigned, first_sequence = Counter(), 0
    for lengths, n_sequences in plan:
        offset = 0
        for length, copies in sorted(lengths.items(), reverse=True):
            yield length, assigned[length] + 1, assigned[
                length
            ] + copies * n_sequences, first_sequence, n_sequences, offset
            assigned[length] += copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences


def assign_chunks_to_sequences(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (contiguous from 0) and an ``offset`` within it, based on its ``length``.

    Chunks of equal length are ranked by ``order_by``, nulls first, with ties broken by read order. Ranking uses range
    partitioning, so a heavily skewed length is spread over many tasks. Duplicate rows each get a slot, existing columns
    with the output names are overwritten, and empty input returns no rows. Raises ``ValueError`` if a length is null or
    outside 1 to ``capacity``.
    """
    spark = chunks.sparkSession
    rows = chunks.select(
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        F.struct(*order_by, F.monotonically_increasing_id().alias("read_as")).alias(
            "turn"
        ),
    )
    with scratch(spark) as store:
        rows = store(rows)
        counts = _length_counts(rows, capacity)
        ranked = with_position(rows, ["length"], ["turn"])
    plan = plan_patterns(counts, capacity)
    min_sequences = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    log.info(
        "Packed into %d sequences; the tokens alone need %d",
        sum(pattern.sequences for pattern in plan),
        min_sequences,
    )

    # Small enough to broadcast: a few rows per length, regardless of corpus size.
    slots = spark.createDataFrame(
        as_table(
            np.array([*_iter_slots(plan)], np.int64).reshape(-1, 6).T,
            arrow_schema(_SLOT_SCHEMA),
        )
    )
    assignments = ranked.join(F.broadcast(slots), "length").filter(
        "position BETWEEN first_rank AND last_rank"
    )
    sequence_id = F.expr("first_sequence + (position - first_rank) % sequences")
    offset = F.expr("first_offset + (position - first_rank) div sequences * length")
    output_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assignments.select(output_row.alias("row")).select("row.*")


def build_sequences(assignments: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``length``, ``tokens``, and chunk ``doc_ids`` and ``offsets``.

    The offsets mark where attention masks and position ids reset. No padding is added.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens"))).alias(
        "pieces"
    )
    return (
        assignments.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), chunks)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.tokens, X'', (before, own) -> concat(before, own)) AS tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def with_model_inputs(
    sequences: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Convert the ``tokens`` from :func:`build_sequences` into three model input arrays of length ``capacity``.

    ``input_ids`` are padded with ``pad_id``. ``segment_ids`` number the chunks from 1, so attention can be restricted
    to a chunk, and ``position_ids`` restart at 0 in each chunk; both are 0 for padding. Existing columns with these
    names are overwritten, and empty input returns no rows. Fails if a sequence exceeds ``capacity`` tokens.
    """

    def build_inputs(tokens: pa.Array, offsets: pa.Array) -> list[pa.Array]:
        data, boundaries = text_bytes(tokens)
        ids = data.view("<u4")
        boundaries = boundaries // 4
        n_chunks = offsets.value_lengths().to_numpy()
        lengths = np.diff(boundaries)
        row_offsets = np.arange(len(tokens) + 1) * capacity
        if lengths.max() > capacity:
            raise ValueError(
                f"A sequence has {lengths.max()} tokens, but there is room for {capacity}"
            )
        chunk_lengths = np.diff(
            np.repeat(boundaries[:-1], n_chunks) + offsets.flatten().to_numpy(),
            append=len(ids),
        )
        segment_ids = np.repeat(
            concat_ranges(np.ones_like(n_chunks), n_chunks), chunk_lengths
        )
        padded = np.tile(np.array([[pad_id], [0], [0]], np.int32), row_offsets[-1])
        padded[:, concat_ranges(row_offsets[:-1], lengths)] = (
            ids,
            segment_ids,
            concat_ranges(np.zeros_like(chunk_lengths), chunk_lengths),
        )
        return [list_array(values, row_offsets) for values in padded]

    output_schema = (
        "input_ids array<int>, segment_ids array<int>, position_ids array<int>"
    )
    return with_computed_columns(
        sequences, output_schema, build_inputs, "tokens", "offsets"
    ).drop("tokens")


def packing_report(
    assignments: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row of packing efficiency metrics. Empty input yields zeros and a null ``padding_share``.

    ``fewest_sequences`` is a lower bound for any packing of these chunks: the larger of the sequence count required by
    the total tokens and the number of chunks longer than half a sequence. ``full_sequences`` need no padding.
    """
    aggregates = (
        "count(*) AS pieces",
        "sum(length) AS tokens",
        f"count_if(2 * length > {capacity}) AS long_pieces",
    )
    totals = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("pieces", "tokens", "long_pieces")
    )
    return (
        assignments.groupBy("sequence_id")
        .agg(*map(F.expr, aggregates))
        .selectExpr(
            *totals,
            "count(*) AS sequences",
            f"count_if(tokens = {capacity}) AS full_sequences",
        )
        .selectExpr(
            "* EXCEPT (long_pieces)",
            f"greatest((tokens + {capacity - 1}) div {capacity}, long_pieces) AS fewest_sequences",
            f"1 - try_divide(tokens, sequences * {capacity}) AS padding_share",
        )
    )
