"""Test sequence packing against best-fit decreasing, brute-force search and direct tokenizer output."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import shared_tables_dir
from tests.llm import published
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    random_words,
)
from tests.rows import create_df
from tilestats.llm import packing, patterns, queries

PIECE_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def reference_pieces(rows, capacity, end_id=2):
    for doc_id, text in rows:
        token_ids = [
            *published.byte_level(True)
            .encode(text or "", add_special_tokens=False)
            .ids,
            end_id,
        ]
        boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def collect_validated_sequences(assigned_rows, capacity):
    """Group rows by sequence in offset order, asserting that chunks are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(assigned_rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def build_packing_plan(counts, capacity):
    plan = patterns.plan_patterns(counts, capacity)
    assert patterns.count_chunks_by_length(plan) == Counter(counts)
    assert all(
        num_sequences > 0 and sum(lengths.elements()) <= capacity
        for lengths, num_sequences in plan
    )
    return plan, sum(pattern.sequences for pattern in plan)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 4))
def test_subset_sum_index_finds_exact_fit_with_fewest_available_chunks(
    lengths, num_used
):
    index = patterns.SubsetSumIndex(Counter(lengths), 30)
    remaining = lengths[num_used:]
    for length in lengths[:num_used]:
        index.change(length, -1)
    for target in range(31):
        exact_fits = [
            sorted(subset)
            for size in range(4)
            for subset in combinations(remaining, size)
            if sum(subset) == target
        ]
        actual = index.complement(target)
        assert (
            (sorted(actual) in exact_fits and len(actual) == len(exact_fits[0]))
            if exact_fits
            else actual is None
        )


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_plan_covers_all_chunks_with_no_more_sequences_than_best_fit(counts):
    best_fit_count = best_fit_decreasing(Counter(counts).elements(), 40)
    assert (
        sum(pattern.sequences for pattern in patterns.best_fit_patterns(counts, 40))
        == best_fit_count
    )
    assert build_packing_plan(counts, 40)[1] <= best_fit_count


def test_exact_fit_is_optimal_on_best_fit_worst_case():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        build_packing_plan(counts, 100)[1],
        best_fit_decreasing(Counter(counts).elements(), 100),
    ) == (9, 11)


def test_exact_fit_pattern_is_dropped_when_its_chunks_fit_in_other_sequences():
    counts = {600: 3, 400: 1, 312: 2}
    assert (
        len(patterns.exact_fit_patterns(counts, 1024)) == 1
        and build_packing_plan(counts, 1024)[1] == 3
    )


def test_pattern_count_scales_with_distinct_lengths_not_chunk_count():
    counts = {length: 10**12 // (length + 50) for length in range(1, 1025)}
    plan, num_sequences = build_packing_plan(counts, 1024)
    assert len(plan) < 4 * 1024 and 1024 * num_sequences < 1.001 * sum(
        length * n for length, n in counts.items()
    )


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_sequences_preserve_all_document_tokens(spark, capacity):
    rng = random.Random(31)
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>",
        *(" a" * count for count in (5, 6, 7, 13, 63, 64)),
    ]
    rows = [
        *enumerate(
            [*texts, *(random_words(rng, rng.randrange(60)) for _ in range(30))]
        ),
        (None, "no id"),
        (3, "x"),
    ]
    tokenizer = published.broadcast(spark, queries.BYTE_LEVEL_FILE, match_special=True)
    assigned_df = packing.assign_chunks_to_sequences(
        packing.tokenize_and_chunk(
            create_documents_df(spark, rows), tokenizer, 70_000, capacity
        ),
        capacity,
    )
    assert to_multiset(row[:5] for row in assigned_df.collect()) == to_multiset(
        reference_pieces(rows, capacity, 70_000)
    )

    expected = []
    for sequence_id, chunks in collect_validated_sequences(
        assigned_df.collect(), capacity
    ).items():
        tokens = b"".join(row.tokens for row in chunks)
        expected.append(
            (
                sequence_id,
                len(tokens) // 4,
                tokens,
                [row.doc_id for row in chunks],
                [row.offset for row in chunks],
            )
        )
    assert to_multiset(packing.build_sequences(assigned_df).collect()) == to_multiset(
        expected
    )


def test_model_inputs_have_per_chunk_segment_and_position_ids(spark):
    rng, capacity = random.Random(35), 16
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_words(rng, rng.randrange(20)) for _ in range(30)),
            ]
        ),
        (None, None),
        (None, None),
    ]
    tokenizer = published.broadcast(spark, queries.BYTE_LEVEL_FILE)
    assigned_df = packing.assign_chunks_to_sequences(
        packing.tokenize_and_chunk(
            create_documents_df(spark, rows), tokenizer, 2, capacity
        ),
        capacity,
    )
    sequences_df = packing.build_sequences(assigned_df).selectExpr(
        "sequence_id", "tokens", "offsets", "'own' AS input_ids"
    )

    expected = []
    for sequence_id, chunks in collect_validated_sequences(
        assigned_df.collect(), capacity
    ).items():
        chunk_token_ids = (np.frombuffer(row.tokens, "<u4").tolist() for row in chunks)
        inputs = [
            (token, segment, pos)
            for segment, ids in enumerate(chunk_token_ids, 1)
            for pos, token in enumerate(ids)
        ]
        expected.append(
            (
                sequence_id,
                [row.offset for row in chunks],
                *zip(*inputs, *[(-1, 0, 0)] * (20 - len(inputs))),
            )
        )
    assert to_multiset(
        packing.with_model_inputs(sequences_df, -1, 20).collect()
    ) == to_multiset(expected)
    assert packing.with_model_inputs(sequences_df.limit(0), -1).isEmpty()
    with pytest.raises(Exception, match="room for 15"):
        packing.with_model_inputs(sequences_df, -1, 15).collect()


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([6, 6, 6, 4], (4, 22, 3, 1, 3, 8 / 30)),
        ([6, 6, 6], (3, 18, 3, 0, 3, 0.4)),
        ([], (0, 0, 0, 0, 0, None)),
    ],
)
def test_packing_report_compares_sequence_count_to_lower_bound(
    spark, lengths, expected
):
    assigned_df = packing.assign_chunks_to_sequences(
        create_df(spark, [(1, 0, length) for length in lengths], PIECE_SCHEMA), 10
    )
    assert packing.packing_report(assigned_df, 10).first() == pytest.approx(expected)


def test_long_text_is_chunked_without_truncation(spark):
    rows = [(1, random_words(random.Random(32), 450_000))]
    chunks_df = packing.tokenize_and_chunk(
        create_documents_df(spark, rows),
        published.broadcast(spark, queries.BYTE_LEVEL_FILE),
        2,
    )
    assert sorted(chunks_df.collect()) == list(
        reference_pieces(rows, packing.MAX_SEQUENCE_LENGTH)
    )


def test_assignment_preserves_duplicates_and_is_independent_of_partitioning(
    spark, many_tasks
):
    rows = [(None, 0, 3)] * 900 + [
        (doc_id, 0, 1 + doc_id % 10) for doc_id in range(300)
    ]
    first_run, second_run = (
        packing.assign_chunks_to_sequences(
            create_df(spark, rows, PIECE_SCHEMA).repartition(n), 10
        ).collect()
        for n in (1, 5)
    )
    assert to_multiset(first_run) == to_multiset(second_run) and to_multiset(
        row[:3] for row in first_run
    ) == to_multiset(rows)
    assert len(collect_validated_sequences(first_run, 10)) <= best_fit_decreasing(
        [length for *_, length in rows], 10
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_is_rejected(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.assign_chunks_to_sequences(
            create_df(spark, [(1, 0, length)], PIECE_SCHEMA), 10
        )


def test_packed_pieces_query_uses_no_more_sequences_than_best_fit(spark):
    rows = (
        pq.read_table(f"{shared_tables_dir('sf0.01')}/documents.parquet")
        .to_pandas()
        .iloc[:, :2]
        .values.tolist()
    )
    assigned_rows = queries.packed_pieces(spark, shared_tables_dir("sf0.01")).collect()
    assert to_multiset(row[:5] for row in assigned_rows) == to_multiset(
        (*fields, zlib.crc32(tokens))
        for *fields, tokens in reference_pieces(rows, 1024)
    )
    assert len(collect_validated_sequences(assigned_rows, 1024)) <= best_fit_decreasing(
        [row.length for row in assigned_rows], 1024
    )
