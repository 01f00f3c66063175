"""Tests for substring deduplication against a reference implementation that indexes every window."""

import random

import pytest

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    apply_random_edits,
    random_words,
)
from tilestats.llm import blocks, repeats


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    shared_line = random_words(rng, 14)
    base_text = random_words(rng, 300)
    texts = [
        f"{random_words(rng, rng.randrange(30))} {shared_line} {random_words(rng, rng.randrange(30))}"
        for _ in range(80)
    ]
    texts += [apply_random_edits(rng, base_text, n_edits) for n_edits in range(12)] + [
        base_text
    ] * 20
    texts += ["ab" * 200, "ba" * 90, "é" * 70, "é" * 26] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    unrelated_text = random_words(rng, 40)
    return [
        *enumerate(texts, -20),
        (None, base_text),
        (None, unrelated_text),
        (500, unrelated_text),
        (500, unrelated_text),
        (2**62, unrelated_text),
    ]


def collect_dedup_results(spark, rows, length):
    result = repeats.find_repeats(create_documents_df(spark, rows), length).collect()
    assert all(
        row.n_bytes == len((row.text or "").encode()) == row.n_removed + len(row.kept)
        for row in result
    )
    return to_multiset((row.doc_id, row.removed_spans, row.kept) for row in result)


@pytest.mark.parametrize("length", [1, 7, 20, 50])
def test_removes_byte_windows_seen_in_earlier_documents(
    spark, rows, length, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5000)
    assert collect_dedup_results(spark, rows, length) == to_multiset(
        plain.remove_repeated_spans(rows, length)
    )


def test_matches_reference_with_multiple_shards_and_rounds(
    spark, rows, monkeypatch, many_tasks
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1500)
    monkeypatch.setattr(repeats, "PARTS_PER_ROUND", 3)
    assert collect_dedup_results(spark, rows, 50) == to_multiset(
        plain.remove_repeated_spans(rows, 50)
    )


def test_match_requires_full_window_in_a_single_other_document(spark):
    text = "".join(random.Random(4).choices("abcdefghij", k=200))
    rows = list(
        enumerate(
            [
                text[:30],
                text[30:60],
                text[:60],
                text[:49],
                text[100:] * 2,
                f"<{text[5:55]}>",
            ]
        )
    )
    assert {row[:2] for row in collect_dedup_results(spark, rows, 50) if row[1]} == {
        (5, ((1, 51),))
    }


def test_fully_deduplicates_very_long_and_periodic_texts(spark):
    long_text = random_words(random.Random(5), 200_000, 10**6)
    periodic_text = "z" * 1_500_000
    rows = [
        (1, long_text),
        (2, f"new{long_text}"),
        (3, periodic_text),
        (4, f"{periodic_text}!"),
    ]
    assert {
        doc_id: kept_bytes.decode()
        for doc_id, _, kept_bytes in collect_dedup_results(spark, rows, 50)
    } == {1: long_text, 2: "new", 3: periodic_text, 4: "!"}


def test_removal_respects_utf8_character_boundaries(spark):
    # In UTF-8, the characters before "-shared-" end in the same byte, and those after it start with the same byte.
    rows = [(1, "é-shared-ü"), (2, "aĩ-shared-öb"), (3, None), (4, "")]
    deduplicated_df = repeats.remove_repeats(create_documents_df(spark, rows), 8)
    assert sorted(deduplicated_df.collect()) == [
        (*rows[0], 0),
        (2, "ab", 12),
        (3, None, 0),
        (4, "", 0),
    ]
