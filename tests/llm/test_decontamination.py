"""Test decontamination against n-gram lookup and brute-force reference implementations."""

import os
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    random_words,
)
from tests.rows import create_df
from tilestats.llm import decontamination
from tilestats.llm.suffix_search import SuffixIndex

SYMBOLS = st.lists(st.sampled_from([0, 1, 1, 1, 1, 1, 2, 2, 3]), max_size=70)


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize(
    ("window", "part_bytes"), [(10, 10**6), (3, 10**6), (10, 700), (10, 40)]
)
def test_find_contamination_matches_ngram_reference(
    spark, monkeypatch, window, part_bytes
):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = random.Random(6)
    items = [
        (item_id, random_words(rng, rng.choice([2, 9, 10, 11, 40]), 12))
        for item_id in range(25)
    ]
    items += [
        items[0],
        (3, items[4][1]),
        (100, items[4][1]),
        (None, "lonely words"),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    sources = [(rng.choice(items)[1] or "").split() for _ in range(160)]
    excerpts = [
        " ".join(words[rng.randrange(3) :][: rng.randrange(8, 30)]) for words in sources
    ]
    texts = [
        f"{random_words(rng, 20, 14)} {a.upper()}, {b.replace(' ', '_ ')}."
        for a, b in zip(excerpts[::2], excerpts[1::2])
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "Lonely words!"]),
        (0, texts[0]),
        (None, texts[1]),
    ]

    result = decontamination.find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), window
    ).collect()
    actual = ((row.doc_id, row.n_words, row.hit_spans, row.item_ids) for row in result)
    assert to_multiset(actual) == to_multiset(
        plain.find_contamination(rows, items, window)
    )
    assert all(
        row.n_hit == sum(end - start for start, end in row.hit_spans) for row in result
    )

    tokenized_items = [
        (item_id, plain.alphanumeric_words(text)) for item_id, text in items
    ]
    suffixes = [
        (item_id, pos, tokens[pos:], min(len(tokens), window))
        for item_id, tokens in tokenized_items
        for pos in range(len(tokens))
    ]
    for row in result[::4]:
        words, matches = plain.alphanumeric_words(row.text), []
        for start, (item_id, pos, suffix, min_length) in product(
            range(len(words)), suffixes
        ):
            if (
                words[start] == suffix[0]
                and (length := len(os.path.commonprefix([words[start:], suffix])))
                >= min_length
            ):
                matches.append(
                    (length, start, None if item_id is None else str(item_id), pos)
                )
        assert row.longest_match == max(
            matches,
            key=lambda match: (*match[:2], match[2] or "", match[3]),
            default=None,
        )


@settings(deadline=None, database=None, max_examples=300)
@given(SYMBOLS, SYMBOLS, st.integers(1, 6), st.integers(0, 70))
def test_suffix_index_finds_all_occurrences_of_longest_matches(
    indexed, query, min_length, extra_length
):
    index = SuffixIndex.of(np.array([*indexed, 0]))
    haystack = bytes(indexed)
    expected = []
    for start in range(len(query)):
        needle = bytes(query[start : start + min_length + extra_length]).partition(
            b"\0"
        )[0]
        length = max(
            length for length in range(len(needle) + 1) if needle[:length] in haystack
        )
        positions = [
            pos
            for pos in range(len(indexed))
            if haystack.startswith(needle[:length], pos)
        ]
        expected += (
            [(start, length, positions, positions[0], positions[-1])]
            if length >= min_length
            else []
        )
    matches = index.longest_matches(
        np.array([*query, 0]), min_length, min_length + extra_length
    )
    positions = [
        sorted(index.suffixes[low:high]) for low, high in zip(matches.low, matches.high)
    ]
    position_bounds = (
        index.places(matches, reducer) for reducer in (np.minimum, np.maximum)
    )
    assert (
        list(zip(matches.start, matches.length, positions, *position_bounds))
        == expected
    )


@pytest.mark.parametrize("period", [1, 3, 10**6])
def test_search_count_scales_near_linearly_with_match_length(monkeypatch, period):
    search_counts = []
    original_search = SuffixIndex._first_from
    monkeypatch.setattr(
        SuffixIndex,
        "_first_from",
        lambda *args: search_counts.append(len(args[1])) or original_search(*args),
    )

    def count_searches(num_words):
        search_counts.clear()
        tokens = np.append(1 + np.arange(num_words) % period, 0)
        assert SuffixIndex.of(tokens).longest_matches(
            tokens, 1, num_words
        ).length.tolist() == list(range(num_words, 0, -1))
        return sum(search_counts)

    assert count_searches(20_000) < 2.3 * count_searches(10_000)


def test_long_and_periodic_items_are_matched_in_full(spark):
    long_item = random_words(random.Random(48), 20_000)
    periodic_item = "la di da " * 7000
    rows = [
        (1, f"so {long_item} ends"),
        (2, f"di da {periodic_item * 2} stop"),
        (3, "la di da " * 3),
    ]
    result_df = decontamination.find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(1, long_item), (2, periodic_item)]),
    )
    assert sorted(
        result_df.select("doc_id", "hit_spans", "item_ids", "longest_match").collect()
    ) == [
        (1, [(1, 20_001)], ["1"], (20_000, 1, "1", 0)),
        (2, [(0, 42_002)], ["2"], (21_000, 21_002, "2", 0)),
        (3, [], [], None),
    ]


@pytest.mark.parametrize("parts_per_pass", [16, 2])
@pytest.mark.parametrize(
    "operator", [decontamination.find_contamination, decontamination.longest_matches]
)
def test_each_shard_is_sorted_once_across_benchmark_parts(
    spark, monkeypatch, operator, parts_per_pass
):
    rng = random.Random(49)
    sort_count = spark.sparkContext.accumulator(0)
    original_shard = decontamination._shard
    items = [(item_id, random_words(rng, 20)) for item_id in range(12)]
    docs_df = create_documents_df(spark, items)
    benchmark_df = create_benchmark_df(spark, items)
    single_part_result = to_multiset(operator(docs_df, benchmark_df).collect())

    monkeypatch.setattr(decontamination, "PART_BYTES", 300)
    monkeypatch.setattr(decontamination, "PARTS_PER_PASS", parts_per_pass)
    monkeypatch.setattr(
        decontamination,
        "_shard",
        lambda texts: sort_count.add(1) or original_shard(texts),
    )
    assert to_multiset(operator(docs_df, benchmark_df).collect()) == single_part_result
    assert sort_count.value == docs_df.rdd.getNumPartitions()


def test_longest_matches_handles_empty_inputs_duplicate_ids_and_conflicting_columns(
    spark,
):
    docs_df = create_documents_df(spark, [(1, "a b c"), (None, "x a b")]).selectExpr(
        "*", "0 AS words", "0 AS start", "0 AS shard"
    )
    benchmark_df = create_benchmark_df(spark, [(7, "a b"), (7, "a x")])
    assert sorted(decontamination.longest_matches(docs_df, benchmark_df).collect()) == [
        ("7", 0, 2, 1, 0),
        ("7", 1, 1, 1, 1),
    ]
    assert decontamination.longest_matches(docs_df.limit(0), benchmark_df).isEmpty()
    assert decontamination.longest_matches(docs_df, benchmark_df.limit(0)).isEmpty()


def test_finds_match_at_end_of_long_text_and_drops_document(spark):
    item_words = [f"q{i}" for i in range(30)]
    long_text = " ".join(
        [*item_words[:10], random_words(random.Random(7), 600_000), *item_words[4:19]]
    )
    rows = [
        (1, long_text),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:18])),
        (4, None),
    ]
    docs_df = create_df(spark, rows, "doc_id BIGINT, text STRING")
    benchmark_df = create_benchmark_df(spark, [(8, " ".join(item_words))])
    matches_df = decontamination.find_contamination(docs_df, benchmark_df).select(
        "doc_id", "longest_match"
    )
    assert sorted(matches_df.collect()) == [
        (1, (15, 600_010, "8", 4)),
        (2, None),
        (3, None),
        (4, None),
    ]
    assert (
        sorted(decontamination.decontaminate(docs_df, benchmark_df).collect())
        == rows[1:]
    )
    assert (
        decontamination.decontaminate(docs_df, create_benchmark_df(spark, [])).count()
        == 4
    )


def test_finds_longest_match_for_each_item_suffix_across_shards(spark):
    rng = random.Random(8)
    rows = [
        *((doc_id, random_words(rng, rng.randrange(40), 4)) for doc_id in range(30)),
        (30, None),
    ]
    items = [(item_id, random_words(rng, 15, 5)) for item_id in range(4)]
    words_by_doc = {doc_id: (text or "").split() for doc_id, text in rows}
    doc_suffixes = [
        (doc_id, pos, words[pos:])
        for doc_id, words in words_by_doc.items()
        for pos in range(len(words))
    ]
    expected = []
    for item_id, start, item_suffix in (
        (key, pos, text.split()[pos:]) for key, text in items for pos in range(15)
    ):
        neg_length, doc_id, pos = min(
            (-len(os.path.commonprefix([item_suffix, words])), doc_id, pos)
            for doc_id, pos, words in doc_suffixes
        )
        expected += (
            [(str(item_id), start, -neg_length, doc_id, pos)] if neg_length else []
        )
    matches_df = decontamination.longest_matches(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert sorted(matches_df.collect()) == expected
