"""Test the sorting, hashing and graph utilities shared by the operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.rows import create_df
from tilestats.llm import arrays, texts
from tilestats.llm.components import connected_components
from tilestats.llm.fitting import minimise
from tilestats.llm.sampling import sample_texts
from tilestats.llm.suffix_array import suffix_array
from tilestats.workspace import scratch

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.integers(0, 2), max_size=60), st.sampled_from([1, 10**9]))
def test_suffix_array_sorts_suffixes_with_small_and_large_symbols(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@no_deadline
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_sort_is_stable_for_keys_differing_only_in_low_bits(keys):
    sorted_keys, order = arrays.sort_with_order(np.array(keys, np.uint64))
    assert (sorted_keys.tolist(), order.tolist()) == (
        sorted(keys),
        sorted(range(len(keys)), key=keys.__getitem__),
    )


@no_deadline
@given(st.lists(st.none() | st.text("aaaaaaaB\x00é.\n ", max_size=50)))
def test_words_are_split_per_text_and_hashed_without_collisions(values):
    words = texts.split_words(
        pa.array(["sliced off", *values], pa.string())[1:], texts.WHITESPACE_TABLE
    )
    strings = texts.word_strings(words)
    hashes = texts.word_hashes(words).tolist()
    assert texts.list_array(strings, words.offsets).to_pylist() == [
        plain.split_on_whitespace(value) for value in values
    ]
    assert (
        len(set(hashes))
        == len(strings.unique())
        == len(set(zip(hashes, strings.to_pylist())))
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(150, 299)),
        (400, 400),
    ]
    edges += [
        (rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)
    ] * 2
    with scratch(spark) as store:
        roots = sorted(
            connected_components(
                create_df(spark, edges, "a BIGINT, b BIGINT"), store
            ).collect()
        )
    assert roots == [
        pair
        for pair in enumerate(plain.min_component_ids(range(500), edges))
        if pair[0] != pair[1]
    ]


def test_minimise_respects_lower_bounds():
    scales = np.array([1, 100, 0.1])
    target = np.array([3.0, -2, -5])

    def objective(point):
        return scales @ (point - target) ** 2, 2 * scales * (point - target)

    solution = minimise(
        objective, np.zeros(3), np.array([0, 0, -np.inf]), tolerance=1e-12
    )
    assert solution == pytest.approx([3, 0, -5], abs=1e-4)


def test_sampling_respects_limits_deduplicates_and_ignores_row_order(spark):
    rows = [(f"short {i}", "many") for i in range(900)] + [
        (f"{i}" + "x" * 99, "long") for i in range(10)
    ]
    rows += [("copy", "copies")] * 500 + [(None, "copies"), ("unlabelled", None)]

    def collect_sample(rows, max_classes=3):
        docs = create_df(spark, rows, "text STRING, kind STRING")
        return (
            sample_texts(docs, "kind", 20, 450, max_classes)
            .orderBy("key")
            .toArrow()
            .to_pandas()
        )

    sample = collect_sample(rows)
    assert sample.groupby("label").size().to_dict() == {
        "many": 20,
        "long": 4,
        "copies": 2,
    }
    assert sample.groupby("label").weight.sum().to_dict() == {
        "many": 900,
        "long": 10,
        "copies": 2,
    }
    assert sample.equals(collect_sample(rows[::-1]))
    with pytest.raises(ValueError, match="more than 2"):
        collect_sample(rows, max_classes=2)


def test_duplicate_join_keys_do_not_cause_row_explosion(spark):
    docs = spark.range(200_000).selectExpr("7 AS doc_id", "string(id % 3) AS text")
    labels = spark.range(200_000).selectExpr("id % 2 * 7 AS doc_id", "id % 4 AS grade")
    sample = sample_texts(docs, "grade", 10, 100, 2, labels).select(
        "label", "text", "weight"
    )
    assert sorted(sample.collect()) == [
        (grade, text, 1) for grade in (1, 3) for text in "012"
    ]
