"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    apply_random_edits,
    random_words,
)
from tilestats.llm import blocks, jaccard, overlaps


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(jaccard, "POSTINGS_PER_TASK", 5)
    monkeypatch.setattr(overlaps, "TILE_SHINGLES", 1000)


@pytest.fixture(scope="module")
def rows():
    """Return clusters of varying similarity, a chain of cumulative edits, a large duplicate group, and short and edge-case texts."""
    rng = random.Random(1)
    base_texts = (random_words(rng, 80) for _ in range(12))
    texts = [
        apply_random_edits(rng, base, num_edits)
        for base in base_texts
        for num_edits in (0, 1, 1, 2, 3, 5, 9)
    ]
    texts.append(random_words(rng, 150))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [texts[0].upper().replace(" ", "\n\t")] * 60 + [
        random_words(rng, rng.randrange(1, 12), 3) for _ in range(60)
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize(("words", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1)])
def test_near_duplicate_classes_match_brute_force(spark, rows, words, threshold):
    input_rows = [
        *rows,
        rows[3],
        (rows[4][0], "another text"),
        (None, rows[5][1]),
        (None, "no id"),
        (None, "no id"),
    ]
    result_df = jaccard.near_duplicate_classes(
        create_documents_df(spark, input_rows), words, threshold
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        plain.jaccard_classes(input_rows, words, threshold)
    )


def test_similar_pairs_finds_all_links_between_distinct_shingle_sets(
    spark, rows, many_tasks
):
    shingle_sets = [
        frozenset(plain.word_ngrams(plain.split_on_whitespace(text), 3))
        for _, text in rows
    ]
    first_id_by_set = {}
    expected_members = [
        (doc_id, first_id_by_set.setdefault(shingles, doc_id) if shingles else doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
    ids = list(first_id_by_set.values())
    links_df, membership_df = jaccard.similar_pairs(
        create_documents_df(spark, rows), 3, 0.7
    )
    expected_links = plain.jaccard_links(list(first_id_by_set), 0.7)
    assert to_multiset(links_df.collect()) == to_multiset(
        (ids[i], ids[j], similarity) for (i, j), similarity in expected_links.items()
    )
    assert to_multiset(membership_df.collect()) == to_multiset(expected_members)


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    texts = [
        make_text("a", 100_000),
        make_text("a", 90_000),
        make_text("b", 100_000),
        make_text("b", 89_999),
    ]
    result_df = jaccard.near_duplicate_classes(
        create_documents_df(spark, list(enumerate(texts))), 1, 0.9
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [0, 0, 2, 3]


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    rng = random.Random(2)
    text = random_words(rng, 200)
    other_text = random_words(rng, 200)
    rows = [
        (None, text),
        (7, text),
        (3, text + " end"),
        (3, text + " end"),
        (9, other_text),
        (4, None),
        (5, None),
    ]
    assert to_multiset(
        jaccard.drop_near_duplicates(create_documents_df(spark, rows)).collect()
    ) == to_multiset(rows[3:])


def test_similar_pairs_handles_empty_input_and_conflicting_columns(spark):
    assert [
        df.collect() for df in jaccard.similar_pairs(create_documents_df(spark, []))
    ] == [[], []]
    docs_df = create_documents_df(spark, [(1, "a b c d e"), (2, "a b c d")]).selectExpr(
        "*", "0 AS a", "0 AS size", "0 AS node"
    )
    assert jaccard.similar_pairs(docs_df, 1)[0].collect() == [(1, 2, 0.8)]


def test_join_on_templated_texts_is_exact_with_bounded_set_replication(
    spark, monkeypatch
):
    monkeypatch.undo()
    rng = random.Random(46)
    slots = [[random_words(rng, 40, 10**6) for _ in range(2)] for _ in range(25)]
    texts = [" ".join(map(rng.choice, slots)) for _ in range(300)]
    shingle_sets = [frozenset(plain.word_ngrams(text.split(), 5)) for text in texts]
    row_counts = []
    original_bundled = overlaps.bundled

    def bundled_spy(pairs, store):
        dfs = original_bundled(pairs, store)
        row_counts.extend(df.count() for df in dfs)
        return dfs

    monkeypatch.setattr(overlaps, "bundled", bundled_spy)
    links_df, _ = jaccard.similar_pairs(
        create_documents_df(spark, list(enumerate(texts))), threshold=0.7
    )
    expected = plain.jaccard_links(shingle_sets, 0.7)
    assert expected and to_multiset(links_df.collect()) == to_multiset(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    num_candidates, num_set_copies = row_counts
    assert num_set_copies <= 4 * len(texts) < num_candidates / 10


def test_parity_filter_prunes_small_set_candidates_before_verification(
    spark, monkeypatch
):
    rng = random.Random(47)
    original_verified = jaccard.verified
    candidate_counts = []
    slots = [[random_words(rng, 10, 10**6) for _ in range(2)] for _ in range(12)]
    texts = sorted({" ".join(map(rng.choice, slots)) for _ in range(60)})
    monkeypatch.setattr(
        jaccard,
        "verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verified(*args),
    )
    links_df, _ = jaccard.similar_pairs(
        create_documents_df(spark, list(enumerate(texts))), 1
    )
    expected = plain.jaccard_links([frozenset(text.split()) for text in texts], 0.8)
    assert (
        0
        < links_df.count()
        == len(expected)
        <= candidate_counts[0]
        <= 2 * len(expected)
    )


def make_set_pair(left, right):
    sets = overlaps.SortedSets(
        np.array([*left, *right], np.uint64), np.cumsum([0, len(left), len(right)])
    )
    return sets, np.array([0]), np.array([1])


def overlap_bound(left, right):
    sets, left_index, right_index = make_set_pair(left, right)
    return sets.overlap_bound(left_index, right_index, sets.starts[right_index]).item()


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 99)), st.sets(st.integers(0, 99)))
def test_suffix_filter_never_underestimates_overlap(left, right):
    assert (
        len(left & right)
        <= overlap_bound(sorted(left), sorted(right))
        <= min(len(left), len(right))
    )
    sets, *pair = make_set_pair(sorted(left), sorted(right))
    assert sets.overlaps(
        *pair, np.array([len(right) // 3]), np.array([len(left & right)])
    ) == len(left & right)


def test_suffix_filter_bound_is_tight_for_shifted_ranges():
    assert overlap_bound(range(160), range(80, 240)) == 80
