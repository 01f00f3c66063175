"""Test nearest-neighbour descent (NN-Descent) against brute-force cosine similarity."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import to_multiset
from tests.rows import create_df
from tilestats.llm import audit, embeddings, queries

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def brute_force_links(matrix, labels, threshold=embeddings.COSINE_THRESHOLD):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    return set(map(tuple, np.argwhere(np.triu(adjacency, 1)).tolist()))


def collect_links(result):
    cliques = result.cliques.groupBy("clique").agg(F.collect_list("vec_id")).collect()
    return {
        *map(tuple, result.links.collect()),
        *(pair for _, ids in cliques for pair in combinations(sorted(ids), 2)),
    }


def table(spark, matrix, labels):
    return create_df(
        spark,
        list(zip(range(len(matrix)), matrix.tolist(), labels.tolist())),
        VECTOR_SCHEMA,
    )


def test_finds_pairs_near_threshold_and_cluster_larger_than_neighbour_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "CELL_SIZE", 16)
    monkeypatch.setattr(embeddings, "TILE_SIZE", 64)
    rng = np.random.default_rng(12)
    base_vectors = rng.standard_normal((1500, 32))
    near_duplicates = base_vectors[:400] + 0.38 * rng.standard_normal((400, 32))
    matrix = np.vstack(
        [
            base_vectors,
            near_duplicates,
            base_vectors[-1] + 0.2 * rng.standard_normal((300, 32)),
        ]
    )
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    result = embeddings.near_duplicate_vectors(
        table(spark, matrix, labels), within="label", neighbours=4
    )

    actual = collect_links(result)
    expected = brute_force_links(matrix, labels)
    borderline_links = {link for link in expected if link[0] < 400}
    assert (
        actual <= expected
        and len(actual) >= 0.999 * len(expected)
        and len(actual & borderline_links) >= 0.97 * len(borderline_links)
    )
    assert result.recall >= 0.99
    degrees = np.bincount(np.ravel(list(actual)), minlength=len(matrix))
    roots = plain.min_component_ids(range(len(matrix)), actual)
    assert sorted(result.vectors.collect()) == [
        (i, degrees[i], root, i == root) for i, root in enumerate(roots)
    ]


def test_near_duplicate_counts_are_exact_without_materializing_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "TILE_SIZE", 128)
    rng = np.random.default_rng(21)
    base_vectors = rng.standard_normal((600, 32))
    near_duplicates = base_vectors[0] + 0.08 * rng.standard_normal((1200, 32))
    border_points = base_vectors[0] + 0.33 * rng.standard_normal((20, 32))
    matrix = np.vstack(
        [base_vectors, near_duplicates, near_duplicates[:50], border_points]
    )
    labels = (rng.random(len(matrix)) < 0.4).astype(int)
    result = embeddings.near_duplicate_vectors(
        table(spark, matrix, labels), within="label"
    )

    expected_links = brute_force_links(matrix, labels)
    degrees = np.bincount(np.ravel(list(expected_links)), minlength=len(matrix))
    assert any(0 < degree < 400 for degree in degrees[-20:])
    roots = plain.min_component_ids(range(len(matrix)), expected_links)
    assert sorted(result.vectors.collect()) == [
        (i, degrees[i], root, i == root) for i, root in enumerate(roots)
    ]
    assert result.links.count() < len(expected_links) / 20


def test_neighbour_expansion_finds_links_across_cells(spark, monkeypatch):
    """All vectors are near-duplicates, but the stubbed cells only pair consecutive IDs."""

    def build_chained_cells(points_df, tables, seed):
        return points_df.selectExpr(
            "node", "explode(array(-1 - first_id, -2 - first_id)) AS group"
        )

    monkeypatch.setattr(embeddings, "_cell_groups", build_chained_cells)
    matrix = 1 + 0.01 * np.random.default_rng(13).standard_normal((6, 8))
    vectors_df = table(spark, matrix, np.zeros(6, int))
    assert {
        row.n_links
        for row in embeddings.near_duplicate_vectors(vectors_df).vectors.collect()
    } == {5}
    with pytest.raises(RuntimeError, match="recall"):
        embeddings.near_duplicate_vectors(vectors_df, max_rounds=1)


def test_loose_cluster_counts_are_exact_with_linear_graph_size(spark, monkeypatch):
    rng = np.random.default_rng(50)
    base_vectors = rng.standard_normal((500, 64))
    centre = 8 * base_vectors[0] / np.linalg.norm(base_vectors[0])
    cluster, border_points = (
        centre + noise * rng.standard_normal((count, 64))
        for noise, count in ((0.23, 5000), (0.42, 60))
    )
    matrix = np.vstack([base_vectors, cluster, cluster[:40], border_points])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= embeddings.COSINE_THRESHOLD
    degrees = adjacency.sum(axis=1) - 1
    assert np.median(unit_vectors[500:900] @ unit_vectors[900:1300].T) == pytest.approx(
        0.95, abs=0.005
    )
    assert (
        any(0 < degree < 20 for degree in degrees[-60:]) and degrees.sum() > 20_000_000
    )

    graph_sizes = []
    original_merged_lists = embeddings.merged_lists

    def merged_lists_spy(*args):
        graph_sizes.append(
            original_merged_lists(*args)
            .agg(F.sum(F.size("links") + F.size("others")))
            .first()[0]
        )
        return original_merged_lists(*args)

    monkeypatch.setattr(embeddings, "merged_lists", merged_lists_spy)
    result = embeddings.near_duplicate_vectors(
        table(spark, matrix, np.zeros(len(matrix), int))
    )
    roots = np.arange(len(matrix))
    while (
        next_roots := np.array([roots[row].min() for row in adjacency])
    ).sum() < roots.sum():
        roots = next_roots
    assert sorted(result.vectors.collect()) == [
        (i, degrees[i], root, i == root) for i, root in enumerate(roots)
    ]
    assert max(graph_sizes) <= embeddings.MAX_NEIGHBOURS * len(matrix)


def test_large_input_converges_only_with_neighbour_expansion(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_SIZE", 2)
    rng = np.random.default_rng(51)
    matrix = np.repeat(
        rng.standard_normal((100, 64)), 30, axis=0
    ) + 0.6 * rng.standard_normal((3000, 64))
    vectors_df = table(spark, matrix, np.zeros(3000, int))
    expected_links = brute_force_links(matrix, np.zeros(3000), 0.6)
    assert (
        collect_links(embeddings.near_duplicate_vectors(vectors_df, 0.6, max_rounds=6))
        == expected_links
    )

    monkeypatch.setattr(
        embeddings, "_pivot_groups", lambda graph_df, dense_groups_df: dense_groups_df
    )
    with pytest.raises(RuntimeError, match="recall"):
        embeddings.near_duplicate_vectors(vectors_df, 0.6, recall=0.9, max_rounds=6)


def test_audit_sample_grows_until_enough_links_or_size_limit(spark, monkeypatch):
    monkeypatch.setattr(audit, "ENOUGH_LINKED", 10)
    base_vectors = np.random.default_rng(52).standard_normal((2000, 32))
    vectors_df = table(
        spark, np.vstack([base_vectors, base_vectors[:30] + 0.01]), np.zeros(2030, int)
    )
    points_df = vectors_df.selectExpr(
        "vec_id AS node", "bigint(NULL) AS kin", "0L AS space", "embedding AS vector"
    )
    capped, uncapped = (
        dict(audit.true_link_counts(points_df, 0.93, 8, max_size).collect())
        for max_size in (32, 10**6)
    )
    assert len(capped) < 10 <= len(uncapped) < 60
    assert set(uncapped.values()) == {1} and all(
        node < 30 or node >= 2000 for node in uncapped
    )


def test_vector_classes_compares_within_labels_and_reports_only_measured_recall(
    spark, tmp_path
):
    def run_query(dataset_name, rows):
        create_df(spark, rows, VECTOR_SCHEMA).write.parquet(
            str(tmp_path / dataset_name / "embeddings.parquet")
        )
        return sorted(
            queries.vector_classes(spark, str(tmp_path / dataset_name)).collect()
        )

    unlinked_rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 2), (3, [1.0, 0.4], 1)]
    assert run_query("apart", unlinked_rows) == [
        (vec_id, 0, vec_id, True, None, 0) for vec_id in (1, 2, 3)
    ]
    expected = [(1, 1, 1, True), (2, 0, 2, True), (3, 1, 1, False), (4, 2, 1, False)]
    assert run_query("chain", [*unlinked_rows, (4, [1.0, 0.2], 1)]) == [
        (*row, 1, 4) for row in expected
    ]


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unlinked_rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    unlinked_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
    ]
    unlinked_rows += [(23, [1.0, 1.0, 0.0], 1), (24, [-1.0, -1.0], 1)]
    linked_rows = [(5, [1.0, 1.0], 1), (5, [1.0, 1.0], 1), (None, [2.0, 2.1], 1)]
    linked_rows += [(3, [1e300, 1e300], 1), (9, [1e-300, 1e-300], 1)]
    vectors_df = create_df(
        spark, unlinked_rows + linked_rows, VECTOR_SCHEMA
    ).selectExpr("*", "0 AS node", "0 AS n_links", "0 AS vector")
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unlinked_rows] + [
        (vec_id, 4, 3, vec_id == 3) for vec_id, *_ in linked_rows
    ]
    assert to_multiset(
        embeddings.near_duplicate_vectors(vectors_df, within="label").vectors.collect()
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    result = embeddings.near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA))
    assert (result.vectors.collect(), result.links.collect(), *result[3:]) == (
        [],
        [],
        None,
        0,
    )
