"""Test NN-descent and the prefix forest against brute-force pairwise inner products."""

from collections import defaultdict

import numpy as np
import pytest

from patronage.llm.graphs import find_local_roots
from patronage.llm.neighbour_descent import NNDescentConfig, find_near_duplicate_vectors
from patronage.llm.prefix_forest import (
    PrefixForest,
    SearchConfig,
    find_nearest_neighbours,
)
from tests.llm.corpus import add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [float("nan")] * 16,
    [float("inf")] + [1.0] * 15,
] * 2


def table(spark, vectors, labels, extra_rows=()):
    rows = [
        (vec_id, vector.tolist(), int(label))
        for vec_id, (vector, label) in enumerate(zip(vectors, labels))
    ]
    rows += [(-20 * (1 + i), vector, 0) for i, vector in enumerate(INVALID_VECTORS)]
    df = spark.createDataFrame(
        [*rows, *rows[:3], *extra_rows], EMBEDDINGS_SCHEMA
    ).coalesce(3)
    return add_conflicting_columns(df, "node", "score", "shard", "point")


def generate_clustered_vectors():
    """Generate singletons, pairs, a dense and a loose cluster, exact duplicates and an arc with distant endpoints."""
    rng = np.random.default_rng(13)
    base = rng.standard_normal((500, 16))
    angles = np.arange(25)[:, None] * 0.15
    groups = [
        base,
        base[:60] * 3 + 0.15 * rng.standard_normal((60, 16)),
        base[100] + 0.03 * rng.standard_normal((150, 16)),
        base[101] + 0.13 * rng.standard_normal((80, 16)),
        np.tile(base[0], (40, 1)),
        np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1],
    ]
    vectors = np.concatenate(groups).astype(np.float32)
    return vectors, np.arange(len(vectors)) % 7 == 3


def compute_expected_adjacency(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def test_link_counts_and_components_match_brute_force(spark):
    vectors, labels = generate_clustered_vectors()
    duplicate = vectors[0].tolist()
    edge_cases = [
        (5000, duplicate, None),
        (5001, duplicate, None),
        (None, duplicate, 0),
        (5002, [1.0, 2.0], 0),
        (5003, [2.0, 4.0], 0),
    ]
    config = NNDescentConfig(leaf_rows=64, block_rows=50, recall=1)
    actual = {
        row[0]: row[1:4]
        for row in find_near_duplicate_vectors(
            table(spark, vectors, labels, edge_cases), config
        ).collect()
    }

    adjacency = compute_expected_adjacency(vectors, labels)
    roots = find_local_roots(len(vectors), *np.nonzero(adjacency))
    expected = {
        n: (adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(vectors))
    }
    expected |= {
        n: (0, n, True)
        for n in (5000, 5001, None, *range(-20, -20 * len(INVALID_VECTORS) - 1, -20))
    }
    assert actual == expected | {5002: (1, 5002, True), 5003: (1, 5002, False)}


def test_recall_audit_warns_when_descent_stops_early(spark):
    vectors, labels = (array[:790] for array in generate_clustered_vectors())
    with pytest.warns(UserWarning, match="audited recall"):
        config = NNDescentConfig(trees=1, leaf_rows=1, sampled=0, max_passes=1)
        actual = (
            find_near_duplicate_vectors(table(spark, vectors, labels), config)
            .filter("vec_id >= 0")
            .collect()
        )
    expected_links = compute_expected_adjacency(vectors, labels).sum(axis=1)
    recalls = [
        row.n_links / expected_links[row.vec_id]
        for row in actual
        if expected_links[row.vec_id]
    ]
    assert (
        actual[0].audited_recall == pytest.approx(np.mean(recalls))
        and min(recalls) < max(recalls) <= 1
    )


def test_recall_audit_samples_until_enough_probes_have_links(spark):
    rng = np.random.default_rng(16)
    base = rng.standard_normal((300, 16))
    vectors = np.concatenate(
        [base, base[:40] + 0.15 * rng.standard_normal((40, 16))]
    ).astype(np.float32)
    labels = np.zeros(len(vectors))
    config = NNDescentConfig(
        trees=1, leaf_rows=1, sampled=0, max_passes=1, probes=40, recall=0
    )
    actual = (
        find_near_duplicate_vectors(table(spark, vectors, labels), config)
        .filter("vec_id >= 0")
        .collect()
    )
    expected_links = compute_expected_adjacency(vectors, labels).sum(axis=1)
    recalls = [
        row.n_links / expected_links[row.vec_id]
        for row in actual
        if expected_links[row.vec_id]
    ]
    assert 0 < np.mean(recalls) < 1
    assert actual[0].audited_recall == pytest.approx(np.mean(recalls))


def test_dense_cluster_does_not_mask_missed_pairs(spark):
    rng = np.random.default_rng(17)
    base = rng.standard_normal((25, 16))
    dense = np.arange(1, 601)[:, None] * np.eye(16)[0]
    vectors = np.concatenate(
        [base, base + 0.15 * rng.standard_normal((25, 16)), dense]
    ).astype(np.float32)
    config = NNDescentConfig(trees=1, leaf_rows=1, sampled=0, max_passes=1, recall=0.96)
    with pytest.warns(UserWarning, match="audited recall is as low as"):
        result_df = find_near_duplicate_vectors(
            table(spark, vectors, np.zeros(len(vectors))), config
        )
    assert config.recall < result_df.first().audited_recall < 1


def test_recall_is_null_without_links(spark):
    result_df = find_near_duplicate_vectors(table(spark, np.eye(16), np.zeros(16)))
    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert {(row.n_links, row.audited_recall) for row in result_df.collect()} == {
        (0, None)
    }


def test_ranks_neighbours_by_inner_product(spark):
    rng = np.random.default_rng(14)
    vectors = (rng.standard_normal((3000, 16)) * rng.uniform(0.3, 3, (3000, 1))).astype(
        np.float32
    )
    vectors[100:140] = vectors[100] * 20
    df = table(
        spark,
        vectors,
        np.zeros(3000),
        [(None, [9.0] * 16, 0), (4000, [1.0], 0), (4001, [-2.0], None)],
    )
    actual = defaultdict(list)
    config = SearchConfig(shard_rows=1200, block_rows=100)
    for row in (
        find_nearest_neighbours(df.filter("vec_id % 20 = 0"), df, config)
        .orderBy("rank")
        .collect()
    ):
        actual[row.query_id].append(row)

    assert [row[1:4] for row in actual.pop(4000)] == [(1, 4001, -2.0)]
    assert sorted(actual) == list(range(0, 3000, 20))
    assert [row.vec_id for row in actual[120]] == list(range(100, 120))
    products = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    np.fill_diagonal(products, -np.inf)
    for query_id, neighbours in actual.items():
        assert [row.rank for row in neighbours] == list(range(1, 21))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [products[query_id, row.vec_id] for row in neighbours], rel=1e-12
        )
        hits += sum(
            row.score >= np.sort(products[query_id])[-20] - 1e-9 for row in neighbours
        )
    assert hits / (20 * len(actual)) >= 0.93


def test_prefix_forest_expands_candidates_from_nearest_to_all():
    rng = np.random.default_rng(15)
    centres = rng.standard_normal((100, 32))
    vectors = np.repeat(centres, 30, axis=0) + 0.05 * rng.standard_normal((3000, 32))
    forest = PrefixForest(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), trees=8, seed=0
    )
    nearest_ids, expanded_ids, all_ids = (
        set(next(forest.candidates(centres[:1], count))) for count in (100, 1000, 10**9)
    )
    assert nearest_ids <= set(range(30)) <= expanded_ids < all_ids == set(range(3000))


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert (
        find_near_duplicate_vectors(empty_df).collect()
        == find_nearest_neighbours(empty_df, empty_df).collect()
        == []
    )
