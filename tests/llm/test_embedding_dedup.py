from collections import Counter

import numpy as np
import pytest

from marketmill.llm import embedding_dedup
from marketmill.llm.cover_tree import CoverTree, find_linked_nodes
from tests.llm.corpora import row_counts, components, min_non_null

SCHEMA = "vec_id long, embedding array<double>, node string, v int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)


def generate_clustered_vectors(seed, dimensions, n_vectors):
    """Generate clusters of varying spread, including one with a third of the vectors and one of exact duplicates."""
    rng = np.random.default_rng(seed)
    cluster_ids = np.maximum(rng.integers(-6, 12, n_vectors), 0)
    spread = np.array([0.02, 1e-9, 1e-4, 0.1, 0.2, 0.3, 0.35, 0.4, 0.6, 1, 3, 0])[
        cluster_ids, None
    ]
    centroids = rng.normal(size=(12, dimensions))
    return centroids[cluster_ids] + spread * rng.normal(size=(n_vectors, dimensions))


def cosine_adjacency_matrix(vectors, threshold):
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms) >= threshold


@pytest.mark.parametrize("dimensions, tile_size", [(3, 40), (64, 100), (16, 8192)])
def test_links_and_components_match_brute_force(spark, dimensions, tile_size):
    vectors = generate_clustered_vectors(dimensions, dimensions, 700)
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    adjacency = cosine_adjacency_matrix(vectors, 0.9)
    component_ids = [
        min_non_null(ids[i] for i in component)
        for component in components(700, np.argwhere(adjacency))
    ]
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids,
        np.equal(ids, component_ids).tolist(),
    )
    embeddings_df = table(spark, zip(ids, vectors.tolist()))
    result_df = embedding_dedup.find_near_duplicates(embeddings_df, 0.9, tile_size)
    assert row_counts(result_df, *RESULT_COLUMNS) == Counter(expected)


def test_handles_vector_id_and_threshold_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0, 0.0, 0.0]),
        (21, [9.0, 3.0, 3.0, 1.0]),
        (22, [1.0, 0.0]),
        (23, [1e300, -0.0]),
        (None, [1e-300, 0.0]),
        (24, [0.0, 1.0]),
        (24, [0.0, 1.0]),
        (None, [0.0, -1.0]),
    ]
    assert row_counts(
        embedding_dedup.find_near_duplicates(table(spark, rows)), *RESULT_COLUMNS
    ) == Counter(
        [(i, 0, i, True) for i in range(12)]
        + [(20, 1, 20, True), (21, 1, 20, False), (22, 2, 22, True), (23, 2, 22, False)]
        + [
            (None, 2, 22, False),
            (24, 1, 24, True),
            (24, 1, 24, True),
            (None, 0, None, True),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_valid_vectors(spark, rows):
    assert embedding_dedup.find_near_duplicates(table(spark, rows)).count() == len(rows)


@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.9, 0.999])
@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_dual_traversal_reports_every_linked_pair_once(dimensions, threshold):
    vectors = generate_clustered_vectors(1, dimensions, 1500)
    left = CoverTree(vectors[:900])
    right = CoverTree(vectors[900:])
    pair_counts = np.zeros((900, 600), int)
    for nodes in find_linked_nodes(left, right, threshold):
        for a, b in zip(*nodes):
            pair_counts[left.start[a] : left.end[a], right.start[b] : right.end[b]] += 1
    expected = cosine_adjacency_matrix(vectors, threshold)[
        np.ix_(left.order, 900 + right.order)
    ]
    assert np.array_equal(pair_counts, expected)


def test_cover_tree_nesting_covering_and_radius_invariants():
    tree = CoverTree(generate_clustered_vectors(2, 4, 2000))
    internal_nodes = np.flatnonzero(tree.radius > 1e-4)
    assert len(internal_nodes) > 20
    for node in internal_nodes:
        points = tree.points[tree.start[node] : tree.end[node]]
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        assert np.linalg.norm(points - points[0], axis=1).max() <= tree.radius[node]
        assert tree.start[children[0]] == tree.start[node]
        assert (
            tree.radius[children].max()
            <= 2 ** np.ceil(np.log2(tree.radius[node])) / 2 + 1e-5
        )


def test_dense_cluster_yields_single_node_pair():
    tree = CoverTree(1 + 0.01 * np.random.default_rng(3).normal(size=(3000, 32)))
    assert sum(len(a) for a, _ in find_linked_nodes(tree, tree, 0.9)) == 1
