"""Tests for nearest-neighbour search and the anomaly detectors, using brute-force references."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from hypothesis import strategies as st

from flowsentry.models.isolation import (
    PATH_LENGTH_NORMALIZER,
    expected_path_length,
    fit_isolation_forest,
)
from flowsentry.operators.neighbours import (
    NeighbourSearchConfig,
    find_nearest_neighbours,
)
from tests.builders import compute_expected_clean_flows, make_features_df, standardize

COORDINATES = st.sampled_from([0.0, 1.0, 2.5, -3.0, 1e-4, 1e8, 1e8 + 1, -3.2e10])


def pairwise_euclidean_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(points - query, axis=1) for query in queries])


def brute_force_lof(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    point_distances = pairwise_euclidean_distances(points, points) + np.diag(
        np.full(len(points), np.inf)
    )
    k_distances = np.sort(point_distances, axis=1)[:, 19]

    def compute_neighbours_and_density(
        distances: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        neighbours = np.argsort(distances, axis=1)[:, :20]
        return neighbours, 1 / (
            1e-10
            + np.maximum(
                np.take_along_axis(distances, neighbours, 1), k_distances[neighbours]
            ).mean(axis=1)
        )

    neighbours, density = compute_neighbours_and_density(
        pairwise_euclidean_distances(queries, points)
    )
    return (
        1.5
        - compute_neighbours_and_density(point_distances)[1][neighbours].mean(axis=1)
        / density
    )


def test_approximate_neighbour_search_has_high_recall(spark, data_dir):
    flows, features = compute_expected_clean_flows(data_dir)
    vectors = standardize(features, features[flows.is_baseline]).astype(np.float32)
    queries = vectors[flows.label != "BENIGN"]
    points = vectors[flows.label == "BENIGN"]
    # Introduce skew: set a third of the points to the same vector so that its cell is oversized.
    points[::3] = queries[0]
    neighbours = find_nearest_neighbours(
        make_features_df(spark, queries).toDF("query_id", "vector"),
        make_features_df(spark, points).toDF("point_id", "vector"),
        20,
        NeighbourSearchConfig(task_rows=400),
    ).toPandas()
    assert (
        neighbours.groupby("query_id").point_id.nunique().reindex(range(len(queries)))
        == 20
    ).all()
    exact_distances = pairwise_euclidean_distances(
        queries.astype(np.float64), points.astype(np.float64)
    )
    np.testing.assert_allclose(
        neighbours.distance,
        exact_distances[neighbours.query_id, neighbours.point_id],
        atol=1e-9,
    )
    assert (
        neighbours.distance
        <= np.sort(exact_distances, axis=1)[neighbours.query_id, 19] + 1e-9
    ).mean() >= 0.95


def test_isolation_tree_leaves_store_path_lengths(spark):
    assert expected_path_length(256) == pytest.approx(PATH_LENGTH_NORMALIZER)
    features = np.random.default_rng(0).normal(size=(40, 3))
    flows_df = make_features_df(spark, np.r_[features, features[:1].repeat(20, axis=0)])
    forest = fit_isolation_forest(flows_df, n_trees=10)
    assert repr(forest.trees[0]) != repr(forest.trees[1])

    def assert_valid_subtree(node, depth):
        if node.is_leaf:
            assert depth <= 6
            assert node.value / PATH_LENGTH_NORMALIZER == pytest.approx(
                (depth + expected_path_length(node.n_rows)) / expected_path_length(60)
            )
        else:
            assert (
                node.feature < 3 and node.n_rows == node.left.n_rows + node.right.n_rows
            )
            assert_valid_subtree(node.left, depth + 1)
            assert_valid_subtree(node.right, depth + 1)

    for root in forest.trees:
        assert root.n_rows == 60
        assert_valid_subtree(root, 0)
