"""Tests for distributed training of boosted trees and reuse of split comparisons during scoring."""

import gc
import math

import numpy as np
import pytest
from flowsentry.models.classifier import TrainingSet
from flowsentry.models.trees import BoostedTrees, Node
from flowsentry.schema import CLASSES
from tests.builders import make_features_df


@pytest.fixture(scope="module")
def tasks(spark) -> list[TrainingSet]:
    targets = np.arange(660) % len(CLASSES)
    features = np.random.default_rng(0).normal(targets[:, None], size=(660, 3))
    flows_df = make_features_df(
        spark, features, label=np.take(CLASSES, targets), held_aside=np.zeros(660, bool)
    )
    return [
        TrainingSet(flows_df.withColumnRenamed("label", "true_class"), CLASSES),
        TrainingSet.attack_or_normal(flows_df),
    ]


def random_tree(rng: np.random.Generator, n_leaves: int) -> Node:
    """Generate a randomly shaped tree, injecting NaN leaf values and thresholds to simulate corrupt nodes."""
    if n_leaves == 1:
        return Node(1, rng.normal() if rng.random() < 0.9 else math.nan)
    n_left = int(rng.integers(1, n_leaves))
    threshold = (-1.0, 0.0, 0.5, math.nan)[rng.integers(4)]
    children = random_tree(rng, n_left), random_tree(rng, n_leaves - n_left)
    return Node(1, math.nan, int(rng.integers(20)), threshold, *children)


@pytest.mark.parametrize("n_flows", [0, 1, 8, 301])
def test_margins_equal_sum_of_leaf_values(n_flows):
    rng = np.random.default_rng(1)
    trees = tuple(
        random_tree(rng, n_leaves) for n_leaves in (1, 2, 7, 32, 256, 257, 700)
    )
    features = rng.choice([-np.inf, -1, -1, 0, 0.5, 2, np.nan], (n_flows, 20))

    def get_leaf_value(node: Node, flow: np.ndarray) -> float:
        while not node.is_leaf:
            node = node.left if flow[node.feature] <= node.threshold else node.right
        return np.nan_to_num(node.value)

    expected = [
        [0, np.cumsum([get_leaf_value(root, flow) for root in trees])[-1]]
        for flow in features
    ]
    assert (
        BoostedTrees(("Normal", "Attack"), ((), trees)).margins(features).tolist()
        == expected
    )


def test_splits_shared_across_trees_are_evaluated_once():
    comparisons = []

    class ThresholdSpy(float):
        def __array_ufunc__(self, ufunc, method, column, threshold):
            comparisons.append(ufunc)
            return ufunc(column, float(threshold))

    stumps = tuple(
        Node(2, math.nan, 0, ThresholdSpy(0.5), Node(1, -1.0), Node(1, float(i)))
        for i in range(10)
    )
    assert BoostedTrees(("Bot",), (stumps,)).margins(
        np.array([[0.0], [1.0]])
    ).tolist() == [[-10], [45]]
    assert len(comparisons) == 1
