"""Tests for Shapley values and permutation importance against reference implementations."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from flowsentry.models.bundle import load_classifier
from flowsentry.models.classifier import predict_proba
from flowsentry.models.explanation import compute_shapley_values
from flowsentry.models.trees import Node
from flowsentry.plans import uploads
from flowsentry.plans.common_sql import feature_list_expr
from flowsentry.schema import CLASSES
from tests.comparison import assert_same_rows, macro_f1, run_sql


def coalition_value(node: Node, flow: np.ndarray, coalition: set[int]) -> float:
    if node.is_leaf:
        return node.value
    if node.feature in coalition:
        return coalition_value(
            node.left if flow[node.feature] <= node.threshold else node.right,
            flow,
            coalition,
        )
    return (
        sum(
            child.n_rows * coalition_value(child, flow, coalition)
            for child in (node.left, node.right)
        )
        / node.n_rows
    )


def brute_force_shapley(trees: list[Node], flow: np.ndarray) -> np.ndarray:
    values = np.zeros(len(flow))
    for root in trees:
        split_features = {node.feature for node in root.walk() if not node.is_leaf}
        subsets = (
            frozenset(subset)
            for size in range(len(split_features) + 1)
            for subset in combinations(split_features, size)
        )
        subset_values = {
            subset: coalition_value(root, flow, subset) for subset in subsets
        }
        for subset, subset_value in subset_values.items():
            for feature in split_features - subset:
                inverse_weight = len(split_features) * math.comb(
                    len(split_features) - 1, len(subset)
                )
                values[feature] += (
                    subset_values[subset | {feature}] - subset_value
                ) / inverse_weight
    return values


def random_tree(rng: np.random.Generator, depth: int) -> Node:
    if depth == 0 or rng.random() < 0.15:
        return Node(int(rng.integers(1, 500)), rng.normal())
    left = random_tree(rng, depth - 1)
    right = random_tree(rng, depth - 1)
    return Node(
        left.n_rows + right.n_rows,
        math.nan,
        int(rng.integers(6)),
        float(rng.integers(3)),
        left,
        right,
    )


@pytest.fixture(scope="module")
def alerts(spark, awkward_dir) -> pd.DataFrame:
    """Return the edge-case flows that raise alerts, with their features and the trees of their predicted class."""
    model = load_classifier(spark, awkward_dir, "multiclass")
    flows = run_sql(
        f"SELECT flow_id, {feature_list_expr()}::DOUBLE[] AS features FROM flows",
        awkward_dir,
    ).to_pandas()
    flows = flows[np.isfinite(np.stack(flows.features)).all(axis=1)].set_index(
        "flow_id"
    )
    class_probs = predict_proba(model, np.stack(flows.features))
    class_probs[class_probs[:, 1] < 0.999, 1] = -1
    flows["class_name"] = np.take(CLASSES, class_probs.argmax(axis=1))
    flows["trees"] = [
        list(model.trees[class_index]) for class_index in class_probs.argmax(axis=1)
    ]
    return flows.query("class_name != 'BENIGN'")


def test_shapley_values_with_repeated_features_and_values_on_thresholds():
    rng = np.random.default_rng(0)
    trees = [Node(5, 0.25), *(random_tree(rng, 6) for _ in range(4))]
    flows = rng.integers(0, 4, (6, 7)).astype(float)
    values, base_value = compute_shapley_values(trees, flows)
    assert base_value == pytest.approx(
        sum(coalition_value(root, flows[0], set()) for root in trees)
    )
    np.testing.assert_allclose(
        values, [brute_force_shapley(trees, flow) for flow in flows], atol=1e-12
    )


def test_explained_rows_match_upload_alerts(spark, small_dir):
    key_columns = ["upload_id", "row_no", "class_name"]
    expected = (
        uploads.score_uploads(spark, small_dir)
        .where("class_name <> 'Normal'")
        .select(*key_columns)
    )
    assert not expected.isEmpty()
    assert_same_rows(
        uploads.explain_upload_alerts(spark, small_dir)
        .where("rank_no = 8")
        .select(*key_columns),
        expected,
    )
