"""Feature attribution for alerts: exact Shapley values for the margin of the predicted class."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsentry.functions.labels import is_attack
from flowsentry.functions.sql import literal, over
from flowsentry.models.classifier import with_probabilities
from flowsentry.models.trees import BoostedTrees, Node
from flowsentry.operators.frames import aggregate_by
from flowsentry.operators.score_log import assign_classes
from flowsentry.operators.vectors import as_matrix, as_vectors, model_udf
from flowsentry.schema import FEATURES

N_REASONS = 8

# Maps each feature on a decision path to the fraction of training rows and the mask of flows satisfying its splits.
type _Path = dict[int, tuple[float, np.ndarray]]


def explain_alerts(
    flows: DataFrame, model: BoostedTrees, id_cols: Sequence[str]
) -> DataFrame:
    """Classify the flows and explain each alert.

    Output columns: ``id_cols``, class_name, features, contributions, base_value and margin.
    The contributions sum to margin - base_value.
    """
    alerts = assign_classes(with_probabilities(flows, model), model.classes).filter(
        is_attack("assigned_class")
    )
    explain_udf = model_udf(
        flows.sparkSession,
        model,
        _explain_batch,
        "contributions array<double>, base_value double, margin double",
    )
    explanations = alerts.withColumn("why", explain_udf("features", "class_no"))
    return explanations.selectExpr(
        *id_cols, "assigned_class AS class_name", "features", "why.*"
    )


def get_top_reasons(
    explanations: DataFrame, feature_labels: Mapping[str, str], id_cols: Sequence[str]
) -> DataFrame:
    """Return each alert's top features by absolute contribution, with human-readable labels where available."""
    # Round contributions to nine decimals so that floating-point noise doesn't break ties.
    sort_keys = "transform(contributions, (weight, place) -> struct(-rint(abs(weight) * 1E9), place AS place))"
    top_indices = f"slice(sort_array({sort_keys}), 1, {N_REASONS}).place"
    display_names = [
        f"{feature_labels[name]} ({name})" if name in feature_labels else name
        for name in FEATURES
    ]
    return explanations.selectExpr(
        "*", f"posexplode({top_indices}) AS (rank_index, place)"
    ).selectExpr(
        *id_cols,
        "rank_index + 1 AS rank_no",
        "class_name",
        f"{literal(FEATURES)}[place] AS feature",
        f"{literal(display_names)}[place] AS display_name",
        "double(features[place]) AS feature_value",
        "contributions[place] AS contribution",
        "base_value",
        "margin",
    )


def compute_mean_contributions(explanations: DataFrame) -> DataFrame:
    """Compute each feature's mean and mean absolute contribution per alert class, ranked by the latter."""
    means = aggregate_by(
        explanations.selectExpr(
            "class_name", "posexplode(contributions) AS (place, weight)"
        ),
        ["class_name", "place"],
        n_alerts="count(*)",
        mean_contribution="avg(weight)",
        mean_abs_contribution="avg(abs(weight))",
    )
    return means.selectExpr(
        "class_name",
        f"{literal(FEATURES)}[place] AS feature",
        "* EXCEPT (class_name, place)",
        f"row_number() {over(['class_name'], ['round(mean_abs_contribution, 9) DESC', 'place'])} AS rank_no",
    )


def compute_shapley_values(
    trees: Sequence[Node], features: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each flow's feature contributions to the summed output of ``trees``, and that output's expected value.

    A leaf's value for a coalition of features is a product with one factor per feature on its path. For a
    feature in the coalition, the factor indicates whether the flow satisfies its splits; otherwise it is the
    fraction of training rows that do. Shapley weights are beta integrals, so each Shapley value is the
    integral of a polynomial, which quadrature evaluates exactly.
    """
    columns = np.ascontiguousarray(features.T)
    contributions = np.zeros(columns.shape)
    expected_value = 0.0
    for root in trees:
        for value, path in _iter_leaves(root, columns, {}):
            fractions = np.array([fraction for fraction, _ in path.values()])[:, None]
            expected_value += value * fractions.prod()
            if path:
                deltas = np.array([mask for _, mask in path.values()]) - fractions
                for point, weight in _gauss_legendre_quadrature(len(path)):
                    factors = fractions + point * deltas
                    contributions[list(path)] += (
                        value * weight * factors.prod(axis=0) * deltas / factors
                    )
    return contributions.T, expected_value


def _iter_leaves(
    node: Node, columns: np.ndarray, path: _Path
) -> Iterator[tuple[float, _Path]]:
    if node.is_leaf:
        if not math.isnan(node.value):
            yield node.value, path
        return
    fraction, mask = path.get(node.feature, (1.0, True))
    left_mask = columns[node.feature] <= node.threshold
    for child, child_mask in ((node.left, left_mask), (node.right, ~left_mask)):
        child_fraction = child.n_rows / (node.left.n_rows + node.right.n_rows)
        yield from _iter_leaves(
            child,
            columns,
            path | {node.feature: (fraction * child_fraction, mask & child_mask)},
        )


@cache
def _gauss_legendre_quadrature(n_factors: int) -> list[tuple[float, float]]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for polynomials of degree below ``n_factors``."""
    points, weights = np.polynomial.legendre.leggauss(math.ceil(n_factors / 2))
    return list(zip((points + 1) / 2, weights / 2))


def _explain_batch(
    model: BoostedTrees, features: pa.Array, class_nos: pa.Array
) -> pa.Array:
    matrix = as_matrix(features)
    assigned_classes = class_nos.to_numpy()
    contributions = np.empty(matrix.shape)
    base_values = np.empty(len(matrix))
    for class_no in np.unique(assigned_classes):
        mask = assigned_classes == class_no
        contributions[mask], base_values[mask] = compute_shapley_values(
            model.trees[class_no], matrix[mask]
        )
    return pa.StructArray.from_arrays(
        [
            as_vectors(contributions),
            base_values,
            base_values + contributions.sum(axis=1),
        ],
        ["contributions", "base_value", "margin"],
    )
