"""Training sets and DataFrame scoring helpers shared by all classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsentry.functions.labels import to_multiclass_label, to_binary_label
from flowsentry.functions.sql import literal
from flowsentry.operators.frames import collect_bounded, extend, aggregate_by, union_all
from flowsentry.operators.vectors import as_matrix, as_vectors, model_udf
from flowsentry.schema import FEATURES, NORMAL_LABEL, VERDICTS

MAX_CLASSES = 100


class Classifier(Protocol):
    classes: tuple[str, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return raw scores of shape (n_flows, n_classes). Their softmax gives the class probabilities."""


@dataclass(frozen=True)
class TrainingSet:
    """The training data for one model.

    ``flows`` has flow_id, the full ``features`` vector and a true_class from ``classes``; boosted trees
    also require held_aside. The model may use only the listed features. If ``balanced``, all classes get
    the same total weight.
    """

    flows: DataFrame
    classes: tuple[str, ...]
    balanced: bool = False
    features: tuple[str, ...] = FEATURES

    @classmethod
    def attack_or_normal(
        cls, flows: DataFrame, balanced: bool = False
    ) -> "TrainingSet":
        """Build a binary training set from labelled flows."""
        return cls(extend(flows, true_class=to_binary_label()), VERDICTS, balanced)

    @classmethod
    def attack_type(cls, flows: DataFrame, balanced: bool = False) -> "TrainingSet":
        """Build a multiclass training set from flows with a non-null class, inferring the classes from the data."""
        labelled = extend(flows, true_class=to_multiclass_label()).filter(
            "true_class IS NOT NULL"
        )
        class_rows = collect_bounded(
            aggregate_by(labelled, ["true_class"]), MAX_CLASSES
        )
        return cls(
            labelled,
            tuple(sorted(row.true_class for row in class_rows)) or (NORMAL_LABEL,),
            balanced,
        )


def union_training_sets(
    training_sets: Sequence[TrainingSet], *columns: str
) -> DataFrame:
    """Union the training sets. ``fit`` is the index of the set and ``target`` the class index within it."""
    return union_all(
        training_set.flows.selectExpr(
            f"{set_index} AS fit",
            f"int(array_position({literal(training_set.classes)}, true_class)) - 1 AS target",
            *columns,
        )
        for set_index, training_set in enumerate(training_sets)
    )


def count_rows_per_class(
    unioned: DataFrame, training_sets: Sequence[TrainingSet]
) -> list[np.ndarray]:
    """Return the row count per class for each training set."""
    class_counts = [
        np.zeros(len(training_set.classes), np.int64) for training_set in training_sets
    ]
    for set_index, target, n_rows in collect_bounded(
        aggregate_by(unioned, ["fit", "target"], n_rows="count(*)")
    ):
        class_counts[set_index][target] = n_rows
    return class_counts


def compute_class_weights(class_counts: np.ndarray, balanced: bool) -> np.ndarray:
    """Return the sample weight for each class. Balanced or not, the weights of all rows sum to the row count."""
    if not balanced:
        return np.ones(len(class_counts))
    return np.where(
        class_counts > 0,
        class_counts.sum()
        / np.maximum(np.count_nonzero(class_counts) * class_counts, 1),
        0.0,
    )


def predict_proba(model: Classifier, features: np.ndarray) -> np.ndarray:
    margins = model.margins(features)
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def with_probabilities(flows: DataFrame, model: Classifier) -> DataFrame:
    """Add ``class_probs``, in the order of the model's classes."""

    def score_batch(classifier: Classifier, features: pa.Array) -> pa.Array:
        return as_vectors(predict_proba(classifier, as_matrix(features)))

    return flows.withColumn(
        "class_probs",
        model_udf(flows.sparkSession, model, score_batch, "array<double>")("features"),
    )


def with_attack_probability(flows: DataFrame, model: Classifier) -> DataFrame:
    """Add the ``attack_prob`` predicted by a binary classifier."""
    return extend(with_probabilities(flows, model), attack_prob="class_probs[1]").drop(
        "class_probs"
    )
