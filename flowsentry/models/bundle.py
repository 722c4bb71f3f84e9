"""Save and load the three flow-scoring models as a single bundle.

A bundle is a directory with the tables model_nodes, model_features, detector_cuts and raw_layout. It can
be inspected with any Parquet reader, loads without unpickling code, and holds everything needed for scoring.
"""

import platform
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import flowsentry
from flowsentry.models.classifier import predict_proba
from flowsentry.models.isolation import FOREST_SCORE, IsolationForest
from flowsentry.models.scaling import Scaling
from flowsentry.models.trees import BoostedTrees, build_node_table, read_trees
from flowsentry.operators.detection import Cuts
from flowsentry.operators.frames import collect_bounded, extend
from flowsentry.operators.raw_layout import RawLayout
from flowsentry.operators.score_log import assign_classes
from flowsentry.operators.vectors import as_matrix, as_vectors, model_udf
from flowsentry.schema import FEATURES, GUARD_THRESHOLD, GUARDED_CLASS, SEED
from flowsentry.sources.files import Folder
from flowsentry.sources.tables import read_detector_thresholds, read_table, table_path
from flowsentry.sources.workspace import write_json

METADATA_FILE = "metadata.json"


@dataclass(frozen=True)
class ModelBundle:
    """The attack-type classifier, the binary classifier, and the anomaly detector with its thresholds."""

    multiclass: BoostedTrees
    binary: BoostedTrees
    forest: IsolationForest
    cuts: Cuts

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, thresholds_dir: str | None = None
    ) -> "ModelBundle":
        """Load a bundle, overriding its thresholds with the recalibrated ones in ``thresholds_dir`` if given."""
        trees = read_trees(read_table(spark, model_dir, "model_nodes"))
        return cls(
            BoostedTrees.from_named(trees, "multiclass"),
            BoostedTrees.from_named(trees, "binary"),
            IsolationForest.from_named(trees, _load_scaling(spark, model_dir)),
            read_detector_thresholds(spark, thresholds_dir or model_dir),
        )

    def save(self, spark: SparkSession, model_dir: str, layout: RawLayout) -> None:
        """Write the bundle, its expected input header and its metadata. ``model_dir`` must not already hold one."""
        trees = [
            *self.multiclass.to_named(),
            *self.binary.to_named(),
            *self.forest.to_named(),
        ]
        detector_tables = _build_detector_tables(spark, self.forest, self.cuts)
        _save_tables(
            model_dir,
            model_nodes=build_node_table(spark, trees),
            raw_layout=layout.to_table(spark),
            **detector_tables,
        )
        metadata = {
            "features": FEATURES,
            "required_names": layout.required_names,
            "classes": self.multiclass.classes,
            "guarded_class": GUARDED_CLASS,
            "guard_threshold": GUARD_THRESHOLD,
            "cut_quantiles": sorted(budget / 100 for _, budget in self.cuts.scores),
            "seed": SEED,
            "versions": {
                "flowsentry": flowsentry.__version__,
                "spark": spark.version,
                "python": platform.python_version(),
                "numpy": np.__version__,
            },
        }
        write_json(Folder(spark, model_dir), METADATA_FILE, metadata)

    def score(self, flows: DataFrame) -> DataFrame:
        """Add class_probs, attack_prob, forest_score and the predicted class to flows with ``features``."""
        output_schema = (
            "class_probs array<double>, attack_prob double, mean_path double"
        )
        scored = flows.withColumn(
            "_scores",
            model_udf(flows.sparkSession, self, _score, output_schema)("features"),
        )
        scored = extend(
            scored.selectExpr("* EXCEPT (_scores)", "_scores.*"),
            forest_score=FOREST_SCORE,
        )
        return assign_classes(scored, self.multiclass.classes)


def save_classifier(spark: SparkSession, model_dir: str, model: BoostedTrees) -> None:
    _save_tables(model_dir, model_nodes=build_node_table(spark, model.to_named()))


def load_classifier(
    spark: SparkSession, model_dir: str, model_name: str
) -> BoostedTrees:
    """Load the 'binary' or 'multiclass' model from a bundle or the output of ``save_classifier``."""
    nodes = read_table(spark, model_dir, "model_nodes").filter(
        f"model_name = '{model_name}'"
    )
    return BoostedTrees.from_named(read_trees(nodes), model_name)


def save_detector(
    spark: SparkSession, model_dir: str, forest: IsolationForest, thresholds: Cuts
) -> None:
    _save_tables(
        model_dir,
        model_nodes=build_node_table(spark, forest.to_named()),
        **_build_detector_tables(spark, forest, thresholds),
    )


def load_forest(spark: SparkSession, model_dir: str) -> IsolationForest:
    """Load the isolation forest from a bundle or the output of ``save_detector``."""
    nodes = read_table(spark, model_dir, "model_nodes").filter("model_name = 'forest'")
    return IsolationForest.from_named(
        read_trees(nodes), _load_scaling(spark, model_dir)
    )


def _load_scaling(spark: SparkSession, model_dir: str) -> Scaling:
    return Scaling.from_rows(
        collect_bounded(read_table(spark, model_dir, "model_features"))
    )


def _build_detector_tables(
    spark: SparkSession, forest: IsolationForest, thresholds: Cuts
) -> dict[str, DataFrame]:
    features = extend(forest.scaling.to_table(spark), plain_name="string(NULL)")
    return {"model_features": features, "detector_cuts": thresholds.to_table(spark)}


def _save_tables(model_dir: str, **tables: DataFrame) -> None:
    for name, table in tables.items():
        table.coalesce(1).write.parquet(table_path(model_dir, name))


def _score(bundle: ModelBundle, features: pa.Array) -> pa.Array:
    matrix = as_matrix(features)
    return pa.StructArray.from_arrays(
        [
            as_vectors(predict_proba(bundle.multiclass, matrix)),
            predict_proba(bundle.binary, matrix)[:, 1],
            bundle.forest.mean_paths(matrix),
        ],
        ["class_probs", "attack_prob", "mean_path"],
    )
