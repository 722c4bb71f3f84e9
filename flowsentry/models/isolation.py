"""Isolation forest (Liu, Ting and Zhou, 2008): anomalous flows take fewer random splits to isolate."""

import math
import pickle
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsentry.functions.sql import literal
from flowsentry.models.scaling import Scaling
from flowsentry.models.trees import NamedTree, Node
from flowsentry.operators.detection import (
    Cuts,
    calibrate_thresholds,
    unpivot_detector_scores,
)
from flowsentry.operators.frames import (
    collect_bounded,
    extend,
    materialise,
    create_local_df,
)
from flowsentry.operators.sampling import draw
from flowsentry.operators.vectors import as_matrix, model_udf
from flowsentry.schema import SEED
from flowsentry.session import ship_package

N_TREES = 200
SAMPLES_PER_TREE = 256
# The expected path length in a tree of 256 rows. Every forest's leaf values are rescaled to match.
PATH_LENGTH_NORMALIZER = 10.24477092
# Ranges from -1 to 0; lower is more anomalous.
FOREST_SCORE = f"-pow(2, -mean_path / {literal(PATH_LENGTH_NORMALIZER)})"


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees over standardised features. Leaf values are path lengths."""

    scaling: Scaling
    trees: tuple[Node, ...]

    @classmethod
    def from_named(
        cls, named_trees: Iterable[NamedTree], scaling: Scaling
    ) -> "IsolationForest":
        trees = tuple(tree.root for tree in named_trees if tree.model_name == "forest")
        if not trees:
            raise ValueError("No forest model is stored.")
        return cls(scaling, trees)

    def to_named(self) -> list[NamedTree]:
        return [NamedTree("forest", None, root) for root in self.trees]

    def mean_paths(self, features: np.ndarray) -> np.ndarray:
        """Return each flow's mean path length over the trees in which it reaches a valid leaf."""
        columns = list(np.ascontiguousarray(self.scaling.apply(features).T))
        total = np.zeros(len(features))
        n_reached = np.full(len(features), len(self.trees))
        for root in self.trees:
            path_lengths = root.leaf_values(columns, dead_end=math.nan)
            if (is_missing := np.isnan(path_lengths)).any():
                path_lengths = np.where(is_missing, 0, path_lengths)
                n_reached = n_reached - is_missing
            total += path_lengths
        return total / n_reached

    def score(self, flows: DataFrame) -> DataFrame:
        """Add mean_path and forest_score."""
        mean_path_udf = model_udf(
            flows.sparkSession,
            self,
            lambda forest, features: pa.array(forest.mean_paths(as_matrix(features))),
            "double",
        )
        return extend(
            flows.withColumn("mean_path", mean_path_udf("features")),
            forest_score=FOREST_SCORE,
        )


def score_by_group(
    flows: DataFrame, group_col: str, forests: Mapping[str, IsolationForest]
) -> DataFrame:
    """Add mean_path and forest_score, scoring each flow with the forest for its ``group_col`` value."""

    def compute_mean_paths(
        models: Mapping[str, IsolationForest], features: pa.Array, groups: pa.Array
    ) -> pa.Array:
        matrix = as_matrix(features)
        names = groups.to_numpy(zero_copy_only=False)
        path_lengths = np.empty(len(groups))
        for name in set(names):
            path_lengths[names == name] = models[name].mean_paths(matrix[names == name])
        return pa.array(path_lengths)

    mean_path_udf = model_udf(
        flows.sparkSession, dict(forests), compute_mean_paths, "double"
    )
    return extend(
        flows.withColumn("mean_path", mean_path_udf("features", group_col)),
        forest_score=FOREST_SCORE,
    )


def fit_detector(baseline: DataFrame) -> tuple[IsolationForest, Cuts]:
    """Fit a forest on normal flows and calibrate its thresholds from the quantiles of their scores."""
    forest = fit_isolation_forest(baseline)
    scores = materialise(
        unpivot_detector_scores(forest.score(baseline.select("features")), ["forest"])
    )
    return forest, Cuts.from_table(calibrate_thresholds(scores, ["forest"]))


def expected_path_length(n_rows: int) -> float:
    """Return the mean depth at which random splits isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return float(n_rows == 2)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def fit_isolation_forest(
    baseline: DataFrame, n_trees: int = N_TREES
) -> IsolationForest:
    """Fit each tree on its own random subsample of ``baseline``, with one ``applyInArrow`` group per tree.

    A single scan samples a pool large enough for all trees, and each tree subsamples that pool. With fewer
    than two flows there is nothing to fit, and every flow scores -0.5.
    """
    spark = baseline.sparkSession
    scaling = Scaling.fit(baseline)
    pool_size = min(scaling.n_flows, n_trees * SAMPLES_PER_TREE)
    if pool_size < 2:
        return IsolationForest(scaling, (Node(1, PATH_LENGTH_NORMALIZER),))
    ship_package(spark)
    rng = np.random.default_rng(SEED)
    sample_indices = [
        (i, rng.choice(pool_size, min(SAMPLES_PER_TREE, pool_size), replace=False) + 1)
        for i in range(n_trees)
    ]
    assignments = create_local_df(
        spark, sample_indices, "tree_no int, picks array<bigint>"
    )
    pool = draw(
        baseline.select("flow_id", "features"),
        pool_size,
        "forest",
        population=scaling.n_flows,
    )
    samples = pool.join(
        assignments.selectExpr("tree_no", "explode(picks) AS draw_no"), "draw_no"
    )

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_no = sample["tree_no"][0].as_py()
        features = scaling.apply(as_matrix(sample["features"]))
        root = _build_isolation_tree(features, np.random.default_rng([SEED, tree_no]))
        return pa.table({"tree_no": [tree_no], "tree": [pickle.dumps(root)]})

    tree_rows = collect_bounded(
        samples.groupBy("tree_no").applyInArrow(
            fit_tree, "tree_no bigint, tree binary"
        ),
        n_trees,
    )
    return IsolationForest(
        scaling, tuple(pickle.loads(row.tree) for row in sorted(tree_rows))
    )


def _build_isolation_tree(sample: np.ndarray, rng: np.random.Generator) -> Node:
    max_depth = math.ceil(math.log2(len(sample)))
    scale_factor = PATH_LENGTH_NORMALIZER / expected_path_length(len(sample))

    def build_node(rows: np.ndarray, depth: int) -> Node:
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            return Node(
                len(rows), (depth + expected_path_length(len(rows))) * scale_factor
            )
        feature = int(splittable_features[rng.integers(len(splittable_features))])
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            math.nextafter(high[feature], -math.inf),
        )
        left_mask = rows[:, feature] <= threshold
        children = (
            build_node(rows[mask], depth + 1) for mask in (left_mask, ~left_mask)
        )
        return Node(len(rows), math.nan, feature, threshold, *children)

    return build_node(sample, 0)
