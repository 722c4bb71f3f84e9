"""Decision trees: in-memory representation, node table serialization and boosted ensembles."""

import itertools
import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flowsentry.operators.frames import collect_arrow_bounded, create_local_df
from flowsentry.schema import FEATURES, TABLE_SCHEMAS, VERDICTS

log = logging.getLogger(__name__)

# Model size depends on hyperparameters, not data volume: 200 iterations for 11 classes produce 140,000 nodes.
MAX_NODES = 2_000_000
# Larger than the total number of bin edges across all features.
_SPLIT_CACHE_SIZE = 2**14


class Node(NamedTuple):
    """A leaf with a value, or a split that routes a flow left when its feature is <= the threshold."""

    n_rows: int
    value: float = math.nan
    feature: int = -1
    threshold: float = math.nan
    left: "Node | None" = None
    right: "Node | None" = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    def walk(self) -> Iterator["Node"]:
        yield self
        if not self.is_leaf:
            yield from self.left.walk()
            yield from self.right.walk()

    def leaf_values(
        self, columns: Sequence[np.ndarray], dead_end: float = 0.0
    ) -> np.ndarray:
        """Return the leaf value for each flow, given one array per feature.

        Leaves without a value return ``dead_end``. Each split is one vectorized comparison, which
        is several times faster in NumPy than traversing the tree per flow.
        """
        values = []

        def get_leaf_indices(node: Node) -> np.ndarray:
            if node.left is None:
                values.append(dead_end if math.isnan(node.value) else node.value)
                return (np.uint8 if len(values) <= 256 else np.uint32)(len(values) - 1)
            left = get_leaf_indices(node.left)
            right = get_leaf_indices(node.right)
            return right - (columns[node.feature] <= node.threshold).view(np.uint8) * (
                right - left
            )

        leaf_indices = get_leaf_indices(self)
        return np.take(values, leaf_indices)

    def leaf_values_from_bits(
        self, get_left_mask: Callable[[int, float], np.ndarray], n_flows: int
    ) -> np.ndarray:
        """Like ``leaf_values``, but using a packed bitmask (eight flows per byte) for each feature and threshold.

        Each flow tracks the index of the leftmost leaf under its current node, stored as one packed
        array per bit. Taking the right branch flips the bits that change in that index.
        """
        values, bit_planes = [], {}

        def traverse(node: Node, mask: np.ndarray) -> None:
            if node.left is None:
                values.append(0.0 if math.isnan(node.value) else node.value)
                return
            first_leaf = len(values)
            left_mask = mask & get_left_mask(node.feature, node.threshold)
            traverse(node.left, left_mask)
            flipped_bits = first_leaf ^ len(values)
            right_mask = mask ^ left_mask
            while bit := flipped_bits & -flipped_bits:
                bit_planes[bit] = (
                    bit_planes[bit] ^ right_mask if bit in bit_planes else right_mask
                )
                flipped_bits ^= bit
            traverse(node.right, right_mask)

        traverse(self, np.full(math.ceil(n_flows / 8), 255, np.uint8))
        leaf_indices = np.zeros(n_flows, np.min_scalar_type(len(values) - 1))
        while bit_planes:
            bit, mask = bit_planes.popitem()
            leaf_indices += np.unpackbits(
                mask, count=n_flows
            ) * leaf_indices.dtype.type(bit)
        return np.array(values).take(leaf_indices)


class NamedTree(NamedTuple):
    """A tree with its model name and, for a multiclass model, its class name."""

    model_name: str
    class_name: str | None
    root: Node


@dataclass(frozen=True)
class BoostedTrees:
    """A boosted tree classifier. Each class's margin is the sum of the leaf values predicted by its trees."""

    classes: tuple[str, ...]
    trees: tuple[tuple[Node, ...], ...]

    @classmethod
    def from_named(
        cls, named_trees: Iterable[NamedTree], model_name: str
    ) -> "BoostedTrees":
        """Build the 'binary' or 'multiclass' model from stored trees."""
        trees = [tree for tree in named_trees if tree.model_name == model_name]
        if not trees:
            raise ValueError(f"No {model_name} model is stored.")
        if model_name == "binary":
            return cls(VERDICTS, ((), tuple(tree.root for tree in trees)))
        classes = tuple(sorted({tree.class_name for tree in trees} - {None}))
        return cls(
            classes,
            tuple(
                tuple(tree.root for tree in trees if tree.class_name == name)
                for name in classes
            ),
        )

    def to_named(self) -> list[NamedTree]:
        if self.classes == VERDICTS:
            return [NamedTree("binary", None, root) for root in self.trees[1]]
        return [
            NamedTree("multiclass", name, root)
            for name, roots in zip(self.classes, self.trees)
            for root in roots
        ]

    def margins(self, features: np.ndarray) -> np.ndarray:
        columns = list(np.ascontiguousarray(features.T))

        # Boosted trees split at bin edges, so thousands of trees repeat the same comparisons.
        @lru_cache(_SPLIT_CACHE_SIZE)
        def get_left_mask(feature: int, threshold: float) -> np.ndarray:
            return np.packbits(columns[feature] <= threshold)

        margins = np.zeros((len(self.classes), len(features)))
        for margin, roots in zip(margins, self.trees):
            for root in roots:
                margin += root.leaf_values_from_bits(get_left_mask, len(features))
        get_left_mask.cache_clear()
        return margins.T


def build_node_table(spark: SparkSession, trees: Iterable[NamedTree]) -> DataFrame:
    """Serialize trees to a ``model_nodes`` table."""
    rows, ids = [], itertools.count(1)

    def add_node(node: Node, tree_metadata: tuple, depth: int) -> int:
        node_id = next(ids)
        if node.is_leaf:
            node_fields = (None, None, None, None, node.value)
        else:
            child_ids = [
                add_node(child, tree_metadata, depth + 1)
                for child in (node.left, node.right)
            ]
            node_fields = (FEATURES[node.feature], node.threshold, *child_ids, None)
        rows.append((node_id, *tree_metadata, depth, node.n_rows, *node_fields))
        return node_id

    for tree_no, tree in enumerate(trees, 1):
        add_node(tree.root, (tree.model_name, tree_no, tree.class_name), 0)
    return create_local_df(spark, sorted(rows), TABLE_SCHEMAS["model_nodes"])


def read_trees(nodes: DataFrame) -> list[NamedTree]:
    """Deserialize the trees in a ``model_nodes`` table, ordered by tree_no.

    Corrupt nodes trigger a warning. A missing child or feature becomes a terminal node with no leaf
    value. A missing threshold becomes NaN, which routes every flow right.
    """
    by_id = {
        row["node_id"]: row
        for row in collect_arrow_bounded(nodes, MAX_NODES).to_pylist()
    }
    feature_indices = {name: index for index, name in enumerate(FEATURES)}
    tree_classes = {
        row["tree_no"]: row["class_name"]
        for row in by_id.values()
        if row["class_name"] is not None
    }
    corrupt_ids = []

    def build_node(row: dict) -> Node:
        if row["leaf_value"] is not None:
            return Node(row["n_rows"], row["leaf_value"])
        feature = feature_indices.get(row["feature"])
        threshold = row["threshold"]
        children = [by_id.get(row["left_id"]), by_id.get(row["right_id"])]
        if None in (feature, threshold, *children):
            corrupt_ids.append(row["node_id"])
        if feature is None:
            return Node(row["n_rows"])
        left, right = (build_node(child) if child else Node(1) for child in children)
        return Node(
            row["n_rows"],
            math.nan,
            feature,
            math.nan if threshold is None else threshold,
            left,
            right,
        )

    roots = sorted(
        (row for row in by_id.values() if row["node_depth"] == 0),
        key=lambda row: row["tree_no"],
    )
    trees = [
        NamedTree(row["model_name"], tree_classes.get(row["tree_no"]), build_node(row))
        for row in roots
    ]
    if corrupt_ids:
        log.warning(
            "%d stored tree nodes are damaged, such as node %d; scores are degraded",
            len(corrupt_ids),
            corrupt_ids[0],
        )
    return trees
