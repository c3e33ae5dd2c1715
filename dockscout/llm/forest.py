"""Train a random forest with MLlib and compile it to a SQL expression that also works in higher-order functions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<vote>\d)"
)


@dataclass(frozen=True)
class SplitNode:
    """A threshold split on one feature. Each child is another split or a leaf prediction of 0 or 1."""

    feature: int
    threshold: float
    at_most: SplitNode | int
    above: SplitNode | int


@dataclass(frozen=True)
class RandomForest:
    trees: tuple[SplitNode | int, ...]

    @classmethod
    def of(cls, model: RandomForestClassificationModel) -> RandomForest:
        return cls(
            tuple(
                _parse_tree(_NODE_PATTERN.finditer(tree.toDebugString))
                for tree in model.trees
            )
        )

    def vote_share_sql(self, features_sql: str) -> str:
        """Return SQL for the fraction of trees that predict 1, given a SQL expression for an array of doubles."""
        votes = " + ".join(_tree_to_sql(tree, features_sql) for tree in self.trees)
        return f"({votes}) / {len(self.trees)}D"


def train_forest(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int = 0
) -> RandomForest:
    """Fit a random forest on a ``features`` column (array of doubles) and a boolean ``label`` column."""
    vectors = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("label").cast("double"),
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    return RandomForest.of(classifier.fit(vectors))


def _parse_tree(nodes: Iterator[re.Match]) -> SplitNode | int:
    """Parse a tree from the nodes of its debug string, which are listed in pre-order."""
    node = next(nodes)
    if node["vote"]:
        return int(node["vote"])
    return SplitNode(
        int(node["feature"]),
        float(node["threshold"]),
        _parse_tree(nodes),
        _parse_tree(nodes),
    )


def _tree_to_sql(tree: SplitNode | int, features_sql: str) -> str:
    if not isinstance(tree, SplitNode):
        return str(tree)
    left_sql = _tree_to_sql(tree.at_most, features_sql)
    right_sql = _tree_to_sql(tree.above, features_sql)
    return f"if({features_sql}[{tree.feature}] <= {tree.threshold!r}D, {left_sql}, {right_sql})"
