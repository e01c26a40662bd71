"""Gradient-boosted trees for binary classification, trained with Spark ML and stored as plain arrays.

The array form supports predicting with only the first N trees and attributing a prediction to the features it split
on. Model size is bounded by the hyperparameters, regardless of the number of examples.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.config import ModelParams
from hearthbook.workspace import create_scratch_dir

# Maximum number of bins per feature, and minimum number of samples per leaf.
SPLIT_POINTS, LEAF_CASES = 256, 10


class Tree(NamedTuple):
    """A decision tree stored as parallel lists of node properties, root first.

    A sample goes `left` if its feature at index `input` is at most `threshold`. Both children of a leaf point to the
    leaf itself. `value` is the mean log-odds contribution of the samples that reached the node.
    """

    input: Sequence[int]
    threshold: Sequence[float]
    left: Sequence[int]
    right: Sequence[int]
    value: Sequence[float]

    def steps(self, samples: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the tree level by level, yielding each sample's split feature index and change in node value."""
        split_features, thresholds, left, right, values = map(np.asarray, self)
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        nodes = np.zeros(len(samples), np.int64)
        while ((left_children := left[nodes]) != nodes).any():
            next_nodes = np.where(
                samples.take(row_offsets + split_features[nodes]) <= thresholds[nodes],
                left_children,
                right[nodes],
            )
            yield split_features[nodes], values[next_nodes] - values[nodes]
            nodes = next_nodes


def grow_trees(train_df: DataFrame, params: ModelParams) -> list[Tree]:
    """Train one tree per boosting round on materialized rows with an `inputs` array and a boolean `answer` label."""
    spark = train_df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_scratch_dir(spark).path)
    estimator = GBTClassifier(
        maxIter=params.rounds,
        maxDepth=params.depth,
        stepSize=params.learning_rate,
        maxBins=SPLIT_POINTS,
        minInstancesPerNode=LEAF_CASES,
        # Without feature subsampling, every tree would repeat the strongest splits and never fix the remaining errors.
        featureSubsetStrategy="sqrt",
        seed=0,
    )
    model = estimator.fit(
        train_df.select(
            array_to_vector("inputs").alias("features"),
            F.expr("double(answer) AS label"),
        )
    )

    scratch_dir = create_scratch_dir(spark)
    try:
        model.save((scratch_dir / "trees").path)
        nodes_df = spark.read.parquet((scratch_dir / "trees" / "data").path).select(
            "treeID", "nodeData.*"
        )
        nodes = nodes_df.selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
            "IF(leftChild < 0, id, leftChild)",
            "IF(rightChild < 0, id, rightChild)",
            "prediction",
        ).collect()
    finally:
        scratch_dir.discard()
    weights = model.treeWeights
    nodes_by_tree: list[list] = [[] for _ in weights]
    for tree_id, _, *split_fields, prediction in sorted(nodes):
        # Spark's margins are half the log-odds.
        nodes_by_tree[tree_id].append(
            (*split_fields, 2 * weights[tree_id] * prediction)
        )
    return [Tree(*map(list, zip(*tree_nodes))) for tree_nodes in nodes_by_tree]


def predict_log_odds(
    trees: Sequence[Tree], samples: np.ndarray, tree_counts: Sequence[int]
) -> np.ndarray:
    """Return each sample's log-odds using the first N trees, with one row for each N in `tree_counts`."""
    log_odds = np.zeros(len(samples))
    log_odds_by_count = {}
    for tree_count, tree in enumerate(trees[: max(tree_counts)], 1):
        log_odds = log_odds + sum(
            (delta for _, delta in tree.steps(samples)), tree.value[0]
        )
        if tree_count in tree_counts:
            log_odds_by_count[tree_count] = log_odds
    return np.array([log_odds_by_count[tree_count] for tree_count in tree_counts])


def compute_feature_contributions(
    trees: Sequence[Tree], samples: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the baseline log-odds before any split, and each feature's contribution to each sample's log-odds."""
    contributions = np.zeros(samples.shape)
    for tree in trees:
        for split_features, delta in tree.steps(samples):
            contributions[np.arange(len(samples)), split_features] += delta
    return sum(tree.value[0] for tree in trees), contributions


def probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
