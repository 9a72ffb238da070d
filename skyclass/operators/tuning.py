"""Evaluate multiple model sizes from a single fit."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    pandas_udf,
    posexplode,
)

from skyclass.functions.sql import array_literal, quoted
from skyclass.layout import FeatureLayout
from skyclass.operators.bayes import NaiveBayes, sum_features_by_class
from skyclass.operators.evaluation import count_confusion_cells, compute_metrics
from skyclass.operators.trees import TreeModel
from skyclass.sources.tables import create_local_table


def accuracy_by_depth(
    tree: TreeModel, df: DataFrame, target: str, depths: Sequence[int]
) -> dict[int, float | None]:
    """Return the accuracy on ``df`` of the tree truncated at each depth, or ``None`` if there is no model or data.

    Trees are grown greedily, so truncating one is equivalent to training it with a smaller maximum depth.
    """
    if tree.model is None:
        return dict.fromkeys(depths)
    # Unseen classes all map to label -1, so the number of collected rows is bounded by the size of the tree.
    label = array_position(array_literal(tree.classes), col(target)) - 1
    leaf_counts = (
        tree.with_leaves(df).groupBy(col("leaves")[0], label).count().collect()
    )
    (leaves,) = tree.leaves()
    node_labels = {node.node_id: node.label for node in tree.nodes}
    n_correct = Counter()
    for leaf_idx, true_label, count in leaf_counts:
        node_id = leaves[leaf_idx].node_id
        for depth in depths:
            ancestor_id = node_id >> max(node_id.bit_length() - 1 - depth, 0)
            n_correct[depth] += count * (node_labels[ancestor_id] == true_label)
    total = sum(count for _, _, count in leaf_counts)
    return {depth: n_correct[depth] / total if total else None for depth in depths}


def confusion_cells_by_forest_size(
    forest: TreeModel, df: DataFrame, target: str, sizes: Sequence[int]
) -> DataFrame:
    """Return confusion matrix counts for the first ``n_trees`` trees of ``forest``, for each of ``sizes``.

    Trees are grown independently, so any prefix of a random forest is itself a random forest.
    """
    if forest.model is None:
        null_predictions_df = forest.predict(df).withColumn(
            "n_trees", explode(lit(list(sizes)))
        )
        return count_confusion_cells(null_predictions_df, target, by=["n_trees"])
    leaf_probs = [
        np.array([leaf.shares for leaf in leaves]) for leaves in forest.leaves()
    ]

    @pandas_udf("array<int>")
    def predict_by_size(leaf_indices: pd.Series) -> pd.Series:
        leaf_matrix = np.stack(leaf_indices.to_numpy())
        votes, predictions = 0.0, {}
        for n_trees, tree_probs in enumerate(leaf_probs, 1):
            votes = votes + tree_probs[leaf_matrix[:, n_trees - 1]]
            if n_trees in sizes:
                predictions[n_trees] = votes.argmax(axis=1)
        return pd.Series(
            list(
                np.column_stack([predictions[size] for size in sizes]).astype(np.int32)
            )
        )

    exploded_df = forest.with_leaves(df).select(
        target, posexplode(predict_by_size("leaves"))
    )
    scored_df = exploded_df.select(
        target,
        lit(list(sizes))[col("pos")].alias("n_trees"),
        array_literal(forest.classes)[col("col")].alias("predicted"),
    )
    return count_confusion_cells(scored_df, target, by=["n_trees"])


def cross_validate_bayes(
    df: DataFrame, layout: FeatureLayout, fold_col: str, n_folds: int
) -> DataFrame:
    """For each fold in ``fold_col``, return ``n_train`` and the metrics of a model trained on the other folds.

    Feature sums for all folds are computed in one pass; each fold's model combines the sums of the other folds.
    """
    spark = df.sparkSession
    fold_sums = sorted(
        sum_features_by_class(df, layout, [fold_col]).collect(),
        key=lambda row: row[fold_col],
    )
    scored_dfs, train_sizes = [], []
    for fold in range(n_folds):
        train_sums = [row for row in fold_sums if row[fold_col] != fold]
        scored_dfs.append(
            NaiveBayes(layout.features, {})
            .plus(train_sums)
            .predict(df.where(col(fold_col) == fold))
        )
        train_sizes.append((fold, sum(row.n_rows for row in train_sums)))
    confusion_df = count_confusion_cells(
        reduce(DataFrame.unionByName, scored_dfs), layout.target, by=[fold_col]
    )
    return create_local_table(
        spark, train_sizes, f"{quoted(fold_col)} int, n_train bigint"
    ).join(compute_metrics(confusion_df, [fold_col]), fold_col, "left")
