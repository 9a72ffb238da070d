"""Jobs that train and inspect decision trees and random forests on the historical observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyclass.jobs.weather import (
    CLASS,
    HISTORY_LAYOUT,
    load_cleaned_history,
    load_history_holdout,
    strip_scaled_suffix,
)
from skyclass.operators.gini import find_best_splits
from skyclass.operators.tree_nodes import Node, break_threshold_ties
from skyclass.operators.trees import DECISION_TREE, RANDOM_FOREST, TreeModel
from skyclass.plans.preparation import Holdout
from skyclass.sources.tables import create_local_table

NODE_SCHEMA = "node_id int, feature string, threshold double, n_rows bigint, gini double, predicted string"


def _train_model(
    spark: SparkSession, data_dir: str, kind: str
) -> tuple[TreeModel, Holdout]:
    holdout = load_history_holdout(spark, data_dir)
    return TreeModel.fit(holdout.train, holdout.layout, kind), holdout


def _predict_test_set(model: TreeModel, holdout: Holdout) -> DataFrame:
    return model.predict(holdout.test, probability="probability").select(
        HISTORY_LAYOUT.key, CLASS, "predicted", "probability"
    )


def _node_to_row(node: Node, classes: Sequence[str]) -> tuple:
    return (
        node.node_id,
        strip_scaled_suffix(node.feature),
        node.threshold,
        node.n_rows,
        node.gini,
        classes[node.label],
    )


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with a decision tree. ``probability`` is the predicted class's proportion in the leaf."""
    return _predict_test_set(*_train_model(spark, data_dir, DECISION_TREE))


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with a 20-tree random forest.

    ``probability`` is the predicted class's proportion in the leaf, averaged over the trees.
    """
    return _predict_test_set(*_train_model(spark, data_dir, RANDOM_FOREST))


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tree node. Node k routes scaled values <= its threshold to node 2k, and others to 2k + 1."""
    tree, holdout = _train_model(spark, data_dir, DECISION_TREE)
    nodes = break_threshold_ties(tree.nodes, holdout.train)
    return create_local_table(
        spark, [_node_to_row(node, tree.classes) for node in nodes], NODE_SCHEMA
    )


def random_forest_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the random forest as a node table for auditing or external scoring.

    Nodes are numbered as in ``decision_tree_nodes``, and their row counts refer to the tree's bootstrap
    sample. ``raw_threshold`` is the threshold in the feature's original units. To score a row, traverse every
    tree and average the leaves' ``shares`` (class proportions, in the same order as ``classes``).
    """
    forest, holdout = _train_model(spark, data_dir, RANDOM_FOREST)
    scaler = holdout.prepared.scaler
    classes = forest.classes

    def unscale_threshold(node: Node) -> float | None:
        return (
            scaler.raw_threshold(strip_scaled_suffix(node.feature), node.threshold)
            if node.feature
            else None
        )

    rows = [
        (
            node.tree,
            *_node_to_row(node, classes),
            unscale_threshold(node),
            classes,
            node.shares[: len(classes)],
        )
        for node in break_threshold_ties(forest.nodes, holdout.train)
    ]
    schema = f"tree_id int, {NODE_SCHEMA}, raw_threshold double, classes array<string>, shares array<double>"
    return create_local_table(spark, rows, schema)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances, measured as normalized impurity decrease."""
    forest, _ = _train_model(spark, data_dir, RANDOM_FOREST)
    rows = [
        (strip_scaled_suffix(feature), importance)
        for feature, importance in forest.importances().items()
    ]
    return create_local_table(spark, rows, "feature string, importance double")


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact best split of the cleaned history for each feature, in the feature's original units."""
    return find_best_splits(load_cleaned_history(spark, data_dir).rows, HISTORY_LAYOUT)
