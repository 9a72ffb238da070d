"""Extract the nodes of fitted trees in a portable form for inspection, auditing and external scoring."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct

from skyclass.functions.sql import double_literal, quoted
from skyclass.sources.workspace import new_scratch_path

FittedTrees = DecisionTreeClassificationModel | RandomForestClassificationModel

# Scaled values are stored to ten decimal places, so differences below this are rounding error.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Node:
    """A tree node. The root is node 1; node k routes rows with ``feature <= threshold`` to 2k and the rest to 2k + 1.

    ``counts`` holds the training row count per class, weighted by the tree's bootstrap sample.
    """

    tree: int
    node_id: int
    feature: str | None
    threshold: float | None
    counts: Sequence[float]

    @property
    def n_rows(self) -> int:
        return int(sum(self.counts))

    @property
    def shares(self) -> list[float]:
        n_rows = self.n_rows or 1
        return [count / n_rows for count in self.counts]

    @property
    def gini(self) -> float:
        return 1 - sum(prob * prob for prob in self.shares) if self.n_rows else 0.0

    @property
    def label(self) -> int:
        return self.counts.index(max(self.counts))


def read_nodes(
    spark: SparkSession, model: FittedTrees, features: Sequence[str]
) -> list[Node]:
    """Return all nodes, tree by tree in preorder. Spark ML only exposes them through a saved model's Parquet data."""
    path = new_scratch_path(spark)
    model.write().save(path)
    is_forest = isinstance(model, RandomForestClassificationModel)
    columns = ("treeID", "nodeData.*") if is_forest else ("0 AS treeID", "*")
    saved_nodes = {
        (row.treeID, row.id): row
        for row in spark.read.parquet(f"{path}/data").selectExpr(*columns).collect()
    }

    def traverse(tree_id: int, saved_id: int, node_id: int) -> Iterator[Node]:
        row = saved_nodes[tree_id, saved_id]
        if row.leftChild < 0:
            yield Node(tree_id, node_id, None, None, row.impurityStats)
            return
        feature = features[row.split.featureIndex]
        threshold = row.split.leftCategoriesOrThreshold[0]
        yield Node(tree_id, node_id, feature, threshold, row.impurityStats)
        yield from traverse(tree_id, row.leftChild, 2 * node_id)
        yield from traverse(tree_id, row.rightChild, 2 * node_id + 1)

    return [
        node
        for tree_id, saved_id in sorted(saved_nodes)
        if saved_id == 0
        for node in traverse(tree_id, 0, 1)
    ]


def break_threshold_ties(nodes: Sequence[Node], train_df: DataFrame) -> list[Node]:
    """Move any threshold within ``TIE_TOLERANCE`` of a training value that far away from it, if the gap allows.

    Spark ML derives thresholds from a sample, so a threshold can equal an unsampled value, and a consumer
    that rounds differently would route those rows to the other child. No training row changes branch.
    """
    thresholds = defaultdict(set)
    for node in nodes:
        if node.feature:
            thresholds[node.feature].add(node.threshold)
    adjacent_values = _find_adjacent_values(thresholds, train_df) if thresholds else {}

    def adjust_threshold(node: Node) -> Node:
        lower = max(
            (
                value
                for value in adjacent_values[node.feature]
                if value <= node.threshold
            ),
            default=-math.inf,
        )
        upper = min(
            (
                value
                for value in adjacent_values[node.feature]
                if value > node.threshold
            ),
            default=math.inf,
        )
        if upper - lower <= 2 * TIE_TOLERANCE:
            return node
        return replace(
            node,
            threshold=min(
                max(node.threshold, lower + TIE_TOLERANCE), upper - TIE_TOLERANCE
            ),
        )

    return [adjust_threshold(node) if node.feature else node for node in nodes]


def _find_adjacent_values(
    thresholds: dict[str, set[float]], df: DataFrame
) -> dict[str, list[float]]:
    """For each feature, return the minimum and maximum value in each bucket defined by its thresholds."""
    bucket_structs = (
        struct(
            lit(feature).alias("feature"),
            expr(
                " + ".join(
                    f"int({quoted(feature)} > {double_literal(cut)})"
                    for cut in sorted(cuts)
                )
            ).alias("slot"),
            expr(f"double({quoted(feature)})").alias("value"),
        )
        for feature, cuts in thresholds.items()
    )
    bounds_df = (
        df.select(inline(array(*bucket_structs)))
        .groupBy("feature", "slot")
        .agg(F.min("value"), F.max("value"))
    )
    values_by_feature = defaultdict(list)
    for feature, _, min_value, max_value in bounds_df.collect():
        values_by_feature[feature] += [min_value, max_value]
    return values_by_feature
