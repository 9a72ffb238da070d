"""Wrappers for Spark ML decision trees and random forests that use string labels and named features."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    lit,
    spark_partition_id,
)

from skyclass.functions.sql import array_literal, quoted
from skyclass.layout import FeatureLayout
from skyclass.operators.labels import class_map
from skyclass.operators.profiling import class_counts
from skyclass.operators.splitting import SEED
from skyclass.operators.tree_nodes import FittedTrees, Node, read_nodes
from skyclass.operators.vectors import assemble_vector
from skyclass.sources import files
from skyclass.sources.workspace import materialize_in_chunks, temporary_stages

DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
MAX_DEPTH = 5
MAX_BINS = 32
N_TREES = 20

# Spark ML caches each partition as one block of deserialized objects, roughly 20 times its size on disk.
MAX_TASK_ROWS = 500_000

_LEARNERS = {
    DECISION_TREE: (DecisionTreeClassifier, DecisionTreeClassificationModel, {}),
    RANDOM_FOREST: (
        RandomForestClassifier,
        RandomForestClassificationModel,
        {"numTrees": N_TREES, "featureSubsetStrategy": "sqrt"},
    ),
}


@contextmanager
def _limit_partition_size(
    rows: DataFrame, layout: FeatureLayout, n_rows: int
) -> Iterator[DataFrame]:
    """Yield all rows in partitions of at most ``MAX_TASK_ROWS``, repartitioning only if one exceeds the limit."""
    oversized_partitions = (
        rows.groupBy(spark_partition_id()).count().filter(col("count") > MAX_TASK_ROWS)
    )
    if n_rows <= MAX_TASK_ROWS or oversized_partitions.isEmpty():
        yield rows
        return
    with temporary_stages(rows.sparkSession):
        yield materialize_in_chunks(
            rows.select(*map(quoted, layout.content)), MAX_TASK_ROWS
        )


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree or forest. If the training data was empty, ``model`` is ``None`` and predictions are null.

    ``class_sizes`` holds the training row count per class, in label index order.
    """

    spark: SparkSession
    kind: str
    features: Sequence[str]
    class_sizes: dict[str, int]
    model: FittedTrees | None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        layout: FeatureLayout,
        kind: str,
        class_sizes: dict[str, int] | None = None,
        repartition: bool = True,
        **params: Any,
    ) -> TreeModel:
        """Fit a tree or forest using Gini impurity. ``params`` are passed to the Spark ML estimator.

        Classes are indexed by descending count, with ties broken by code point. Passing ``class_sizes`` saves
        a pass over the data, as does disabling ``repartition`` if the caller has already limited partition sizes.
        """
        counts = (
            class_counts(rows, layout.target).collect()
            if class_sizes is None
            else class_sizes.items()
        )
        class_sizes = dict(sorted(counts, key=lambda item: (-item[1], item[0])))
        classes = list(class_sizes)
        if not classes:
            return cls(rows.sparkSession, kind, layout.features, class_sizes, None)
        estimator_cls, _, defaults = _LEARNERS[kind]
        label = (
            array_position(array_literal(classes), col(quoted(layout.target))) - 1
        ).cast("double")
        # Setting the class count in the metadata saves the estimator a pass. Spark ML requires at least two classes.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}
        }
        estimator_params = {
            "maxDepth": MAX_DEPTH,
            "maxBins": MAX_BINS,
            "seed": SEED,
            **defaults,
            **params,
        }
        with (
            _limit_partition_size(rows, layout, sum(class_sizes.values()))
            if repartition
            else nullcontext(rows)
        ) as input_df:
            train_df = assemble_vector(input_df, layout.features, "_features").select(
                "_features", label.alias("_label", metadata=label_metadata)
            )
            model = estimator_cls(
                featuresCol="_features", labelCol="_label", **estimator_params
            ).fit(train_df)
        return cls(rows.sparkSession, kind, layout.features, class_sizes, model)

    @property
    def classes(self) -> list[str]:
        return list(self.class_sizes)

    def _transform(self, rows: DataFrame, **output_cols: str) -> DataFrame:
        """Compute only the requested Spark ML output columns, since each one traverses the trees again."""
        columns = {
            "predictionCol": "",
            "rawPredictionCol": "",
            "probabilityCol": "",
            **output_cols,
        }
        params = {self.model.getParam(name): column for name, column in columns.items()}
        return self.model.transform(
            assemble_vector(rows, self.features, "_features"), params
        ).drop("_features")

    def predict(
        self, rows: DataFrame, out: str = "predicted", probability: str | None = None
    ) -> DataFrame:
        """Add the predicted class and, if ``probability`` names a column, its probability averaged over the trees."""
        if self.model is None:
            output_types = {out: "string", probability: "double"}
            return rows.withColumns(
                {
                    name: lit(None).cast(type_)
                    for name, type_ in output_types.items()
                    if name
                }
            )
        classes = array_literal(self.classes)
        if not probability:
            scored_df = self._transform(rows, predictionCol="_label")
            return scored_df.withColumn(out, classes[col("_label").cast("int")]).drop(
                "_label"
            )
        best_idx = expr("int(array_position(_shares, array_max(_shares))) - 1")
        prediction_cols = {out: classes[best_idx], probability: array_max("_shares")}
        return self._with_shares(rows).withColumns(prediction_cols).drop("_shares")

    def probabilities(self, rows: DataFrame, out: str = "probabilities") -> DataFrame:
        """Add a map from each class to its leaf probability, averaged over the trees."""
        return (
            self._with_shares(rows)
            .withColumn(out, class_map(self.classes, col("_shares")))
            .drop("_shares")
        )

    def raw_scores(self, rows: DataFrame, out: str = "raw_scores") -> DataFrame:
        """Add an array of scores in ``classes`` order: leaf counts for a tree, summed leaf probabilities for a forest."""
        if self.model is None:
            return rows.withColumn(out, array().cast("array<double>"))
        scores = F.slice(vector_to_array(out), 1, len(self.classes))
        return self._transform(rows, rawPredictionCol=out).withColumn(out, scores)

    def _with_shares(self, rows: DataFrame) -> DataFrame:
        if self.model is None:
            return rows.withColumn("_shares", array().cast("array<double>"))
        return self._transform(rows, probabilityCol="_shares").withColumn(
            "_shares", vector_to_array("_shares")
        )

    def with_leaves(self, rows: DataFrame, out: str = "leaves") -> DataFrame:
        """Add an array with the index of the row's leaf in each tree, in the order given by ``leaves``."""
        leaf_indices = (
            vector_to_array(out) if self.kind == RANDOM_FOREST else array(out)
        )
        return self._transform(rows, leafCol=out).withColumn(
            out, leaf_indices.cast("array<int>")
        )

    def leaves(self) -> list[list[Node]]:
        """Return each tree's leaves from left to right."""
        leaves_by_tree = defaultdict(list)
        for node in self.nodes:
            if node.feature is None:
                leaves_by_tree[node.tree].append(node)
        return list(leaves_by_tree.values())

    @cached_property
    def nodes(self) -> list[Node]:
        """All nodes, tree by tree in preorder."""
        return (
            []
            if self.model is None
            else read_nodes(self.spark, self.model, self.features)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized impurity decrease, averaged over the trees with at least one split."""
        importances = (
            self.model.featureImportances.toArray().tolist()
            if self.model
            else [0.0] * len(self.features)
        )
        return dict(zip(self.features, importances))

    def save(self, spark: SparkSession, path: str) -> None:
        if self.model is not None:
            self.model.write().save(f"{path}/trees")
        metadata = {
            "kind": self.kind,
            "features": self.features,
            "class_sizes": self.class_sizes,
        }
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        metadata = files.read_json(spark, f"{path}/model.json")
        _, model_cls, _ = _LEARNERS[metadata["kind"]]
        return cls(
            spark,
            **metadata,
            model=model_cls.load(f"{path}/trees") if metadata["class_sizes"] else None,
        )
