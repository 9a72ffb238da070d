"""Spark ML classifier and evaluator stages that operate on named feature columns and string class labels."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from skyclass.functions.sql import quoted
from skyclass.layout import FeatureLayout
from skyclass.ml.base import Stage, StatefulStage, param
from skyclass.operators import classifiers, evaluation
from skyclass.operators.bayes import SMOOTHING
from skyclass.operators.classifiers import NAIVE_BAYES
from skyclass.operators.cleaning import has_finite_features, is_complete
from skyclass.operators.splitting import SEED
from skyclass.operators.trees import DECISION_TREE, MAX_DEPTH, N_TREES, RANDOM_FOREST

METRICS = ("accuracy", "f1")

_PARAMS_BY_KIND = {
    DECISION_TREE: ("maxDepth", "seed"),
    RANDOM_FOREST: ("maxDepth", "numTrees", "seed"),
    NAIVE_BAYES: ("smoothing",),
}


class _ClassifierParams(
    HasInputCols, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasSeed
):
    kind = param(
        "kind", "decision_tree, random_forest or naive_bayes", TypeConverters.toString
    )
    maxDepth = param("maxDepth", "the depth of a tree", TypeConverters.toInt)
    numTrees = param("numTrees", "the size of a forest", TypeConverters.toInt)
    smoothing = param(
        "smoothing", "what naive Bayes adds to every count", TypeConverters.toFloat
    )

    def _layout(self) -> FeatureLayout:
        return FeatureLayout(tuple(self.getInputCols()), self.getLabelCol())


class Classifier(Stage, Estimator, _ClassifierParams):
    """Fit a classifier on labeled rows with finite features. ``kind`` is a param, so a grid search can tune it."""

    defaults = {
        "kind": DECISION_TREE,
        "maxDepth": MAX_DEPTH,
        "numTrees": N_TREES,
        "smoothing": SMOOTHING,
        "seed": SEED,
    }

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        layout = self._layout()
        kind = self.getOrDefault("kind")
        hyperparams = {
            name: self.getOrDefault(name) for name in _PARAMS_BY_KIND.get(kind, ())
        }
        model = classifiers.fit_classifier(
            dataset.filter(is_complete(layout)), layout, kind, **hyperparams
        )
        return self._copyValues(ClassifierModel(model))


class ClassifierModel(StatefulStage, Model, _ClassifierParams):
    """Add the predicted class and, unless ``probabilityCol`` is an empty string, its probability.

    No rows are dropped. Both outputs are null for rows with a non-finite feature, and for all rows if the training
    set was empty.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_valid = expr(has_finite_features(self._layout()))
        # Spark ML tree models reject missing values, so score temporary columns in which invalid rows are zero-filled.
        filled_cols = (
            when(is_valid, F.col(quoted(name))).otherwise(0.0)
            for name in self.getInputCols()
        )
        temp_cols = {f"_feature_{i}": col for i, col in enumerate(filled_cols)}
        output_cols = self.getPredictionCol(), self.getProbabilityCol()
        scored = replace(self.state, features=tuple(temp_cols)).predict(
            dataset.withColumns(temp_cols), *output_cols
        )
        return scored.withColumns(
            {name: when(is_valid, F.col(quoted(name))) for name in output_cols if name}
        ).drop(*temp_cols)

    def load_state(self, spark: SparkSession, path: str) -> classifiers.Classifier:
        return classifiers.load_classifier(spark, path, self.getOrDefault("kind"))


class ClassEvaluator(Stage, Evaluator, HasLabelCol, HasPredictionCol):
    """Compute accuracy or weighted F1 over labeled rows, or 0 if there are none. Null predictions count as wrong."""

    metricName = param("metricName", "accuracy or f1", TypeConverters.toString)
    defaults = {"metricName": "f1"}

    def _evaluate(self, dataset: DataFrame) -> float:
        metric = self.getOrDefault("metricName")
        if metric not in METRICS:
            raise ValueError(
                f"Unknown metric {metric!r}; choose from {', '.join(METRICS)}"
            )
        labeled = dataset.filter(f"{quoted(self.getLabelCol())} IS NOT NULL")
        confusion_counts = evaluation.count_confusion_cells(
            labeled, self.getLabelCol(), self.getPredictionCol()
        )
        return evaluation.compute_metrics(confusion_counts).first()[metric] or 0.0
