"""A common interface to fit, score, save and load the three classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr, get, transform, try_divide

from skyclass.functions.binding import let
from skyclass.functions.sql import array_literal
from skyclass.layout import FeatureLayout
from skyclass.operators.bayes import NaiveBayes
from skyclass.operators.trees import DECISION_TREE, RANDOM_FOREST, TreeModel
from skyclass.parallel import run_concurrently

NAIVE_BAYES = "naive_bayes"
CLASSIFIER_KINDS = (DECISION_TREE, RANDOM_FOREST, NAIVE_BAYES)

Classifier = NaiveBayes | TreeModel


def fit_classifier(
    train: DataFrame, layout: FeatureLayout, kind: str, **params: Any
) -> Classifier:
    """Fit a Gini decision tree of depth 5, a random forest of 20 such trees, or multinomial naive Bayes."""
    if kind not in CLASSIFIER_KINDS:
        raise ValueError(
            f"Unknown classifier {kind!r}; choose from {', '.join(CLASSIFIER_KINDS)}"
        )
    if kind == NAIVE_BAYES:
        return NaiveBayes.fit(train, layout, **params)
    return TreeModel.fit(train, layout, kind, **params)


def fit_classifiers(
    train: DataFrame, layout: FeatureLayout, kinds: Sequence[str] = CLASSIFIER_KINDS
) -> dict[str, Classifier]:
    """Fit one classifier per kind. Naive Bayes is fitted first so the tree models can reuse its class counts."""
    bayes_model = NaiveBayes.fit(train, layout) if NAIVE_BAYES in kinds else None
    class_sizes = bayes_model.class_sizes if bayes_model else None
    tree_kinds = [kind for kind in kinds if kind != NAIVE_BAYES]
    fit_tasks = {
        kind: partial(fit_classifier, train, layout, kind, class_sizes=class_sizes)
        for kind in tree_kinds
    }
    tree_models = run_concurrently(train.sparkSession, fit_tasks)
    return {kind: tree_models.get(kind, bayes_model) for kind in kinds}


def score(models: Mapping[str, Classifier], df: DataFrame) -> DataFrame:
    """Add one prediction column per model, named after the model, in a single pass."""
    for name, model in models.items():
        df = model.predict(df, out=name)
    return df


def add_prediction_columns(
    model: Classifier, df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Add the ``raw_prediction`` and ``probability`` arrays, in the order of ``classes``, and the ``predicted`` class.

    ``raw_prediction`` comes from the model's ``raw_scores``. Ties go to the first class in ``classes``.
    """
    class_index = {label: position for position, label in enumerate(model.classes)}
    positions = array_literal(map(class_index.get, classes), "int")
    ordered_scores = let(
        col("_own"),
        lambda scores: transform(positions, lambda position: scores[position]),
    )
    scored_df = model.raw_scores(df, "_own").withColumn(
        "raw_prediction", ordered_scores
    )
    odds_sql = (
        "transform(raw_prediction, x -> exp(x - _best))"
        if isinstance(model, NaiveBayes)
        else "raw_prediction"
    )
    with_odds_df = scored_df.withColumn(
        "_best", array_max("raw_prediction")
    ).withColumn("_odds", expr(odds_sql))
    with_total_df = with_odds_df.withColumn(
        "_total", expr("aggregate(_odds, 0D, (total, x) -> total + x)")
    )
    output_cols = {
        "probability": let(
            col("_total"),
            lambda total: transform("_odds", lambda x: try_divide(x, total)),
        ),
        "predicted": get(
            array_literal(classes),
            expr("int(array_position(raw_prediction, _best)) - 1"),
        ),
    }
    return with_total_df.withColumns(output_cols).drop(
        "_own", "_best", "_odds", "_total"
    )


def load_classifier(spark: SparkSession, path: str, kind: str) -> Classifier:
    return (NaiveBayes if kind == NAIVE_BAYES else TreeModel).load(spark, path)
