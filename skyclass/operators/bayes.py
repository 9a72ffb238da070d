"""Multinomial naive Bayes fitted from per-class sufficient statistics.

The model consists of each class's row count and feature sums. These are additive, so a single aggregation
fits one model per location or fold, and a stream can update a model incrementally without rereading old rows.
Spark ML's estimator gives the same predictions but supports neither. Ties go to the first class by code point.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    exp,
    expr,
    get,
    sort_array,
    struct,
    transform,
)

from skyclass.functions.binding import let
from skyclass.functions.sql import array_literal, double_literal, quoted
from skyclass.layout import ArrayFeatureLayout, FeatureLayout
from skyclass.operators.feature_arrays import aggregate_by_position
from skyclass.operators.joins import lookup
from skyclass.operators.labels import class_map
from skyclass.operators.vectors import feature_array
from skyclass.sources import files
from skyclass.sources.workspace import materialize

SMOOTHING = 1.0

# Subtract the maximum score before exponentiating to avoid underflow.
_SOFTMAX_DENOMINATOR = (
    "aggregate(_scores, 0D, (total, score) -> total + exp(score - _best))"
)


def sum_features_by_class(
    rows: DataFrame, layout: FeatureLayout, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and the feature ``sums`` array per group and class. Non-array layouts support streaming."""
    if isinstance(layout, ArrayFeatureLayout):
        group_cols = [*by, layout.target]
        sum_expr = expr(f"sum({_require_non_negative('value')})")
        sums_df = aggregate_by_position(
            rows, layout.vector, group_cols, "_sums", n=F.count("*"), total=sum_expr
        )
        return sums_df.selectExpr(
            *map(quoted, group_cols), "_sums[0].n AS n_rows", "_sums.total AS sums"
        )
    sums_sql = ", ".join(
        f"sum({_require_non_negative(name)})" for name in layout.features
    )
    return rows.groupBy(*by, quoted(layout.target)).agg(
        expr("count(*) AS n_rows"), expr(f"array({sums_sql}) AS sums")
    )


def _require_non_negative(feature: str) -> str:
    value = f"double({quoted(feature)})"
    return f"if({value} < 0, raise_error('Naive Bayes needs features that are not negative'), {value})"


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted naive Bayes model. ``counts`` maps each class to its row count followed by its feature sums."""

    features: Sequence[str]
    counts: dict[str, Sequence[float]]
    smoothing: float = SMOOTHING

    @classmethod
    def fit(
        cls, rows: DataFrame, layout: FeatureLayout, smoothing: float = SMOOTHING
    ) -> NaiveBayes:
        return cls(layout.features, {}, smoothing).plus(
            sum_features_by_class(rows, layout).collect()
        )

    def plus(self, class_sums: Iterable[Row]) -> NaiveBayes:
        """Return a new model updated with ``class_sums``, the rows returned by ``sum_features_by_class``."""
        counts = dict(self.counts)
        for *_, label, n_rows, feature_sums in class_sums:
            increments = [n_rows, *feature_sums]
            counts[label] = [
                a + b
                for a, b in zip(counts.get(label, [0] * len(increments)), increments)
            ]
        return NaiveBayes(self.features, dict(sorted(counts.items())), self.smoothing)

    @property
    def class_sizes(self) -> dict[str, int]:
        return {label: n_rows for label, (n_rows, *_) in self.counts.items()}

    @property
    def classes(self) -> list[str]:
        return list(self.counts)

    def parameters(self) -> list[tuple[str, int, float, list[float]]]:
        """Return the label, row count, log prior and log feature weights of each class."""
        log_priors = self._log_shares(list(self.class_sizes.values()))
        return [
            (label, n_rows, log_prior, self._log_shares(feature_sums))
            for (label, (n_rows, *feature_sums)), log_prior in zip(
                self.counts.items(), log_priors
            )
        ]

    def _log_shares(self, counts: Sequence[float]) -> list[float]:
        total = math.fsum(counts) + self.smoothing * len(counts)
        return [math.log((count + self.smoothing) / total) for count in counts]

    def predict(
        self, rows: DataFrame, out: str = "predicted", probability: str | None = None
    ) -> DataFrame:
        """Add the predicted class and, if ``probability`` is set, its posterior. Both are null if any feature is null."""
        return _predict_from_scores(
            self.raw_scores(rows, "_scores"),
            array_literal(self.counts),
            out,
            probability,
        )

    def probabilities(self, rows: DataFrame, out: str = "probabilities") -> DataFrame:
        """Add a map column from each class to its posterior probability."""
        scored_df = self.raw_scores(rows, "_scores").withColumn(
            "_best", array_max("_scores")
        )
        with_total_df = scored_df.withColumn("_total", expr(_SOFTMAX_DENOMINATOR))
        max_score = col("_best")
        posteriors = let(
            col("_total"),
            lambda total: transform("_scores", lambda x: exp(x - max_score) / total),
        )
        return with_total_df.withColumn(out, class_map(self.classes, posteriors)).drop(
            "_scores", "_best", "_total"
        )

    def raw_scores(self, rows: DataFrame, out: str = "raw_scores") -> DataFrame:
        """Add an array of joint log-likelihoods (log prior plus log-likelihood), in the order of ``classes``."""
        parameters = [
            {"prior": prior, "weights": weights}
            for _, _, prior, weights in self.parameters()
        ]
        class_params = array_literal(
            parameters, "struct<prior: double, weights: array<double>>"
        )
        return rows.withColumn(out, _log_scores(class_params, self.features))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayes:
        return cls(**files.read_json(spark, f"{path}/model.json"))


def _log_scores(class_params: Column, features: Sequence[str]) -> Column:
    """Compute one log score per ``(prior, weights)`` struct.

    The parameters are passed as data, so the expression does not grow with the number of classes.
    """

    def score_classes(x: Column) -> Column:
        return transform(
            class_params,
            lambda p: sum((x[i] * p.weights[i] for i in range(len(features))), p.prior),
        )

    return let(feature_array(features), score_classes)


def _predict_from_scores(
    scored_df: DataFrame, classes: Column, out: str, probability: str | None
) -> DataFrame:
    """Replace ``_scores`` (one log score per class) with the argmax class and, optionally, its posterior."""
    with_max_df = scored_df.withColumn("_best", array_max("_scores"))
    output_cols = {
        out: get(classes, expr("int(array_position(_scores, _best)) - 1")).cast(
            "string"
        )
    }
    if probability:
        output_cols[probability] = expr(f"try_divide(1, {_SOFTMAX_DENOMINATOR})")
    return with_max_df.withColumns(output_cols).drop("_scores", "_best")


@dataclass(frozen=True)
class GroupNaiveBayes:
    """One model per group. ``models`` is a materialized DataFrame with each group's ``n_train`` and ``classes``."""

    layout: FeatureLayout
    by: Sequence[str]
    models: DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        layout: FeatureLayout,
        by: Sequence[str],
        smoothing: float = SMOOTHING,
    ) -> GroupNaiveBayes:
        sums_df = sum_features_by_class(rows, layout, by)
        total_sql = f"aggregate(sums, {double_literal(smoothing)} * size(sums), (total, x) -> total + x)"
        # The prior is left unnormalized: its denominator is constant within a group and does not affect predictions.
        class_params = struct(
            col(quoted(layout.target)).alias("name"),
            expr(f"ln(n_rows + {double_literal(smoothing)})").alias("prior"),
            expr(
                f"transform(sums, s -> ln((s + {double_literal(smoothing)}) / {total_sql}))"
            ).alias("weights"),
        )
        models_df = sums_df.groupBy(*by).agg(
            F.sum("n_rows").alias("n_train"),
            sort_array(collect_list(class_params)).alias("classes"),
        )
        return cls(layout, by, materialize(models_df))

    def predict(
        self, rows: DataFrame, out: str = "predicted", probability: str | None = None
    ) -> DataFrame:
        """Classify each row with its group's model. The prediction is null if the group has no model."""
        models_df = self.models.select(*self.by, col("classes").alias("_classes"))
        if isinstance(self.layout, ArrayFeatureLayout):
            terms = f"zip_with({self.layout.vector}, own.weights, (x, weight) -> x * weight)"
            scores = expr(
                f"transform(_classes, own -> aggregate({terms}, own.prior, (total, x) -> total + x))"
            )
        else:
            scores = _log_scores(col("_classes"), self.layout.features)
        scored_df = lookup(rows, models_df, self.by, "left").withColumn(
            "_scores", scores
        )
        return _predict_from_scores(
            scored_df, col("_classes.name"), out, probability
        ).drop("_classes")
