"""Spark ML stages that scale features, index labels, and assemble and unpack vectors."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasOutputCols,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from skyclass.functions.numbers import ROUND_DIGITS
from skyclass.layout import FeatureLayout
from skyclass.ml.base import Stage, StatefulStage, param
from skyclass.operators.cleaning import has_finite_features
from skyclass.operators.joins import lookup
from skyclass.operators.scaling import SCALERS
from skyclass.operators.vectors import feature_array, unpack_vector
from skyclass.plans.deployment import FeatureModel


class _FeatureParams(HasInputCols, HasLabelCol, HasOutputCol):
    scaling = param("scaling", "minmax or standard", TypeConverters.toString)
    clip = param(
        "clip",
        "whether min-max scaling keeps new values within 0 and 1",
        TypeConverters.toBoolean,
    )


class Featurizer(Stage, Estimator, _FeatureParams):
    """Fit a scaler on the finite values of ``inputCols`` and index the class names in ``labelCol``."""

    defaults = {"scaling": "minmax", "clip": False, "outputCol": "features"}

    def _fit(self, dataset: DataFrame) -> FeaturizerModel:
        scaling = self.getOrDefault("scaling")
        if scaling not in SCALERS:
            raise ValueError(
                f"Unknown scaling {scaling!r}; choose from {', '.join(SCALERS)}"
            )
        if self.getLabelCol() == "label":
            raise ValueError(
                "Set labelCol to the column of class names; 'label' is kept for their numbers"
            )
        layout = FeatureLayout(tuple(self.getInputCols()), self.getLabelCol())
        return self._copyValues(
            FeaturizerModel(FeatureModel.fit(dataset, layout, scaling))
        )


class FeaturizerModel(StatefulStage, Model, _FeatureParams):
    """Replace each feature with a scaled, unrounded ``<feature>_s`` column and assemble these into a vector.

    The vector is null if any scaled feature is null. If the input has the class column, a ``label`` index is also
    added, which is null for null or unseen classes.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self.state
        scaler_options = (
            {"clip": self.getOrDefault("clip")} if model.scaling == "minmax" else {}
        )
        df = model.scaler.transform(dataset, digits=None, **scaler_options)
        if model.target in df.columns:
            df = lookup(df, model.labels, [model.target], "left")
        all_finite = expr(
            has_finite_features(FeatureLayout(tuple(model.features), model.target))
        )
        return df.withColumn(
            self.getOutputCol(),
            when(all_finite, array_to_vector(feature_array(model.features))),
        )

    def load_state(self, spark: SparkSession, path: str) -> FeatureModel:
        return FeatureModel.load(spark, path)


class VectorUnpacker(Stage, Transformer, HasInputCol, HasOutputCols):
    """Unpack a vector into rounded ``outputCols``, which are null if the vector length does not match."""

    digits = param("digits", "the decimal places to keep", TypeConverters.toInt)
    defaults = {"digits": ROUND_DIGITS}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return unpack_vector(
            dataset,
            self.getInputCol(),
            self.getOutputCols(),
            self.getOrDefault("digits"),
        )
