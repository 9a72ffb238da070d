"""Spark ML stages that convert dates to months and remove duplicates, incomplete rows and outliers."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession

from skyclass.functions.numbers import is_finite
from skyclass.functions.sql import all_of, quoted
from skyclass.layout import FeatureLayout
from skyclass.ml.base import Stage, StatefulStage, param
from skyclass.operators.cleaning import date_to_month, deduplicate, is_complete
from skyclass.operators.outliers import (
    N_SIGMA,
    SigmaFilter,
    fit_sigma_filter,
    apply_sigma_filter,
)
from skyclass.sources import files


class DateToMonth(Stage, Transformer, HasInputCol, HasOutputCol):
    """Replace a date column with its month, preserving column order."""

    defaults = {"inputCol": "date", "outputCol": "month"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return date_to_month(dataset, self.getInputCol(), self.getOutputCol())


class DistinctExamples(Stage, Transformer, HasInputCols, HasLabelCol):
    """Keep labeled rows with finite features, select the key, feature and label columns, and deduplicate."""

    keyCol = param(
        "keyCol",
        "the row id, if any; a repeated row keeps its smallest",
        TypeConverters.toString,
    )
    defaults = {"keyCol": ""}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layout = FeatureLayout(
            tuple(self.getInputCols()),
            self.getLabelCol(),
            self.getOrDefault("keyCol") or None,
        )
        return deduplicate(
            dataset.filter(is_complete(layout)).select(*map(quoted, layout.columns)),
            layout.key,
        )


class _SigmaParams(HasInputCols):
    nSigma = param(
        "nSigma",
        "how many sample deviations a value may lie from the mean",
        TypeConverters.toFloat,
    )

    def _finite(self, df: DataFrame) -> DataFrame:
        return df.filter(
            all_of(is_finite(quoted(name)) for name in self.getInputCols())
        )


class OutlierFilter(Stage, Estimator, _SigmaParams):
    """Fit the sequential sigma filter on rows whose input columns are finite. Materialize or cache the input first."""

    defaults = {"nSigma": N_SIGMA}

    def _fit(self, dataset: DataFrame) -> OutlierFilterModel:
        sigma_filter = fit_sigma_filter(
            self._finite(dataset), self.getInputCols(), self.getOrDefault("nSigma")
        )
        return self._copyValues(OutlierFilterModel(sigma_filter))


class OutlierFilterModel(StatefulStage, Model, _SigmaParams):
    """Keep rows whose input columns are finite and within bounds. Columns that were constant when fit are unbounded."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._finite(dataset).filter(
            all_of(step.within for step in self.state.steps if step.stddev)
        )

    def save_state(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/bounds.json", self.state.to_json())

    def load_state(self, spark: SparkSession, path: str) -> SigmaFilter:
        return SigmaFilter.from_json(files.read_json(spark, f"{path}/bounds.json"))


class WithoutOutliers(StatefulStage, Estimator, _SigmaParams):
    """Fit the wrapped estimator (the first argument) on the rows that pass the sigma filter, and return its model.

    A pipeline with an ``OutlierFilter`` also drops outliers from the test set, which inflates the scores of stricter
    filters by excluding hard examples. This model drops no rows, so scores are comparable across ``nSigma`` values.
    """

    defaults = {"nSigma": N_SIGMA}

    def _fit(self, dataset: DataFrame) -> Model:
        return self.state.fit(
            apply_sigma_filter(
                self._finite(dataset), self.getInputCols(), self.getOrDefault("nSigma")
            )
        )

    def copy(self, extra: dict | None = None) -> WithoutOutliers:
        copied = super().copy(extra)
        copied.state = self.state.copy(extra)
        return copied

    def save_state(self, spark: SparkSession, path: str) -> None:
        self.state.write().session(spark).save(path)

    def load_state(self, spark: SparkSession, path: str) -> Estimator:
        return DefaultParamsReader.loadParamsInstance(path, spark)
