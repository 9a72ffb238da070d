"""Jobs that evaluate forecasts logged by external providers.

Redelivered forecasts are deduplicated, and only those with both a predicted and an observed class
are evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyclass.jobs.weather import CLASS, LOCATION
from skyclass.operators import evaluation
from skyclass.operators.cleaning import date_to_month
from skyclass.operators.joins import lookup
from skyclass.operators.upsert import get_latest_rows
from skyclass.sources.tables import read_table
from skyclass.sources.workspace import materialize

PROVIDER = "provider"
IS_VERIFIED = "predicted IS NOT NULL AND observed IS NOT NULL"


def _load_verified_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log").filter(IS_VERIFIED)


def _deduplicate_forecasts(forecasts_df: DataFrame, *columns: str) -> DataFrame:
    # Redeliveries are exact duplicates, so a hash aggregate over the required columns is enough to remove them.
    return forecasts_df.select(
        "forecast_id", PROVIDER, "observed", "predicted", *columns
    ).distinct()


def _count_provider_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.count_confusion_cells(
        _deduplicate_forecasts(_load_verified_forecasts(spark, data_dir)),
        "observed",
        by=[PROVIDER],
    )


def accuracy_and_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 per provider."""
    return evaluation.compute_metrics(
        _count_provider_confusion_cells(spark, data_dir), [PROVIDER]
    ).drop("baseline")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each provider's square confusion matrix of observed vs. predicted classes, including zero counts."""
    matrix_df = evaluation.build_confusion_matrix(
        materialize(_count_provider_confusion_cells(spark, data_dir)), [PROVIDER]
    )
    return matrix_df.withColumnRenamed("actual", "observed")


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per provider and class."""
    return evaluation.class_report(
        _count_provider_confusion_cells(spark, data_dir), [PROVIDER]
    ).withColumnRenamed("class", CLASS)


def metrics_by_climate_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and the majority-class baseline per provider, climate and month."""
    forecasts_df = _deduplicate_forecasts(
        date_to_month(_load_verified_forecasts(spark, data_dir), "issued_at"),
        LOCATION,
        "month",
    )
    climates_df = read_table(spark, data_dir, "locations").select(LOCATION, "climate")
    group_columns = [PROVIDER, "climate", "month"]
    confusion_df = evaluation.count_confusion_cells(
        lookup(forecasts_df, climates_df, [LOCATION], "left"),
        "observed",
        by=group_columns,
    )
    return evaluation.compute_metrics(confusion_df, group_columns).select(
        *group_columns, "n", "accuracy", "baseline", "f1"
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare providers pairwise on their shared cases, using each provider's latest forecast per case."""
    forecasts_df = _load_verified_forecasts(spark, data_dir).select(
        "case_id", PROVIDER, "forecast_id", "observed", "predicted"
    )
    latest_df = get_latest_rows(forecasts_df, ["case_id", PROVIDER], ["forecast_id"])
    return evaluation.compare_model_pairs(
        latest_df, PROVIDER, "case_id", "observed", "predicted"
    )
