"""Shared column names, feature layouts and loaders for the weather tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyclass.layout import SCALED_SUFFIX, FeatureLayout
from skyclass.operators.bayes import NaiveBayes
from skyclass.operators.cleaning import (
    cast_to_double,
    date_to_month,
    has_finite_features,
)
from skyclass.operators.splitting import SEED
from skyclass.plans.preparation import (
    CleanedData,
    Holdout,
    PreparedData,
    clean,
    prepare_holdout,
    prepare_data,
)
from skyclass.sources.tables import create_local_table, read_table

DATE = "obs_date"
CLASS = "weather"
LOCATION = "location_id"
MEASUREMENTS = ("precip", "temp_max", "temp_min", "wind")
FEATURES = ("month", *MEASUREMENTS)

HISTORY_LAYOUT = FeatureLayout(FEATURES, CLASS, key="obs_id")
READINGS_LAYOUT = FeatureLayout(FEATURES, CLASS, key="reading_id")
UNKEYED_LAYOUT = FeatureLayout(FEATURES, CLASS)


def replace_date_with_month(df: DataFrame) -> DataFrame:
    return date_to_month(df, DATE)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled observations, replacing the date with the month."""
    return replace_date_with_month(read_table(spark, data_dir, "observations"))


def load_cleaned_history(spark: SparkSession, data_dir: str) -> CleanedData:
    return clean(load_history(spark, data_dir), HISTORY_LAYOUT)


def load_prepared_history(
    spark: SparkSession, data_dir: str, seed: int | None = None
) -> PreparedData:
    return prepare_data(load_history(spark, data_dir), HISTORY_LAYOUT, seed=seed)


def load_history_holdout(
    spark: SparkSession, data_dir: str, fit_on: str = "all"
) -> Holdout:
    return prepare_holdout(
        load_history(spark, data_dir), HISTORY_LAYOUT, fit_on, seed=SEED
    )


def load_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated incoming readings whose features are all finite, including unlabelled ones."""
    readings_df = replace_date_with_month(
        read_table(spark, data_dir, "incoming_readings")
    )
    return (
        readings_df.filter(has_finite_features(READINGS_LAYOUT))
        .select(*READINGS_LAYOUT.columns)
        .distinct()
    )


def mast_days(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FeatureLayout]:
    """Load the wide mast table and infer its layout, replacing date with month and casting measurements to double."""
    mast_df = replace_date_with_month(read_table(spark, data_dir, "mast_days"))
    layout = FeatureLayout.infer(mast_df, key="mast_row_id")
    return (
        cast_to_double(mast_df, [name for name in layout.features if name != "month"]),
        layout,
    )


def strip_scaled_suffix(feature: str | None) -> str | None:
    """Return the source column name of a scaled feature, for use in reports."""
    return feature and feature.removesuffix(SCALED_SUFFIX)


def build_bayes_parameter_table(spark: SparkSession, model: NaiveBayes) -> DataFrame:
    """Return one row per class and feature, with the class's row count and log prior and the feature's log weight."""
    rows = [
        (class_name, strip_scaled_suffix(feature), n_rows, log_prior, log_weight)
        for class_name, n_rows, log_prior, log_weights in model.parameters()
        for feature, log_weight in zip(model.features, log_weights)
    ]
    schema = f"{CLASS} string, feature string, n_rows bigint, log_prior double, log_weight double"
    return create_local_table(spark, rows, schema)
