"""Feature engineering jobs that turn measurements into model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyclass.jobs.weather import (
    CLASS,
    FEATURES,
    HISTORY_LAYOUT,
    load_cleaned_history,
    mast_days,
    load_valid_readings,
)
from skyclass.layout import get_feature_columns
from skyclass.operators import scaling, vectors
from skyclass.operators.cleaning import drop_missing
from skyclass.operators.labels import index_label
from skyclass.operators.splitting import SEED, SPLIT_WEIGHTS, split
from skyclass.parallel import run_concurrently
from skyclass.plans.deployment import FeatureModel
from skyclass.plans.preparation import PreparedData
from skyclass.sources.tables import read_table
from skyclass.sources.workspace import Output, releases_stages

HOURS_PER_DAY = 24


@releases_stages
def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history as training data: cleaned, scaled to [0, 1], label-indexed and assembled into vectors."""
    output = Output.open(spark, output_dir, "prepare_features")
    cleaned = load_cleaned_history(spark, data_dir)
    prepared = PreparedData(cleaned, cleaned.summary.scaler())
    write_tasks = {
        "table": lambda: output.table("prepared", prepared.table()),
        "reports": lambda: output.tables(cleaned.reports()),
    }
    return run_concurrently(spark, write_tasks)["table"].drop("features")


@releases_stages
def apply_saved_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save scaling ranges and label indices fitted on the history, apply them to new readings, and write the result."""
    output = Output.open(spark, output_dir, "apply_saved_features")
    FeatureModel.fit(load_cleaned_history(spark, data_dir).rows, HISTORY_LAYOUT).save(
        spark, output.path("feature_model")
    )
    feature_model = FeatureModel.load(spark, output.path("feature_model"))
    return output.table(
        "readings",
        feature_model.transform(load_valid_readings(spark, data_dir)).drop(CLASS),
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every mast measurement to [0, 1], regardless of numeric type. No rows are dropped."""
    df, layout = mast_days(spark, data_dir)
    df = df.drop("month")
    return scaling.minmax_scale(
        df, get_feature_columns(df, [layout.key, layout.target])
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the cleaned history to unit standard deviation, as an alternative to min-max scaling."""
    return scaling.standard_scale(load_cleaned_history(spark, data_dir).rows, FEATURES)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a label index to every labelled observation, ordered by descending class frequency."""
    df = read_table(spark, data_dir, "observations").select(HISTORY_LAYOUT.key, CLASS)
    return index_label(df.filter(col(CLASS).isNotNull()), CLASS)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble ``mast_days`` features into an array followed by the class, dropping rows with missing features."""
    df, layout = mast_days(spark, data_dir)
    features_col = vectors.feature_array(layout.features).alias("features")
    return drop_missing(df, layout.features).select(
        layout.key, features_col, layout.target
    )


def unpack_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack each profile of 24 hourly temperatures into columns ``t00`` to ``t23``."""
    hour_columns = [f"t{hour:02d}" for hour in range(HOURS_PER_DAY)]
    df = vectors.unpack_vector(
        read_table(spark, data_dir, "hourly_profiles"), "hourly_temp", hour_columns
    )
    return df.selectExpr(
        "profile_id", "array_size(hourly_temp) AS n_values", *hour_columns
    )


def minmax_scale_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale complete temperature profiles to [0, 1], using a separate range for each hour."""
    df = vectors.minmax_scale_vector(
        read_table(spark, data_dir, "hourly_profiles"), "hourly_temp", HOURS_PER_DAY
    )
    return df.select("profile_id", "scaled", CLASS)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: tuple[float, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Split the observations into train and test tables and write both. Each row's ``side`` is deterministic."""
    train_df, test_df = split(
        read_table(spark, data_dir, "observations"), weights, seed, HISTORY_LAYOUT.key
    )
    saved_splits = Output.open(spark, output_dir, "train_test_split").tables(
        {"train": train_df, "test": test_df}
    )
    train_df, test_df = (
        df.select(HISTORY_LAYOUT.key, CLASS, lit(split_name).alias("side"))
        for split_name, df in saved_splits.items()
    )
    return train_df.unionByName(test_df)
