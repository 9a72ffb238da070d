"""Job that forecasts the next day's weather class from the current day's measurements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from skyclass.jobs.classifiers import PREDICTION_COLUMNS
from skyclass.jobs.weather import (
    CLASS,
    DATE,
    FEATURES,
    HISTORY_LAYOUT,
    MEASUREMENTS,
    UNKEYED_LAYOUT,
    replace_date_with_month,
)
from skyclass.operators import evaluation
from skyclass.operators.classifiers import CLASSIFIER_KINDS, fit_classifiers, score
from skyclass.operators.cleaning import has_finite_features
from skyclass.operators.outliers import apply_sigma_filter
from skyclass.operators.scaling import MinMaxScaler
from skyclass.operators.upsert import get_latest_rows
from skyclass.sources.tables import read_table
from skyclass.sources.workspace import Output, releases_stages, materialize

FIRST_TEST_DAY = date(2022, 1, 1)

_FORECAST_KEY = ["station_id", "forecast_date"]


@releases_stages
def forecast_next_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Forecast each station's next-day class using a time-based train/test split.

    Outlier bounds, the scaler and the three models are fitted only on examples before ``first_test_day``.
    Writes the forecasts for all test examples, with the previous day's class, and each model's test metrics.
    """
    output = Output.open(spark, output_dir, "forecast_next_day")
    examples_df = _build_next_day_examples(read_table(spark, data_dir, "observations"))
    is_test = col("forecast_date") >= first_test_day
    train_df = apply_sigma_filter(examples_df.filter(~is_test), FEATURES)
    scaler = MinMaxScaler.fit(train_df, FEATURES)
    models = fit_classifiers(
        scaler.transform(train_df, digits=None), UNKEYED_LAYOUT.scaled
    )
    scored_df = score(
        models, scaler.transform(examples_df.filter(is_test), digits=None, clip=True)
    )
    renamed_df = scored_df.select(
        *_FORECAST_KEY, CLASS, "previous_weather", *CLASSIFIER_KINDS
    ).withColumnsRenamed(PREDICTION_COLUMNS)
    forecasts_df = output.table("forecasts", renamed_df)
    evaluation_df = forecasts_df.withColumnsRenamed(
        {column: kind for kind, column in PREDICTION_COLUMNS.items()}
    )
    output.table(
        "reports/scores",
        evaluation.compute_metrics(
            evaluation.count_confusion_cells_by_model(
                evaluation_df, CLASS, CLASSIFIER_KINDS
            ),
            ["model"],
        ),
    )
    return forecasts_df


def _build_next_day_examples(observations: DataFrame) -> DataFrame:
    """Join each day that has finite features to the next day's class, and materialize the result.

    Observations are deduplicated by station and date, keeping the most recently loaded row.
    """
    dated_df = observations.filter(col(DATE).isNotNull()).select(
        "station_id", DATE, HISTORY_LAYOUT.key, *MEASUREMENTS, CLASS
    )
    daily_df = materialize(
        get_latest_rows(dated_df, ["station_id", DATE], [HISTORY_LAYOUT.key]).drop(
            HISTORY_LAYOUT.key
        )
    )
    features_df = replace_date_with_month(
        daily_df.withColumn("forecast_date", date_add(DATE, 1))
    ).filter(has_finite_features(UNKEYED_LAYOUT))
    labels_df = daily_df.select(
        "station_id", col(DATE).alias("forecast_date"), CLASS
    ).dropna()
    return materialize(
        features_df.withColumnRenamed(CLASS, "previous_weather")
        .join(labels_df, _FORECAST_KEY)
        .sortWithinPartitions(*_FORECAST_KEY)
    )
