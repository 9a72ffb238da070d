"""Streaming jobs that monitor missing values, outliers, class distribution and forecast provider metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from skyclass.functions.dates import to_utc_date
from skyclass.jobs.forecasts import IS_VERIFIED, PROVIDER
from skyclass.jobs.weather import (
    CLASS,
    DATE,
    LOCATION,
    MEASUREMENTS,
    READINGS_LAYOUT,
    load_cleaned_history,
    replace_date_with_month,
)
from skyclass.operators import evaluation
from skyclass.operators.outliers import SigmaFilter
from skyclass.operators.profiling import null_count_exprs
from skyclass.sources import files
from skyclass.streaming.current_counts import CurrentCounts, compute_count_deltas
from skyclass.streaming.runner import Pace, StreamJob, first_copies


def stream_null_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain per-column null counts and the number of incomplete readings for each UTC arrival date."""
    job = StreamJob.open(spark, output_dir, "stream_null_report", pace)
    columns = [DATE, *MEASUREMENTS, CLASS]
    missing_conditions = [
        *(f"{name} IS NULL" for name in columns),
        *(f"isnan({name})" for name in MEASUREMENTS),
    ]
    count_exprs = [
        "count(*) AS n_readings",
        *null_count_exprs(columns),
        f"count_if({' OR '.join(missing_conditions)}) AS n_incomplete",
    ]
    received_day_expr = f"{to_utc_date('received_at')} AS received_day"
    readings_df = job.read(data_dir, "incoming_readings").selectExpr(
        READINGS_LAYOUT.key, received_day_expr, *columns
    )
    daily_counts_df = (
        first_copies(readings_df, [READINGS_LAYOUT.key])
        .groupBy("received_day")
        .agg(*map(expr, count_exprs))
    )
    return job.keep_current(daily_counts_df, "daily_nulls")


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain accuracy and weighted F1 per provider and UTC issue date. Late rows count toward their issue date."""
    job = StreamJob.open(spark, output_dir, "stream_daily_metrics", pace)
    group_cols = [PROVIDER, "issued_day"]
    forecasts_df = (
        job.read(data_dir, "forecast_log")
        .filter(f"{IS_VERIFIED} AND issued_at IS NOT NULL")
        .selectExpr(
            "forecast_id",
            PROVIDER,
            f"{to_utc_date('issued_at')} AS issued_day",
            "observed",
            "predicted",
        )
    )
    running_counts_df = evaluation.count_confusion_cells(
        first_copies(forecasts_df, ["forecast_id"]), "observed", by=group_cols
    )

    def compute_daily_metrics(cells_df: DataFrame) -> DataFrame:
        return evaluation.compute_metrics(cells_df, group_cols).select(
            *group_cols, "n", "accuracy", "f1"
        )

    return job.keep_current(running_counts_df, "daily_scores", compute_daily_metrics)


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append an alert for each feature of a reading that falls outside the historical 3-sigma bounds."""
    job = StreamJob.open(spark, output_dir, "stream_outlier_alerts", pace)

    def save_bounds(folder: str) -> None:
        files.write_json(
            spark,
            f"{folder}/bounds.json",
            load_cleaned_history(spark, data_dir).outliers.to_json(),
        )

    outlier_filter = SigmaFilter.from_json(
        files.read_json(spark, f"{job.frozen('bounds', save_bounds)}/bounds.json")
    )
    alerts_df = outlier_filter.violations(
        replace_date_with_month(job.read(data_dir, "incoming_readings"))
    )
    # Deduplicate redeliveries last so that state is kept only for the few alerts, not for every reading.
    deduplicated_df = first_copies(
        alerts_df.select(READINGS_LAYOUT.key, "feature", "reading", "bound"),
        [READINGS_LAYOUT.key, "feature"],
    )
    return job.append(deduplicated_df, "alerts")


def stream_class_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain day counts per location and class, using only the latest reading for each station and date."""
    job = StreamJob.open(spark, output_dir, "stream_class_distribution", pace)
    readings_df = job.read(data_dir, "incoming_readings").filter(col(DATE).isNotNull())
    deltas_df = compute_count_deltas(
        readings_df,
        "station_id",
        DATE,
        "received_at",
        READINGS_LAYOUT.key,
        [LOCATION, CLASS],
    )
    counts = CurrentCounts(job.versions("class_counts"), deltas_df.drop("n").schema)
    job.publish(deltas_df, "class_counts", counts.update)
    return counts.read().withColumnRenamed("n", "n_days")
