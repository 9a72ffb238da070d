"""Data profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from skyclass.jobs.weather import (
    CLASS,
    FEATURES,
    HISTORY_LAYOUT,
    LOCATION,
    MEASUREMENTS,
    READINGS_LAYOUT,
    load_cleaned_history,
    load_history,
    mast_days,
    replace_date_with_month,
)
from skyclass.layout import get_feature_columns
from skyclass.operators import profiling, sketches
from skyclass.operators.cleaning import deduplicate
from skyclass.operators.correlation import compute_correlations
from skyclass.operators.drift import compute_distribution_drift
from skyclass.operators.joins import join_null_safe, lookup
from skyclass.operators.trees import MAX_BINS
from skyclass.plans.preparation import IS_COMPLETE, DistinctRows, clean
from skyclass.sources.tables import read_table
from skyclass.sources.workspace import releases_stages


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 40 observations ordered by ID."""
    return profiling.preview(
        read_table(spark, data_dir, "observations"), order_by=HISTORY_LAYOUT.key
    )


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the deduplicated history (with month in place of date) to show what cleaning drops."""
    return profiling.null_counts(
        deduplicate(load_history(spark, data_dir).select(*HISTORY_LAYOUT.content))
    )


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value counts, mean, sample standard deviation and range of each mast measurement."""
    mast_df, layout = mast_days(spark, data_dir)
    return profiling.compute_column_stats(
        mast_df, get_feature_columns(mast_df, [layout.key, "month", layout.target])
    )


def class_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's share of the cleaned rows and its mean measurements, per month."""
    return profiling.profile_classes(
        load_cleaned_history(spark, data_dir).rows, CLASS, "month", MEASUREMENTS
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per location after loading, deduplication, dropping incomplete rows and outlier removal.

    Cleaning runs across all locations, so a duplicated row is attributed to the location that loaded it first.
    """
    history_df = load_history(spark, data_dir)
    distinct_rows = DistinctRows.of(history_df, HISTORY_LAYOUT, carry=[LOCATION])
    outlier_filter = distinct_rows.without_outliers().outliers
    stage_predicates = {
        "n_distinct": "true",
        "n_complete": IS_COMPLETE,
        "n_kept": f"{IS_COMPLETE} AND {outlier_filter.keeps}",
    }
    stage_counts_df = distinct_rows.everything.groupBy(LOCATION).agg(
        *(
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in stage_predicates.items()
        )
    )
    counts_df = join_null_safe(
        history_df.groupBy(LOCATION).agg(count("*").alias("n_raw")),
        stage_counts_df,
        [LOCATION],
        "left",
    )
    locations_df = read_table(spark, data_dir, "locations").select(
        LOCATION, "location_name"
    )
    funnel_df = lookup(
        counts_df.na.fill(0, list(stage_predicates)), locations_df, [LOCATION], "left"
    )
    return funnel_df.select(LOCATION, "location_name", "n_raw", *stage_predicates)


def approx_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct row count per location, to size a run without the cost of a deduplication shuffle."""
    return sketches.estimate_distinct(
        load_history(spark, data_dir), HISTORY_LAYOUT.content, [LOCATION]
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 32 equal-frequency bins per feature from which trees choose their split thresholds."""
    return sketches.estimate_quantile_cuts(
        load_history(spark, data_dir), FEATURES, MAX_BINS
    )


def measurement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the new readings and the history, to help decide when to retrain.

    Each measurement is compared per location and calendar month, over all rows with a date, including outliers.
    """
    group_cols = [LOCATION, "month"]
    has_date = col("month").isNotNull()
    readings_df = replace_date_with_month(
        read_table(spark, data_dir, "incoming_readings")
    ).select(READINGS_LAYOUT.key, *group_cols, *MEASUREMENTS)
    return compute_distribution_drift(
        load_history(spark, data_dir).filter(has_date),
        readings_df.filter(has_date).distinct(),
        MEASUREMENTS,
        group_cols,
    )


@releases_stages
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations on the cleaned mast data to find redundant features."""
    mast_df, layout = mast_days(spark, data_dir)
    return compute_correlations(
        clean(mast_df, layout).rows, layout.features, layout.key
    )
