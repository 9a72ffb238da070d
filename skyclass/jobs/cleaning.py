"""Jobs for deduplication, missing-value handling, outlier removal and outlier filter diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, inline, lit, month, struct

from skyclass.jobs.weather import (
    CLASS,
    DATE,
    FEATURES,
    HISTORY_LAYOUT,
    LOCATION,
    MEASUREMENTS,
    load_cleaned_history,
    load_history,
    mast_days,
)
from skyclass.operators.cleaning import deduplicate, drop_missing, filter_range
from skyclass.operators.imputation import fill_with_medians
from skyclass.operators.outliers import (
    fit_group_sigma_filter,
    fit_sigma_filters,
    fit_until_stable,
)
from skyclass.operators.profiling import compute_class_retention
from skyclass.plans.preparation import DistinctRows, clean
from skyclass.sources.tables import create_local_table, read_table
from skyclass.sources.workspace import Output, releases_stages

SIGMA_MULTIPLIERS = (2.0, 2.5, 3.0, 3.5, 4.0)

# Precipitation is excluded: it is mostly zero, so iterative filtering would remove all rainy days.
GAUSSIAN_FEATURES = ("temp_max", "temp_min", "wind")


def _load_complete_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return DistinctRows.of(load_history(spark, data_dir), HISTORY_LAYOUT).complete


def distinct_monthly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace dates with months and deduplicate, recording each row's occurrence count in ``copies``."""
    return deduplicate(
        load_history(spark, data_dir).select(*HISTORY_LAYOUT.columns),
        HISTORY_LAYOUT.key,
        copies="copies",
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``mast_days`` rows with a missing value in any column."""
    return drop_missing(read_table(spark, data_dir, "mast_days"))


@releases_stages
def fill_missing_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing measurements instead of dropping their rows, and write the full history.

    Uses the median by location and date, falling back to location and calendar month, then to the global
    median. ``filled`` lists the imputed measurements.
    """
    df = read_table(spark, data_dir, "observations")
    grouping_levels = [col(LOCATION), col(DATE)], [col(LOCATION), month(DATE)], []
    output = Output.open(spark, output_dir, "fill_missing_measurements")
    return output.table(
        "completed", fill_with_medians(df, MEASUREMENTS, grouping_levels)
    )


def range_filter(
    spark: SparkSession,
    data_dir: str,
    column: str = "temp_max",
    low: float = -10.0,
    high: float = 35.0,
) -> DataFrame:
    """Keep the observations where ``column`` is between ``low`` and ``high``, inclusive."""
    filtered_df = filter_range(
        read_table(spark, data_dir, "observations"), column, low, high
    )
    return filtered_df.select(HISTORY_LAYOUT.key, DATE, *MEASUREMENTS, CLASS)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class before and after outlier removal, to show which class is most affected."""
    return load_cleaned_history(spark, data_dir).class_report()


def sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the statistics, bounds, and input and output row counts of each outlier filter step."""
    cleaned = load_cleaned_history(spark, data_dir)
    steps = cleaned.outliers.steps
    output_counts = [*(step.n_in for step in steps[1:]), cleaned.rows.count()]
    rows = [
        (
            step_number,
            step.feature,
            step.n_in,
            step.mean,
            step.stddev,
            step.lo,
            step.hi,
            n_out,
        )
        for step_number, (step, n_out) in enumerate(zip(steps, output_counts), 1)
    ]
    schema = "step int, feature string, n_in bigint, mean double, stddev double, lo double, hi double, n_out bigint"
    return create_local_table(spark, rows, schema)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the removed outliers, each with its first out-of-range feature and the violated bound."""
    cleaned = load_cleaned_history(spark, data_dir)
    rejected_df = cleaned.outliers.rejected(cleaned.distinct.complete)
    return rejected_df.select(HISTORY_LAYOUT.key, CLASS, "feature", "reading", "bound")


@releases_stages
def wide_sigma_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean ``mast_days``, filtering outliers on each feature in turn, and write the inliers with all columns."""
    df, layout = mast_days(spark, data_dir)
    inliers_df = Output.open(spark, output_dir, "wide_sigma_filter").table(
        "survivors", clean(df, layout).rows
    )
    return inliers_df.select(layout.key, "month", layout.target)


@releases_stages
def sigma_filter_per_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers using per-class bounds, so that heavy rain is not compared against dry days.

    Writes the inliers and the row counts per class before and after filtering.
    """
    complete_df = _load_complete_history(spark, data_dir)
    sigma_filter = fit_group_sigma_filter(complete_df, FEATURES, [CLASS])
    tables = {
        "survivors": sigma_filter.transform(complete_df),
        "reports/class_counts": compute_class_retention(
            sigma_filter.with_bounds(complete_df), CLASS, sigma_filter.keeps
        ),
    }
    return Output.open(spark, output_dir, "sigma_filter_per_class").tables(tables)[
        "survivors"
    ]


def sigma_width_sweep(
    spark: SparkSession, data_dir: str, widths: Sequence[float] = SIGMA_MULTIPLIERS
) -> DataFrame:
    """Count retained rows per class at each sigma multiplier, to help tune the outlier threshold."""
    complete_df = _load_complete_history(spark, data_dir)
    retained_counts = [
        struct(
            lit(float(sigma_filter.n_sigma)).alias("n_sigma"),
            expr(f"count_if({sigma_filter.keeps}) AS n_kept"),
        )
        for sigma_filter in fit_sigma_filters(complete_df, FEATURES, widths)
    ]
    class_counts_df = complete_df.groupBy(CLASS).agg(
        count("*").alias("n_before"), array(*retained_counts).alias("kept")
    )
    return class_counts_df.select("*", inline("kept")).select(
        "n_sigma", CLASS, "n_before", "n_kept"
    )


def sigma_filter_until_stable(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = GAUSSIAN_FEATURES
) -> DataFrame:
    """Repeat the sigma filter until convergence, to detect outliers masked by more extreme ones.

    ``removed_in`` is the 1-based pass over the columns that removed the row, or null for inliers.
    """
    complete_df = _load_complete_history(spark, data_dir)
    flagged_df = fit_until_stable(complete_df, columns).mark(complete_df)
    removed_in_expr = f"int((step - 1) div {len(columns)} + 1) AS removed_in"
    return flagged_df.selectExpr(
        HISTORY_LAYOUT.key, CLASS, removed_in_expr, "feature AS removed_by"
    )
