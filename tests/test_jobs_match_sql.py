"""Compare every job that has an exact result with its reference SQL on sample, edge-case, single-row and empty data."""

import pytest

from skyclass.jobs import (
    bayes,
    bayes_sql,
    cleaning,
    cleaning_sql,
    corrections,
    corrections_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    locations,
    locations_sql,
    profiles,
    profiles_sql,
    trees,
    trees_sql,
    tuning,
    tuning_sql,
    uploads,
    uploads_sql,
)
from skyclass.sources import workspace
from skyclass.streaming import ingest, ingest_sql, monitoring, monitoring_sql
from tests.support import assert_matches_sql, run_jobs_concurrently

BATCH_SQL = {
    uploads.csv_layout_check: uploads_sql.FILE_LAYOUTS,
    uploads.csv_infer_types: uploads_sql.INFERRED_TYPES,
    uploads.csv_read_typed: uploads_sql.TYPED_ROWS,
    uploads.csv_to_clean_table: uploads_sql.CLEAN_TABLE,
    profiles.measurement_drift: profiles_sql.MEASUREMENT_DRIFT,
    profiles.preview_rows: profiles_sql.FIRST_ROWS,
    profiles.null_report: profiles_sql.NULL_COUNTS,
    profiles.column_statistics: profiles_sql.COLUMN_STATISTICS,
    profiles.class_profile_by_month: profiles_sql.MONTHLY_CLASS_PROFILE,
    profiles.cleaning_funnel: profiles_sql.CLEANING_FUNNEL,
    profiles.feature_correlations: profiles_sql.FEATURE_CORRELATIONS,
    cleaning.fill_missing_measurements: cleaning_sql.IMPUTED_HISTORY,
    cleaning.distinct_monthly_rows: cleaning_sql.DISTINCT_MONTHLY_ROWS,
    cleaning.drop_incomplete_rows: cleaning_sql.COMPLETE_MAST_DAYS,
    cleaning.range_filter: cleaning_sql.ROWS_IN_RANGE,
    cleaning.class_distribution: cleaning_sql.CLASS_DISTRIBUTION,
    cleaning.sigma_bounds: cleaning_sql.SIGMA_BOUNDS,
    cleaning.outlier_rows: cleaning_sql.OUTLIER_ROWS,
    cleaning.wide_sigma_filter: cleaning_sql.WIDE_TABLE_INLIERS,
    cleaning.sigma_filter_per_class: cleaning_sql.INLIERS_PER_CLASS,
    cleaning.sigma_width_sweep: cleaning_sql.RETAINED_BY_SIGMA,
    cleaning.sigma_filter_until_stable: cleaning_sql.REMOVALS_UNTIL_STABLE,
    features.prepare_features: features_sql.PREPARED_ROWS,
    features.apply_saved_features: features_sql.SCALED_READINGS,
    features.minmax_scale: features_sql.MIN_MAX_SCALED,
    features.standard_scale: features_sql.STANDARD_SCALED,
    features.index_labels: features_sql.CLASS_INDICES,
    features.assemble_features: features_sql.FEATURE_ARRAYS,
    features.unpack_vectors: features_sql.HOURLY_COLUMNS,
    features.minmax_scale_vectors: features_sql.SCALED_PROFILES,
    features.train_test_split: features_sql.SPLIT_ASSIGNMENTS,
    bayes.naive_bayes_parameters: bayes_sql.PARAMETERS,
    bayes.naive_bayes_predictions: bayes_sql.PREDICTIONS,
    bayes.train_only_preparation: bayes_sql.PREDICTIONS_WITHOUT_LEAKAGE,
    bayes.naive_bayes_cross_validation: bayes_sql.FOLD_SCORES,
    trees.best_split_per_feature: trees_sql.BEST_SPLITS,
    tuning.filter_width_search: tuning_sql.ACCURACY_BY_SIGMA,
    locations.prepare_per_location: locations_sql.PREPARED_ROWS,
    locations.naive_bayes_per_location: locations_sql.BAYES_PREDICTIONS,
    forecasts.accuracy_and_f1: forecasts_sql.PROVIDER_SCORES,
    forecasts.confusion_matrix: forecasts_sql.CONFUSION_MATRICES,
    forecasts.class_precision_recall: forecasts_sql.CLASS_SCORES,
    forecasts.metrics_by_climate_month: forecasts_sql.SCORES_BY_CLIMATE_AND_MONTH,
    forecasts.paired_model_comparison: forecasts_sql.PROVIDER_PAIRS,
    corrections.merge_corrected_readings: corrections_sql.CURRENT_STATION_DAYS,
}

STREAM_SQL = {
    ingest.stream_csv_ingest: ingest_sql.ACCEPTED_LINES,
    ingest.stream_clean_readings: ingest_sql.CLEAN_READINGS,
    monitoring.stream_null_report: monitoring_sql.DAILY_NULLS,
    monitoring.stream_daily_metrics: monitoring_sql.DAILY_SCORES,
    monitoring.stream_outlier_alerts: monitoring_sql.OUTLIER_ALERTS,
    monitoring.stream_class_distribution: monitoring_sql.CURRENT_CLASS_COUNTS,
}

SQL = BATCH_SQL | STREAM_SQL


def job_name(job):
    return job.__name__


@pytest.fixture(
    scope="module", params=["sample_dir", "odd_dir", "one_row_dir", "empty_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, data_dir):
    return run_jobs_concurrently(spark, SQL, data_dir)


@pytest.mark.parametrize("job", SQL, ids=job_name)
def test_job_matches_reference_sql(runs, data_dir, job):
    assert_matches_sql(runs[job].result(), data_dir, SQL[job])


@pytest.mark.parametrize(
    "job",
    [
        uploads.csv_layout_check,
        uploads.csv_read_typed,
        profiles.measurement_drift,
        features.index_labels,
        trees.best_split_per_feature,
        locations.prepare_per_location,
        forecasts.confusion_matrix,
        forecasts.metrics_by_climate_month,
        corrections.merge_corrected_readings,
    ],
    ids=job_name,
)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(workspace, "SMALL_TABLE_BYTES", 0)
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL[job])
