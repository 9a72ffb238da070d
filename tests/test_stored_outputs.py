"""Tests for the side outputs that jobs write, and for the exactly reproducible results of jobs that also train trees."""

from datetime import date
from math import exp

import numpy as np
import pytest

from skyclass.jobs import bayes, cleaning, next_day, trees, uploads
from skyclass.jobs import weather_sql as sql
from skyclass.jobs.bayes_sql import PREDICTIONS_WITHOUT_LEAKAGE
from skyclass.jobs.next_day_sql import BAYES_FORECASTS
from skyclass.jobs.uploads_sql import INFERRED_TYPES, TYPED_ROWS
from skyclass.jobs.weather import load_history_holdout
from skyclass.operators.classifiers import CLASSIFIER_KINDS
from skyclass.operators.tree_nodes import TIE_TOLERANCE
from skyclass.operators.trees import DECISION_TREE, RANDOM_FOREST, TreeModel
from tests.support import (
    accuracy,
    assert_matches_sql,
    assert_rows_match,
    run_sql,
    read_output,
    collect_tuples,
)

CLASS_COUNTS_SQL = """
SELECT weather, count(*) AS n_before, count(survivors.{key}) AS n_after, 1 - n_after / n_before AS removed_share
FROM complete LEFT JOIN survivors USING ({key}, weather) GROUP BY weather
"""
MAST_FEATURES = ("month", *sql.MAST_MEASUREMENTS)
CLEAN_MAST_DAYS_SQL = f"""
doubles AS (SELECT * REPLACE ({sql.render_each("{}::DOUBLE AS {}", sql.MAST_MEASUREMENTS)}) FROM mast_days),
{sql.complete("doubles", "mast_row_id", MAST_FEATURES)},{sql.sigma_filter_ctes(features=MAST_FEATURES)}
"""


def write_csv_files(folder, files):
    folder.mkdir()
    for name, lines in files:
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


@pytest.mark.parametrize(
    "job", [uploads.csv_to_clean_table, uploads.classify_csv_end_to_end]
)
def test_jobs_read_csv_path_and_write_reports(spark, odd_dir, tmp_path, job):
    files_sql = "SELECT file_name, list(raw_line ORDER BY line_no) FROM csv_lines GROUP BY 1 HAVING min(line_no) = 1"
    assert (
        job(
            spark,
            write_csv_files(tmp_path / "in", run_sql(odd_dir, files_sql)[1]),
            tmp_path / "out",
        ).count()
        > 0
    )
    columns = (*sql.FEATURES, "weather")
    distinct_sql = f"SELECT DISTINCT {sql.MONTH}, {sql.render_each('{}', columns[1:])} FROM ({TYPED_ROWS})"
    null_counts_sql = f"SELECT count(*) AS n_rows, {sql.render_each('count(*) - count({}) AS {}_nulls', columns)} FROM ({distinct_sql})"
    assert_matches_sql(
        read_output(spark, tmp_path / "out", "reports/null_counts"),
        odd_dir,
        null_counts_sql,
    )
    class_counts_sql = f"WITH {sql.complete(f'({TYPED_ROWS})', 'line_id')},{sql.sigma_filter_ctes()}{CLASS_COUNTS_SQL.format(key='line_id')}"
    assert_matches_sql(
        read_output(spark, tmp_path / "out", "reports/class_counts"),
        odd_dir,
        class_counts_sql,
    )


def test_per_class_filter_writes_class_counts_before_and_after(
    spark, odd_dir, tmp_path
):
    cleaning.sigma_filter_per_class(spark, odd_dir, tmp_path)
    expected_sql = f"WITH {sql.complete()},{sql.sigma_filter_ctes(by='weather')}{CLASS_COUNTS_SQL.format(key='obs_id')}"
    assert_matches_sql(
        read_output(spark, tmp_path, "reports/class_counts"), odd_dir, expected_sql
    )


def test_train_only_preparation_writes_scores(spark, odd_dir, tmp_path):
    bayes.train_only_preparation(spark, odd_dir, tmp_path)
    scores_ctes = sql.scores(
        f"(SELECT *, 1 AS one FROM ({PREDICTIONS_WITHOUT_LEAKAGE}))", "weather", "one"
    )
    actual_df = read_output(spark, tmp_path, "reports/scores").select(
        "n", "accuracy", "f1"
    )
    assert_matches_sql(
        actual_df, odd_dir, f"WITH {scores_ctes} SELECT n, accuracy, f1 FROM scores"
    )


def test_wide_filter_writes_inlier_measurements(spark, odd_dir, tmp_path):
    cleaning.wide_sigma_filter(spark, odd_dir, tmp_path)
    assert_matches_sql(
        read_output(spark, tmp_path, "survivors"),
        odd_dir,
        f"WITH {CLEAN_MAST_DAYS_SQL} FROM survivors",
    )


def reference_naive_bayes(train, classes, features):
    features_by_class = [
        np.array([x for label, x in train if label == class_name])
        for class_name in classes
    ]
    priors = np.array([len(rows) + 1 for rows in features_by_class]) / (
        len(train) + len(classes)
    )
    smoothed_sums = np.array([rows.sum(axis=0) + 1 for rows in features_by_class])
    return (
        np.log(priors)
        + np.log(smoothed_sums / smoothed_sums.sum(axis=1, keepdims=True)) @ features
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_next_day_forecasts_on_edge_case_and_empty_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forecasts_df = next_day.forecast_next_day(
        spark, data_dir, first_test_day=date(2020, 7, 1)
    )
    expected_sql = BAYES_FORECASTS.replace("2022-01-01", "2020-07-01")
    assert_matches_sql(
        forecasts_df.drop("tree_class", "forest_class"), data_dir, expected_sql
    )
    assert (forecasts_df.count() > 0) == (tables == "odd_dir")


def test_groups_files_by_header_and_rejects_invalid_files(spark, tmp_path):
    """The input files are synthetic."""
    edge_case_header = 'month,"a,b",date,Weather,weather'
    valid_lines = [
        f"2020-{1 + i % 12:02}-01,{i % 50},{'rain' if i % 50 > 20 else 'sun'}"
        for i in range(300)
    ]
    files = {
        "a.csv": [
            "date,wet,weather",
            *valid_lines[:200],
            "date,wet,weather",
            "ragged",
            "",
            "2020-13-01, 1 ,sun",
        ],
        "b.csv": [
            "date,wet,weather",
            *valid_lines[100:],
            "2020-01-01,NaN,sun",
            "2020-01-01,,",
            "2020-01-01,9999,sun",
        ],
        "odd_names.csv": [
            edge_case_header,
            *(f"{i},1,2020-01-01,2,sun" for i in range(30)),
        ],
        "no_rows.csv": ["date,weather"],
        "text.csv": ["date,wet,weather", "2020-01-01,NA,sun"],
        "two_dates.csv": ["date,date,weather"],
        "class_first.csv": ["weather,date"],
    }
    output_dir = tmp_path / "out"
    scores_df = uploads.classify_csv_inferred_schema(
        spark, write_csv_files(tmp_path / "in", files.items()), output_dir
    )
    expected_sizes = [
        ("date,weather", 1, 0),
        ("date,wet,weather", 2, 300),
        (edge_case_header, 1, 30),
    ]
    assert_rows_match(
        scores_df.select("header", "n_files", "n_prepared", "model"),
        [(*s, k) for s in expected_sizes for k in CLASSIFIER_KINDS],
    )
    assert (
        scores_df.filter(f"header = 'date,wet,weather' AND model = '{DECISION_TREE}'")
        .first()
        .accuracy
        > 0.9
    )
    assert scores_df.filter("n_prepared = 0").dropna().count() == 0
    rejected_df = read_output(spark, output_dir, "reports/refused_files").selectExpr(
        "substring_index(file_name, '/', -1)", "refusal"
    )
    assert dict(collect_tuples(rejected_df)) == {
        "text.csv": "wet is not numeric",
        "two_dates.csv": "not exactly one column date",
        "class_first.csv": "the last column is not weather",
    }
    data_sets_df = read_output(spark, output_dir, "reports/data_sets").select(
        "data_set", "header"
    )
    assert_rows_match(
        data_sets_df,
        [(data_set_id, size[0]) for data_set_id, size in enumerate(expected_sizes)],
    )

    def read_report(name):
        return (
            read_output(spark, output_dir, f"reports/{name}")
            .filter("data_set = 1")
            .drop("data_set")
        )

    assert_rows_match(
        read_report("null_counts"),
        [(0, "date", 304, 1), (1, "wet", 304, 1), (2, "weather", 304, 1)],
    )
    assert_rows_match(
        read_report("class_counts").drop("removed_share"),
        [("rain", 174, 174), ("sun", 127, 126)],
    )
    assert_rows_match(
        read_report("sigma_bounds").select("column_name", "removes"),
        [("date", False), ("wet", True)],
    )
    assert (
        read_report("confusion_matrices").count(),
        read_report("class_scores").count(),
    ) == (3 * 2 * 2, 3 * 2)


def test_inferred_schema_job_reports_column_types_of_landed_lines(
    spark, odd_dir, tmp_path
):
    uploads.classify_csv_inferred_schema(spark, odd_dir, tmp_path)
    assert_matches_sql(
        read_output(spark, tmp_path, "reports/column_types"), odd_dir, INFERRED_TYPES
    )


def test_exported_thresholds_match_model_thresholds(spark, sample_dir):
    holdout = load_history_holdout(spark, sample_dir)
    forest = TreeModel.fit(holdout.train, holdout.layout, RANDOM_FOREST)
    model_thresholds = {
        (node.tree, node.node_id): node.threshold for node in forest.nodes
    }
    exported_nodes = trees.random_forest_trees(spark, sample_dir).collect()
    assert {
        (row.tree_id, row.node_id): row.threshold for row in exported_nodes
    } == pytest.approx(model_thresholds, abs=1.01 * TIE_TOLERANCE)
