"""Tests for processing multiple labelled datasets with different feature counts together, using synthetic files."""

import random
import statistics

import pytest

from skyclass.jobs.uploads import classify_csv_inferred_schema
from skyclass.layout import ArrayFeatureLayout, FeatureLayout
from skyclass.operators.bayes import GroupNaiveBayes, NaiveBayes
from skyclass.operators.classifiers import NAIVE_BAYES
from skyclass.operators.feature_arrays import ArraySigmaFilter
from skyclass.operators.group_trees import GroupTrees
from skyclass.plans.data_sets import DataSets
from skyclass.sources.workspace import materialize
from tests import odd_tables
from tests.support import (
    assert_rows_match,
    run_and_count_jobs,
    read_output,
    table,
    collect_tuples,
)

SCHEMA = "data_set int, features array<double>, kind string"
LAYOUT = ArrayFeatureLayout(("features",), "kind")


def make_examples(n_features, n_rows):
    """Generate random examples whose label is determined by the last feature."""
    rng = random.Random(n_features)
    rows = (
        [round(rng.gauss(100, 10), 2) for _ in range(n_features)] for _ in range(n_rows)
    )
    return [(n_features, row, "rain" if row[-1] > 100 else "sun") for row in rows]


def reference_preparation(rows):
    """Remove outliers from one dataset's deduplicated, complete rows and min-max scale the rest."""
    for i in range(len(rows[0][1])):
        values = [row[1][i] for row in rows]
        if min(values) < max(values):
            mean, stddev = statistics.mean(values), statistics.stdev(values)
            rows = [row for row in rows if abs(row[1][i] - mean) <= 3 * stddev]
    ranges = [(min(values), max(values)) for values in zip(*(row[1] for row in rows))]
    return [
        (
            data_set_id,
            [
                (x - low) / (high - low) if low < high else 0.5
                for x, (low, high) in zip(features, ranges)
            ],
            label,
        )
        for data_set_id, features, label in rows
    ]


def test_each_data_set_is_prepared_independently(spark, table_size):
    masked_outlier_rows = [(None, [float(i % 7), float(i)], "sun") for i in range(40)]
    masked_outlier_rows += [(None, [1e200, 1e6], "sun"), (None, [3.0, 400.0], "sun")]
    rows_per_data_set = [
        make_examples(3, 900),
        make_examples(9, 400),
        masked_outlier_rows,
        [(50, [1.0, 0.0], "fog")],
    ]
    dirty_rows = [
        (50, [1.0, -0.0], "fog"),
        (3, [1.0, None, 2.0], "sun"),
        (3, [0.0] * 3, None),
        (60, [float("nan")], "sun"),
    ]
    rows = [row for data_set in rows_per_data_set for row in data_set]
    data_sets = DataSets.clean(
        table(spark, SCHEMA, [*rows, *rows[:50], *dirty_rows]), LAYOUT, ["data_set"]
    )
    expected = [
        row for data_set in rows_per_data_set for row in reference_preparation(data_set)
    ]
    assert len(expected) < len(rows) - 2
    assert sorted(
        collect_tuples(data_sets.prepared().drop("_bucket")), key=repr
    ) == sorted(expected, key=repr)
    assert_rows_match(
        data_sets.null_counts().filter("n_nulls > 0"), [(3, 1, 902, 1), (3, 3, 902, 1)]
    )


def test_wide_data_set_without_outliers_runs_few_spark_jobs(spark):
    df = materialize(
        table(spark, SCHEMA, [(1, [float(i)] * 120, "sun") for i in range(20)])
    )
    fitted, n_jobs = run_and_count_jobs(
        spark, lambda: ArraySigmaFilter.fit(df, "features", ["data_set"])
    )
    assert fitted.bounds().count() == 120 > 2 * n_jobs


@pytest.mark.parametrize("shard_rows", [10_000, 300])
def test_array_layout_models_match_column_layout_models(spark, shard_rows):
    df = materialize(
        table(
            spark,
            SCHEMA,
            [*make_examples(1, 100), *make_examples(2, 500), *make_examples(5, 400)],
        ).distinct()
    )
    array_trees = GroupTrees.fit(
        df, LAYOUT, ["data_set"], n_trees=3, depth=2, shard_rows=shard_rows
    )
    scored_df = materialize(
        GroupNaiveBayes.fit(df, LAYOUT, ["data_set"]).predict(
            array_trees.predict(df), probability="p"
        )
    )
    for n_features in (2, 5):
        layout = FeatureLayout(tuple(f"x{i}" for i in range(n_features)), "kind")

        def unpack_features(array_df):
            data_set_df = array_df.filter(f"data_set = {n_features}")
            return data_set_df.selectExpr(
                *(f"features[{i}] AS x{i}" for i in range(n_features)), "*"
            ).drop("features")

        column_trees = GroupTrees.fit(
            unpack_features(df), layout, ["data_set"], n_trees=3, depth=2
        )
        expected_df = NaiveBayes.fit(unpack_features(df), layout).predict(
            column_trees.predict(unpack_features(df)), probability="p"
        )
        assert_rows_match(unpack_features(scored_df), collect_tuples(expected_df))


def test_spark_job_count_does_not_scale_with_header_count(spark, tmp_path):
    def classify(n_headers):
        lines = []
        for file_index in range(n_headers):
            n_measurements = 1 + file_index % 3
            header = ",".join(
                [
                    *(f"m{file_index}_{i}" for i in range(n_measurements)),
                    "date",
                    "weather",
                ]
            )
            data_lines = (
                f"{f'{i},' * n_measurements}2020-0{1 + i % 2}-01,{'rain' if i > 40 + file_index else 'sun'}"
                for i in range(120)
            )
            for line_no, line in enumerate([header, *data_lines], 1):
                lines.append((len(lines), f"{file_index}.csv", line_no, line))
        data_dir = odd_tables.write(tmp_path / str(n_headers), {"csv_lines": lines})
        return run_and_count_jobs(
            spark, lambda: classify_csv_inferred_schema(spark, data_dir).collect()
        )

    (small_scores, n_small_jobs), (large_scores, n_large_jobs) = classify(3), classify(
        30
    )
    assert n_large_jobs <= 1.1 * n_small_jobs
    assert len(large_scores) == 90 and {row.n_prepared for row in large_scores} == {120}
    assert all(row.accuracy > 0.8 for row in large_scores if row.model != NAIVE_BAYES)
    assert {row[:6] for row in small_scores} <= {row[:6] for row in large_scores}


def test_trees_beat_majority_class_baseline_on_large_data_sets(
    spark, sample_dir, tmp_path
):
    scores_df = classify_csv_inferred_schema(spark, sample_dir, tmp_path)
    class_counts_df, data_sets_df = (
        read_output(spark, tmp_path, f"reports/{name}")
        for name in ("class_counts", "data_sets")
    )
    majority_counts = dict(
        collect_tuples(
            class_counts_df.join(data_sets_df, "data_set")
            .groupBy("header")
            .max("n_after")
        )
    )
    tree_scores = scores_df.filter(
        f"n_prepared >= 500 AND model <> '{NAIVE_BAYES}'"
    ).collect()
    assert tree_scores and all(
        row.accuracy > majority_counts[row.header] / row.n_prepared + 0.15
        for row in tree_scores
    )
