"""Tree-training jobs have no exact expected output, so these tests check row counts, totals and accuracy."""

from collections import Counter, defaultdict

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array

from skyclass.jobs import features, locations, trees, tuning, uploads
from skyclass.jobs.weather import HISTORY_LAYOUT
from skyclass.jobs.weather_sql import BUCKET, CLEANED, complete
from skyclass.operators.classifiers import CLASSIFIER_KINDS, NAIVE_BAYES
from skyclass.operators.trees import DECISION_TREE, RANDOM_FOREST
from tests import odd_tables
from tests.support import (
    accuracy,
    assert_rows_match,
    majority_class_share,
    run_sql,
    read_output,
    collect_tuples,
)

TREE_MODELS = DECISION_TREE, RANDOM_FOREST


@pytest.fixture(scope="module")
def history_split(sample_dir):
    """Return the hash buckets of the sample's training rows and the labels of its test rows."""
    _, rows = run_sql(
        sample_dir, f"WITH {CLEANED} SELECT {BUCKET}, weather FROM survivors"
    )
    return [bucket for bucket, _ in rows if bucket < 8000], [
        label for bucket, label in rows if bucket >= 8000
    ]


def compute_scores(cells) -> tuple[int, float, float, float]:
    """Compute the row count, accuracy, weighted F1 and majority class share from (actual, predicted, n) cells."""
    support = Counter()
    predicted_counts = Counter()
    correct_counts = Counter()
    for actual, predicted, n in cells:
        support[actual] += n
        predicted_counts[predicted] += n
        correct_counts[actual] += n * (actual == predicted)
    total = support.total()
    f1 = (
        sum(
            n * 2 * correct_counts[label] / (n + predicted_counts[label])
            for label, n in support.items()
            if n
        )
        / total
    )
    return total, correct_counts.total() / total, f1, max(support.values()) / total


def assert_scores_match_confusion_matrices(scores, matrices, margin):
    """Check each model's collected scores against its cells. Tree models must beat the majority baseline by ``margin``."""
    assert {row.model for row in scores} == set(CLASSIFIER_KINDS)
    for row in scores:
        cells = [
            (cell.actual, cell.predicted, cell.n)
            for cell in matrices
            if cell.model == row.model
        ]
        assert len(cells) == len({actual for actual, _, _ in cells}) ** 2
        *expected, baseline = compute_scores(cells)
        assert [row.n_test, row.accuracy, row.f1] == pytest.approx(expected)
        assert row.model == NAIVE_BAYES or row.accuracy > baseline + margin


def test_end_to_end_csv_classification_writes_consistent_reports(
    spark, sample_dir, tmp_path
):
    cells = uploads.classify_csv_end_to_end(spark, sample_dir, tmp_path).collect()
    scores = read_output(spark, tmp_path, "reports/scores").collect()
    assert_scores_match_confusion_matrices(scores, cells, margin=0.15)
    clean_rows = uploads.csv_to_clean_table(spark, sample_dir).collect()
    assert {cell.actual for cell in cells} == {row.weather for row in clean_rows}
    expected = {(row.model, len(clean_rows), row.accuracy, row.f1) for row in scores}
    assert {
        (cell.model, cell.n_prepared, cell.accuracy, cell.f1) for cell in cells
    } == expected
    assert scores[0].n_test / len(clean_rows) == pytest.approx(0.2, abs=0.02)
    for name in "loaded", "cleaned", "scaled", "assembled":
        assert read_output(spark, tmp_path, f"previews/{name}").count() == 40


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_per_location_scores_match_confusion_matrices(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    scores = locations.classify_each_location(spark, data_dir, tmp_path).collect()
    cells = defaultdict(list)
    bayes_cells = defaultdict(list)
    for cell in read_output(spark, tmp_path, "reports/confusion_matrices").collect():
        cells[cell.location_id, cell.model].append(
            (cell.actual, cell.predicted, cell.n)
        )
    for row in locations.naive_bayes_per_location(spark, data_dir).collect():
        bayes_cells[row.location_id].append((row.weather, row.predicted, 1))
    row_counts = Counter(
        row.location_id
        for row in locations.prepare_per_location(spark, data_dir).collect()
    )

    expected_counts = {
        (location, model): n
        for location, n in row_counts.items()
        for model in CLASSIFIER_KINDS
    }
    assert {
        (row.location_id, row.model): row.n_train + row.n_test for row in scores
    } == expected_counts
    correct_counts, thresholds = Counter(), Counter()
    for row in scores:
        if not (row.n_train and row.n_test):
            assert (row.accuracy, row.f1) == (None, None)
            continue
        model_cells = (
            bayes_cells[row.location_id]
            if row.model == NAIVE_BAYES
            else cells[row.location_id, row.model]
        )
        *expected, baseline = compute_scores(model_cells)
        assert [row.n_test, row.accuracy, row.f1] == pytest.approx(expected)
        correct_counts[row.model] += row.accuracy * row.n_test
        thresholds[row.model] += (baseline + 0.15) * row.n_test
    assert all(correct_counts[model] > thresholds[model] for model in TREE_MODELS)


def test_depth_search_evaluates_only_best_depth_on_test_set(
    spark, sample_dir, history_split
):
    train_buckets, test_labels = history_split
    rows = tuning.tree_depth_search(spark, sample_dir).collect()
    assert [(row.max_depth, row.n_train) for row in rows] == [
        (depth, len(train_buckets)) for depth in (2, 3, 5, 8, 10)
    ]
    best = max(rows, key=lambda row: row.cv_accuracy)
    assert (
        [row for row in rows if row.is_best]
        == [row for row in rows if row.test_accuracy is not None]
        == [best]
    )
    assert best.test_accuracy > majority_class_share(test_labels) + 0.2
    assert best.test_accuracy == pytest.approx(best.cv_accuracy, abs=0.02)


def test_forest_size_curve(spark, sample_dir, history_split):
    _, test_labels = history_split
    rows = sorted(tuning.forest_size_curve(spark, sample_dir).collect())
    assert [(row.n_trees, row.n_test) for row in rows] == [
        (size, len(test_labels)) for size in (1, 5, 10, 20, 50)
    ]
    assert all(
        row.accuracy > majority_class_share(test_labels) + 0.2
        for row in rows
        if row.n_trees >= 10
    )


def test_learning_curve_trains_on_nested_samples(spark, sample_dir, history_split):
    train_buckets, test_labels = history_split
    rows = tuning.tree_learning_curve(spark, sample_dir).collect()
    expected_sizes = [
        (
            percent,
            sum(bucket < 80 * percent for bucket in train_buckets),
            len(test_labels),
        )
        for percent in (1, 5, 25, 100)
    ]
    assert [row[:3] for row in rows] == expected_sizes
    assert all(
        row.accuracy > majority_class_share(test_labels) + 0.2
        for row in rows
        if row.n_train >= 1000
    )


def test_outlier_filter_effect_is_evaluated_on_all_test_rows(spark, sample_dir):
    split_counts_sql = f"count_if({BUCKET} < 8000), count_if({BUCKET} >= 8000)"
    _, class_counts = run_sql(
        sample_dir,
        f"WITH {complete()} SELECT weather, {split_counts_sql} FROM complete GROUP BY weather",
    )
    rows = tuning.outlier_filter_effect(spark, sample_dir).collect()
    unfiltered, filtered = (
        sorted(row for row in rows if row.variant == name)
        for name in ("unfiltered", "filtered")
    )
    assert [(row.weather, row.n_train, row.support) for row in unfiltered] == sorted(
        c for c in class_counts if c[2]
    )
    assert [row.support for row in filtered] == [row.support for row in unfiltered]
    assert sum(row.n_train for row in filtered) < sum(row.n_train for row in unfiltered)
    for variant in unfiltered, filtered:
        support = [row.support for row in variant]
        assert sum(row.n_correct for row in variant) > max(support) + 0.2 * sum(support)


def test_prepared_table_stores_features_as_vector(spark, odd_dir, tmp_path):
    prepared_df = features.prepare_features(spark, odd_dir, tmp_path)
    vectors_df = read_output(spark, tmp_path, "prepared").select(
        "obs_id", vector_to_array("features")
    )
    assert_rows_match(
        vectors_df,
        collect_tuples(
            prepared_df.select("obs_id", array(*HISTORY_LAYOUT.scaled.features))
        ),
    )
    assert read_output(spark, tmp_path, "reports/null_counts").first().month_nulls == 2
    assert (
        sum(
            row.n_after
            for row in read_output(spark, tmp_path, "reports/class_counts").collect()
        )
        == prepared_df.count()
    )


def test_prepared_output_is_partitioned_by_location(spark, odd_dir, tmp_path):
    location_ids = {
        row.location_id
        for row in locations.prepare_per_location(spark, odd_dir, tmp_path).collect()
    }
    partition_dirs = {
        path.name for path in (tmp_path / "prepared").glob("location_id=*")
    }
    assert partition_dirs == {f"location_id={location}" for location in location_ids}


def test_locations_are_classified_independently(spark, odd_dir, tmp_path):
    location_rows = [row for row in odd_tables.build()["observations"] if row[1] == 1]
    expected_df = locations.classify_each_location(
        spark, odd_tables.write(tmp_path, {"observations": location_rows})
    )
    assert_rows_match(
        locations.classify_each_location(spark, odd_dir).filter("location_id = 1"),
        collect_tuples(expected_df),
    )
