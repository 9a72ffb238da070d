import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from skyclass.operators import evaluation
from tests.support import assert_rows_match, table

# Class 2 is never predicted, and class 3 never occurs as an actual label.
CONFUSION_COUNTS = {
    (0.0, 0.0): 3,
    (0.0, 1.0): 1,
    (1.0, 0.0): 1,
    (1.0, 1.0): 2,
    (1.0, 3.0): 1,
    (2.0, 0.0): 2,
}


@pytest.fixture
def scored(spark):
    return table(
        spark,
        "label double, prediction double",
        [pair for pair, n in CONFUSION_COUNTS.items() for _ in range(n)],
    )


@pytest.fixture
def cells(scored):
    return evaluation.count_confusion_cells(scored, "label", "prediction")


def evaluate_with_spark_ml(scored, metric, label=0.0):
    return MulticlassClassificationEvaluator(
        metricName=metric, metricLabel=label
    ).evaluate(scored)


def test_accuracy_and_weighted_f1_match_spark_ml(scored, cells):
    metrics = evaluation.compute_metrics(cells).first()
    assert (metrics.n, metrics.n_correct, metrics.baseline) == (10, 5, 0.4)
    assert metrics.accuracy == evaluate_with_spark_ml(scored, "accuracy") == 0.5
    assert (
        metrics.f1
        == pytest.approx(evaluate_with_spark_ml(scored, "f1"))
        == pytest.approx(0.468571, abs=1e-6)
    )


def test_per_class_metrics_match_spark_ml_and_are_zero_when_undefined(scored, cells):
    metrics = "precisionByLabel", "recallByLabel", "fMeasureByLabel"
    expected = [
        (label, *(evaluate_with_spark_ml(scored, metric, label) for metric in metrics))
        for label in (0.0, 1.0, 2.0)
    ]
    report_df = evaluation.class_report(cells).select(
        "class", "class_precision", "class_recall", "f1"
    )
    assert_rows_match(report_df, [*expected, (3.0, 0.0, 0.0, 0.0)])


def test_confusion_matrix_is_square_and_counts_every_row(cells):
    classes = [0.0, 1.0, 2.0, 3.0]
    expected = [
        (actual, predicted, CONFUSION_COUNTS.get((actual, predicted), 0))
        for actual in classes
        for predicted in classes
    ]
    assert_rows_match(evaluation.build_confusion_matrix(cells), expected)


def test_multiple_models_are_evaluated_in_one_pass_and_null_predictions_are_incorrect(
    spark,
):
    scored = table(
        spark,
        "kind string, good string, mute string",
        [("a", "a", None), ("b", "b", "b")],
    )
    cells = evaluation.count_confusion_cells_by_model(scored, "kind", ["good", "mute"])
    scores_df = evaluation.compute_metrics(cells, ["model"]).select(
        "model", "n", "accuracy"
    )
    assert_rows_match(scores_df, [("good", 2, 1.0), ("mute", 2, 0.5)])


def test_calibration_bins_each_class_by_its_predicted_probability(spark):
    rows = [
        ("a", {"a": 1.0, "b": 0.0}),
        ("b", {"a": 0.6, "b": 0.4}),
        ("unseen", {"a": 0.2, "b": 0.8}),
    ]
    scored = spark.createDataFrame(rows, "kind string, guess map<string, double>")
    expected = [
        ("a", 0, 1, 0.2, 0.0),
        ("a", 1, 2, 0.8, 0.5),
        ("b", 0, 2, 0.2, 0.5),
        ("b", 1, 1, 0.8, 0.0),
    ]
    assert_rows_match(
        evaluation.compute_calibration(scored, "kind", ["guess"], bins=2).drop("model"),
        expected,
    )


def test_models_are_compared_on_shared_examples_only(spark):
    rows = [
        ("x", 1, "a", "a"),
        ("y", 1, "a", "b"),
        ("x", 2, "a", "b"),
        ("y", 2, "a", "b"),
        ("z", 3, "a", "a"),
    ]
    scored = table(spark, "model string, day int, kind string, said string", rows)
    assert_rows_match(
        evaluation.compare_model_pairs(scored, "model", "day", "kind", "said"),
        [("x", "y", 2, 0, 1, 0, 1, 1)],
    )
