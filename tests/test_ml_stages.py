"""Test that custom stages work in Spark ML pipelines and grid searches, match the built-in stages, and support save/load."""

import math
import random
from datetime import date

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (
    MinMaxScaler,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)

from skyclass.jobs import tuning
from skyclass.ml.classification import ClassEvaluator, Classifier
from skyclass.ml.cleaning import (
    DateToMonth,
    DistinctExamples,
    OutlierFilter,
    OutlierFilterModel,
    WithoutOutliers,
)
from skyclass.ml.features import Featurizer, VectorUnpacker
from skyclass.operators.classifiers import CLASSIFIER_KINDS, NAIVE_BAYES
from skyclass.sources.tables import read_table
from skyclass.sources.workspace import materialize
from tests.support import assert_rows_match, table, collect_tuples

SCHEMA = "id bigint, a double, b double, sky string"
COLUMN_PARAMS = {"inputCols": ["a", "b"], "labelCol": "sky"}
SCALED_COLUMN_PARAMS = {"inputCols": ["a_s", "b_s"], "labelCol": "sky"}
INCOMPLETE_ROWS = [
    (-1, None, 1.0, "sun"),
    (-2, math.nan, 1.0, "sun"),
    (-3, 1.0, math.inf, None),
]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    points = [(rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(300)]
    return materialize(
        table(
            spark,
            SCHEMA,
            [(i, a, b, "sun" if a > b else "rain") for i, (a, b) in enumerate(points)],
        )
    )


def test_deduplicates_examples_from_same_month_across_years(spark):
    daily_rows = [
        (3, date(2020, 5, 1), 1.0, "sun"),
        (2, date(2021, 5, 9), 1.0, "sun"),
        (1, None, 1.0, "sun"),
    ]
    daily_rows += [
        (4, date(2020, 6, 1), math.nan, "sun"),
        (5, date(2020, 6, 1), 1.0, None),
        (6, date(2020, 6, 1), 1.0, ""),
    ]
    stages = [
        DateToMonth(),
        DistinctExamples(inputCols=["month", "a"], labelCol="sky", keyCol="id"),
    ]
    actual_df = PipelineModel(stages).transform(
        table(spark, "id bigint, date date, a double, sky string", daily_rows)
    )
    assert_rows_match(actual_df, [(2, 5, 1.0, "sun"), (6, 6, 1.0, "")])


def test_saved_bounds_filter_new_rows_even_without_training_outliers(
    spark, rows, tmp_path
):
    OutlierFilter(inputCols=["a", "b"]).fit(
        rows.union(table(spark, SCHEMA, INCOMPLETE_ROWS))
    ).save(str(tmp_path / "filter"))
    model = OutlierFilterModel.load(str(tmp_path / "filter"))
    new_df = table(
        spark,
        SCHEMA,
        [
            (1, 11.0, 5.0, None),
            (2, 5.0, 50.0, None),
            (3, -50.0, 5.0, None),
            *INCOMPLETE_ROWS,
        ],
    )
    assert model.transform(rows).count() == 300
    assert_rows_match(model.transform(new_df).select("id"), [(1,)])


@pytest.mark.parametrize(
    "scaling, scaler", [("minmax", MinMaxScaler), ("standard", StandardScaler)]
)
def test_features_and_labels_match_spark_ml(rows, scaling, scaler):
    unpacker = VectorUnpacker(inputCol="features", outputCols=["x", "y"])
    spark_ml_stages = [
        VectorAssembler(inputCols=["a", "b"], outputCol="raw"),
        scaler(inputCol="raw", outputCol="features"),
        StringIndexer(inputCol="sky", outputCol="label"),
    ]
    actual_df, expected_df = (
        Pipeline(stages=[*stages, unpacker])
        .fit(rows)
        .transform(rows)
        .select("id", "x", "y", "label")
        for stages in ([Featurizer(scaling=scaling, **COLUMN_PARAMS)], spark_ml_stages)
    )
    assert_rows_match(actual_df, collect_tuples(expected_df))


def test_classifier_and_evaluator_scores_match_spark_ml(rows):
    classifier = Classifier(
        kind=NAIVE_BAYES,
        predictionCol="named",
        probabilityCol="",
        **SCALED_COLUMN_PARAMS
    )
    scored_df = (
        Pipeline(stages=[Featurizer(**COLUMN_PARAMS), classifier, NaiveBayes()])
        .fit(rows)
        .transform(rows)
    )
    for metric in ("accuracy", "f1"):
        expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(
            scored_df
        )
        actual = ClassEvaluator(
            labelCol="sky", predictionCol="named", metricName=metric
        ).evaluate(scored_df)
        assert actual == pytest.approx(expected) and actual > 0.7


@pytest.mark.parametrize("kind", CLASSIFIER_KINDS)
def test_saved_pipeline_classifies_unlabelled_rows_and_keeps_incomplete_rows(
    spark, rows, tmp_path, kind
):
    train_df = rows.union(table(spark, SCHEMA, INCOMPLETE_ROWS))
    stages = [
        Featurizer(clip=True, **COLUMN_PARAMS),
        Classifier(kind=kind, numTrees=3, maxDepth=3, **SCALED_COLUMN_PARAMS),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    model.save(str(tmp_path / "model"))
    new_df = table(
        spark, SCHEMA, [(1, 99.0, 0.0, None), (2, -5.0, 9.0, None), *INCOMPLETE_ROWS]
    ).drop("sky")
    actual_df = PipelineModel.load(str(tmp_path / "model")).transform(new_df)
    assert_rows_match(
        actual_df.drop("features"),
        collect_tuples(model.transform(new_df).drop("features")),
    )
    expected = [
        (1, "sun", False),
        (2, "rain", False),
        *((row[0], None, True) for row in INCOMPLETE_ROWS),
    ]
    assert_rows_match(
        actual_df.selectExpr("id", "prediction", "features IS NULL"), expected
    )
    assert_rows_match(
        actual_df.filter("id > 0").select("id", "a_s"), [(1, 1.0), (2, 0.0)]
    )


def test_outliers_are_removed_only_during_fit_and_param_maps_apply_to_inner_stage(
    spark, rows, tmp_path
):
    WithoutOutliers(Classifier(**COLUMN_PARAMS), inputCols=["a", "b"]).save(
        str(tmp_path / "learner")
    )
    estimator = WithoutOutliers.load(str(tmp_path / "learner"))
    dirty_df = rows.union(
        table(spark, SCHEMA, [(-9, 900.0, 1.0, "hail"), *INCOMPLETE_ROWS])
    )
    bayes_params = {estimator.state.kind: NAIVE_BAYES}
    narrow_model, wide_model = estimator.fit(
        dirty_df, [bayes_params, bayes_params | {estimator.nSigma: 50.0}]
    )
    assert (narrow_model.state.classes, wide_model.state.classes) == (
        ["rain", "sun"],
        ["hail", "rain", "sun"],
    )
    assert (
        narrow_model.getOrDefault("kind"),
        estimator.state.getOrDefault("kind"),
    ) == (NAIVE_BAYES, "decision_tree")
    assert narrow_model.transform(dirty_df).count() == dirty_df.count()


@pytest.mark.parametrize("kind", CLASSIFIER_KINDS)
def test_model_fitted_on_empty_data_predicts_null_and_scores_zero(rows, kind):
    scored_df = (
        Classifier(kind=kind, **COLUMN_PARAMS).fit(rows.filter("false")).transform(rows)
    )
    assert_rows_match(
        scored_df.select("prediction", "probability").distinct(), [(None, None)]
    )
    assert ClassEvaluator(labelCol="sky").evaluate(scored_df) == 0


def test_evaluator_skips_null_labels_and_counts_null_predictions_as_incorrect(spark):
    scored_df = table(
        spark,
        "sky string, prediction string",
        [("sun", "sun"), ("sun", None), (None, "sun")],
    )
    evaluator = ClassEvaluator(labelCol="sky", metricName="accuracy")
    assert (
        evaluator.evaluate(scored_df),
        evaluator.evaluate(scored_df.filter("false")),
    ) == (0.5, 0)


def test_invalid_params_raise_descriptive_errors(rows):
    with pytest.raises(TypeError, match="no parameter depth"):
        Classifier(depth=3)
    with pytest.raises(ValueError, match="Unknown classifier"):
        Classifier(kind="oracle", **COLUMN_PARAMS).fit(rows)
    with pytest.raises(ValueError, match="Unknown scaling"):
        Featurizer(scaling="robust", **COLUMN_PARAMS).fit(rows)
    with pytest.raises(ValueError, match="Set labelCol"):
        Featurizer(inputCols=["a"]).fit(rows)
    with pytest.raises(ValueError, match="Unknown metric"):
        ClassEvaluator(metricName="n").evaluate(rows)


def test_pipeline_saved_by_filter_width_search_classifies_raw_readings(
    spark, odd_dir, tmp_path
):
    scores_df = tuning.filter_width_search(
        spark, odd_dir, tmp_path, widths=(1000, 2000), folds=2
    )
    assert_rows_match(
        scores_df.select("n_sigma", "is_best"), [(1000.0, False), (2000.0, True)]
    )
    readings_df = read_table(spark, odd_dir, "incoming_readings")
    scored_df = PipelineModel.load(str(tmp_path / "pipeline")).transform(readings_df)
    null_flags = collect_tuples(
        scored_df.selectExpr(
            "features IS NULL AS has_gap", "prediction IS NULL AS unknown"
        )
    )
    assert len(null_flags) == readings_df.count() and set(null_flags) == {
        (False, False),
        (True, True),
    }
