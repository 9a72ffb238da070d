from math import exp

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array_max, col, expr

from skyclass.layout import FeatureLayout
from skyclass.operators.bayes import GroupNaiveBayes, NaiveBayes, sum_features_by_class
from skyclass.operators.vectors import assemble_vector
from skyclass.sources.workspace import materialize
from tests.support import assert_rows_match, table, collect_tuples

SCHEMA = "a double, b double, kind string"
LAYOUT = FeatureLayout(("a", "b"), "kind")


@pytest.fixture
def examples(spark):
    feature_exprs = (
        "abs(sin(id)) * (1 + id % 3) AS a",
        "abs(cos(id * 7)) * (3 - id % 3) AS b",
    )
    return spark.range(90).selectExpr(
        "id", *feature_exprs, "string(id % 3) AS kind", "nullif(id % 2, 0) AS place"
    )


def test_priors_and_weights_are_smoothed(spark):
    df = table(spark, SCHEMA, [(1.0, 0.0, "x"), (0.5, 0.5, "x"), (0.0, 1.0, "y")])
    model = NaiveBayes.fit(df, LAYOUT)
    actual = [
        [exp(log_prior), *map(exp, log_weights)]
        for _, _, log_prior, log_weights in model.parameters()
    ]
    assert actual == [
        pytest.approx([0.6, 0.625, 0.375]),
        pytest.approx([0.4, 1 / 3, 2 / 3]),
    ]
    assert [row.predicted for row in model.predict(df).collect()] == ["x", "x", "y"]


@pytest.mark.parametrize("smoothing", [1.0, 0.25])
def test_predictions_and_posteriors_match_spark_ml(examples, smoothing):
    labelled_df = assemble_vector(examples, LAYOUT.features).withColumn(
        "label", col("kind").cast("double")
    )
    expected_df = (
        classification.NaiveBayes(smoothing=smoothing)
        .fit(labelled_df)
        .transform(labelled_df)
    )
    expected_df = expected_df.select(
        "id", expr("string(int(prediction))"), array_max(vector_to_array("probability"))
    )
    scored_df = NaiveBayes.fit(examples, LAYOUT, smoothing).predict(
        examples, probability="probability"
    )
    assert_rows_match(
        scored_df.select("id", "predicted", "probability"), collect_tuples(expected_df)
    )


def test_ties_resolve_to_first_class_in_code_point_order(spark):
    df = table(
        spark, SCHEMA, [(1.0, 1.0, label) for label in ("\U0001f327", "ﬁne")]
    ).selectExpr("*", "1 AS place")
    for model in NaiveBayes.fit(df, LAYOUT), GroupNaiveBayes.fit(df, LAYOUT, ["place"]):
        assert (
            collect_tuples(model.predict(df, probability="p").select("predicted", "p"))
            == [("ﬁne", 0.5)] * 2
        )


def test_predicts_null_for_null_feature_or_empty_training_set(spark, examples):
    null_feature_df = table(spark, SCHEMA, [(None, 1.0, "0")])
    untrained_model = NaiveBayes.fit(examples.limit(0), LAYOUT)
    for model, df in (NaiveBayes.fit(examples, LAYOUT), null_feature_df), (
        untrained_model,
        examples.limit(1),
    ):
        assert collect_tuples(
            model.predict(df, probability="p").select("predicted", "p")
        ) == [(None, None)]


def test_incremental_fit_matches_batch_fit(examples):
    first_batch_filter = "id < 40 AND kind <> '1'"
    second_batch_sums = sum_features_by_class(
        examples.filter(f"NOT ({first_batch_filter})"), LAYOUT
    ).collect()
    incremental_model = NaiveBayes.fit(
        examples.filter(first_batch_filter), LAYOUT
    ).plus(second_batch_sums)
    batch_model = NaiveBayes.fit(examples, LAYOUT)
    assert incremental_model.counts == {
        label: pytest.approx(counts) for label, counts in batch_model.counts.items()
    }


@pytest.mark.usefixtures("table_size")
def test_grouped_model_matches_separate_model_per_group(examples):
    columns = "id", "predicted", "p"
    expected = []
    for group_df in examples.filter("place = 1"), examples.filter("place IS NULL"):
        expected += collect_tuples(
            NaiveBayes.fit(group_df, LAYOUT)
            .predict(group_df, probability="p")
            .select(*columns)
        )
    scored_df = GroupNaiveBayes.fit(examples, LAYOUT, ["place"]).predict(
        examples, probability="p"
    )
    assert_rows_match(scored_df.select(*columns), expected)


def test_rejects_negative_features(spark):
    with pytest.raises(PySparkException, match="not negative"):
        NaiveBayes.fit(
            table(spark, SCHEMA, [(-1.0, 0.0, "x"), (1.0, 0.0, "y")]), LAYOUT
        )


def test_supports_many_classes_with_constant_plan_size(spark):
    def fit_and_predict(n_classes):
        rare_classes_df = spark.range(n_classes).selectExpr(
            "1D", "double(id % 2)", "concat('rare ', id)"
        )
        df = table(spark, SCHEMA, [(0.0, 1.0, "common")] * 5).union(rare_classes_df)
        return NaiveBayes.fit(df, LAYOUT).predict(
            materialize(df.limit(3)), probability="p"
        )

    def count_plan_nodes(df):
        plan = df._jdf.queryExecution().optimizedPlan().toJSON()
        assert "JsonToStructs" not in plan
        return plan.count('"class"')

    few_classes_df = fit_and_predict(2)
    many_classes_df = fit_and_predict(14_000)
    assert [row.predicted for row in many_classes_df.collect()] == ["common"] * 3
    assert count_plan_nodes(few_classes_df) == count_plan_nodes(many_classes_df)
