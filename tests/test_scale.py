"""Scalability tests: scan pushdown, broadcast joins and data skew handling."""

import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from skyclass.functions.numbers import round_half_even, round_half_even_column
from skyclass.jobs import (
    bayes,
    cleaning,
    features,
    forecasts,
    locations,
    profiles,
    trees,
    uploads,
)
from skyclass.layout import FeatureLayout
from skyclass.operators.classifiers import (
    CLASSIFIER_KINDS,
    fit_classifier,
    add_prediction_columns,
)
from skyclass.operators.evaluation import build_confusion_matrix
from skyclass.operators.joins import lookup
from skyclass.operators.running import add_running_totals
from skyclass.sources import workspace
from skyclass.sources.workspace import materialize
from tests.support import assert_rows_match, get_executed_plan, table, collect_tuples

SINGLE_FEATURE_LAYOUT = FeatureLayout(("x",), "kind")


@pytest.fixture
def cluster_like(spark, monkeypatch):
    """Return a session with broadcast joins and partition coalescing disabled, to simulate large tables."""
    monkeypatch.setattr(workspace, "SMALL_TABLE_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def make_examples(spark, n_classes=3):
    """Return 3,000 labelled rows in one partition. Each class covers a contiguous range of ``x``."""
    return spark.range(0, 3000, 1, 1).selectExpr(
        "sqrt(id) AS x", f"string(id * {n_classes} div 3000) AS kind"
    )


def get_lambda_bodies(df):
    """Return the lambda bodies in the optimised plan, concatenated into one string."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    bodies = []
    for match in re.finditer(r"lambdafunction(?=\()", plan):
        depths = accumulate(
            {"(": 1, ")": -1}.get(char, 0) for char in plan[match.end() :]
        )
        bodies.append(plan[match.end() :][: list(depths).index(0)])
    return " ".join(bodies)


def make_skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.usefixtures("table_size")
@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_matches_every_row_once(spark, how):
    facts = {None: "none", 0: "hot", 4: "cold", 5: "unused"}
    joined_df = lookup(
        make_skewed_df(spark),
        materialize(table(spark, "key bigint, fact string", facts.items())),
        ["key"],
        how,
    )
    expected = [
        (i, key, facts.get(key))
        for i, key in collect_tuples(make_skewed_df(spark))
        if how == "left" or key in facts
    ]
    assert_rows_match(
        joined_df, [row[:2] for row in expected] if how == "semi" else expected
    )


def test_lookup_broadcasts_small_table_without_shuffle(spark):
    plan = get_executed_plan(
        lookup(make_skewed_df(spark), materialize(spark.range(5).toDF("key")), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lookup_salts_hot_keys_for_large_table(cluster_like):
    skewed_df = make_skewed_df(cluster_like)
    joined_df = lookup(
        skewed_df, materialize(skewed_df.select("key").distinct()), ["key"]
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    partition_sizes = Counter(collect_tuples(joined_df.select(spark_partition_id())))
    assert (
        partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 30_000 / 5
    )


def test_running_totals_for_skewed_group_are_distributed_and_exact(cluster_like):
    df = materialize(
        cluster_like.range(9000).selectExpr(
            "id", "nullif(id % 9 div 8, 0) AS key", "id % 5 AS n"
        )
    )
    totals_df = add_running_totals(df, ["key"], ["id"], {"total": col("n")})
    expected = []
    for key in None, 1:
        group_rows = sorted(row for row in collect_tuples(df) if row[1] == key)
        expected += [
            (*row, total)
            for row, total in zip(group_rows, accumulate(n for _, _, n in group_rows))
        ]
    assert_rows_match(totals_df, expected)
    assert (
        max(Counter(collect_tuples(totals_df.select(spark_partition_id()))).values())
        < 9000 * 2 / 3
    )


def test_large_confusion_matrix_is_built_in_parallel(cluster_like):
    counts_df = materialize(
        cluster_like.range(300).selectExpr(
            "'one' AS provider", "id AS actual", "0L AS predicted", "1L AS n"
        )
    )
    matrix_df = build_confusion_matrix(counts_df, ["provider"])
    assert not any(
        term in get_executed_plan(matrix_df)
        for term in ("collect_", "Cartesian", "NestedLoop", "SinglePartition")
    )
    assert collect_tuples(matrix_df.agg(count("*"), F.sum("n"))) == [(300 * 300, 300)]


def test_salt_count_scales_with_shuffle_partitions(cluster_like):
    cluster_like.conf.set("spark.sql.shuffle.partitions", 400)
    df = cluster_like.range(0, 30_000, 1, 2).selectExpr("id", "0L AS key")
    joined_df = lookup(
        df, materialize(cluster_like.range(0, 2, 1, 1).toDF("key")), ["key"]
    )
    assert len(set(collect_tuples(joined_df.select(spark_partition_id())))) > 390


def test_predicate_pushdown_and_column_pruning(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(cleaning.range_filter(session, odd_dir))
    assert "GreaterThanOrEqual(temp_max,-10.0), LessThanOrEqual(temp_max,35.0)" in plan
    assert "station_id" not in plan and "Exchange" not in plan
    assert "ReadSchema: struct<obs_id:bigint,weather:string>" in get_executed_plan(
        features.index_labels(session, odd_dir)
    )


def test_preview_avoids_global_sort(spark, odd_dir):
    plan = get_executed_plan(profiles.preview_rows(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_deduplication_uses_one_shuffle_with_partial_aggregation(spark, odd_dir):
    plan = get_executed_plan(cleaning.distinct_monthly_rows(spark, odd_dir))
    assert plan.count("Exchange") == 1 and "partial_min" in plan


@pytest.mark.parametrize(
    "job",
    [
        features.minmax_scale,
        bayes.naive_bayes_predictions,
        trees.random_forest_predictions,
        cleaning.outlier_rows,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(spark, odd_dir, job):
    plan = get_executed_plan(job(spark, odd_dir))
    assert not any(term in plan for term in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize(
    "job",
    [
        uploads.csv_infer_types,
        locations.naive_bayes_per_location,
        forecasts.confusion_matrix,
        forecasts.paired_model_comparison,
    ],
)
def test_jobs_avoid_cross_joins_and_windows(spark, odd_dir, job):
    plan = get_executed_plan(job(spark, odd_dir))
    assert not any(
        term in plan
        for term in ("CartesianProduct", "NestedLoop", "Window", "SinglePartition")
    )


@pytest.mark.parametrize("kind", CLASSIFIER_KINDS)
def test_prediction_columns_evaluate_model_once_per_row_not_per_class(spark, kind):
    model = fit_classifier(make_examples(spark), SINGLE_FEATURE_LAYOUT, kind)
    lambda_bodies = get_lambda_bodies(
        add_prediction_columns(model, make_examples(spark), ["2", "0", "1"])
    )
    assert lambda_bodies and not any(
        term in lambda_bodies for term in ("UDF", "aggregate(")
    )


def test_fast_rounding_is_bit_identical_to_reference(spark):
    ties = "(id + 0.5D) / 1e10D, (id * 9999991 + 0.5D) / 1e10D"
    edge_cases = "double(NULL), double('nan'), double('inf'), -0.0D, -1e-12D, 1e300D"
    values_df = spark.range(-20_000, 20_000).selectExpr(
        f"explode(array(sin(id), id / 7D, {ties}, {edge_cases})) AS x"
    )
    assert (
        values_df.filter(
            f"NOT (string({round_half_even_column('x')}) <=> string({round_half_even('x')}))"
        ).count()
        == 0
    )


def test_posterior_normalizer_is_computed_once_per_row(spark):
    model = fit_classifier(make_examples(spark), SINGLE_FEATURE_LAYOUT, "naive_bayes")
    lambda_bodies = get_lambda_bodies(model.probabilities(make_examples(spark)))
    assert "EXP(" in lambda_bodies and "aggregate(" not in lambda_bodies


@pytest.mark.parametrize("kind", ["decision_tree", "random_forest"])
def test_trees_train_on_all_rows_with_bounded_partition_size(spark, monkeypatch, kind):
    original_fit, partition_sizes = Estimator.fit, []

    def spy_fit(estimator, df):
        partition_sizes.append(
            sorted(Counter(collect_tuples(df.select(spark_partition_id()))).values())
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    train_df = make_examples(spark)
    original_conf = spark.conf.getAll
    baseline_model = fit_classifier(train_df, SINGLE_FEATURE_LAYOUT, kind)
    monkeypatch.setattr("skyclass.operators.trees.MAX_TASK_ROWS", 140, raising=False)
    first_model, second_model = (
        fit_classifier(train_df, SINGLE_FEATURE_LAYOUT, kind) for _ in range(2)
    )
    assert (
        partition_sizes == [[3000], [60, *[140] * 21], [60, *[140] * 21]]
        and spark.conf.getAll == original_conf
    )
    assert (
        first_model.nodes == second_model.nodes
        and first_model.predict(train_df).filter("predicted = kind").count() > 2900
    )
    assert kind == "random_forest" or first_model.nodes == baseline_model.nodes


@pytest.mark.parametrize("n_classes", [3, 150])
def test_naive_bayes_computes_each_feature_once_per_row(spark, n_classes):
    train_df = make_examples(spark, n_classes)
    model = fit_classifier(train_df, SINGLE_FEATURE_LAYOUT, "naive_bayes")
    assert "SQRT" not in get_lambda_bodies(
        model.raw_scores(train_df).select("raw_scores")
    )
