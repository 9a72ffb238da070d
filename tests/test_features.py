"""Tests for scaling, label indexing, vectors and splits, compared with Spark ML's transformers where possible."""

import hashlib
from math import inf, nan

import pytest
from pyspark.ml import feature
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from skyclass.operators.labels import index_label
from skyclass.operators.profiling import compute_column_stats
from skyclass.operators.scaling import MinMaxScaler, minmax_scale, standard_scale
from skyclass.operators.splitting import split
from skyclass.operators.vectors import (
    assemble_vector,
    minmax_scale_vector,
    unpack_vector,
)
from tests.support import (
    assert_rows_match,
    make_single_column_df,
    table,
    collect_tuples,
)

FEATURES = ["a", "b", "fixed"]


@pytest.fixture
def numbers(spark):
    return spark.range(50).selectExpr(
        "id", "sin(id) * 40 AS a", "int(id * id % 17) AS b", "2.5D AS fixed"
    )


def scale_with_spark_ml(scaler, df):
    vectors_df = feature.VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(
        df
    )
    scaled_df = (
        scaler.setParams(inputCol="raw", outputCol="scaled")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    return [
        (row_id, *values)
        for row_id, values in collect_tuples(
            scaled_df.select("id", vector_to_array("scaled"))
        )
    ]


def test_minmax_scaling_matches_spark_ml(numbers):
    assert_rows_match(
        minmax_scale(numbers, FEATURES),
        scale_with_spark_ml(feature.MinMaxScaler(), numbers),
    )


@pytest.mark.parametrize("center", [False, True])
def test_standard_scaling_matches_spark_ml(numbers, center):
    expected = scale_with_spark_ml(feature.StandardScaler(withMean=center), numbers)
    assert_rows_match(standard_scale(numbers, FEATURES, center), expected)


def test_vector_scaling_matches_column_scaling(numbers):
    scaled_df = minmax_scale_vector(
        assemble_vector(numbers, FEATURES), "features", len(FEATURES)
    ).select("id", "scaled")
    assert_rows_match(
        scaled_df,
        [
            (row_id, values)
            for row_id, *values in collect_tuples(minmax_scale(numbers, FEATURES))
        ],
    )


def test_non_finite_values_scale_to_null_and_do_not_affect_range(spark):
    scaled_df = minmax_scale(
        make_single_column_df(spark, [1.0, 3.0, 2.0, None, nan, inf]), ["x"]
    )
    assert collect_tuples(scaled_df) == [
        (0.0,),
        (1.0,),
        (0.5,),
        (None,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize(
    ("clip", "expected"), [(False, [-0.5, 1.5, None]), (True, [0.0, 1.0, None])]
)
def test_values_outside_fitted_range_are_clipped_only_when_enabled(
    spark, clip, expected
):
    scaler = MinMaxScaler.fit(make_single_column_df(spark, [1.0, 3.0]), ["x"])
    assert [
        x
        for (x,) in collect_tuples(
            scaler.transform(make_single_column_df(spark, [0.0, 4.0, None]), clip=clip)
        )
    ] == expected


@pytest.mark.usefixtures("table_size")
def test_label_indices_match_spark_ml(spark):
    df = table(
        spark, "id int, kind string", enumerate(["b", "a", "z", "z", "", "B", "b "])
    )
    expected_df = (
        feature.StringIndexer(inputCol="kind", outputCol="label").fit(df).transform(df)
    )
    assert_rows_match(index_label(df, "kind"), collect_tuples(expected_df))


def test_null_label_has_null_index(spark):
    df = make_single_column_df(spark, [None, None, "a"], "kind string")
    assert_rows_match(index_label(df, "kind"), [(None, None), (None, None), ("a", 0.0)])


def test_assemble_and_unpack_round_trip(numbers):
    unpacked_df = unpack_vector(
        assemble_vector(numbers, FEATURES).select("id", "features"),
        "features",
        FEATURES,
        digits=None,
    )
    assert collect_tuples(unpacked_df.drop("features")) == collect_tuples(numbers)


def test_unpacking_sparse_vectors_fills_zeros_and_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [(Vectors.sparse(3, {1: 1 / 2048, 2: 3 / 2048}),)], ["v"]
    )
    assert collect_tuples(unpack_vector(df, "v", ["a", "b", "c"]).drop("v")) == [
        (0.0, 0.0004882812, 0.0014648438)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_split_assignment_depends_only_on_key(spark, partitions):
    keys = range(-100, 900)
    train_keys = {
        key
        for key in keys
        if int(hashlib.md5(f"1010:{key}".encode()).hexdigest()[:8], 16) % 10_000 < 8_000
    }
    train_df, test_df = split(
        spark.range(keys.start, keys.stop).repartition(partitions), key="id"
    )
    assert sorted(row.id for row in train_df.collect()) == sorted(train_keys)
    assert sorted(row.id for row in test_df.collect()) == sorted(set(keys) - train_keys)


def test_split_without_key_is_complete_deterministic_and_keeps_duplicates_together(
    spark,
):
    df = spark.range(4000).selectExpr("id % 2000 AS x")
    train, test = (
        [x for (x,) in collect_tuples(split_df)]
        for split_df in split(df, weights=(3, 1))
    )
    assert len(train) + len(test) == 4000 and set(train).isdisjoint(test)
    assert len(train) / 4000 == pytest.approx(0.75, abs=0.03)
    assert_rows_match(
        split(df.repartition(5), weights=(3, 1))[0], [(x,) for x in train]
    )
    assert {x for (x,) in collect_tuples(split(df, weights=(3, 1), seed=1)[0])} != set(
        train
    )


def test_split_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        split(spark.range(1), weights=(-1, 2))


def test_extreme_finite_range_is_scaled_and_profiled_without_overflow(spark):
    df = make_single_column_df(spark, [-1e308, 0.0, 1e308])
    assert_rows_match(minmax_scale(df, ["x"]), [(0.0,), (0.5,), (1.0,)])
    assert_rows_match(standard_scale(df, ["x"]), [(-1.0,), (0.0,), (1.0,)])
    assert_rows_match(
        compute_column_stats(df, ["x"]).select("mean", "stddev"), [(0.0, 1e308)]
    )
