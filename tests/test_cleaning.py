from datetime import UTC, date, datetime
from math import inf, nan

import pytest

from skyclass.layout import FeatureLayout
from skyclass.operators.cleaning import (
    date_to_month,
    deduplicate,
    drop_missing,
    filter_range,
    move_column_last,
)
from skyclass.operators.profiling import null_counts
from skyclass.plans.preparation import clean, prepare_holdout, prepare_data
from tests.support import (
    assert_rows_match,
    make_single_column_df,
    table,
    collect_tuples,
)


@pytest.fixture
def dirty(spark):
    rows = [
        (date(2020, 1, 5), 0.0, 10.0, "c"),
        (date(2021, 1, 9), 0.0, 10.0, "c"),
        (date(2020, 2, 1), 4.0, -2.0, "b"),
        (date(2020, 2, 1), 4.0, -2.0, "b"),
        (date(2020, 3, 1), None, 5.0, "b"),
        (date(2020, 4, 1), nan, 6.0, "c"),
        (date(2020, 5, 1), 1.0, 7.0, None),
        (None, 2.0, 8.0, "a"),
        (date(2020, 7, 1), 8.0, 4.0, "b"),
        (date(2020, 12, 1), 2.0, 22.0, "a"),
    ]
    return date_to_month(
        table(spark, "date date, x1 double, x2 double, kind string", rows)
    )


def test_month_replaces_date_column(dirty):
    assert dirty.dtypes == [
        ("month", "int"),
        ("x1", "double"),
        ("x2", "double"),
        ("kind", "string"),
    ]


def test_invalid_date_string_yields_null_month(spark):
    df = make_single_column_df(
        spark, ["nope", "2020-03-04", "2020-02-30"], "date string"
    )
    assert collect_tuples(date_to_month(df)) == [(None,), (3,), (None,)]


def test_timestamp_month_uses_utc(spark):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    assert collect_tuples(
        date_to_month(make_single_column_df(spark, timestamps, "date timestamp"))
    ) == [(1,), (12,)]


def test_different_dates_with_same_month_can_be_duplicates(dirty):
    assert deduplicate(dirty).count() == 8


def test_deduplicates_nulls_nans_and_signed_zeros(spark):
    df = table(
        spark, "id int, x double", enumerate([None, None, nan, nan, -0.0, 0.0, 0.0])
    )
    assert_rows_match(
        deduplicate(df, "id", copies="n"), [(0, None, 2), (2, nan, 2), (4, 0.0, 3)]
    )


def test_carry_columns_come_from_retained_row_even_if_null(spark):
    df = table(
        spark,
        "id int, place string, x int",
        [(2, "late", 7), (1, None, 7), (3, "only", 8)],
    )
    assert_rows_match(
        deduplicate(df, "id", carry=["place"]), [(1, None, 7), (3, "only", 8)]
    )
    with pytest.raises(ValueError, match="need a key"):
        deduplicate(df, carry=["place"])


def test_nan_is_not_counted_as_null_but_is_dropped(dirty):
    deduplicated_df = deduplicate(dirty)
    assert collect_tuples(null_counts(deduplicated_df)) == [(8, 1, 1, 0, 1)]
    assert drop_missing(deduplicated_df).count() == 4


def test_drop_missing_keeps_infinities_and_empty_strings(spark):
    rows = [(inf, "a"), (1.0, "")]
    assert_rows_match(drop_missing(table(spark, "x double, kind string", rows)), rows)


def test_filter_range_bounds_are_inclusive(spark):
    df = make_single_column_df(spark, [-3.0, 3.0, 3.0000001, None, nan, -inf])
    assert_rows_match(filter_range(df, "x", -3, 3), [(-3.0,), (3.0,)])


def test_move_column_last(dirty):
    assert move_column_last(dirty, "month").columns == ["x1", "x2", "kind", "month"]


def test_layout_infers_last_column_as_label(dirty):
    assert FeatureLayout.infer(dirty, key="x1") == FeatureLayout(
        ("month", "x2"), "kind", "x1"
    )


def test_layout_rejects_non_numeric_or_missing_features(dirty):
    with pytest.raises(ValueError, match="not: kind"):
        FeatureLayout.infer(move_column_last(dirty, "x1"))
    with pytest.raises(ValueError, match="at least one feature"):
        FeatureLayout.infer(dirty.select("kind"))


def test_prepare_data_converts_dirty_rows_to_feature_vectors(dirty):
    prepared_df = prepare_data(dirty, FeatureLayout.infer(dirty)).table()
    assert prepared_df.columns == [
        "month_s",
        "x1_s",
        "x2_s",
        "kind",
        "label",
        "features",
    ]
    expected = [
        (0.0, 0.0, 0.5, "c", 2.0),
        (0.0909090909, 0.5, 0.0, "b", 0.0),
        (0.5454545455, 1.0, 0.25, "b", 0.0),
        (1.0, 0.25, 1.0, "a", 1.0),
    ]
    rows = sorted(prepared_df.collect())
    assert [row[:5] for row in rows] == expected
    assert [tuple(row.features) for row in rows] == [row[:3] for row in expected]


def test_cleaning_reports_null_and_class_counts(dirty):
    reports = clean(dirty, FeatureLayout.infer(dirty)).reports()
    assert collect_tuples(reports["reports/null_counts"]) == [(8, 1, 1, 0, 1)]
    assert_rows_match(
        reports["reports/class_counts"],
        [("a", 1, 1, 0.0), ("b", 2, 2, 0.0), ("c", 1, 1, 0.0)],
    )


def test_fit_on_train_prevents_test_data_leakage(spark):
    layout = FeatureLayout(("x",), "kind", "id")
    df = spark.range(200).selectExpr("id", "double(id) AS x", "'a' AS kind")
    baseline = prepare_holdout(df, layout, fit_on="train")
    test_ids = ", ".join(str(row.id) for row in baseline.test.collect())
    perturbed = prepare_holdout(
        df.selectExpr("id", f"if(id IN ({test_ids}), x + 1e6, x) AS x", "kind"),
        layout,
        fit_on="train",
    )
    assert perturbed.prepared.scaler == baseline.prepared.scaler
    assert_rows_match(perturbed.train, collect_tuples(baseline.train))
    assert [row.x_s for row in perturbed.test.collect()] == [
        1.0
    ] * baseline.test.count()


def test_rejects_invalid_fit_on_value(dirty):
    with pytest.raises(ValueError, match="fit_on"):
        prepare_holdout(dirty, FeatureLayout.infer(dirty), fit_on="test")
