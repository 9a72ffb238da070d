import statistics
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from skyclass.operators.outliers import (
    SigmaFilter,
    fit_group_sigma_filter,
    fit_sigma_filter,
    fit_until_stable,
    apply_sigma_filter,
)
from tests.support import (
    assert_rows_match,
    make_single_column_df,
    table,
    collect_tuples,
)

SCHEMA = "a double, b double, c double, d double"
COLUMNS = ["a", "b", "c", "d"]

# Mostly small integers, so the generated data covers constant columns, ties and values exactly on a bound.
VALUES = st.sampled_from([0.0] * 12 + [1.0] * 6 + [-1.0, 3.0, 20.0, -500.0])
ROWS = st.lists(st.tuples(VALUES, VALUES, VALUES, VALUES), min_size=12, max_size=60)


def reference_filter_outliers(rows, n_sigma=3.0):
    for i in range(len(COLUMNS)):
        values = [row[i] for row in rows]
        if len(set(values)) > 1:
            mean, max_deviation = statistics.mean(values), n_sigma * statistics.stdev(
                values
            )
            rows = [row for row in rows if abs(row[i] - mean) <= max_deviation + 1e-12]
    return rows


@pytest.fixture
def masked(spark):
    """Return data where row 20, an outlier in both columns, masks row 19's outlier in ``b`` until it is removed."""
    rows = [
        *((i, float(i % 2), float(i % 2)) for i in range(1, 19)),
        (19, 0.0, 10.0),
        (20, 100.0, 100.0),
    ]
    return table(spark, "id int, a double, b double", rows)


@pytest.mark.parametrize(
    ("order", "bounds", "removed"),
    [
        (
            ["a", "b"],
            [-61.331084, 72.231084, -5.708204, 7.708204],
            [(20, 1, "a"), (19, 2, "b")],
        ),
        (["b", "a"], [-60.781414, 72.681414, -1.065283, 2.012652], [(20, 1, "b")]),
    ],
)
def test_columns_are_filtered_sequentially(masked, order, bounds, removed):
    fitted = fit_sigma_filter(masked, order)
    assert [
        bound for step in fitted.steps for bound in (step.lo, step.hi)
    ] == pytest.approx(bounds, abs=1e-6)
    assert_rows_match(fitted.rejected(masked).select("id", "step", "feature"), removed)
    assert fitted.transform(masked).count() == 20 - len(removed)


@pytest.mark.parametrize(
    ("values", "n_kept"),
    [
        pytest.param([0.0] * 17 + [3.0, -3.0], 19, id="exactly on the bounds"),
        pytest.param([0.0] * 9 + [1000.0], 10, id="ten rows hold no outlier"),
        pytest.param([0.0] * 10 + [1000.0], 10, id="eleven rows can"),
        pytest.param([0.1] * 3, 3, id="constant whose mean drifts"),
        pytest.param(
            [1e9 + i % 2 for i in range(30)] + [1e9 + 50],
            30,
            id="huge mean and tiny spread",
        ),
        pytest.param(
            [1e100 * (i % 2) for i in range(30)] + [1e102],
            30,
            id="beyond the range of a float",
        ),
        pytest.param([5.0], 1, id="one row"),
        pytest.param([], 0, id="no rows"),
    ],
)
def test_edge_cases_for_global_and_grouped_filters(spark, values, n_kept):
    df = make_single_column_df(spark, values)
    assert apply_sigma_filter(df, ["x"]).count() == n_kept
    grouped_df = df.selectExpr("x", "int(NULL) AS place")
    assert (
        fit_group_sigma_filter(grouped_df, ["x"], ["place"])
        .transform(grouped_df)
        .count()
        == n_kept
    )


def test_large_mean_is_numerically_stable_over_many_rows(spark):
    df = spark.range(0, 1_000_000, 1, 1).selectExpr(
        "1e12 + 0.25 + id % 3 / 8 AS x", "1 AS place"
    )
    (step,) = fit_sigma_filter(df, ["x"]).steps
    assert step.mean == pytest.approx(1e12 + 0.375, abs=1e-3) and not step.removes
    assert (
        fit_group_sigma_filter(df, ["x"], ["place"]).transform(df).count() == 1_000_000
    )


@pytest.mark.parametrize("value", [inf, nan])
def test_non_finite_value_raises_error_with_column_name(spark, value):
    df = make_single_column_df(spark, [1.0, value])
    with pytest.raises(ValueError, match="Column x"):
        apply_sigma_filter(df, ["x"])
    with pytest.raises(PySparkException, match="Column x"):
        fit_group_sigma_filter(df.selectExpr("x", "1 AS place"), ["x"], ["place"])


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(rows=ROWS, n_sigma=st.sampled_from([1.5, 3.0]))
def test_filter_matches_reference_implementation(spark, rows, n_sigma):
    assert_rows_match(
        apply_sigma_filter(table(spark, SCHEMA, rows), COLUMNS, n_sigma),
        reference_filter_outliers(rows, n_sigma),
    )


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(first=ROWS, second=ROWS)
def test_groups_are_filtered_independently(spark, first, second):
    groups = [[(*row, "first") for row in first], [(*row, None) for row in second]]
    df = table(spark, f"{SCHEMA}, place string", groups[0] + groups[1])
    filtered_df = fit_group_sigma_filter(df, COLUMNS, ["place"]).transform(df)
    assert_rows_match(
        filtered_df.select(*df.columns),
        reference_filter_outliers(groups[0]) + reference_filter_outliers(groups[1]),
    )


def test_iterative_filter_removes_masked_outliers(spark):
    df = make_single_column_df(
        spark, [float(i % 2) for i in range(40)] + [1e2, 1e4, 1e6]
    )
    fitted = fit_until_stable(df, ["x"])
    assert_rows_match(
        fitted.rejected(df).select("x", "step"), [(1e6, 1), (1e4, 2), (1e2, 3)]
    )
    assert apply_sigma_filter(fitted.transform(df), ["x"]).count() == 40


def test_deserialized_bounds_flag_violations_in_new_rows(spark):
    history_df = table(
        spark, "x double, fixed double", [(-1.0, 7.0), (0.0, 7.0), (1.0, 7.0)]
    )
    restored_filter = SigmaFilter.from_json(
        fit_sigma_filter(history_df, ["x", "fixed"]).to_json()
    )
    new_df = table(
        spark,
        "x double, fixed double",
        [(x, 99.0) for x in (3.0, 3.1, -inf, nan, None)],
    )
    alerts = collect_tuples(
        restored_filter.violations(new_df).select("feature", "reading", "bound")
    )
    assert alerts == [("x", 3.1, pytest.approx(3.0)), ("x", -inf, pytest.approx(-3.0))]


@pytest.mark.parametrize("huge", [[1e200], [1e308, -1e308], [1.7e308, 1.7e308]])
def test_extreme_finite_outliers_are_removed_without_affecting_other_groups(
    spark, huge
):
    inliers = [float(i % 10) for i in range(60)]
    values_by_place = {1: inliers + huge, 2: [*inliers, 99.0]}
    df = table(
        spark,
        "place int, x double",
        [(place, x) for place, values in values_by_place.items() for x in values],
    )
    (step,) = fit_sigma_filter(df.filter("place = 1"), ["x"]).steps
    assert (step.mean, step.stddev) == pytest.approx(
        (statistics.mean(values_by_place[1]), statistics.stdev(values_by_place[1]))
    )
    assert_rows_match(
        apply_sigma_filter(df.filter("place = 1"), ["x"]), [(1, x) for x in inliers]
    )
    filtered_df = fit_group_sigma_filter(df, ["x"], ["place"]).transform(df)
    assert_rows_match(filtered_df, [(place, x) for place in (1, 2) for x in inliers])
