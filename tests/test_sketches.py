"""Tests that approximate quantiles and distinct counts stay within their error bounds."""

from math import nan

import numpy as np
import pytest

from skyclass.jobs import profiles
from skyclass.jobs.weather import FEATURES, load_history
from skyclass.operators.sketches import estimate_distinct, estimate_quantile_cuts
from tests.support import run_sql, table, collect_tuples


def assert_cuts_match_quantiles(cuts, values, n_bins):
    values = np.sort(values)
    assert [(row.cut_no, row.n_values) for row in cuts] == [
        (cut_no, len(values)) for cut_no in range(1, n_bins)
    ]
    for row in cuts:
        lower_rank, upper_rank = (
            np.searchsorted(values, row.cut, side) / len(values)
            for side in ("left", "right")
        )
        assert lower_rank < upper_rank, "a cut is a value that occurs"
        assert lower_rank - 0.001 <= row.cut_no / n_bins <= upper_rank + 0.001


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_feature_bins(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cuts = sorted(profiles.approx_feature_bins(spark, data_dir).collect())
    history_pdf = load_history(spark, data_dir).toPandas()
    for feature in FEATURES:
        feature_cuts = [row for row in cuts if row.feature == feature]
        values = history_pdf[feature].to_numpy(float)
        if np.isfinite(values).any():
            assert_cuts_match_quantiles(feature_cuts, values[np.isfinite(values)], 32)
        else:
            assert feature_cuts == []


def test_quantile_cuts_beyond_sketch_capacity(spark):
    n = 2_000_000
    cuts_df = estimate_quantile_cuts(spark.range(0, n, 1, 40), ["id"], 8)
    assert_cuts_match_quantiles(sorted(cuts_df.collect()), np.arange(n), 8)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_distinct_rows_per_location(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    distinct_key = "(month(obs_date), precip, temp_max, temp_min, wind, weather)"
    counts_sql = f"SELECT location_id, count(*), count(DISTINCT {distinct_key}) FROM observations GROUP BY location_id"
    _, exact_counts = run_sql(data_dir, counts_sql)
    actual = {
        location: counts
        for location, *counts in collect_tuples(
            profiles.approx_distinct_rows(spark, data_dir)
        )
    }
    assert actual == {
        location: [n, pytest.approx(n_distinct, rel=0.03, abs=2)]
        for location, n, n_distinct in exact_counts
    }


def test_distinct_estimate_handles_nulls_nan_and_signed_zero(spark):
    rows = [
        (1.0, None),
        (None, 1.0),
        (None, None),
        (None, None),
        (nan, 0.0),
        (nan, -0.0),
    ]
    assert collect_tuples(
        estimate_distinct(table(spark, "a double, b double", rows), ["a", "b"])
    ) == [(6, 4)]


def test_distinct_estimate_beyond_sketch_capacity(spark):
    df = spark.range(3_000_000).selectExpr("id % 1000000 AS x")
    assert estimate_distinct(df, ["x"]).first().n_distinct == pytest.approx(
        1_000_000, rel=0.03
    )
