"""Measure distribution drift between historical and new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from skyclass.functions.numbers import is_finite, normalize_negative_zero
from skyclass.operators.cleaning import cast_to_double
from skyclass.operators.joins import lookup
from skyclass.operators.running import add_running_totals
from skyclass.sources.workspace import materialize

_SIDES = ("history", "new")


def compute_distribution_drift(
    history_df: DataFrame, new_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute both samples' counts, lower medians and ``distance`` per group and ``measurement`` with new values.

    Non-finite values are ignored. The distance is the exact Kolmogorov-Smirnov statistic, the maximum difference
    between the two empirical CDFs, and is null if there is no history. Rows are pre-aggregated to value counts
    before the shuffle, and no group is sorted in a single task.
    """
    group_cols = [*by, "measurement"]
    tagged_history_df, tagged_new_df = (
        cast_to_double(df, columns).select(*by, lit(side).alias("side"), *columns)
        for df, side in zip((history_df, new_df), _SIDES)
    )
    values_df = tagged_history_df.union(tagged_new_df).unpivot(
        [*by, "side"], list(columns), "measurement", "value"
    )
    counts_df = materialize(
        values_df.filter(is_finite("value"))
        .groupBy(*group_cols, expr(normalize_negative_zero("value")).alias("value"))
        .agg(*(count_if(col("side") == side).alias(side) for side in _SIDES))
    )
    sizes_df = materialize(
        counts_df.groupBy(*group_cols)
        .agg(*(F.sum(side).alias(f"n_{side}") for side in _SIDES))
        .filter("n_new > 0")
    )
    cumulative_df = add_running_totals(
        counts_df,
        group_cols,
        ["value"],
        {f"{side}_so_far": col(side) for side in _SIDES},
    )
    median_exprs = (
        f"min(if({s} > 0 AND 2 * {s}_so_far >= n_{s}, value, NULL)) AS median_{s}"
        for s in _SIDES
    )
    distance_sql = "max(abs(try_divide(history_so_far, n_history) - new_so_far / n_new)) AS distance"
    return (
        lookup(cumulative_df, sizes_df, group_cols)
        .groupBy(*group_cols, "n_history", "n_new")
        .agg(*map(expr, [*median_exprs, distance_sql]))
    )
