"""Find the exact best Gini split for each feature over all its distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, posexplode

from skyclass.functions.sql import quoted
from skyclass.layout import FeatureLayout
from skyclass.operators.joins import lookup
from skyclass.operators.profiling import class_counts
from skyclass.operators.running import add_running_totals
from skyclass.operators.vectors import feature_array
from skyclass.sources.workspace import materialize


def find_best_splits(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return the ``threshold`` with the highest ``gain`` per non-constant feature. Ties go to the lowest threshold.

    The impurity of each side depends only on its row count and its sum of squared class counts. When the
    threshold moves past a value, the change in both sums depends only on the running counts of the classes at that
    value. Two running totals over the value counts therefore avoid a count per threshold and class.
    """
    exploded_features = posexplode(feature_array(layout.features)).alias(
        "position", "value"
    )
    values_df = df.select(col(quoted(layout.target)).alias("class"), exploded_features)
    counts_df = materialize(class_counts(values_df, "class", by=["position", "value"]))
    class_sizes = (
        counts_df.filter("position = 0")
        .groupBy("class")
        .agg(F.sum("n").alias("class_size"))
    )
    n_rows, sum_squares = class_sizes.selectExpr(
        "sum(class_size)", f"sum({_cast_to_wide_type('class_size')} * class_size)"
    ).first()
    n_rows = n_rows or 0
    sum_squares = _cast_to_wide_type(f"'{sum_squares or 0}'")

    deltas_df = _compute_split_deltas(counts_df, class_sizes)
    best_splits_df = _select_best_thresholds(deltas_df, n_rows, sum_squares)
    # Safe to broadcast: `best_splits_df` has one row per feature regardless of data size.
    above_split_df = (
        deltas_df.select("position", "value")
        .join(broadcast(best_splits_df), "position")
        .filter("value > below")
    )
    return (
        above_split_df.groupBy(*best_splits_df.columns)
        .agg(F.min("value").alias("above"))
        .select(
            lit(list(layout.features))[col("position")].alias("feature"),
            expr("below / 2 + above / 2 AS threshold"),
            expr(
                f"greatest((purity - double({sum_squares}) / (n_left + n_right)) / {n_rows}, 0D) AS gain"
            ),
            "n_left",
            "n_right",
        )
    )


def _cast_to_wide_type(value_sql: str) -> str:
    """Cast to ``decimal(38, 0)``: squares and cubes of row counts overflow 64 bits, and ties must be detected exactly."""
    return f"cast({value_sql} AS decimal(38, 0))"


def _compute_split_deltas(counts_df: DataFrame, class_sizes: DataFrame) -> DataFrame:
    """Compute, per feature and value, the row count ``n`` and how moving those rows left changes each side's sum of squares."""
    cumulative_df = add_running_totals(
        counts_df, ["position", "class"], ["value"], {"class_left": col("n")}
    )
    return materialize(
        lookup(cumulative_df, class_sizes, ["class"])
        .groupBy("position", "value")
        .agg(
            F.sum("n").alias("n"),
            expr(
                f"sum({_cast_to_wide_type('n')} * (2 * class_left - n)) AS left_gains"
            ),
            expr(
                f"sum({_cast_to_wide_type('n')} * (2 * (class_size - class_left) + n)) AS right_loses"
            ),
        )
    )


def _select_best_thresholds(
    deltas_df: DataFrame, n_rows: int, sum_squares: str
) -> DataFrame:
    """Select the split with the highest ``purity`` per feature, along with the value just ``below`` it.

    Purity is each side's sum of squared class counts divided by its row count, summed over both sides.
    """
    running_totals = {
        "n_left": col("n"),
        "left_squares": col("left_gains"),
        "lost": col("right_loses"),
    }
    purity_sql = f"double(left_squares * n_right + ({sum_squares} - lost) * n_left) / (double(n_left) * n_right)"
    return (
        add_running_totals(deltas_df, ["position"], ["value"], running_totals)
        .withColumn("n_right", lit(n_rows) - col("n_left"))
        .filter("n_right > 0")
        .groupBy("position")
        .agg(
            expr(
                f"min(struct(-({purity_sql}) AS cost, value, n_left, n_right)) AS best"
            )
        )
        .selectExpr(
            "position",
            "-best.cost AS purity",
            "best.value AS below",
            "best.n_left",
            "best.n_right",
        )
    )
