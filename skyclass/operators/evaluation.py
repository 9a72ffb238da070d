"""Evaluation metrics for classifier predictions.

Scored rows are aggregated once into confusion matrix *cells*: the row count ``n`` per group, ``actual`` class
and ``predicted`` class. Each report is then a cheap aggregation over those cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from skyclass.functions.sql import quoted
from skyclass.operators.joins import lookup, get_shuffle_partitions
from skyclass.sources.workspace import materialize

CALIBRATION_BINS = 10


def count_confusion_cells(
    scored_df: DataFrame,
    actual_col: str,
    predicted_col: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the confusion matrix cells for one prediction column. Supports streaming DataFrames."""
    label_cols = col(quoted(actual_col)).alias("actual"), col(
        quoted(predicted_col)
    ).alias("predicted")
    return scored_df.groupBy(*by, *label_cols).agg(count("*").alias("n"))


def count_confusion_cells_by_model(
    scored_df: DataFrame,
    actual_col: str,
    model_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the confusion matrix cells for several prediction columns, identified by a new ``model`` column."""
    unpivoted_df = scored_df.unpivot(
        [*by, quoted(actual_col)], list(model_cols), "model", "predicted"
    )
    return count_confusion_cells(unpivoted_df, actual_col, by=[*by, "model"])


def _class_totals(cells_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class totals, counting each cell once for its actual class and once for its predicted class."""
    class_entries = expr(
        "inline(array("
        "struct(actual AS class, n AS support, 0L AS n_predicted, if(actual = predicted, n, 0L) AS n_correct), "
        "struct(predicted AS class, 0L AS support, n AS n_predicted, 0L AS n_correct)))"
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("support", "n_predicted", "n_correct")
    )
    return (
        cells_df.select(*by, class_entries)
        .filter("class IS NOT NULL")
        .groupBy(*by, "class")
        .agg(*sum_exprs)
    )


def class_report(cells_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for every actual or predicted ``class``. Undefined metrics are 0."""
    return _class_totals(cells_df, by).selectExpr(
        "*",
        "coalesce(try_divide(n_correct, n_predicted), 0D) AS class_precision",
        "coalesce(try_divide(n_correct, support), 0D) AS class_recall",
        "coalesce(try_divide(2 * n_correct, support + n_predicted), 0D) AS f1",
    )


def compute_metrics(cells_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``n_correct``, ``accuracy``, support-weighted ``f1`` and ``baseline`` per group.

    The baseline is the accuracy of always predicting the group's majority class.
    """
    metric_exprs = [
        "sum(support) AS n",
        "sum(n_correct) AS n_correct",
        "try_divide(sum(n_correct), sum(support)) AS accuracy",
        "try_divide(sum(support * f1), sum(support)) AS f1",
        "try_divide(max(support), sum(support)) AS baseline",
    ]
    return class_report(cells_df, by).groupBy(*by).agg(*map(expr, metric_exprs))


def build_confusion_matrix(
    cells_df: DataFrame, by: Sequence[str] = (), classes_df: DataFrame | None = None
) -> DataFrame:
    """Zero-fill each group's materialized cells into a square confusion matrix.

    By default the axes cover every actual or predicted class, so the cells sum to the number of scored rows.
    Pass ``classes_df``, with the ``by`` columns and ``class``, to use different axes.
    """
    if classes_df is None:
        classes_df = cells_df.select(
            *by, explode(array("actual", "predicted")).alias("class")
        )
    axis_df = materialize(
        classes_df.filter("class IS NOT NULL")
        .select(*by, "class")
        .distinct()
        .withColumn("n", lit(0))
    )
    # Repartition the matrix rows before the join fans them out. The constant `n` provides a join key even if `by` is empty.
    actual_df = axis_df.withColumnRenamed("class", "actual").repartition(
        get_shuffle_partitions(axis_df), *by, "actual"
    )
    zeros_df = lookup(
        actual_df, axis_df.withColumnRenamed("class", "predicted"), [*by, "n"]
    )
    padded_df = cells_df.filter("predicted IS NOT NULL").unionByName(zeros_df)
    return padded_df.groupBy(*by, "actual", "predicted").agg(F.sum("n").alias("n"))


def explode_class_probabilities(
    scored_df: DataFrame, actual_col: str, model_cols: Sequence[str]
) -> DataFrame:
    """Explode class-to-probability map columns into rows of ``model``, ``actual``, ``class`` and ``probability``."""
    unpivoted_df = scored_df.withColumnRenamed(actual_col, "actual").unpivot(
        "actual", list(model_cols), "model", "probabilities"
    )
    return unpivoted_df.selectExpr(
        "model", "actual", "explode(probabilities) AS (class, probability)"
    )


def compute_calibration(
    scored_df: DataFrame,
    actual_col: str,
    model_cols: Sequence[str],
    bins: int = CALIBRATION_BINS,
) -> DataFrame:
    """Compute the mean predicted probability and observed frequency per ``model``, ``class`` and probability ``bin``.

    Each column in ``model_cols`` maps classes to probabilities. Bin 0 holds the lowest probabilities.
    """
    probabilities_df = explode_class_probabilities(scored_df, actual_col, model_cols)
    return probabilities_df.groupBy(
        "model", "class", expr(f"least(int(probability * {bins:d}), {bins - 1}) AS bin")
    ).agg(
        count("*").alias("n"),
        avg("probability").alias("mean_probability"),
        expr("avg(int(actual = class)) AS observed_share"),
    )


def compare_model_pairs(
    scored_df: DataFrame,
    model_col: str,
    case_col: str,
    actual_col: str,
    predicted_col: str,
) -> DataFrame:
    """Compare each pair of models on the cases they both scored. Expects one row per model and case.

    To avoid generating pairs for every case, cases are first aggregated by prediction pattern. Only the
    distinct patterns, whose number does not grow with the number of cases, are exploded into pairs.
    """
    prediction = struct(
        col(model_col).alias("model"),
        col(predicted_col).alias("predicted"),
        (col(predicted_col) == col(actual_col)).alias("is_right"),
    )
    patterns_df = (
        scored_df.groupBy(case_col)
        .agg(sort_array(collect_list(prediction)).alias("answers"))
        .groupBy("answers")
        .agg(count("*").alias("n"))
    )
    pairs_df = patterns_df.selectExpr(
        "n", "answers", "posexplode(answers) AS (position, a)"
    ).selectExpr(
        "n",
        "a",
        "explode(slice(answers, position + 2, size(answers) - position - 1)) AS b",
    )
    conditions = {
        "n_cases": "true",
        "both_right": "a.is_right AND b.is_right",
        "only_a": "a.is_right AND NOT b.is_right",
        "only_b": "NOT a.is_right AND b.is_right",
        "neither": "NOT a.is_right AND NOT b.is_right",
        "n_agree": "a.predicted = b.predicted",
    }
    return pairs_df.groupBy(
        col("a.model").alias(f"{model_col}_a"), col("b.model").alias(f"{model_col}_b")
    ).agg(
        *(
            expr(f"sum(if({condition}, n, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )
