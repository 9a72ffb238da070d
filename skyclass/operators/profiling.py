"""Data profiling: previews, null counts, class distributions and column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from skyclass.functions.numbers import finite_or_null, stable_mean, sample_stddev
from skyclass.functions.sql import quoted
from skyclass.operators.joins import lookup
from skyclass.sources.workspace import materialize

PREVIEW_ROWS = 40


def preview(
    df: DataFrame, n: int = PREVIEW_ROWS, order_by: str | None = None
) -> DataFrame:
    """Return the first ``n`` rows. The result is deterministic only with ``order_by``."""
    return (df.orderBy(quoted(order_by)) if order_by else df).limit(n)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return a single row with ``n_rows`` and a ``<column>_nulls`` count per column. NaN does not count as null."""
    return df.selectExpr("count(*) AS n_rows", *null_count_exprs(columns or df.columns))


def null_count_exprs(columns: Sequence[str]) -> list[str]:
    return [
        f"count_if({quoted(name)} IS NULL) AS {quoted(name + '_nulls')}"
        for name in columns
    ]


def class_counts(df: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each class."""
    return df.groupBy(*by, quoted(target)).agg(count("*").alias("n"))


def compute_class_retention(
    df: DataFrame, target: str, keep_condition: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return per-class row counts before and after filtering by ``keep_condition``, and the fraction removed."""
    return (
        df.groupBy(*by, quoted(target))
        .agg(
            count("*").alias("n_before"),
            expr(f"count_if({keep_condition})").alias("n_after"),
        )
        .withColumn("removed_share", expr("(n_before - n_after) / n_before"))
    )


def profile_classes(
    df: DataFrame, target: str, by: str, columns: Sequence[str]
) -> DataFrame:
    """Return the row count, share of the group and ``<column>_mean`` for each class within each ``by`` group."""
    means = {
        f"{name}_mean": avg(quoted(name)).alias(f"{name}_mean") for name in columns
    }
    class_stats_df = materialize(
        df.groupBy(by, quoted(target)).agg(count("*").alias("n"), *means.values())
    )
    totals_df = class_stats_df.groupBy(by).agg(F.sum("n").alias("_total"))
    return lookup(class_stats_df, totals_df, [by]).selectExpr(
        by, quoted(target), "n", "n / _total AS share", *map(quoted, means)
    )


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into one row per value, with the column's ``position`` and the ``value`` as a double."""
    values = ", ".join(f"double({quoted(name)})" for name in columns)
    return df.selectExpr(f"posexplode(array({values})) AS (position, value)")


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-column null and non-finite counts, and the mean, sample standard deviation and range of finite values.

    The columns are unpivoted first, so the aggregation stays small however wide the table is.
    """
    spark = df.sparkSession
    # An uncounted null placeholder row per column keeps every column in the report when the input is empty.
    placeholders_df = spark.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS position", "false AS counted"
    )
    values_df = unpivot_columns(df, columns).selectExpr(
        "*", f"{finite_or_null('value')} AS x", "true AS counted"
    )
    stats_exprs = [
        "count_if(counted AND value IS NULL) AS n_null",
        "count(value) - count(x) AS n_non_finite",
        "count(x) AS n_values",
        f"if(min(x) = max(x), min(x), {stable_mean('x')}) AS mean",
        f"if(min(x) = max(x) AND count(x) > 1, 0D, {sample_stddev('x')}) AS stddev",
        "min(x) AS min_value",
        "max(x) AS max_value",
    ]
    return (
        values_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(*map(expr, stats_exprs))
        .select(lit(list(columns))[col("position")].alias("column_name"), "*")
        .drop("position")
    )
