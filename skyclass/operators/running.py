"""Compute running totals without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id

from skyclass.operators.joins import lookup
from skyclass.sources.workspace import is_small, materialize


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: dict[str, Column],
) -> DataFrame:
    """Add the per-group cumulative sum of each expression, including the current row, to a materialized DataFrame.

    A small input uses a single window. A large one is range-partitioned by group and sort order: each
    partition is summed in its own task and then offset by the totals of the preceding partitions.
    """
    if is_small(df):
        running_window = (
            Window.partitionBy(*by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
        )

    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *by,
            "_range",
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: coalesce(f"_before_{name}", lit(0)) + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    result_df = lookup(
        partitioned_df, materialize(offsets_df), [*by, "_range"]
    ).withColumns(running_totals)
    return result_df.drop("_range", *(f"_before_{name}" for name in totals))
