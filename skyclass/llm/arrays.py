"""Helpers for building expressions over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    inline,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
)

from skyclass.functions.binding import let


def record(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an associative ``combine`` in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(
            transform(steps, lambda step: F.pow(2, step).cast("int")), array, scan_step
        )

    return let(values, scan)


def cumulative_sums(values: Column) -> Column:
    return prefix_scan(values.cast("array<bigint>"), lambda acc, x: acc + x)


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def nest_row_with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and expand the struct expression ``fields`` into columns after it.

    This avoids name collisions with the input columns and stops downstream filters from duplicating the expression.
    """
    return df.select(struct("*").alias("row"), inline(F.array(fields)))
