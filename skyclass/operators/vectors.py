"""Convert between numeric columns and vectors. Vectors may be arrays or Spark ML vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

from skyclass.functions.numbers import (
    ROUND_DIGITS,
    is_finite,
    min_max_scale_expr,
    round_half_even,
)
from skyclass.functions.sql import double_literal, quoted


def feature_array(columns: Sequence[str]) -> Column:
    """Combine the columns, in order, into an ``array<double>``."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def assemble_vector(
    df: DataFrame, columns: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble the columns, in order, into a new Spark ML vector column. They must not contain nulls."""
    metadata = {"ml_attr": {"num_attrs": len(columns)}}
    return df.select(
        "*",
        array_to_vector(feature_array(columns)).alias(output_col, metadata=metadata),
    )


def _vector_as_array(df: DataFrame, column: str) -> DataFrame:
    is_vector = isinstance(df.schema[column].dataType, VectorUDT)
    return df.withColumn(column, vector_to_array(column)) if is_vector else df


def unpack_vector(
    df: DataFrame,
    column: str,
    output_cols: Sequence[str],
    digits: int | None = ROUND_DIGITS,
) -> DataFrame:
    """Add the vector's elements as ``output_cols``. All are null if the vector's length does not match."""
    size_matches = f"array_size({quoted(column)}) = {len(output_cols)}"
    element_exprs = (
        f"CASE WHEN {size_matches} THEN {round_half_even(f'double({quoted(column)}[{i}])', digits)} END AS {quoted(name)}"
        for i, name in enumerate(output_cols)
    )
    return _vector_as_array(df, column).selectExpr("*", *element_exprs)


def filter_valid_vectors(df: DataFrame, column: str, size: int) -> DataFrame:
    """Keep the rows whose vector has exactly ``size`` elements, all finite."""
    vector = quoted(column)
    return _vector_as_array(df, column).filter(
        f"array_size({vector}) = {size} AND forall({vector}, x -> {is_finite('x')})"
    )


def minmax_scale_vector(
    df: DataFrame,
    column: str,
    size: int,
    output_col: str = "scaled",
    digits: int | None = ROUND_DIGITS,
) -> DataFrame:
    """Keep the rows with a valid vector of ``size`` elements and add an element-wise min-max scaled copy."""
    valid_df = filter_valid_vectors(df, column, size)
    ranges = (
        valid_df.select(posexplode(column))
        .groupBy("pos")
        .agg(F.min("col").alias("low"), F.max("col").alias("high"))
        .collect()
    )
    mins = f"array({', '.join(double_literal(row.low) for row in sorted(ranges)) or double_literal(None)})"
    maxs = f"array({', '.join(double_literal(row.high) for row in sorted(ranges)) or double_literal(None)})"
    scaled_expr = round_half_even(
        min_max_scale_expr("x", f"{mins}[i]", f"{maxs}[i]"), digits
    )
    return valid_df.withColumn(
        output_col, expr(f"transform({quoted(column)}, (x, i) -> {scaled_expr})")
    )
