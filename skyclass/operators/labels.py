"""Encode class labels as numeric indices. Labels are compared exactly, so case and whitespace are significant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, map_from_arrays

from skyclass.functions.sql import array_literal, quoted
from skyclass.operators.joins import lookup
from skyclass.operators.profiling import class_counts
from skyclass.operators.running import add_running_totals
from skyclass.sources.workspace import materialize


def build_label_index(
    df: DataFrame, target: str, by: Sequence[str] = (), output_col: str = "label"
) -> DataFrame:
    """Index the non-null classes from 0 by descending frequency, breaking ties by code point order."""
    counts_df = class_counts(df.filter(col(quoted(target)).isNotNull()), target, by)
    return build_label_index_from_counts(materialize(counts_df), target, by, output_col)


def build_label_index_from_counts(
    counts_df: DataFrame, target: str, by: Sequence[str] = (), output_col: str = "label"
) -> DataFrame:
    """Build the label index from a materialized DataFrame of per-class counts ``n``."""
    target_col = col(quoted(target))
    ranked_df = add_running_totals(
        counts_df, by, [desc("n"), target_col], {"_rank": lit(1)}
    )
    return ranked_df.select(
        *by, target_col, (col("_rank") - 1).cast("double").alias(output_col)
    )


def index_label(
    df: DataFrame, target: str, by: Sequence[str] = (), output_col: str = "label"
) -> DataFrame:
    """Add each row's label index within its group. Rows with a null class get a null index."""
    return lookup(
        df, build_label_index(df, target, by, output_col), [*by, target], "left"
    )


def class_map(classes: Sequence[str], values: Column) -> Column:
    """Build a map column from each class to the element at the same position in the ``values`` array."""
    return map_from_arrays(array_literal(classes), F.slice(values, 1, len(classes)))
