"""Impute missing measurements with exact group medians, falling back through a hierarchy of groupings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    when,
)

from skyclass.functions.numbers import finite_or_null, is_finite
from skyclass.functions.sql import all_of, quoted
from skyclass.operators.cleaning import cast_to_double
from skyclass.operators.joins import lookup
from skyclass.operators.ranking import medians, value_counts
from skyclass.parallel import run_concurrently
from skyclass.sources.workspace import materialize


def fill_with_medians(
    rows: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Sequence[Column]],
    filled_col: str = "filled",
) -> DataFrame:
    """Replace null, NaN and infinite values with a group median of the column's finite values, keeping all rows.

    Each level is a list of grouping expressions; an empty level means the whole table. A missing value is imputed
    from the first level at which its group has finite values, and stays null if there is none. A row skips a level
    if any of its grouping expressions is null. The ``filled_col`` column lists the columns imputed in each row.

    Complete rows pass through without a shuffle, and only groups with missing values are sorted.
    """
    rows = cast_to_double(rows, columns)
    is_complete = coalesce(
        expr(all_of(is_finite(quoted(name)) for name in columns)), lit(False)
    )
    incomplete_df = materialize(rows.filter(~is_complete))
    level_keys = [
        {f"_key_{n}_{i}": key for i, key in enumerate(level or [lit(True)])}
        for n, level in enumerate(levels)
    ]
    median_jobs = {
        f"_medians_{n}": partial(
            _compute_group_medians, rows, incomplete_df, columns, key
        )
        for n, key in enumerate(level_keys)
    }
    median_dfs = run_concurrently(rows.sparkSession, median_jobs)

    joined_df = incomplete_df
    for key, (name, median_df) in zip(level_keys, median_dfs.items()):
        joined_df = lookup(
            joined_df.withColumns(key),
            median_df.withColumnRenamed("medians", name),
            list(key),
            "left",
        )
    finite_values = {name: expr(finite_or_null(quoted(name))) for name in columns}
    imputed_values = {
        name: coalesce(
            finite_values[name], *(col(median_col)[i] for median_col in median_dfs)
        )
        for i, name in enumerate(columns)
    }
    imputed_names = array(
        *(
            when(finite_values[name].isNull() & imputed_values[name].isNotNull(), name)
            for name in columns
        )
    )
    imputed_df = joined_df.withColumns(
        {**imputed_values, filled_col: array_compact(imputed_names)}
    )
    complete_df = rows.filter(is_complete).withColumn(
        filled_col, array().cast("array<string>")
    )
    return complete_df.unionByName(imputed_df.select(*map(quoted, complete_df.columns)))


def _compute_group_medians(
    rows: DataFrame, gaps: DataFrame, columns: Sequence[str], key: dict[str, Column]
) -> DataFrame:
    """Return a materialized DataFrame with a ``medians`` array per group. Medians not needed for imputation are null."""

    def unpivot(df: DataFrame) -> DataFrame:
        values = posexplode(
            array(*(expr(finite_or_null(quoted(name))) for name in columns))
        )
        return (
            df.withColumns(key)
            .dropna(subset=list(key))
            .select(*key, values.alias("column", "value"))
        )

    group_cols = [*key, "column"]
    required_groups_df = materialize(
        unpivot(gaps).filter("value IS NULL").select(*group_cols).distinct()
    )
    counts_df = materialize(
        lookup(
            value_counts(unpivot(rows).filter("value IS NOT NULL"), group_cols),
            required_groups_df,
            group_cols,
            "semi",
        )
    )
    median_array = array(
        *(F.max(when(col("column") == i, col("median"))) for i in range(len(columns)))
    )
    return materialize(
        medians(counts_df, group_cols).groupBy(*key).agg(median_array.alias("medians"))
    )
