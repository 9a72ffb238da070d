"""Transform columns and remove duplicate, incomplete and out-of-range rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from skyclass.functions.dates import extract_month
from skyclass.functions.numbers import is_finite
from skyclass.functions.sql import all_of, quoted
from skyclass.layout import ArrayFeatureLayout, FeatureLayout, get_feature_columns


def replace_columns(
    df: DataFrame, expressions: dict[str, str], suffix: str = ""
) -> DataFrame:
    """Replace each column in ``expressions`` with its SQL expression and append ``suffix`` to its name."""
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name + suffix)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )


def date_to_month(df: DataFrame, column: str = "date", out: str = "month") -> DataFrame:
    """Replace a date column with its month, preserving column order. Weather depends on the season, not the year."""
    month_sql = extract_month(quoted(column), df.schema[column].dataType)
    return replace_columns(df, {column: month_sql}).withColumnRenamed(column, out)


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return replace_columns(df, {name: f"double({quoted(name)})" for name in columns})


def move_column_last(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(*map(quoted, [*get_feature_columns(df, [column]), column]))


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of the columns. Infinities and empty strings do not count as missing."""
    return df.na.drop("any", subset=[quoted(name) for name in columns or df.columns])


def has_finite_features(layout: FeatureLayout) -> str:
    """Return a SQL predicate that checks that every feature is a finite number."""
    if isinstance(layout, ArrayFeatureLayout):
        return f"forall({layout.vector}, x -> {is_finite('x')})"
    return all_of(is_finite(quoted(name)) for name in layout.features)


def is_complete(layout: FeatureLayout) -> str:
    """Return a SQL predicate for valid training rows: finite features and a non-null label."""
    return f"{has_finite_features(layout)} AND {quoted(layout.target)} IS NOT NULL"


def filter_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows where ``low <= column <= high``. Null and NaN values are dropped."""
    return df.filter(col(quoted(column)).between(low, high))


def deduplicate(
    df: DataFrame,
    key: str | None = None,
    carry: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Deduplicate on all columns except ``key`` and ``carry``, keeping the row with the smallest key.

    Null equals null, NaN equals NaN and -0 equals 0. ``copies`` names an optional column for each group's row count.
    Partial aggregation merges duplicates before the shuffle, so heavily duplicated rows do not cause partition skew.
    """
    if carry and not key:
        raise ValueError(
            "Carried columns need a key that says which copy they come from"
        )
    agg_exprs = [F.min(quoted(key)).alias(key)] if key else []
    agg_exprs += [min_by(quoted(name), quoted(key)).alias(name) for name in carry]
    count_cols = [copies] if copies else []
    agg_exprs += [count("*").alias(name) for name in count_cols]
    if not agg_exprs:
        return df.distinct()
    deduplicated_df = df.groupBy(
        *map(quoted, get_feature_columns(df, [key, *carry]))
    ).agg(*agg_exprs)
    return deduplicated_df.select(*map(quoted, [*df.columns, *count_cols]))
