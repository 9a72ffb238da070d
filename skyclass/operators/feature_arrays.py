"""Statistics, sigma filtering and scaling for feature arrays whose length varies between groups.

All arrays within a group have the same length. Statistics are aggregated by group and position, so only partial
aggregates are shuffled, and are joined back to the rows as one array per group. Rows are never padded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    posexplode,
    size,
    sort_array,
    struct,
)

from skyclass.functions.numbers import min_max_scale_expr
from skyclass.functions.sql import quoted
from skyclass.operators.joins import join_null_safe, lookup
from skyclass.operators.outliers import LOOKAHEAD, N_SIGMA, aggregate_bounds
from skyclass.sources.workspace import materialize


def aggregate_by_position(
    rows: DataFrame, array_sql: str, by: Sequence[str], out: str, **aggs: Column
) -> DataFrame:
    """Return one row per group, with an array ``out`` holding ``aggs`` (aggregates of ``value``) for each position."""
    values_df = rows.select(
        *map(quoted, by), posexplode(expr(array_sql)).alias("position", "value")
    )
    stats_df = values_df.groupBy(*map(quoted, by), "position").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    sorted_stats = sort_array(collect_list(struct("position", *aggs)))
    return stats_df.groupBy(*map(quoted, by)).agg(sorted_stats.alias(out))


@dataclass(frozen=True)
class ArraySigmaFilter:
    """A per-group sequential sigma filter. ``steps`` is a materialized DataFrame with each group's ``_bounds``."""

    by: Sequence[str]
    features: str
    steps: DataFrame

    @classmethod
    def fit(
        cls, rows: DataFrame, features: str, by: Sequence[str], n_sigma: float = N_SIGMA
    ) -> ArraySigmaFilter:
        """Fit the filter to materialized rows of finite numbers. Groups share each pass but advance independently.

        Each pass computes bounds for a group's next few features and finalizes them up to and including the first that
        removes rows. If none does, the group's lookahead doubles. The number of passes is therefore driven by the
        group with the most features that remove rows.
        """
        widths_df = rows.groupBy(*map(quoted, by)).agg(
            F.max(size(quoted(features))).alias("_width")
        )
        empty_bounds = "cast(array() AS array<struct<position: int, lo: double, hi: double, removes: boolean>>)"
        steps_df = materialize(
            widths_df.selectExpr(
                "*", f"{empty_bounds} AS _bounds", f"{LOOKAHEAD} AS _ahead"
            )
        )
        lo, hi = aggregate_bounds("value", features, n_sigma)
        has_outliers = (F.min("value") < lo) | (F.max("value") > hi)
        next_features = f"slice({quoted(features)}, size(_bounds) + 1, _ahead)"
        first_outlier_pos = "nullif(int(array_position(_measured.removes, true)), 0)"
        state_updates = {
            "_bounds": expr(
                f"concat(_bounds, coalesce(slice(_measured, 1, coalesce({first_outlier_pos}, _ahead)), array()))"
            ),
            "_ahead": expr(
                f"if({first_outlier_pos} IS NULL, least(2 * _ahead, _width), {LOOKAHEAD})"
            ),
        }
        while not (pending_df := steps_df.filter("size(_bounds) < _width")).isEmpty():
            inliers_df = lookup(rows, pending_df, by).filter(_within_bounds(features))
            bounds_df = aggregate_by_position(
                inliers_df,
                next_features,
                by,
                "_measured",
                lo=lo,
                hi=hi,
                removes=has_outliers,
            )
            # Mark groups with no remaining rows as finished.
            width = expr("if(_measured IS NULL, size(_bounds), _width)")
            joined_df = join_null_safe(steps_df, bounds_df, by, "left").withColumns(
                {**state_updates, "_width": width}
            )
            steps_df = materialize(joined_df.drop("_measured"))
        return cls(by, features, steps_df.drop("_width", "_ahead"))

    def mark(self, rows: DataFrame, out: str) -> DataFrame:
        """Add a boolean column ``out`` that is true for rows that pass the filter."""
        return (
            lookup(rows, self.steps, self.by)
            .withColumn(out, expr(_within_bounds(self.features)))
            .drop("_bounds")
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.mark(rows, "_kept").filter("_kept").drop("_kept")

    def bounds(self) -> DataFrame:
        """Return ``lo``, ``hi`` and whether the step ``removes`` rows, per group and ``position``."""
        steps_df = self.steps.select(
            *map(quoted, self.by), posexplode("_bounds").alias("position", "step")
        )
        return steps_df.select(
            *map(quoted, self.by), "position", "step.lo", "step.hi", "step.removes"
        )


def _within_bounds(features: str) -> str:
    return f"size(filter(_bounds, (step, i) -> {quoted(features)}[i] NOT BETWEEN step.lo AND step.hi)) = 0"


def minmax_scale_arrays(rows: DataFrame, features: str, by: Sequence[str]) -> DataFrame:
    """Min-max scale each array position by its range within the row's group, without rounding."""
    ranges_df = materialize(
        aggregate_by_position(
            rows,
            quoted(features),
            by,
            "_ranges",
            low=F.min("value"),
            high=F.max("value"),
        )
    )
    scaled_sql = f"zip_with({quoted(features)}, _ranges, (x, own) -> {min_max_scale_expr('x', 'own.low', 'own.high')})"
    return (
        lookup(rows, ranges_df, by)
        .withColumn(features, expr(scaled_sql))
        .drop("_ranges")
    )
