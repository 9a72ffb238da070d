"""Feature scaling. Each scaler is fitted to all columns in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyclass.functions.numbers import (
    ROUND_DIGITS,
    finite_or_null,
    stable_mean,
    min_max_scale_expr,
    round_half_even,
    sample_stddev,
)
from skyclass.functions.sql import double_literal, quoted
from skyclass.layout import SCALED_SUFFIX
from skyclass.operators.cleaning import replace_columns
from skyclass.operators.joins import lookup
from skyclass.sources.workspace import materialize


@dataclass(frozen=True)
class MinMaxScaler:
    """Scale by each column's finite minimum and maximum. Both are ``None`` for a column with no finite values."""

    ranges: dict[str, Sequence[float | None]]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> MinMaxScaler:
        finite_exprs = (finite_or_null(quoted(name)) for name in columns)
        (ranges,) = rows.selectExpr(
            *(f"array(min({x}), max({x}))" for x in finite_exprs)
        ).collect()
        return cls(dict(zip(columns, ranges)))

    @property
    def columns(self) -> list[str]:
        return list(self.ranges)

    def transform(
        self, rows: DataFrame, digits: int | None = ROUND_DIGITS, clip: bool = False
    ) -> DataFrame:
        """Replace each column with ``<column>_s``, mapping the fitted minimum to 0 and the maximum to 1.

        Constant columns map to 0.5 and non-finite values to null. Values outside the fitted range
        fall outside [0, 1] unless ``clip`` is set.
        """
        scaled_exprs = {
            name: round_half_even(
                min_max_scale_expr(
                    quoted(name), double_literal(low), double_literal(high), clip
                ),
                digits,
            )
            for name, (low, high) in self.ranges.items()
        }
        return replace_columns(rows, scaled_exprs, SCALED_SUFFIX)

    def raw_threshold(self, column: str, threshold: float) -> float:
        """Return the largest raw value whose unrounded scaled value is at most ``threshold``, which must be in [0, 1).

        Uses bisection because rounding error in the inverse formula could move a boundary value across the threshold.
        """
        left, right = low, high = self.ranges[column]
        while left < (mid := left / 2 + right / 2) < right:
            if (mid / 2 - low / 2) / (high / 2 - low / 2) <= threshold:
                left = mid
            else:
                right = mid
        return left


def minmax_scale(
    rows: DataFrame, columns: Sequence[str], digits: int | None = ROUND_DIGITS
) -> DataFrame:
    return MinMaxScaler.fit(rows, columns).transform(rows, digits)


def minmax_scale_by_group(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    digits: int | None = ROUND_DIGITS,
) -> DataFrame:
    """Min-max scale each group using its own minimum and maximum."""
    range_exprs = {
        f"_{agg_func}_{i}": f"{agg_func}({finite_or_null(quoted(name))})"
        for i, name in enumerate(columns)
        for agg_func in ("min", "max")
    }
    ranges_df = materialize(
        rows.groupBy(*by).agg(
            *(expr(f"{sql} AS {name}") for name, sql in range_exprs.items())
        )
    )
    scaled_exprs = {
        name: round_half_even(
            min_max_scale_expr(quoted(name), f"_min_{i}", f"_max_{i}"), digits
        )
        for i, name in enumerate(columns)
    }
    return replace_columns(
        lookup(rows, ranges_df, by), scaled_exprs, SCALED_SUFFIX
    ).drop(*range_exprs)


@dataclass(frozen=True)
class StandardScaler:
    """Standardize using the mean and sample standard deviation (0 if constant) of each column's finite values."""

    moments: dict[str, Sequence[float | None]]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> StandardScaler:
        finite_exprs = (finite_or_null(quoted(name)) for name in columns)
        moment_exprs = (
            f"array({stable_mean(x)}, if(min({x}) < max({x}), {sample_stddev(x)}, 0D))"
            for x in finite_exprs
        )
        (moments,) = rows.selectExpr(*moment_exprs).collect()
        return cls(dict(zip(columns, moments)))

    @property
    def columns(self) -> list[str]:
        return list(self.moments)

    def transform(
        self, rows: DataFrame, digits: int | None = ROUND_DIGITS, center: bool = False
    ) -> DataFrame:
        """Replace each column with ``<column>_s``, its value divided by the standard deviation.

        Constant columns map to 0 and non-finite values to null. The mean is subtracted only if ``center`` is set;
        otherwise signs and zeros are preserved.
        """
        scaled_exprs = {}
        for name, (mean, stddev) in self.moments.items():
            x = finite_or_null(quoted(name))
            numerator = f"({x} - {double_literal(mean)})" if center else x
            scaled_exprs[name] = (
                round_half_even(f"{numerator} / {double_literal(stddev)}", digits)
                if stddev
                else f"abs({x}) * 0D"
            )
        return replace_columns(rows, scaled_exprs, SCALED_SUFFIX)


def standard_scale(
    rows: DataFrame,
    columns: Sequence[str],
    center: bool = False,
    digits: int | None = ROUND_DIGITS,
) -> DataFrame:
    return StandardScaler.fit(rows, columns).transform(rows, digits, center)


SCALERS = {"minmax": MinMaxScaler, "standard": StandardScaler}
