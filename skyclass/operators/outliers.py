"""Sequential sigma filtering for outlier removal.

Columns are filtered one at a time, keeping the rows within ``n_sigma`` sample standard deviations of the mean,
both computed *over the rows that passed the previous columns*. Column order therefore matters, and each column
that removes rows forces another pass for the next one. Call these functions on a staged table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from skyclass.functions.numbers import (
    LARGE_VALUE_THRESHOLD,
    is_finite,
    stable_mean,
    sample_stddev,
)
from skyclass.functions.sql import all_of, double_literal, quoted
from skyclass.operators.joins import lookup
from skyclass.sources.workspace import materialize

Number = float | Column

N_SIGMA = 3.0

# Number of columns aggregated per pass. If a column removes no rows, the next column's statistics remain valid.
LOOKAHEAD = 2

# Floating-point means vary slightly with summation order, so widen the bounds to keep values exactly on a bound.
_BOUNDS_TOLERANCE_FACTOR = 1 + 1e-13


@dataclass(frozen=True)
class SigmaStep:
    """One filter step on one column. ``removes`` is true if any of its ``n_in`` input rows were out of bounds."""

    feature: str
    n_in: int
    mean: float | None
    stddev: float | None = None
    lo: float | None = None
    hi: float | None = None
    removes: bool = False

    @classmethod
    def from_stats(cls, feature: str, stats: Row, n_sigma: float) -> SigmaStep:
        if stats.n < 2:
            return cls(feature, stats.n, stats.mean)
        if stats.smallest == stats.largest:
            return cls(
                feature, stats.n, stats.smallest, 0.0, stats.smallest, stats.smallest
            )
        if not (math.isfinite(stats.smallest) and math.isfinite(stats.largest)):
            raise ValueError(_non_finite_message(feature))
        lo, hi = _compute_bounds(stats.mean, stats.stddev, n_sigma)
        return cls(
            feature,
            stats.n,
            stats.mean,
            stats.stddev,
            lo,
            hi,
            stats.smallest < lo or stats.largest > hi,
        )

    @property
    def within(self) -> str:
        return f"{quoted(self.feature)} BETWEEN {double_literal(self.lo)} AND {double_literal(self.hi)}"

    @property
    def violation(self) -> str:
        """SQL expression for a struct of the feature's ``reading`` and the violated ``bound``; null if none is violated."""
        value = f"double({quoted(self.feature)})"
        lo = double_literal(self.lo)
        hi = double_literal(self.hi)
        violation_struct = (
            f"named_struct('reading', {value}, 'bound', if({value} < {lo}, {lo}, {hi}))"
        )
        return f"CASE WHEN NOT isnan({value}) AND NOT ({self.within}) THEN {violation_struct} END"


@dataclass(frozen=True)
class SigmaFilter:
    """A fitted sigma filter, whose steps define predicates on the data it was fitted to."""

    n_sigma: float = N_SIGMA
    steps: tuple[SigmaStep, ...] = ()

    @property
    def keeps(self) -> str:
        """SQL predicate for the retained rows. Multiple steps on the same column are merged into one range."""
        ranges: dict[str, tuple[float, float]] = {}
        for step in self.steps:
            if step.removes:
                lo, hi = ranges.get(step.feature, (step.lo, step.hi))
                ranges[step.feature] = max(lo, step.lo), min(hi, step.hi)
        return all_of(
            f"{quoted(name)} BETWEEN {double_literal(lo)} AND {double_literal(hi)}"
            for name, (lo, hi) in ranges.items()
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.keeps)

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the 1-based ``step`` and the ``feature`` that rejected each row. Both are null for retained rows."""
        when_clauses = [
            f"WHEN NOT ({s.within}) THEN {step_number}"
            for step_number, s in enumerate(self.steps, 1)
            if s.removes
        ]
        step_expr = (
            f"CASE {' '.join(when_clauses)} END" if when_clauses else "int(NULL)"
        )
        features = lit([s.feature for s in self.steps])
        return rows.withColumn("step", expr(step_expr)).withColumn(
            "feature", get(features, col("step") - 1)
        )

    def rejected(self, rows: DataFrame) -> DataFrame:
        """Return the rejected rows with their ``step``, ``feature``, ``reading`` and violated ``bound``."""
        first_violation = (
            f"coalesce({', '.join(step.violation for step in self.steps)})"
        )
        return self.mark(rows.filter(f"NOT ({self.keeps})")).selectExpr(
            "*", f"inline(array({first_violation}))"
        )

    def violations(self, rows: DataFrame) -> DataFrame:
        """Validate new data, returning one row per ``feature`` whose ``reading`` violates a ``bound``.

        Null and NaN are never violations, and features that were constant during fitting are not checked.
        """
        checks = [
            struct(
                lit(step.feature).alias("feature"),
                when(lit(bool(step.stddev)), expr(step.violation)).alias("_crossed"),
            )
            for step in self.steps
        ]
        violations_df = rows.select("*", inline(array(*checks))).filter(
            "_crossed IS NOT NULL"
        )
        return violations_df.select(*map(quoted, rows.columns), "feature", "_crossed.*")

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> SigmaFilter:
        return cls(data["n_sigma"], tuple(SigmaStep(**step) for step in data["steps"]))


def apply_sigma_filter(
    rows: DataFrame, columns: Sequence[str], n_sigma: float = N_SIGMA
) -> DataFrame:
    """Remove outliers one column at a time. The columns must contain only finite numbers."""
    return fit_sigma_filter(rows, columns, n_sigma).transform(rows)


def fit_sigma_filter(
    rows: DataFrame, columns: Sequence[str], n_sigma: float = N_SIGMA
) -> SigmaFilter:
    return fit_sigma_filters(rows, columns, [n_sigma])[0]


def fit_sigma_filters(
    rows: DataFrame, columns: Sequence[str], n_sigmas: Sequence[float]
) -> list[SigmaFilter]:
    """Fit an independent filter for each value in ``n_sigmas``, sharing the passes over the data."""
    return _fit_filters(rows, n_sigmas, lambda steps: columns[len(steps) :])


def fit_until_stable(
    rows: DataFrame, columns: Sequence[str], n_sigma: float = N_SIGMA
) -> SigmaFilter:
    """Cycle through the columns until convergence, when every column has been checked since the last removal."""

    def get_pending_columns(steps: Sequence[SigmaStep]) -> list[str]:
        last_removal = max(
            (step_number for step_number, step in enumerate(steps, 1) if step.removes),
            default=0,
        )
        return [
            columns[i % len(columns)]
            for i in range(len(steps), last_removal + len(columns))
        ]

    return _fit_filters(rows, [n_sigma], get_pending_columns)[0]


def _fit_filters(
    rows: DataFrame,
    n_sigmas: Sequence[float],
    get_pending_columns: Callable[[Sequence[SigmaStep]], Sequence[str]],
) -> list[SigmaFilter]:
    """Fit one filter per value in ``n_sigmas``, iterating until no filter has pending columns.

    A pass that encounters a very large value is rerun with slower, overflow-safe aggregates.
    """
    filters, overflow_safe = [SigmaFilter(n_sigma) for n_sigma in n_sigmas], False
    while True:
        pending = {
            i: get_pending_columns(f.steps)[:LOOKAHEAD]
            for i, f in enumerate(filters)
            if get_pending_columns(f.steps)
        }
        if not pending:
            return filters
        flagged_df = rows.selectExpr(
            "*", *(f"{filters[i].keeps} AS _alive_{i}" for i in pending)
        )
        stats_exprs = (
            ", ".join(
                _column_stats_expr(name, f"_alive_{i}", overflow_safe) for name in names
            )
            for i, names in pending.items()
        )
        (stats_by_filter,) = flagged_df.selectExpr(
            *(f"array({exprs})" for exprs in stats_exprs)
        ).collect()
        extremes = (
            x
            for stats in chain(*stats_by_filter)
            if stats.n
            for x in (stats.smallest, stats.largest)
        )
        overflow_safe = not overflow_safe and any(
            abs(x) >= LARGE_VALUE_THRESHOLD for x in extremes
        )
        if overflow_safe:
            continue
        for (i, names), stats in zip(pending.items(), stats_by_filter):
            filters[i] = _advance_filter(filters[i], names, stats)


def _advance_filter(
    sigma_filter: SigmaFilter, columns: Sequence[str], column_stats: Sequence[Row]
) -> SigmaFilter:
    """Append steps, stopping after the first that removes rows because it invalidates later columns' statistics."""
    steps = list(sigma_filter.steps)
    for name, stats in zip(columns, column_stats):
        steps.append(SigmaStep.from_stats(name, stats, sigma_filter.n_sigma))
        if steps[-1].removes:
            break
    return SigmaFilter(sigma_filter.n_sigma, tuple(steps))


def _column_stats_expr(column: str, keep_condition: str, overflow_safe: bool) -> str:
    x = f"if({keep_condition}, double({quoted(column)}), NULL)"
    return (
        f"struct(count({x}) AS n, {stable_mean(x, overflow_safe)} AS mean, {sample_stddev(x, overflow_safe)} AS stddev, "
        f"min({x}) AS smallest, max({x}) AS largest)"
    )


def _compute_bounds(
    mean: Number, stddev: Number, n_sigma: float
) -> tuple[Number, Number]:
    """Return the lower and upper bounds.

    Halving the operands keeps a representable bound finite even if its distance from the mean would overflow.
    """
    half_margin = stddev * (n_sigma * _BOUNDS_TOLERANCE_FACTOR / 2)
    return (mean / 2 - half_margin) * 2, (mean / 2 + half_margin) * 2


def aggregate_bounds(x: str, name: str, n_sigma: float) -> tuple[Column, Column]:
    """Return aggregates for the lower and upper bounds of the double expression ``x``. ``name`` is used in errors."""
    is_constant = expr(f"min({x}) = max({x})")
    min_value = expr(f"min({x})")
    all_finite = expr(is_finite(f"max(abs({x}))"))
    stddev = when(all_finite, expr(sample_stddev(x))).otherwise(
        raise_error(_non_finite_message(name))
    )
    lo, hi = _compute_bounds(expr(stable_mean(x)), stddev, n_sigma)
    return when(is_constant, min_value).otherwise(lo), when(
        is_constant, min_value
    ).otherwise(hi)


def _non_finite_message(column: str) -> str:
    return f"Column {column} has no finite deviation: it holds NaN or an infinity"


@dataclass(frozen=True)
class GroupSigmaFilter:
    """A sigma filter fitted per group. ``bounds`` is a materialized DataFrame with one row per group."""

    by: tuple[str, ...]
    columns: tuple[str, ...]
    bounds: DataFrame

    @property
    def limits(self) -> list[str]:
        return [
            f"_{side}_{i}" for i in range(len(self.columns)) for side in ("lo", "hi")
        ]

    @property
    def keeps(self) -> str:
        """SQL predicate for the retained rows. Requires the columns added by ``with_bounds``."""
        return all_of(
            f"{quoted(name)} BETWEEN _lo_{i} AND _hi_{i}"
            for i, name in enumerate(self.columns)
        )

    def with_bounds(self, rows: DataFrame) -> DataFrame:
        return lookup(rows, self.bounds, self.by, "left")

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.with_bounds(rows).filter(self.keeps).drop(*self.limits)


def fit_group_sigma_filter(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str], n_sigma: float = N_SIGMA
) -> GroupSigmaFilter:
    """Fit a sigma filter for all groups at once.

    Only partial aggregates are shuffled, not the rows, so even a very large group is spread across all tasks.
    """
    group_filter, retained_df, prior_bound_cols = None, rows, []
    for i, name in enumerate(columns):
        lo, hi = aggregate_bounds(f"double({quoted(name)})", name, n_sigma)
        bounds_df = retained_df.groupBy(*by).agg(
            *(
                expr(f"any_value({bound_col}) AS {bound_col}")
                for bound_col in prior_bound_cols
            ),
            lo.alias(f"_lo_{i}"),
            hi.alias(f"_hi_{i}"),
        )
        group_filter = GroupSigmaFilter(
            tuple(by), tuple(columns[: i + 1]), materialize(bounds_df)
        )
        if i + 1 < len(columns):
            retained_df, prior_bound_cols = (
                group_filter.with_bounds(rows).filter(group_filter.keeps),
                group_filter.limits,
            )
    return group_filter
