"""Preprocess a raw labelled table: deduplicate, drop incomplete rows, remove outliers, then scale.

The raw table is read and shuffled once, for deduplication, and the result is materialized. Every later
step is a filter or a projection on that result, fitted in a pass that reads only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyclass.functions.sql import quoted
from skyclass.layout import FeatureLayout
from skyclass.operators.cleaning import deduplicate, is_complete, move_column_last
from skyclass.operators.joins import lookup
from skyclass.operators.labels import build_label_index_from_counts
from skyclass.operators.outliers import N_SIGMA, SigmaFilter, fit_sigma_filter
from skyclass.operators.profiling import (
    compute_class_retention,
    null_count_exprs,
    null_counts,
)
from skyclass.operators.scaling import MinMaxScaler
from skyclass.operators.splitting import (
    SEED,
    SPLIT_WEIGHTS,
    split_train_test,
    with_bucket,
)
from skyclass.operators.vectors import assemble_vector
from skyclass.sources.workspace import materialize

IS_COMPLETE = "_complete"


@dataclass(frozen=True)
class DistinctRows:
    """A materialized, deduplicated table. ``everything`` includes incomplete rows, flagged by ``IS_COMPLETE``."""

    layout: FeatureLayout
    everything: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        layout: FeatureLayout,
        group_cols: Sequence[str] = (),
        carry: Sequence[str] = (),
        seed: int | None = None,
    ) -> DistinctRows:
        """Deduplicate within each ``group_cols`` group. If ``seed`` is given, also assign train/test split buckets."""
        deduplicated_df = deduplicate(
            df.selectExpr(*map(quoted, [*group_cols, *carry, *layout.columns])),
            layout.key,
            carry,
        )
        if seed is not None:
            # Spark ML sampling depends on row order, so sort to make the tree models reproducible.
            sort_cols = [layout.key] if layout.key else layout.content
            deduplicated_df = with_bucket(
                deduplicated_df, layout.key, seed
            ).sortWithinPartitions(*map(quoted, sort_cols))
        return cls(
            layout,
            materialize(
                deduplicated_df.selectExpr(
                    "*", f"coalesce({is_complete(layout)}, false) AS {IS_COMPLETE}"
                )
            ),
        )

    @cached_property
    def complete(self) -> DataFrame:
        """The rows with a class label and finite feature values."""
        return self.everything.filter(IS_COMPLETE).drop(IS_COMPLETE)

    def null_report(self) -> DataFrame:
        return null_counts(self.everything, self.layout.content)

    def without_outliers(self, n_sigma: float = N_SIGMA) -> CleanedData:
        return CleanedData(
            self, fit_sigma_filter(self.complete, self.layout.features, n_sigma)
        )


@dataclass(frozen=True)
class ClassSummary:
    """Materialized per-class statistics from a single pass: null counts, row counts and inlier feature ranges."""

    layout: FeatureLayout
    classes: DataFrame

    @classmethod
    def of(cls, distinct: DistinctRows, outlier_filter: SigmaFilter) -> ClassSummary:
        layout = distinct.layout
        inlier_exprs = [
            f"if(_kept, double({quoted(name)}), NULL)" for name in layout.features
        ]
        agg_exprs = [
            "count(*) AS n_rows",
            *null_count_exprs(layout.content),
            f"count_if({IS_COMPLETE}) AS n_before",
            "count_if(_kept) AS n_after",
            *(
                f"{agg_func}({expr}) AS _{agg_func}_{i}"
                for i, expr in enumerate(inlier_exprs)
                for agg_func in ("min", "max")
            ),
        ]
        flagged_df = distinct.everything.selectExpr(
            "*", f"{IS_COMPLETE} AND {outlier_filter.keeps} AS _kept"
        )
        return cls(
            layout,
            materialize(
                flagged_df.groupBy(quoted(layout.target)).agg(*map(F.expr, agg_exprs))
            ),
        )

    def reports(self) -> dict[str, DataFrame]:
        count_cols = [
            "n_rows",
            *(quoted(f"{name}_nulls") for name in self.layout.content),
        ]
        null_counts_df = self.classes.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols)
        )
        class_counts_df = self.classes.filter("n_before > 0").selectExpr(
            quoted(self.layout.target),
            "n_before",
            "n_after",
            "(n_before - n_after) / n_before AS removed_share",
        )
        return {
            "reports/null_counts": null_counts_df,
            "reports/class_counts": class_counts_df,
        }

    def scaler(self) -> MinMaxScaler:
        range_exprs = (
            f"array(min(_min_{i}), max(_max_{i}))"
            for i in range(len(self.layout.features))
        )
        return MinMaxScaler(
            dict(
                zip(
                    self.layout.features,
                    self.classes.selectExpr(*range_exprs).collect()[0],
                )
            )
        )

    def labels(self) -> DataFrame:
        inlier_counts_df = self.classes.filter("n_after > 0").selectExpr(
            quoted(self.layout.target), "n_after AS n"
        )
        return build_label_index_from_counts(inlier_counts_df, self.layout.target)


@dataclass(frozen=True)
class CleanedData:
    """Deduplicated rows and the outlier filter fitted on them."""

    distinct: DistinctRows
    outliers: SigmaFilter

    @property
    def layout(self) -> FeatureLayout:
        return self.distinct.layout

    @cached_property
    def rows(self) -> DataFrame:
        """The deduplicated, complete rows with outliers removed."""
        return self.outliers.transform(self.distinct.complete)

    @cached_property
    def summary(self) -> ClassSummary:
        return ClassSummary.of(self.distinct, self.outliers)

    def class_report(self) -> DataFrame:
        return compute_class_retention(
            self.distinct.complete, self.layout.target, self.outliers.keeps
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return the cleaning reports, keyed by output table name."""
        return self.summary.reports()

    def scaled(self) -> PreparedData:
        return PreparedData(self, MinMaxScaler.fit(self.rows, self.layout.features))


def clean(
    df: DataFrame,
    layout: FeatureLayout,
    n_sigma: float = N_SIGMA,
    seed: int | None = None,
) -> CleanedData:
    """Remove duplicates, incomplete rows and outliers."""
    return DistinctRows.of(df, layout, seed=seed).without_outliers(n_sigma)


@dataclass(frozen=True)
class PreparedData:
    """Cleaned rows and the scaler fitted on them."""

    cleaned: CleanedData
    scaler: MinMaxScaler

    @property
    def layout(self) -> FeatureLayout:
        return self.cleaned.layout.scaled

    @cached_property
    def rows(self) -> DataFrame:
        """The scaled, unrounded rows used as model input."""
        return self.scaler.transform(self.cleaned.rows, digits=None)

    def table(self) -> DataFrame:
        """Build the output table: rounded features, the class, its ``label`` index and the ``features`` vector."""
        cleaned_df = self.cleaned.rows.selectExpr(
            *map(quoted, self.cleaned.layout.columns)
        )
        labelled_df = lookup(
            cleaned_df, self.cleaned.summary.labels(), [self.layout.target]
        )
        return assemble_vector(
            move_column_last(self.scaler.transform(labelled_df), "label"),
            self.layout.features,
        )


def prepare_data(
    df: DataFrame,
    layout: FeatureLayout,
    n_sigma: float = N_SIGMA,
    seed: int | None = None,
) -> PreparedData:
    """Clean a table and min-max scale its features over the remaining rows."""
    return clean(df, layout, n_sigma, seed).scaled()


@dataclass(frozen=True)
class Holdout:
    """Scaled training and test sets."""

    prepared: PreparedData
    train: DataFrame
    test: DataFrame

    @property
    def layout(self) -> FeatureLayout:
        return self.prepared.layout


def prepare_holdout(
    df: DataFrame,
    layout: FeatureLayout,
    fit_on: str = "all",
    n_sigma: float = N_SIGMA,
    weights: tuple[float, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> Holdout:
    """Preprocess a table and split it into training and test sets.

    With ``fit_on="all"``, outlier bounds and scaling ranges are fitted on all rows, and outliers are also
    removed from the test set, which inflates the scores. With ``"train"``, they are fitted on the training
    set only; the test set keeps its outliers and is clipped to [0, 1].
    """
    if fit_on == "all":
        prepared = prepare_data(df, layout, n_sigma, seed)
        return Holdout(prepared, *split_train_test(prepared.rows, weights))
    if fit_on != "train":
        raise ValueError(f"fit_on is 'all' or 'train', not {fit_on!r}")
    distinct = DistinctRows.of(df, layout, seed=seed)
    train_df, _ = split_train_test(distinct.everything, weights)
    _, test_df = split_train_test(distinct.complete, weights)
    prepared = DistinctRows(layout, train_df).without_outliers(n_sigma).scaled()
    return Holdout(
        prepared,
        prepared.rows,
        prepared.scaler.transform(test_df, digits=None, clip=True),
    )
