"""Preprocessing and experiments that treat each group as an independent dataset.

All groups are processed together: each statistic is a single aggregation joined back to the input.
The number of Spark jobs does not depend on the number of groups, and no task holds a large group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from skyclass.functions.numbers import ROUND_DIGITS
from skyclass.layout import FeatureLayout
from skyclass.operators import evaluation
from skyclass.operators.bayes import GroupNaiveBayes
from skyclass.operators.classifiers import CLASSIFIER_KINDS, NAIVE_BAYES
from skyclass.operators.group_trees import GroupTrees
from skyclass.operators.joins import join_null_safe
from skyclass.operators.outliers import N_SIGMA, fit_group_sigma_filter
from skyclass.operators.scaling import minmax_scale_by_group
from skyclass.operators.splitting import SEED, is_training, split_train_test
from skyclass.parallel import run_concurrently
from skyclass.plans.experiment import build_metrics_report
from skyclass.plans.preparation import DistinctRows
from skyclass.sources.workspace import materialize


def clean_groups(
    df: DataFrame,
    layout: FeatureLayout,
    group_cols: Sequence[str],
    n_sigma: float = N_SIGMA,
    seed: int | None = None,
) -> DataFrame:
    """Remove duplicates, incomplete rows and outliers within each group."""
    complete_df = DistinctRows.of(df, layout, group_cols, seed=seed).complete
    return fit_group_sigma_filter(
        complete_df, layout.features, group_cols, n_sigma
    ).transform(complete_df)


def prepare_groups(
    df: DataFrame,
    layout: FeatureLayout,
    group_cols: Sequence[str],
    seed: int | None = None,
    digits: int | None = ROUND_DIGITS,
) -> DataFrame:
    """Clean each group and min-max scale it using its own feature ranges."""
    return minmax_scale_by_group(
        clean_groups(df, layout, group_cols, seed=seed),
        layout.features,
        group_cols,
        digits,
    )


@dataclass(frozen=True)
class GroupExperiment:
    """Per-group experiment results.

    ``sizes`` holds each group's ``n_train``. ``cells`` holds the materialized test-set confusion matrix
    cells per group and model.
    """

    by: Sequence[str]
    sizes: DataFrame
    cells: DataFrame

    def per_model(self, df: DataFrame) -> DataFrame:
        return df.withColumn("model", explode(lit(list(CLASSIFIER_KINDS))))

    def scores(self) -> DataFrame:
        """Return one row per group and model with ``n_train``, ``n_test``, ``accuracy`` and weighted ``f1``."""
        join_keys = [*self.by, "model"]
        group_models_df = self.per_model(self.sizes)
        return build_metrics_report(
            join_null_safe(
                group_models_df,
                evaluation.compute_metrics(self.cells, join_keys),
                join_keys,
                "left",
            ),
            join_keys,
        )

    def confusion_matrices(self) -> DataFrame:
        return evaluation.build_confusion_matrix(self.cells, [*self.by, "model"])


def run_group_experiment(
    df: DataFrame, layout: FeatureLayout, group_cols: Sequence[str], seed: int = SEED
) -> GroupExperiment:
    """Clean and scale each group, then train and evaluate its decision tree, random forest and naive Bayes models."""
    return evaluate_groups(
        materialize(prepare_groups(df, layout, group_cols, seed, digits=None)),
        layout.scaled,
        group_cols,
        seed,
    )


def evaluate_groups(
    prepared_df: DataFrame,
    layout: FeatureLayout,
    group_cols: Sequence[str],
    seed: int = SEED,
) -> GroupExperiment:
    """Train and evaluate each group's models. The input must be materialized, scaled and assigned to split buckets."""
    train_df, test_df = split_train_test(prepared_df)
    count_exprs = (
        f"count_if({is_training()}) AS n_train",
        f"count_if(NOT {is_training()}) AS n_test",
    )
    sizes_df = materialize(
        prepared_df.groupBy(*group_cols).agg(*map(expr, count_exprs))
    )
    train_sizes_df, test_sizes_df = (
        sizes_df.selectExpr(*group_cols, f"{name} AS n")
        for name in ("n_train", "n_test")
    )
    models = run_concurrently(
        prepared_df.sparkSession,
        {
            "trees": lambda: GroupTrees.fit(
                train_df, layout, group_cols, seed=seed, sizes=train_sizes_df
            ),
            "bayes": lambda: GroupNaiveBayes.fit(train_df, layout, group_cols),
        },
    )
    predictions_df = models["trees"].predict(
        models["bayes"].predict(test_df, out=NAIVE_BAYES), sizes=test_sizes_df
    )
    cells_df = evaluation.count_confusion_cells_by_model(
        predictions_df, layout.target, CLASSIFIER_KINDS, group_cols
    )
    return GroupExperiment(group_cols, sizes_df.drop("n_test"), materialize(cells_df))
