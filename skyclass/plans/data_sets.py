"""Run the end-to-end pipeline on many datasets at once, each with its own features.

Each dataset is a group in a single table that stores features in an array column. Cleaning, scaling, training and
evaluation run on all groups together, so the number of Spark jobs is independent of the number of datasets and no
per-dataset data is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from skyclass.functions.hashing import hash_bucket, content_hash
from skyclass.functions.sql import quoted
from skyclass.layout import ArrayFeatureLayout
from skyclass.operators import evaluation
from skyclass.operators.feature_arrays import ArraySigmaFilter, minmax_scale_arrays
from skyclass.operators.outliers import N_SIGMA
from skyclass.operators.splitting import BUCKET, SEED
from skyclass.parallel import run_concurrently
from skyclass.plans.per_group import GroupExperiment, evaluate_groups
from skyclass.plans.preparation import DistinctRows
from skyclass.sources.workspace import materialize


@dataclass(frozen=True)
class DataSets:
    """The deduplicated rows of every dataset and the outlier filters fitted to them."""

    by: Sequence[str]
    distinct: DistinctRows
    outliers: ArraySigmaFilter

    @classmethod
    def clean(
        cls,
        df: DataFrame,
        layout: ArrayFeatureLayout,
        by: Sequence[str],
        n_sigma: float = N_SIGMA,
    ) -> DataSets:
        deduplicated = DistinctRows.of(df, layout, by)
        return cls(
            by,
            deduplicated,
            ArraySigmaFilter.fit(deduplicated.complete, layout.array, by, n_sigma),
        )

    @property
    def layout(self) -> ArrayFeatureLayout:
        return self.distinct.layout

    def null_counts(self) -> DataFrame:
        """Return ``n_rows`` and ``n_nulls`` per dataset and ``position`` after deduplication. The target comes last."""
        null_flags = f"array_append(transform({self.layout.vector}, x -> x IS NULL), {quoted(self.layout.target)} IS NULL)"
        exploded_df = self.distinct.everything.selectExpr(
            *self.by, f"posexplode({null_flags}) AS (position, is_null)"
        )
        agg_exprs = count("*").alias("n_rows"), count_if("is_null").alias("n_nulls")
        return exploded_df.groupBy(*self.by, "position").agg(*agg_exprs)

    def class_counts(self) -> DataFrame:
        """Count the rows per dataset and class before and after outlier removal."""
        grouped = self.outliers.mark(self.distinct.complete, "_kept").groupBy(
            *self.by, quoted(self.layout.target)
        )
        counts_df = grouped.agg(
            count("*").alias("n_before"), count_if("_kept").alias("n_after")
        )
        return counts_df.withColumn(
            "removed_share", expr("(n_before - n_after) / n_before")
        )

    def prepared(self, seed: int = SEED) -> DataFrame:
        """Remove outliers and scale. A row's train/test split depends only on its own values, not on other datasets."""
        inliers_df = self.outliers.transform(self.distinct.complete)
        bucket_expr = hash_bucket(
            content_hash(inliers_df.schema[name] for name in self.layout.content), seed
        )
        return minmax_scale_arrays(
            inliers_df.withColumn(BUCKET, expr(bucket_expr)), self.layout.array, self.by
        )

    def experiment(self, seed: int = SEED) -> GroupExperiment:
        return evaluate_groups(
            materialize(self.prepared(seed)), self.layout, self.by, seed
        )

    def reports(self, seed: int = SEED) -> dict[str, DataFrame]:
        """Run the experiment and return its reports. Confusion matrices cover all of a dataset's prepared classes."""
        actions = {
            "experiment": lambda: self.experiment(seed),
            "classes": lambda: materialize(self.class_counts()),
        }
        experiment, class_counts_df = run_concurrently(
            self.distinct.everything.sparkSession, actions
        ).values()
        group_cols = [*self.by, "model"]
        labels_df = experiment.per_model(
            class_counts_df.filter("n_after > 0").withColumnRenamed(
                self.layout.target, "class"
            )
        )
        return {
            "reports/null_counts": self.null_counts(),
            "reports/class_counts": class_counts_df,
            "reports/sigma_bounds": self.outliers.bounds(),
            "reports/scores": experiment.scores(),
            "reports/confusion_matrices": evaluation.build_confusion_matrix(
                experiment.cells, group_cols, labels_df
            ),
            "reports/class_scores": evaluation.class_report(
                experiment.cells, group_cols
            ),
        }
