"""Train the classifiers on a single train/test split and evaluate them on the same test set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from skyclass.functions.sql import array_literal, quoted
from skyclass.operators import evaluation
from skyclass.operators.classifiers import (
    CLASSIFIER_KINDS,
    Classifier,
    fit_classifiers,
    score,
)
from skyclass.operators.profiling import preview
from skyclass.parallel import run_concurrently
from skyclass.plans.preparation import Holdout, PreparedData
from skyclass.sources.tables import create_local_table
from skyclass.sources.workspace import Output, materialize


@dataclass(frozen=True)
class Experiment:
    """Fitted ``models`` keyed by classifier kind, and their materialized test-set confusion matrix ``cells``."""

    models: dict[str, Classifier]
    cells: DataFrame

    @property
    def class_sizes(self) -> dict[str, int]:
        """The training row count per class, which is the same for every model."""
        return next(iter(self.models.values())).class_sizes

    @property
    def n_train(self) -> int:
        return sum(self.class_sizes.values())

    def _model_names(self) -> DataFrame:
        return create_local_table(
            self.cells.sparkSession, [(name,) for name in self.models], "model string"
        )

    def scores(self) -> DataFrame:
        """Return one row per model with ``n_train``, ``n_test``, ``accuracy`` and weighted ``f1``."""
        metrics_df = self._model_names().join(
            evaluation.compute_metrics(self.cells, ["model"]), "model", "left"
        )
        return build_metrics_report(
            metrics_df.withColumn("n_train", lit(self.n_train)), ["model"]
        )

    def confusion_matrices(self) -> DataFrame:
        """Return each model's square confusion matrix over all classes in the training or test set."""
        train_classes_df = self._model_names().withColumn(
            "class", explode(array_literal(self.class_sizes))
        )
        classes_df = self.cells.selectExpr("model", "actual AS class").unionByName(
            train_classes_df
        )
        return evaluation.build_confusion_matrix(self.cells, ["model"], classes_df)

    def reports(self) -> dict[str, DataFrame]:
        """Return the evaluation reports, keyed by output table name."""
        return {
            "reports/scores": self.scores(),
            "reports/confusion_matrices": self.confusion_matrices(),
            "reports/class_scores": evaluation.class_report(self.cells, ["model"]),
        }


def run_experiment(
    holdout: Holdout, kinds: Sequence[str] = CLASSIFIER_KINDS
) -> Experiment:
    """Fit each kind of classifier on the training set and score the test set in a single pass."""
    models = fit_classifiers(holdout.train, holdout.layout, kinds)
    cells_df = evaluation.count_confusion_cells_by_model(
        score(models, holdout.test), holdout.layout.target, kinds
    )
    return Experiment(models, materialize(cells_df))


def build_metrics_report(metrics_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a report from metrics that include ``n_train``. Scores are null if the training or test set is empty."""
    return metrics_df.select(
        *group_cols,
        col("n_train").cast("long"),
        expr("coalesce(n, 0) AS n_test"),
        expr("if(n_train > 0, accuracy, NULL) AS accuracy"),
        expr("if(n_train > 0, f1, NULL) AS f1"),
    )


def classify_and_report(
    holdout: Holdout, output: Output, raw_df: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Run the experiment, write the cleaning and evaluation reports, and return the persisted evaluation reports.

    If the unprocessed input ``raw_df`` is given, also write a preview of each preprocessing stage.
    """

    def write_cleaning_reports() -> None:
        previews = {} if raw_df is None else _build_previews(raw_df, holdout.prepared)
        output.tables({**holdout.prepared.cleaned.reports(), **previews})

    steps = {
        "cleaning": write_cleaning_reports,
        "evaluation": lambda: output.tables(run_experiment(holdout).reports()),
    }
    return run_concurrently(output.spark, steps)["evaluation"]


def _build_previews(raw_df: DataFrame, prepared: PreparedData) -> dict[str, DataFrame]:
    assembled_df = prepared.table()
    stages = {
        "loaded": raw_df,
        "cleaned": prepared.cleaned.distinct.complete.select(
            *map(quoted, prepared.cleaned.layout.columns)
        ),
        "scaled": assembled_df.select(*map(quoted, prepared.layout.columns)),
        "assembled": assembled_df,
    }
    return {f"previews/{name}": preview(df) for name, df in stages.items()}
