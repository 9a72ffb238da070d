"""Jobs that train and evaluate naive Bayes on historical observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyclass.jobs.weather import (
    CLASS,
    HISTORY_LAYOUT,
    build_bayes_parameter_table,
    load_history_holdout,
    load_prepared_history,
)
from skyclass.operators import evaluation
from skyclass.operators.bayes import NaiveBayes
from skyclass.operators.splitting import SEED, fold_expr
from skyclass.operators.tuning import cross_validate_bayes
from skyclass.plans.experiment import build_metrics_report
from skyclass.sources.workspace import Output, releases_stages


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training set and return each class's log prior and log feature weights."""
    holdout = load_history_holdout(spark, data_dir)
    return build_bayes_parameter_table(
        spark, NaiveBayes.fit(holdout.train, holdout.layout)
    )


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and its posterior probability for each test row."""
    holdout = load_history_holdout(spark, data_dir)
    scored_df = NaiveBayes.fit(holdout.train, holdout.layout).predict(
        holdout.test, probability="probability"
    )
    return scored_df.select(HISTORY_LAYOUT.key, CLASS, "predicted", "probability")


@releases_stages
def train_only_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the test set, fitting outlier bounds and scaling on the training set only to avoid leakage.

    Outliers are not removed from the test set. Writes the predictions, their accuracy and weighted F1.
    """
    output = Output.open(spark, output_dir, "train_only_preparation")
    holdout = load_history_holdout(spark, data_dir, fit_on="train")
    scored_df = NaiveBayes.fit(holdout.train, holdout.layout).predict(holdout.test)
    predictions_df = output.table(
        "predictions", scored_df.select(HISTORY_LAYOUT.key, CLASS, "predicted")
    )
    output.table(
        "reports/scores",
        evaluation.compute_metrics(
            evaluation.count_confusion_cells(predictions_df, CLASS)
        ),
    )
    return predictions_df


def naive_bayes_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Return per-fold metrics from k-fold cross-validation, for a more stable estimate than a single split."""
    prepared = load_prepared_history(spark, data_dir, SEED)
    df = prepared.rows.withColumn("fold", expr(fold_expr(folds)))
    return build_metrics_report(
        cross_validate_bayes(df, prepared.layout, "fold", folds), ["fold"]
    )
