"""Jobs that process each location as an independent dataset. Rows with a null location are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyclass.jobs.weather import (
    CLASS,
    FEATURES,
    HISTORY_LAYOUT,
    LOCATION,
    load_history,
)
from skyclass.operators.bayes import GroupNaiveBayes
from skyclass.operators.joins import lookup
from skyclass.operators.labels import build_label_index
from skyclass.operators.scaling import minmax_scale_by_group
from skyclass.operators.splitting import SEED, split_train_test
from skyclass.parallel import run_concurrently
from skyclass.plans.per_group import clean_groups, prepare_groups, run_group_experiment
from skyclass.sources.workspace import Output, releases_stages


def _load_history_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir).filter(col(LOCATION).isNotNull())


@releases_stages
def prepare_per_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, scale and label-encode rows using per-location statistics, and write them partitioned by location."""
    cleaned_df = clean_groups(
        _load_history_with_location(spark, data_dir), HISTORY_LAYOUT, [LOCATION]
    )
    results = run_concurrently(
        spark,
        {
            "scaled": lambda: minmax_scale_by_group(cleaned_df, FEATURES, [LOCATION]),
            "labels": lambda: build_label_index(cleaned_df, CLASS, [LOCATION]),
        },
    )
    prepared_df = lookup(results["scaled"], results["labels"], [LOCATION, CLASS])
    prepared_df = prepared_df.select(
        HISTORY_LAYOUT.key, LOCATION, *HISTORY_LAYOUT.scaled.content, "label"
    )
    # Rebalance so that small locations produce a single file while large ones are still split across tasks.
    output = Output.open(spark, output_dir, "prepare_per_location")
    return output.table(
        "prepared", prepared_df.hint("rebalance", LOCATION), partition_by=[LOCATION]
    )


def naive_bayes_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes model per location and use it to classify that location's test rows."""
    prepared_df = prepare_groups(
        _load_history_with_location(spark, data_dir),
        HISTORY_LAYOUT,
        [LOCATION],
        SEED,
        digits=None,
    )
    train_df, test_df = split_train_test(prepared_df)
    predictions_df = GroupNaiveBayes.fit(
        train_df, HISTORY_LAYOUT.scaled, [LOCATION]
    ).predict(test_df)
    return predictions_df.select(HISTORY_LAYOUT.key, LOCATION, CLASS, "predicted")


@releases_stages
def classify_each_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate a decision tree, a random forest and naive Bayes per location.

    Writes the evaluation metrics and confusion matrices, and returns the metrics.
    """
    experiment = run_group_experiment(
        _load_history_with_location(spark, data_dir), HISTORY_LAYOUT, [LOCATION]
    )
    reports = {
        "reports/scores": experiment.scores(),
        "reports/confusion_matrices": experiment.confusion_matrices(),
    }
    return Output.open(spark, output_dir, "classify_each_location").tables(reports)[
        "reports/scores"
    ]
