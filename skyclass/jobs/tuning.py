"""Jobs for tuning tree depth, forest size, training set size and outlier filtering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from statistics import fmean

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from skyclass.jobs.weather import (
    CLASS,
    DATE,
    FEATURES,
    HISTORY_LAYOUT,
    load_history_holdout,
    load_history,
)
from skyclass.ml.classification import ClassEvaluator, Classifier
from skyclass.ml.cleaning import DateToMonth, WithoutOutliers
from skyclass.ml.features import Featurizer
from skyclass.operators import evaluation
from skyclass.operators.classifiers import NAIVE_BAYES, score
from skyclass.operators.outliers import apply_sigma_filter
from skyclass.operators.splitting import (
    SEED,
    SPLIT_WEIGHTS,
    fold_expr,
    is_training,
    split_train_test,
)
from skyclass.operators.trees import DECISION_TREE, RANDOM_FOREST, TreeModel
from skyclass.operators.tuning import accuracy_by_depth, confusion_cells_by_forest_size
from skyclass.parallel import run_concurrently
from skyclass.plans.preparation import DistinctRows
from skyclass.sources.tables import create_local_table
from skyclass.sources.workspace import Output, releases_stages


def _count_training_rows(tree: TreeModel) -> int:
    return sum(tree.class_sizes.values())


def tree_depth_search(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (2, 3, 5, 8, 10),
    folds: int = 3,
) -> DataFrame:
    """Select the tree depth by cross-validation on the training set, then evaluate only that depth on the test set.

    Each fold trains a single tree at the maximum depth and evaluates it at every candidate depth.
    """
    holdout = load_history_holdout(spark, data_dir)
    fold_col = expr(fold_expr(folds, share=SPLIT_WEIGHTS[0]))

    def evaluate_fold(fold: int) -> dict[int, float | None]:
        tree = TreeModel.fit(
            holdout.train.filter(fold_col != fold),
            holdout.layout,
            DECISION_TREE,
            maxDepth=max(depths),
        )
        return accuracy_by_depth(
            tree, holdout.train.filter(fold_col == fold), CLASS, depths
        )

    fold_results = run_concurrently(
        spark, {fold: partial(evaluate_fold, fold) for fold in range(folds)}
    ).values()
    valid_results = [
        accuracies for accuracies in fold_results if None not in accuracies.values()
    ]
    cv_accuracies = {
        depth: (
            fmean(accuracies[depth] for accuracies in valid_results)
            if valid_results
            else None
        )
        for depth in depths
    }
    best_depth = max(sorted(depths), key=lambda depth: cv_accuracies[depth] or 0)

    tree = TreeModel.fit(
        holdout.train, holdout.layout, DECISION_TREE, maxDepth=best_depth
    )
    test_accuracy = (
        tree.predict(holdout.test)
        .agg(avg((col("predicted") == col(CLASS)).cast("int")))
        .first()[0]
    )
    rows = [
        (
            depth,
            _count_training_rows(tree),
            cv_accuracies[depth],
            depth == best_depth,
            test_accuracy if depth == best_depth else None,
        )
        for depth in depths
    ]
    schema = "max_depth int, n_train bigint, cv_accuracy double, is_best boolean, test_accuracy double"
    return create_local_table(spark, rows, schema)


def forest_size_curve(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (1, 5, 10, 20, 50)
) -> DataFrame:
    """Evaluate random forests of increasing size on the same test set. Only the largest forest needs training."""
    holdout = load_history_holdout(spark, data_dir)
    forest = TreeModel.fit(
        holdout.train, holdout.layout, RANDOM_FOREST, numTrees=max(sizes)
    )
    metrics_df = evaluation.compute_metrics(
        confusion_cells_by_forest_size(forest, holdout.test, CLASS, sizes), ["n_trees"]
    )
    curve_df = create_local_table(
        spark, [(size,) for size in sizes], "n_trees int"
    ).join(metrics_df, "n_trees", "left")
    return curve_df.selectExpr("n_trees", "coalesce(n, 0) AS n_test", "accuracy", "f1")


def tree_learning_curve(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 5, 25, 100)
) -> DataFrame:
    """Compute a learning curve by training trees on nested training samples and evaluating on the same test set."""
    holdout = load_history_holdout(spark, data_dir)

    def train_on_sample(percent: int) -> TreeModel:
        return TreeModel.fit(
            holdout.train.filter(is_training(percent=percent)),
            holdout.layout,
            DECISION_TREE,
        )

    trees = run_concurrently(
        spark,
        {f"tree_{percent}": partial(train_on_sample, percent) for percent in percents},
    )
    accuracy_exprs = (f"avg(int({name} = {CLASS}))" for name in trees)
    n_test, *accuracies = (
        score(trees, holdout.test).selectExpr("count(*)", *accuracy_exprs).first()
    )
    rows = [
        (percent, _count_training_rows(tree), n_test, accuracy)
        for percent, tree, accuracy in zip(percents, trees.values(), accuracies)
    ]
    return create_local_table(
        spark, rows, "train_percent int, n_train bigint, n_test bigint, accuracy double"
    )


def outlier_filter_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class recall between trees trained with and without the outlier filter.

    Both trees are evaluated on the full test set, including outliers, to match production conditions.
    """
    train_df, test_df = split_train_test(
        DistinctRows.of(
            load_history(spark, data_dir), HISTORY_LAYOUT, seed=SEED
        ).complete
    )
    variants = {
        "unfiltered": lambda: TreeModel.fit(train_df, HISTORY_LAYOUT, DECISION_TREE),
        "filtered": lambda: TreeModel.fit(
            apply_sigma_filter(train_df, FEATURES), HISTORY_LAYOUT, DECISION_TREE
        ),
    }
    trees = run_concurrently(spark, variants)
    class_report_df = evaluation.class_report(
        evaluation.count_confusion_cells_by_model(
            score(trees, test_df), CLASS, list(trees)
        ),
        ["model"],
    )
    train_counts = [
        (variant, class_name, n)
        for variant, tree in trees.items()
        for class_name, n in tree.class_sizes.items()
    ]
    return (
        class_report_df.filter("support > 0")
        .join(
            create_local_table(
                spark, train_counts, "model string, class string, n_train bigint"
            ),
            ["model", "class"],
            "left",
        )
        .na.fill(0, ["n_train"])
        .selectExpr(
            "model AS variant",
            f"class AS {CLASS}",
            "n_train",
            "support",
            "n_correct",
            "class_recall",
        )
    )


@releases_stages
def filter_width_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    widths: Sequence[float] = (2.0, 3.0, 5.0),
    folds: int = 3,
    kind: str = NAIVE_BAYES,
) -> DataFrame:
    """Tune the outlier filter's sigma threshold by cross-validation and save the best model as a Spark ML pipeline.

    Outlier bounds, scaling ranges and the model are refitted in every fold, and outliers are not removed from the
    validation rows. Ties go to the largest threshold. The saved ``pipeline`` is fitted on the full history and
    classifies raw readings. If any fold is empty, the metrics are null and no pipeline is saved.
    """
    output = Output.open(spark, output_dir, "filter_width_search")
    widths = sorted(set(map(float, widths)), reverse=True)
    distinct_rows = DistinctRows.of(
        load_history(spark, data_dir), HISTORY_LAYOUT, seed=SEED
    )
    examples_df = distinct_rows.complete.select(
        *HISTORY_LAYOUT.content, expr(fold_expr(folds)).alias("fold")
    )
    rows = [(n_sigma, None, None, False) for n_sigma in widths]
    if examples_df.select("fold").distinct().count() == folds:
        featurizer = Featurizer(inputCols=FEATURES, labelCol=CLASS, clip=True)
        classifier = Classifier(
            inputCols=HISTORY_LAYOUT.scaled.features, labelCol=CLASS, kind=kind
        )
        estimator = WithoutOutliers(
            Pipeline(stages=[featurizer, classifier]), inputCols=FEATURES
        )
        cv_model = CrossValidator(
            estimator=estimator,
            estimatorParamMaps=[{estimator.nSigma: n_sigma} for n_sigma in widths],
            evaluator=ClassEvaluator(labelCol=CLASS, metricName="accuracy"),
            numFolds=folds,
            foldCol="fold",
            parallelism=len(widths),
        ).fit(examples_df)
        PipelineModel([DateToMonth(inputCol=DATE), *cv_model.bestModel.stages]).save(
            output.path("pipeline")
        )
        best_n_sigma = widths[cv_model.avgMetrics.index(max(cv_model.avgMetrics))]
        cv_results = zip(widths, cv_model.avgMetrics, cv_model.stdMetrics)
        rows = [
            (n_sigma, mean, stddev, n_sigma == best_n_sigma)
            for n_sigma, mean, stddev in cv_results
        ]
    schema = "n_sigma double, cv_accuracy double, cv_deviation double, is_best boolean"
    return output.table("scores", create_local_table(spark, rows, schema))
