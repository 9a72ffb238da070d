"""Tests for per-group decision trees and random forests, covering both single-task and sharded groups."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, spark_partition_id, xxhash64

from skyclass.layout import FeatureLayout
from skyclass.operators import group_trees
from skyclass.operators.bayes import GroupNaiveBayes
from skyclass.operators.group_trees import GroupTrees
from skyclass.operators.trees import DECISION_TREE, RANDOM_FOREST, TreeModel
from skyclass.sources.workspace import materialize
from tests.support import (
    accuracy,
    assert_rows_match,
    get_executed_plan,
    table,
    collect_tuples,
)

SCHEMA = "id bigint, place string, a double, b double, noise double, kind string"
LAYOUT = FeatureLayout(("a", "b", "noise"), "kind", "id")
ROW_COUNTS_BY_PLACE = {"large": 3000, None: 400, "small": 200}


def make_examples(seed):
    """Generate examples with a different labelling rule per place. Features are low-cardinality so each value gets its own bin."""
    rng = random.Random(seed)
    label_rules = {
        "large": lambda a, b: "snow" if a < 2 else "rain" if b < 3 else "sun",
        None: lambda a, b: "sun" if a < 2 else "fog",
        "small": lambda a, b: "hail" if b > 1 else "rain",
    }
    rows = []
    for place, n_rows in ROW_COUNTS_BY_PLACE.items():
        for _ in range(n_rows):
            a, b, noise = (float(rng.randrange(5)) for _ in range(3))
            rows.append(
                (
                    len(rows),
                    place,
                    a,
                    b,
                    noise,
                    "drizzle" if rng.random() < 0.05 else label_rules[place](a, b),
                )
            )
    return rows


@pytest.fixture(scope="module")
def train(spark):
    return materialize(
        table(spark, SCHEMA, [*make_examples(1), (-1, "single", 1.0, 1.0, 1.0, "dust")])
    )


@pytest.fixture(scope="module")
def held_out(spark):
    edge_case_rows = [
        (-1, "single", 4.0, 0.0, 0.0, "sun"),
        (-2, "untrained", 1.0, 1.0, 1.0, "sun"),
    ]
    return materialize(table(spark, SCHEMA, [*make_examples(2), *edge_case_rows]))


@pytest.fixture(scope="module")
def scored(train, held_out):
    return materialize(GroupTrees.fit(train, LAYOUT, ["place"]).predict(held_out))


@pytest.mark.parametrize("model", [DECISION_TREE, RANDOM_FOREST])
def test_each_group_model_learns_its_labelling_rule(scored, model):
    rows = scored.collect()
    for place, n_rows in ROW_COUNTS_BY_PLACE.items():
        pairs = [(row.kind, row[model]) for row in rows if row.place == place]
        assert len(pairs) == n_rows and accuracy(pairs) > 0.88


def test_handles_groups_with_one_or_no_training_rows(scored):
    edge_case_df = scored.filter("id < 0").select("place", DECISION_TREE, RANDOM_FOREST)
    assert_rows_match(
        edge_case_df, [("single", "dust", "dust"), ("untrained", None, None)]
    )


def test_group_decision_tree_matches_spark_ml(train, held_out, scored):
    group_filter = "place = 'large'"
    expected_df = TreeModel.fit(
        train.filter(group_filter), LAYOUT, DECISION_TREE
    ).predict(held_out.filter(group_filter))
    assert_rows_match(
        scored.filter(group_filter).select("id", DECISION_TREE),
        collect_tuples(expected_df.select("id", "predicted")),
    )


def test_sharding_does_not_change_predictions(train, held_out, table_size):
    # With thousands of distinct values per feature, the trees depend on which rows are used to compute the bins.
    jittered_cols = {
        name: col(name) + F.abs(xxhash64("id", lit(name)) % 900) / 600
        for name in ("a", "b")
    }
    train = materialize(train.withColumns(jittered_cols))
    held_out = materialize(held_out.withColumns(jittered_cols))
    unsharded_df = GroupTrees.fit(train, LAYOUT, ["place"], depth=3).predict(held_out)
    sharded_df = GroupTrees.fit(
        train, LAYOUT, ["place"], depth=3, shard_rows=300
    ).predict(held_out, shard_rows=100)
    assert_rows_match(sharded_df, collect_tuples(unsharded_df))


def test_predict_shuffles_only_when_in_memory_model_size_exceeds_broadcast_limit(
    train, held_out, monkeypatch
):
    trees = GroupTrees.fit(train, LAYOUT, ["place"])
    broadcast_df = trees.predict(held_out)
    monkeypatch.setattr(
        group_trees, "BROADCAST_MODEL_BYTES", int(0.9 * trees.models.toArrow().nbytes)
    )
    shuffled_df = trees.predict(held_out, shard_rows=100)
    assert "hashpartitioning" in get_executed_plan(
        shuffled_df
    ) and "hashpartitioning" not in get_executed_plan(broadcast_df)
    assert_rows_match(broadcast_df, collect_tuples(shuffled_df))


def test_single_large_group_is_distributed_across_most_partitions(train, monkeypatch):
    non_empty_partition_counts = []
    original_grow = group_trees._grow

    def spy_grow(settings, rows, groups):
        non_empty_partition_counts.append(
            rows.repartition(8, "place", "_shard")
            .select(spark_partition_id())
            .distinct()
            .count()
        )
        return original_grow(settings, rows, groups)

    monkeypatch.setattr(group_trees, "_grow", spy_grow)
    GroupTrees.fit(train, LAYOUT, ["place"], n_trees=1, depth=1, shard_rows=2000)
    assert non_empty_partition_counts[0] >= 5


def test_group_with_high_cardinality_labels_trains_without_affecting_other_groups(
    spark, train, held_out, scored
):
    rare_df = spark.range(10_000, 24_000).selectExpr(
        "id", "'chatty'", "id % 5D", "id % 7D", "0D", "concat('note ', id)"
    )
    common_df = spark.range(30_000, 30_500).selectExpr(
        "id", "'chatty'", "9D", "9D", "0D", "'sun'"
    )
    train = materialize(train.union(rare_df).union(common_df))
    test = materialize(held_out.union(common_df.limit(20)))
    trees = GroupTrees.fit(train, LAYOUT, ["place"])
    actual_df = materialize(
        GroupNaiveBayes.fit(train, LAYOUT, ["place"]).predict(trees.predict(test))
    )
    assert_rows_match(
        actual_df.filter("id < 10000").drop("predicted"), collect_tuples(scored)
    )
    assert_rows_match(
        actual_df.filter("id >= 10000").select(
            DECISION_TREE, RANDOM_FOREST, "predicted"
        ),
        [("sun",) * 3] * 20,
    )
    assert trees.models.agg(F.max(size("leaf_cells"))).first()[0] <= 21 * 14_500
