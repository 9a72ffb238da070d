"""Train a decision tree and a random forest per group in a fixed number of Spark jobs.

Spark ML fits one model per call, so thousands of groups would need thousands of separate fits, while
one task per group would not scale to the largest groups. Instead, groups are split into shards of
bounded size. A single-shard group is fitted in one task. Multi-shard groups are trained level by level:
each shard builds a histogram by node, feature, bin and class, Spark sums the histograms, and the splits
are chosen from the totals. In both cases the bins are computed from all rows of a group, so the shard
size does not affect the resulting trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from skyclass.layout import ArrayFeatureLayout, FeatureLayout
from skyclass.operators import tree_arrays
from skyclass.operators.cleaning import cast_to_double
from skyclass.operators.joins import join_null_safe, lookup, get_shuffle_partitions
from skyclass.operators.running import add_running_totals
from skyclass.operators.splitting import SEED
from skyclass.operators.trees import (
    DECISION_TREE,
    MAX_BINS,
    MAX_DEPTH,
    N_TREES,
    RANDOM_FOREST,
)
from skyclass.sources.workspace import is_small, materialize

# Training shards must be large for their histograms to be smaller than the input rows.
TRAINING_SHARD_ROWS = 500_000
SCORING_SHARD_ROWS = 50_000
# If large groups have fewer shards than this per shuffle partition, split each shard into up to MAX_PIECES.
SHARDS_PER_PARTITION = 4
MAX_PIECES = 8
# Maximum in-memory size for broadcasting models. On-disk size is misleading because shallow trees compress very well.
BROADCAST_MODEL_BYTES = 32 * 2**20

_MODEL_BYTES = "8L * (size(classes) + size(cuts) + size(feature) + 2L * size(leaf_cells)) + octet_length(array_join(classes, ''))"
_PREDICTIONS = f"{DECISION_TREE} string, {RANDOM_FOREST} string"

cloudpickle.register_pickle_by_value(tree_arrays)


@dataclass(frozen=True)
class GroupTrees:
    """Per-group tree models. ``models`` is a materialized DataFrame with one row per group that had training data."""

    settings: tree_arrays.TreeParams
    layout: FeatureLayout
    models: DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        layout: FeatureLayout,
        by: Sequence[str],
        n_trees: int = N_TREES,
        depth: int = MAX_DEPTH,
        seed: int = SEED,
        shard_rows: int = TRAINING_SHARD_ROWS,
        sizes: DataFrame | None = None,
    ) -> GroupTrees:
        """Fit a decision tree and a random forest for each group.

        ``rows`` must be materialized, have no missing values and, unless the layout has a key, be deduplicated.
        Passing ``sizes``, a materialized DataFrame of row counts ``n`` per group, saves a scan here and in ``predict``.
        """
        settings = tree_arrays.TreeParams(
            tuple(by), layout.features, layout.target, n_trees, depth, MAX_BINS, seed
        )
        groups = _count_shards(rows, by, shard_rows, sizes)
        n_large_group_shards = (
            groups.filter("_shards > 1").agg(F.sum("_shards")).first()[0]
        )
        if n_large_group_shards:
            split_factor = min(
                MAX_PIECES,
                -(
                    -SHARDS_PER_PARTITION
                    * get_shuffle_partitions(rows)
                    // n_large_group_shards
                ),
            )
            groups = groups.withColumn(
                "_shards", expr(f"if(_shards > 1, _shards * {split_factor:d}, 1)")
            )
        numeric_df = (
            rows
            if isinstance(layout, ArrayFeatureLayout)
            else cast_to_double(rows, layout.features)
        )
        examples = _shard(numeric_df, layout, groups, by, seed)
        examples = examples.select(
            *by, "_shard", "_shards", "_identity", *layout.content
        )

        single_shard_groups = examples.filter("_shards = 1").groupBy(*by)
        models = materialize(
            single_shard_groups.applyInArrow(
                lambda group: tree_arrays.grow_trees(settings, group),
                _model_schema(rows, by),
            )
        )
        if n_large_group_shards:
            models = models.unionByName(
                _grow(
                    settings,
                    examples.filter("_shards > 1"),
                    groups.filter("_shards > 1"),
                )
            )
        return cls(settings, layout, models)

    def predict(
        self,
        rows: DataFrame,
        shard_rows: int = SCORING_SHARD_ROWS,
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Add the ``decision_tree`` and ``random_forest`` prediction columns, null for groups without a model.

        Small models are broadcast. Otherwise the rows are sharded and cogrouped with their models.
        """
        if self._fit_in_memory():
            return self._predict_in_place(rows)
        by = self.settings.by
        groups = _count_shards(rows, by, shard_rows, sizes)
        sharded_df = _shard(rows, self.layout, groups, by, self.settings.seed).drop(
            "_identity", "_shards"
        )
        schema = StructType([*sharded_df.schema, *StructType.fromDDL(_PREDICTIONS)])
        replicated_models = _replicate_per_shard(self.models, groups, by)
        return _apply_cogrouped(
            tree_arrays.classify,
            [self.settings],
            sharded_df,
            replicated_models,
            [*by, "_shard"],
            schema,
        ).drop("_shard")

    def _fit_in_memory(self) -> bool:
        total_bytes_df = self.models.selectExpr(f"coalesce(sum({_MODEL_BYTES}), 0)")
        return (
            is_small(self.models) and total_bytes_df.first()[0] <= BROADCAST_MODEL_BYTES
        )

    def _predict_in_place(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        settings = self.settings
        models = self.models.toArrow()
        broadcast_models = spark.sparkContext.broadcast(models)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in map(pa.table, batches):
                model_slices = np.unique(
                    batch["_model"].to_numpy(), return_index=True, return_counts=True
                )
                for model_index, start, size in zip(*model_slices):
                    group = batch.slice(start, size)
                    model = broadcast_models.value.slice(model_index, 1)
                    yield from tree_arrays.classify(settings, group, model).to_batches()

        model_keys = models.select(settings.by).append_column(
            "_model", pa.array(range(len(models)), pa.int32())
        )
        indexed_df = join_null_safe(
            rows, broadcast(spark.createDataFrame(model_keys)), settings.by, "left"
        )
        # Groups without a model get an out-of-range index. Sorting minimizes the models deserialized per batch.
        sorted_df = indexed_df.withColumn(
            "_model", coalesce("_model", lit(len(models)))
        ).sortWithinPartitions("_model")
        schema = StructType([*sorted_df.schema, *StructType.fromDDL(_PREDICTIONS)])
        return sorted_df.mapInArrow(predict_batches, schema).drop("_model")


def compute_bin_ranges(
    rows: DataFrame, features: Sequence[str], by: Sequence[str], bins: int
) -> DataFrame:
    """Compute each bin's ``low`` and ``high`` value per group and feature ``position``, using all rows of the group.

    A feature with at most ``bins`` distinct values gets one bin per value. Otherwise a value's bin is the
    fraction of rows with a smaller value, multiplied by ``bins`` and rounded down.
    """
    feature_keys = [*by, "position"]
    arrays = (
        col(name) if isinstance(rows.schema[name].dataType, ArrayType) else array(name)
        for name in features
    )
    values_df = rows.select(*by, posexplode(concat(*arrays)).alias("position", "value"))
    counts_df = materialize(
        values_df.groupBy(*feature_keys, "value").agg(count("*").alias("n"))
    )
    totals_df = materialize(
        counts_df.groupBy(*feature_keys).agg(
            F.sum("n").alias("n_rows"), count("*").alias("n_values")
        )
    )
    ranked_df = add_running_totals(
        counts_df, feature_keys, ["value"], {"through": col("n"), "rank": lit(1)}
    )
    bin_index = expr(
        f"if(n_values <= {bins:d}, rank, (through - n) * {bins:d} div n_rows)"
    )
    grouped_by_bin = lookup(ranked_df, totals_df, feature_keys).groupBy(
        *feature_keys, bin_index
    )
    return grouped_by_bin.agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    ).select(*feature_keys, "low", "high")


def _grow(
    settings: tree_arrays.TreeParams, examples: DataFrame, groups: DataFrame
) -> DataFrame:
    """Train the trees of multi-shard groups, with one pass over their rows per tree level."""
    by = settings.by
    shard_keys = [*settings.by, "_shard"]
    counts_schema = StructType(
        [*examples.select(*by).schema, *StructType.fromDDL(tree_arrays.COUNTS_SCHEMA)]
    )
    examples = examples.repartition(*shard_keys).persist()
    try:
        bins_df = compute_bin_ranges(examples, settings.features, by, settings.bins)
        classes_df = examples.select(*by, settings.target).distinct()
        models = materialize(
            _apply_cogrouped(
                tree_arrays.start_trees,
                [settings],
                bins_df,
                classes_df,
                by,
                _model_schema(examples, by),
            )
        )
        for level in range(settings.depth):
            replicated_models = _replicate_per_shard(models, groups, by)
            shard_counts_df = _apply_cogrouped(
                tree_arrays.count_level,
                [settings, level],
                examples,
                replicated_models,
                shard_keys,
                counts_schema,
            )
            group_counts_df = shard_counts_df.groupBy(*by, "tree", "cell").agg(
                F.sum("weight").alias("weight")
            )
            models = materialize(
                _apply_cogrouped(
                    tree_arrays.split_level,
                    [settings, level],
                    group_counts_df,
                    models,
                    by,
                    models.schema,
                )
            )
    finally:
        examples.unpersist()
    return models


def _count_shards(
    rows: DataFrame, by: Sequence[str], shard_rows: int, sizes: DataFrame | None
) -> DataFrame:
    counts_df = (
        materialize(rows.groupBy(*by).agg(count("*").alias("n")))
        if sizes is None
        else sizes
    )
    return counts_df.filter("n > 0").select(
        *by, ceil(col("n") / shard_rows).alias("_shards")
    )


def _shard(
    rows: DataFrame,
    layout: FeatureLayout,
    groups: DataFrame,
    by: Sequence[str],
    seed: int,
) -> DataFrame:
    row_hash = xxhash64(lit(seed), *([layout.key] if layout.key else layout.features))
    joined_df = lookup(rows, groups.select(*by, "_shards"), by).withColumn(
        "_identity", row_hash
    )
    return joined_df.withColumn("_shard", pmod("_identity", "_shards"))


def _replicate_per_shard(
    models: DataFrame, groups: DataFrame, by: Sequence[str]
) -> DataFrame:
    joined_df = lookup(models, groups.select(*by, "_shards"), by)
    return joined_df.withColumn(
        "_shard", expr("explode(sequence(0L, _shards - 1))")
    ).drop("_shards")


def _model_schema(rows: DataFrame, by: Sequence[str]) -> StructType:
    return StructType(
        [*rows.select(*by).schema, *StructType.fromDDL(tree_arrays.MODEL_SCHEMA)]
    )


def _apply_cogrouped(
    func: Callable,
    args: list,
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    schema: StructType,
) -> DataFrame:
    """Cogroup both sides by ``on`` and call ``func(*args, left_group, right_group)`` once per key."""
    right = right.toDF(
        *right.columns
    )  # Re-alias the columns to avoid ambiguity when both sides share lineage
    return (
        left.groupBy(*on)
        .cogroup(right.groupBy(*on))
        .applyInArrow(lambda a, b: func(*args, a, b), schema)
    )
