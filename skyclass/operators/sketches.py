"""Approximate profiling that shuffles small mergeable sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
)

from skyclass.functions.hashing import content_hash
from skyclass.functions.numbers import finite_or_null
from skyclass.functions.sql import double_literal
from skyclass.operators.profiling import unpivot_columns

DISTINCT_SKETCH_BITS = 16  # 0.4% standard error, at most 64 KiB per group
QUANTILE_SKETCH_SIZE = 16_384  # About 0.02% rank error
SKETCH_MERGE_TASKS = 512

# Each task builds a sketch of its partition. Merge in two stages so that no single task has to read every sketch.
_MERGE_TASK = f"spark_partition_id() % {SKETCH_MERGE_TASKS}"


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact row count ``n_rows`` and the HyperLogLog distinct count estimate ``n_distinct`` per group."""
    sketch_expr = f"hll_sketch_agg({content_hash(df.schema[name] for name in columns)}, {DISTINCT_SKETCH_BITS})"
    return (
        df.withColumn("_merge_task", expr(_MERGE_TASK))
        .groupBy(*by, "_merge_task")
        .agg(count("*").alias("n"), expr(sketch_expr).alias("sketch"))
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(n), 0) AS n_rows"),
            hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            *by,
            "n_rows",
            least(hll_sketch_estimate("sketch"), "n_rows").alias("n_distinct"),
        )
    )


def estimate_quantile_cuts(
    df: DataFrame, columns: Sequence[str], bins: int
) -> DataFrame:
    """Estimate the cut points that divide each column's finite values into equal-frequency bins."""
    sketch_size = QUANTILE_SKETCH_SIZE
    ranks = ", ".join(double_literal(cut / bins) for cut in range(1, bins))
    sketches_df = (
        unpivot_columns(df, columns)
        .selectExpr("position", f"{finite_or_null('value')} AS x")
        .filter("x IS NOT NULL")
        .withColumn("merge_task", expr(_MERGE_TASK))
        .groupBy("position", "merge_task")
        .agg(expr(f"kll_sketch_agg_double(x, {sketch_size})").alias("sketch"))
        .groupBy("position")
        .agg(expr(f"kll_merge_agg_double(sketch, {sketch_size})").alias("sketch"))
    )
    return sketches_df.select(
        lit(list(columns))[col("position")].alias("feature"),
        expr("kll_sketch_get_n_double(sketch) AS n_values"),
        expr(
            f"posexplode(kll_sketch_get_quantile_double(sketch, array({ranks}))) AS (index, cut)"
        ),
    ).selectExpr("feature", "index + 1 AS cut_no", "n_values", "cut")
