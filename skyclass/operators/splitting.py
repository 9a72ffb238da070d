"""Deterministic train/test splits.

Each row is assigned to a split using only a seeded hash of its key. Unlike with ``randomSplit``,
the assignment is unaffected by partitioning, other rows or task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyclass.functions.hashing import NUM_BUCKETS, hash_bucket, content_hash
from skyclass.functions.sql import quoted

SEED = 1010
SPLIT_WEIGHTS = (0.8, 0.2)
BUCKET = "_bucket"


def with_bucket(df: DataFrame, key: str | None = None, seed: int = SEED) -> DataFrame:
    """Add a hash bucket column. Without a key the whole row is hashed, so duplicates share a bucket."""
    key_expr = quoted(key) if key else content_hash(df.schema)
    return df.selectExpr("*", f"{hash_bucket(key_expr, seed)} AS {BUCKET}")


def is_training(
    weights: tuple[float, float] = SPLIT_WEIGHTS, percent: float = 100
) -> str:
    """Return a SQL predicate for the training buckets. A smaller ``percent`` selects a subset of a larger one."""
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"Split weights must be non-negative and not both zero, not {weights}"
        )
    return (
        f"{BUCKET} < {round(NUM_BUCKETS * weights[0] / sum(weights) * percent / 100)}"
    )


def fold_expr(n_folds: int, share: float = 1.0) -> str:
    """Return a SQL expression for a row's fold index, dividing the lowest ``share`` of buckets into equal folds."""
    return f"int({BUCKET} * {n_folds} div {round(NUM_BUCKETS * share)})"


def split_train_test(
    bucketed_df: DataFrame, weights: tuple[float, float] = SPLIT_WEIGHTS
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame that already has a bucket column into training and test sets."""
    train_condition = is_training(weights)
    return bucketed_df.filter(train_condition), bucketed_df.filter(
        f"NOT ({train_condition})"
    )


def split(
    df: DataFrame,
    weights: tuple[float, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into disjoint training and test sets that together contain every row."""
    train_df, test_df = split_train_test(with_bucket(df, key, seed), weights)
    return train_df.drop(BUCKET), test_df.drop(BUCKET)
