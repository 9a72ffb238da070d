"""Join lookup tables to large DataFrames whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skyclass.functions.sql import all_of, quoted
from skyclass.sources.workspace import is_small, materialize

MAX_HOT_KEYS = 1_000
SALTS_PER_PARTITION = 32


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_unskewed(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup``, for keys that cannot be skewed, such as row IDs. Skips hot key detection and scans ``rows`` once."""
    return join_null_safe(rows, broadcast(table) if is_small(table) else table, on, how)


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the materialized lookup ``table`` to ``rows`` with null-safe key equality.

    A table that is small on disk is broadcast. A larger one uses a salted shuffle join: the most frequent
    keys in ``rows`` are salted in proportion to their counts, so that each salted key fills only a small part
    of a shuffle partition. Any other key accounts for at most 0.1% of the rows.
    """
    if is_small(table):
        return join_null_safe(rows, broadcast(table), on, how)

    key_counts_df = rows.groupBy(*map(quoted, on)).agg(count("*").alias("_rows"))
    hot_keys_df = materialize(key_counts_df.orderBy(desc("_rows")).limit(MAX_HOT_KEYS))
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows)
    rows_per_salt = (hot_keys_df.agg(F.sum("_rows")).first()[0] or 0) // total_salts + 1
    hot_keys_df = broadcast(
        hot_keys_df.select(
            *map(quoted, on), ceil(col("_rows") / rows_per_salt).alias("_salts")
        )
    )
    n_salts = coalesce("_salts", lit(1))
    # Derive the salt from the row's content so that a retried task sends the row to the same partition.
    row_salt = pmod(xxhash64(*map(quoted, rows.columns)), n_salts)
    salted_df = join_null_safe(rows, hot_keys_df, on, "left").withColumn(
        "_salt", row_salt
    )
    replicated_df = join_null_safe(table, hot_keys_df, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return join_null_safe(
        salted_df.drop("_salts"), replicated_df.drop("_salts"), [*on, "_salt"], how
    ).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe key equality, keeping only the left side's join key columns."""
    right_aliases = {name: f"_right_{i}" for i, name in enumerate(on)}
    condition = expr(
        all_of(f"{quoted(name)} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
