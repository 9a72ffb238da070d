"""The linear and the rank correlation of every two features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, when

from skyclass.functions.numbers import stable_mean
from skyclass.functions.sql import double_literal, quoted
from skyclass.operators.joins import lookup
from skyclass.operators.ranking import mean_ranks, value_counts
from skyclass.operators.vectors import feature_array
from skyclass.parallel import run_concurrently
from skyclass.sources.tables import create_local_table
from skyclass.sources.workspace import materialize

_SCHEMA = (
    "feature_a string, feature_b string, n_rows bigint, pearson double, spearman double"
)


def compute_correlations(
    rows: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """``pearson`` and ``spearman`` of each column with each later one; null if either column is constant.

    The rows are stored, have a unique ``key``, and hold finite numbers only.
    """
    steps = {
        "n_rows": rows.count,
        "linear": lambda: compute_pearson(rows, columns),
        "ranked": lambda: compute_pearson(
            materialize(rank_columns(rows, columns, key)), columns
        ),
    }
    n_rows, linear, ranked = run_concurrently(rows.sparkSession, steps).values()
    pairs = [
        (*pair, n_rows, linear.get(pair), ranked.get(pair))
        for pair in combinations(columns, 2)
    ]
    return create_local_table(rows.sparkSession, pairs, _SCHEMA)


def compute_pearson(
    rows: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], float]:
    """The correlation of every two columns that are not constant, from two passes.

    The first finds each column's centre and range. Products of the values around these neither overflow nor lose
    a tiny spread beside a huge mean.
    """
    values = [f"double({quoted(name)})" for name in columns]
    summaries = rows.selectExpr(
        *(f"array(min({x}), {stable_mean(x)}, max({x}))" for x in values)
    ).first()
    centred = {}
    for name, x, (low, mean, high) in zip(columns, values, summaries):
        if low != high:
            unit = 1.0 if math.isfinite(high - low) else 0.5
            centred[name] = (
                f"({x} * {double_literal(unit)} - {double_literal(mean * unit)}) / {double_literal(high * unit - low * unit)}"
            )
    if len(centred) < 2:
        return {}
    # Beside a column of ones, the sums of products also give the count and the plain sums.
    factors = rows.selectExpr(
        "1D AS z0", *(f"{sql} AS z{i}" for i, sql in enumerate(centred.values(), 1))
    )
    pairs = list(combinations_with_replacement(range(len(centred) + 1), 2))
    sums = dict(
        zip(pairs, factors.selectExpr(*(f"sum(z{i} * z{j})" for i, j in pairs)).first())
    )

    def comoment(i: int, j: int) -> float:
        return sums[i, j] - sums[0, i] * sums[0, j] / sums[0, 0]

    return {
        (a, b): max(
            -1.0, min(1.0, comoment(i, j) / math.sqrt(comoment(i, i) * comoment(j, j)))
        )
        for (i, a), (j, b) in combinations(enumerate(centred, 1), 2)
    }


def rank_columns(rows: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """The key, and each column's values replaced by their mean ranks. All columns are ranked in the same jobs."""
    cells = posexplode(feature_array(columns)).alias("feature", "value")
    values = rows.select(col(quoted(key)).alias("row"), cells)
    ranks = materialize(
        mean_ranks(materialize(value_counts(values, ["feature"])), ["feature"])
    )
    own = (
        F.max(when(col("feature") == i, col("rank"))).alias(name)
        for i, name in enumerate(columns)
    )
    return (
        lookup(values, ranks, ["feature", "value"])
        .groupBy(col("row").alias(key))
        .agg(*own)
    )
