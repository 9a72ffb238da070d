"""Measure term distribution divergence between the sources of each language, and find their distinctive terms.

Each source has a smoothed distribution over its language's vocabulary, stored as integer parts per billion.
Distributions are compared by triangular discrimination, the sum of (p - q)^2 / (p + q), floored for each
term. All arithmetic is exact, so results are independent of partitioning.

A null text, language or source is treated as an empty string. Every row counts as a document, including duplicates,
and texts are never truncated. A source with no terms gets a uniform distribution. Ties are broken by UTF-8
order. Other columns are ignored regardless of their names, and empty input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least, lit, row_number

from skyclass.llm.documents import text_or_empty
from skyclass.llm.vocabulary import Vocabulary
from skyclass.operators.joins import lookup
from skyclass.operators.running import add_running_totals
from skyclass.sources.workspace import materialize

SCALE = 10**9
# Each tile compares two bands of TILE_SOURCES sources over a block of TILE_TERMS terms.
TILE_SOURCES = 128
TILE_TERMS = 4_096


@dataclass(frozen=True)
class SourceProfiles:
    """Term distributions. ``groups`` has one row per language and source, ``shares`` one per group and observed term."""

    vocabulary: Vocabulary
    groups: DataFrame
    shares: DataFrame
    smoothing: int

    @classmethod
    def fit(
        cls, docs: DataFrame, min_documents: int = 10, smoothing: int = 2
    ) -> SourceProfiles:
        """Fit on terms in at least ``min_documents`` documents of a language, adding ``smoothing`` to each count."""
        group_cols = [text_or_empty(name).alias(name) for name in ("lang", "source")]
        texts = docs.select(*group_cols, text_or_empty().cast("binary").alias("data"))
        vocabulary = Vocabulary.fit(texts, min_documents)
        counts = materialize(vocabulary.count(texts))

        zero_filled_counts = texts.select(
            "lang", "source", lit(0).alias("n")
        ).unionByName(counts.drop("ordinal"))
        totals = materialize(
            zero_filled_counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        )
        terms = vocabulary.terms.select("lang", lit(1).alias("term"))
        lang_stats = (
            totals.unionByName(terms, allowMissingColumns=True)
            .groupBy("lang")
            .agg(
                F.count("term").alias("n_terms"),
                F.count("source").alias("n_sources"),
                F.sum("total").alias("lang_total"),
            )
        )
        indexed_sources = add_running_totals(
            totals, ["lang"], ["source"], {"number": lit(1)}
        )
        groups = materialize(
            lookup(indexed_sources, materialize(lang_stats), ["lang"]).withColumn(
                "number", col("number") - 1
            )
        )
        shares = lookup(counts, groups, ["lang", "source"]).withColumn(
            "p", _smoothed_frequency("n", "total", smoothing)
        )
        return cls(vocabulary, groups, materialize(shares.drop("total")), smoothing)

    def pairs(self) -> DataFrame:
        """Return the divergence ``value`` and its descending ``rank`` per ``lang``, ``source`` and ``other`` source."""
        block = expr(f"ordinal DIV {TILE_TERMS}").alias("block")
        shares = _replicate_per_tile(self.shares).select(
            "lang", block, "low", "high", "number", "ordinal", "p"
        )
        blocks = expr(
            f"explode(sequence(0L, greatest(n_terms - 1, 0L) DIV {TILE_TERMS}))"
        ).alias("block")
        unseen_frequency = _smoothed_frequency("0", "total", self.smoothing).alias(
            "unseen"
        )
        tile_sources = _replicate_per_tile(self.groups).select(
            "lang",
            blocks,
            "low",
            "high",
            "number",
            "source",
            "n_terms",
            unseen_frequency,
        )
        tile_keys = ["lang", "block", "low", "high"]
        compute_divergence = partial(_compute_tile_divergence, TILE_SOURCES, TILE_TERMS)
        tiles = tile_sources.groupBy(*tile_keys).cogroup(shares.groupBy(*tile_keys))
        partial_sums = tiles.applyInArrow(
            lambda left, right: compute_divergence(left, right),
            "lang string, a string, b string, value bigint",
        )
        pair_totals = partial_sums.groupBy("lang", "a", "b").agg(
            F.sum("value").alias("value")
        )
        symmetric_pairs_expr = "inline(array(struct(a AS source, b AS other), struct(b AS source, a AS other)))"
        return _add_rank(
            pair_totals.selectExpr("lang", symmetric_pairs_expr, "value"), "other"
        )

    def telling_terms(self, top: int = 10) -> DataFrame:
        """Return each source's ``top`` overrepresented terms relative to its language, ranked by ``value``."""
        lang_counts = self.shares.groupBy("lang", "ordinal").agg(
            F.sum("n").alias("lang_n")
        )
        joined = self.shares.join(lang_counts, ["lang", "ordinal"])
        overrepresented = joined.withColumn(
            "q", _smoothed_frequency("lang_n", "lang_total", self.smoothing)
        ).filter("p > q")
        scored = overrepresented.selectExpr(
            "lang", "source", "ordinal", "(p - q) * (p - q) DIV (p + q) AS value"
        )
        # Spark pushes the rank limit below the shuffle, so no single task receives all of a source's terms.
        top_terms = (
            _add_rank(scored, "ordinal")
            .filter(col("rank") <= top)
            .join(self.vocabulary.terms, ["lang", "ordinal"])
        )
        return top_terms.select(
            "lang", "source", col("term").cast("string"), "value", "rank"
        )


def _smoothed_frequency(count: str, total: str, smoothing: int) -> Column:
    """Return the scaled frequency, at least 1. Uses a decimal as the product overflows 64 bits at nine billion occurrences."""
    scaled = f"cast({count} + {smoothing:d} AS decimal(20, 0)) * {SCALE}"
    return expr(f"1 + {scaled} DIV greatest({total} + {smoothing:d} * n_terms, 1)")


def _add_rank(df: DataFrame, tie_breaker: str) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(desc("value"), tie_breaker)
    return df.withColumn("rank", row_number().over(window))


def _replicate_per_tile(df: DataFrame) -> DataFrame:
    """Replicate each source's rows once for every band of sources that its band is compared with."""
    source_band = expr(f"number DIV {TILE_SOURCES}")
    replicated = df.withColumn(
        "band", expr(f"explode(sequence(0L, (n_sources - 1) DIV {TILE_SOURCES}))")
    )
    return replicated.withColumns(
        {"low": least(source_band, "band"), "high": greatest(source_band, "band")}
    )


def _compute_tile_divergence(
    band_sources: int, block_terms: int, seats: pa.Table, shares: pa.Table
) -> pa.Table:
    """Compute the partial divergence over one block of terms for each pair of low-band and high-band sources."""
    seats = seats.sort_by("number")
    (tile,), source_indices = seats[:1].to_pylist(), seats["number"].to_numpy()
    block_start = tile["block"] * block_terms
    p = np.repeat(
        seats["unseen"].to_numpy()[:, None],
        min(block_terms, tile["n_terms"] - block_start),
        axis=1,
    )
    if len(shares):
        p[
            np.searchsorted(source_indices, shares["number"]),
            shares["ordinal"].to_numpy() - block_start,
        ] = shares["p"].to_numpy()
    bands = source_indices // band_sources
    pair_mask = np.triu((bands == tile["low"])[:, None] & (bands == tile["high"]), 1)
    values = [
        ((row - p[row_mask]) ** 2 // (row + p[row_mask])).sum(axis=1)
        for row, row_mask in zip(p, pair_mask)
    ]
    a, b = np.nonzero(pair_mask)
    key_columns = {
        "lang": seats["lang"].take(a),
        "a": seats["source"].take(a),
        "b": seats["source"].take(b),
    }
    return pa.table(key_columns | {"value": np.concatenate(values)})
