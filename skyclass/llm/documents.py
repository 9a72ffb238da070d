"""Shared helpers for operators on document DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    split,
    struct,
    to_json,
    xxhash64,
)

from skyclass.operators.joins import lookup_unskewed

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"{WHITESPACE_PATTERN}+"), "")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    Texts are shuffled only if there are duplicate ids.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_row = max_by(struct("*"), struct(text_or_empty(), to_json(struct("*"))))
    return (
        docs_with_id.groupBy("doc_id")
        .agg(max_row.alias("row"))
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Apply a null-safe semi or anti join with a materialized table, which is broadcast if it is small on disk."""
    return lookup_unskewed(df, keys.select(*on), on, how)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` ids by hash, returning ``doc_id``, ``text``, ``label`` and the seeded hash ``draw``.

    Null labels and ids are ignored. If an id has several labels, the lowest is used.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = (
        matched_labels.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw", "doc_id")
        .limit(size)
    )
    sampled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    return sampled_docs.groupBy("doc_id", "label", "draw").agg(
        F.max("text").alias("text")
    )
