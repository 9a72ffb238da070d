"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask secrets, and mix.

Every stage takes a SparkSession, the output of the previous stage, and the table directory.
All but the last preserve the input columns, regardless of their names. Texts are evaluated in full
without truncation, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyclass.llm.decontamination import drop_contaminated_documents, find_leaks
from skyclass.llm.mixing import MixPlan, cycling_weights
from skyclass.llm.near_duplicates import drop_near_duplicates
from skyclass.llm.quality_rules import QualityRules
from skyclass.llm.queries import SOURCE_WEIGHTS
from skyclass.llm.secret_scan import mask_secrets
from skyclass.sources.tables import read_table, write_table
from skyclass.sources.workspace import new_scratch_path, temporary_stages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the fixed quality rules and those learned from ``labels``. Drops null and empty texts."""
    return QualityRules.fit(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. Rows with a null id are retained."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a ``benchmark`` item. Null and empty texts are retained."""
    return drop_contaminated_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and null texts remain null."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as blocks, each with its shard, text and ``doc_ids``. Empty texts are ignored."""
    return MixPlan.plan(docs, cycling_weights(SOURCE_WEIGHTS)).blocks(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table.

    Each stage's output is written to shared storage as Parquet and read back, then its temporary tables are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        path = new_scratch_path(spark)
        with temporary_stages(spark):
            docs = write_table(stage_fn(spark, docs, sf_dir), path)
    return docs
