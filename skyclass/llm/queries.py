"""Job entry points that run each operator with production settings on a table directory and return a flat DataFrame.

Input tables: ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from skyclass.llm.archive_files import Archives, Folder
from skyclass.llm.arrays import total
from skyclass.llm.chats import format_turns
from skyclass.llm.decontamination import find_leaks, build_leak_report
from skyclass.llm.divergence import SourceProfiles
from skyclass.llm.filter_audit import audit_filters, get_default_filters
from skyclass.llm.fixity import audit_replica
from skyclass.llm.licenses import LicenseMatcher, scan_licenses
from skyclass.llm.mixing import MixPlan, cycling_weights
from skyclass.llm.near_duplicates import cluster_near_duplicates
from skyclass.llm.quality_model import QualityModel
from skyclass.llm.quality_rules import QualityRules
from skyclass.llm.repeats import remove_repeated_spans
from skyclass.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from skyclass.llm.tokenization import decode, encode, load_tokenizer, n_tokens
from skyclass.sources import files
from skyclass.sources.tables import read_table, table_path

SOURCE_WEIGHTS = (3, 1, 2)
FOLDS = 5
GOOD_SCORE = 0.3
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a hash of those spans, and all detected spans.

    A pattern's span covers the full match, so the span of an assignment starts at the variable name.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, its results under the fixed and learned rules, and the matching rule."""
    docs = read_table(spark, data_dir, "documents")
    evaluated_df = QualityRules.fit(docs, read_table(spark, data_dir, "labels")).judge(
        docs
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations that are not a prefix of another, turn by turn, with the assistant's spans."""
    return format_turns(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster ID (the cluster's smallest ``doc_id``) and a duplicate flag."""
    clusters_df = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "is_duplicate", ~col("doc_id").eqNullSafe(col("class_id"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the number of its words in the mix."""
    mix = MixPlan.plan(
        read_table(spark, data_dir, "documents"), cycling_weights(SOURCE_WEIGHTS)
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a fifth of the IDs from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))
    docs = read_table(spark, data_dir, "documents")
    scores_df = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    ).score(docs)
    predicted = (col("score") >= GOOD_SCORE).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a hash of the remaining bytes."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total(transform("spans", lambda span: span.end - span.start)).alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses matched by name, those matched by name or notice, and the top notice coverage.

    If ``data_dir`` has a ``licenses`` table (``label``, ``text``), those full license texts are matched as well.
    """
    has_templates = files.exists(spark, table_path(data_dir, "licenses"))
    matcher = (
        LicenseMatcher.from_table(read_table(spark, data_dir, "licenses"))
        if has_templates
        else None
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    phrases = col("phrases")
    notices = col("notices")
    return scan_licenses(read_table(spark, data_dir, "documents"), matcher).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases.start).alias("first_word"),
        array_max(phrases.start).alias("last_word"),
        format_labels(phrases.label).alias("base_labels"),
        format_labels(concat(phrases.label, notices.label)).alias("labels"),
        coalesce(array_max(notices.coverage), lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, the benchmark items it leaks, and its highest overlap with an item."""
    docs = read_table(spark, data_dir, "documents")
    return build_leak_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def replica_damage(spark: SparkSession, original: Folder, replica: Folder) -> DataFrame:
    """Compare two web archive directories and return the corrupt, moved, missing and extra records."""
    return audit_replica(Archives.open(spark, original), Archives.open(spark, replica))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per language and source, the divergence from each other source and the top ten overrepresented terms."""
    profiles = SourceProfiles.fit(read_table(spark, data_dir, "documents"))
    pairs_df = profiles.pairs().selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
    )
    return pairs_df.union(
        profiles.telling_terms().selectExpr(
            "lang", "source", "'term'", "term", "value", "rank"
        )
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, a hash of its token IDs, and a hash of the decoded bytes."""
    tokenizer = load_tokenizer(spark, RANKS_FILE, tokenizer_dir)
    return decode(
        encode(read_table(spark, data_dir, "documents"), tokenizer), tokenizer
    ).select(
        "doc_id",
        n_tokens(col("ids")).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("data", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed documents (total, good and toxic) per source, ordering of the five default filters, and step."""
    labels_df = read_table(spark, data_dir, "labels")
    tracked_subsets = {
        "good_lost": labels_df.filter("quality = 1"),
        "toxic_lost": labels_df.filter("toxic = 1"),
    }
    return audit_filters(
        read_table(spark, data_dir, "documents"),
        get_default_filters(),
        "source",
        tracked_subsets,
    )
