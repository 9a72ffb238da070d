"""Detect documents that contain verbatim or paraphrased benchmark items.

1. Fit a latent space with a randomised SVD of TF-IDF passages, and index the benchmark passages by cell.
2. Scan the corpus once for passages that fall in an occupied cell, and join them to the index in Spark.
3. Treat pairs with high cosine similarity as candidates, and verify them by longest common subsequence and by
   checking for the answer.

The benchmark remains a DataFrame throughout, so the number of corpus scans does not depend on its size.

The benchmark has columns ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and punctuation,
and treats each character as a word in scripts without spaces. ``unsearchable_items`` lists null or too-short items.
Each document row is evaluated independently and in full, regardless of id or length, so duplicate rows get the same
result. Null or empty texts never match, empty input returns no rows, and an empty benchmark produces no leaks.
Other columns are ignored or passed through, regardless of their names.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    make_valid_utf8,
    max_by,
    sort_array,
    struct,
    xxhash64,
)

from skyclass.llm.batches import broadcast, map_rows, iter_tuples
from skyclass.llm.bloom import BloomFilter
from skyclass.llm.documents import filter_by_keys, text_or_empty
from skyclass.llm.latent import CONTEXT_WORDS, RetrievalConfig, fit_latent_space
from skyclass.llm.latent_index import HITS_SCHEMA, INDEX_SCHEMA, file_items, probe
from skyclass.llm.passages import (
    WORD_BYTES,
    LeakCriteria,
    WordHasher,
    unpack_words,
    unpack_word_column,
)
from skyclass.operators.joins import lookup
from skyclass.sources.workspace import materialize

# Pad each side of a candidate span by this many words, plus half the item's length.
SLACK_WORDS = 8
# Extra padding for items with an answer, which may not directly follow the question.
ANSWER_GAP_WORDS = 32

_PAIR_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 256

log = logging.getLogger(__name__)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return a materialized DataFrame with one row per document and leaked benchmark item.

    The columns are ``doc_id``, ``row_key`` (a hash of id and text), ``item_id``, ``start`` (the word offset of the
    checked span), ``overlap`` (a fraction of the question's words) and ``has_answer``. If several spans match, the
    earliest with the highest overlap is kept. Exact copies and verbatim runs are always detected. A paraphrase is
    detected if it keeps two sufficiently rare words close together.
    """
    hasher = WordHasher.build()
    texts = docs.select(
        col("doc_id").cast("long"), _row_key().alias("key"), _to_valid_utf8()
    )
    all_items = materialize(_hash_benchmark_items(benchmark, hasher))
    items = all_items.filter(_is_searchable(criteria))
    if n_short := all_items.filter(~_is_searchable(criteria)).count():
        log.warning(
            "%d benchmark items are too short to be searched; unsearchable_items lists them",
            n_short,
        )

    space = broadcast(
        docs.sparkSession, fit_latent_space(texts, items, hasher, retrieval)
    )
    index_items = partial(file_items, space, criteria.verbatim_words, retrieval)
    repartitioned = items.select("key", "words", "n_question").repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    index = materialize(map_rows(repartitioned, index_items, INDEX_SCHEMA))
    candidates = materialize(_find_candidates(texts, index, hasher, space, retrieval))
    return materialize(_verify_candidates(candidates, texts, items, hasher, criteria))


def unsearchable_items(
    benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items too short to distinguish a leak from a chance match."""
    return (
        _hash_benchmark_items(benchmark, WordHasher.build())
        .filter(~_is_searchable(criteria))
        .select("item_id", "n_words")
    )


def build_leak_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the maximum ``overlap`` (0 if none) for each row."""
    summary = leaks.groupBy("doc_id", "row_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    joined = docs.select("doc_id", _row_key().alias("row_key")).join(
        summary.drop("doc_id"), "row_key", "left"
    )
    return joined.select(
        "doc_id",
        col("overlap").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("overlap", lit(0.0)).alias("overlap"),
    )


def drop_contaminated_documents(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows that leak a benchmark item, and return the rest unchanged."""
    keyed_docs = docs.select(_row_key().alias("row_key"), struct("*").alias("row"))
    return filter_by_keys(keyed_docs, leaks, ["row_key"], "anti").select("row.*")


def _row_key() -> Column:
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def _to_valid_utf8(name: str = "text") -> Column:
    return make_valid_utf8(text_or_empty(name)).alias(name)


def _is_searchable(criteria: LeakCriteria) -> Column:
    return col("n_words") >= max(criteria.shortest_item, 2)


def _hash_benchmark_items(benchmark: DataFrame, hasher: WordHasher) -> DataFrame:
    """Deduplicate items and hash question then answer into ``words``. Without a question, the answer serves as one."""

    def hash_items(items: Iterable[tuple]) -> Iterator[tuple]:
        for key, item_id, question, answer in items:
            words, (_, n_question, n_words) = hasher.joined([question, answer])
            yield key, item_id, f"{question} {answer}", words.tobytes(), n_question or n_words, n_words

    answer = (
        _to_valid_utf8("answer")
        if "answer" in benchmark.columns
        else lit("").alias("answer")
    )
    distinct_items = benchmark.select(
        col("item_id").cast("long"), _to_valid_utf8(), answer
    ).distinct()
    schema = "key bigint, item_id bigint, text string, words binary, n_question bigint, n_words bigint"
    return map_rows(distinct_items.select(xxhash64("*"), "*"), hash_items, schema)


def _find_candidates(
    texts: DataFrame,
    index: DataFrame,
    hasher: WordHasher,
    space: Broadcast,
    retrieval: RetrievalConfig,
) -> DataFrame:
    """Return ``row_key``, ``item_key`` and the item's estimated word offset ``at`` for similar passage pairs."""
    occupied_cells = BloomFilter.broadcast(
        index.select(explode(array_append("gates", col("cell"))))
    )
    lengths = index.agg(collect_set("length")).first()[0]
    hits = map_rows(
        texts.select("key", "text"),
        partial(probe, hasher, space, occupied_cells, lengths),
        HITS_SCHEMA,
    )
    cell_matches = lookup(materialize(hits), index, ["cell"])
    pairs = cell_matches.selectExpr(
        "row_key", "item_key", "place - offset AS at", "own", "found"
    )
    similar_pairs = pairs.mapInArrow(
        partial(_filter_by_cosine_similarity, space, retrieval.min_cosine),
        "row_key bigint, item_key bigint, at bigint",
    )
    offset_bins = similar_pairs.groupBy(
        "row_key", "item_key", floor(col("at") / SLACK_WORDS).alias("step")
    )
    return offset_bins.agg(F.min("at").alias("at")).drop("step")


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    items: DataFrame,
    hasher: WordHasher,
    criteria: LeakCriteria,
) -> DataFrame:
    """Verify each candidate against its document span. Only the words of candidate documents are shuffled."""
    extract_spans = partial(
        _extract_candidate_spans,
        hasher,
        BloomFilter.broadcast(candidates.select("row_key")),
    )
    candidate_docs = texts.mapInArrow(
        extract_spans, "doc_id bigint, row_key bigint, text binary"
    ).dropDuplicates(["row_key"])
    candidate_items = lookup(
        candidates,
        items.drop("text").withColumnRenamed("key", "item_key"),
        ["item_key"],
    )
    padding = f"({SLACK_WORDS} + n_words DIV 2 + if(n_question < n_words, {ANSWER_GAP_WORDS}, 0))"
    start = f"greatest(at - {padding}, 0)"
    end = f"at + n_words + {padding}"
    span_expr = f"substring(text, int({start} * {WORD_BYTES} + 1), int(({end} - {start}) * {WORD_BYTES})) AS stretch"
    key_cols = ["doc_id", "row_key", "item_id", "item_key"]
    spans = candidate_items.join(candidate_docs, "row_key").selectExpr(
        *key_cols, f"{start} AS start", "words", "n_question", span_expr
    )
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in key_cols),
            "start bigint, overlap double, has_answer boolean",
        ]
    )
    matches = spans.mapInArrow(partial(_verify_candidate_batches, criteria), schema)
    best_match = max_by(
        struct("start", "overlap", "has_answer"),
        struct("overlap", -col("start"), "has_answer"),
    )
    return (
        matches.groupBy(*key_cols)
        .agg(best_match.alias("best"))
        .select(*key_cols[:3], "best.*")
    )


def _filter_by_cosine_similarity(
    space: Broadcast, min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in filter(len, batches):
        item_words, doc_words = (
            unpack_word_column(pairs[name])[0].reshape(-1, CONTEXT_WORDS)
            for name in ("own", "found")
        )
        chunks = (
            slice(start, start + _PAIR_BATCH_SIZE)
            for start in range(0, len(pairs), _PAIR_BATCH_SIZE)
        )
        cosines = np.concatenate(
            [
                space.value.cosines(item_words[chunk], doc_words[chunk])
                for chunk in chunks
            ]
        )
        yield pairs.drop_columns(["own", "found"]).filter(cosines >= min_cosine)


def _extract_candidate_spans(
    hasher: WordHasher, keys: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    candidate_batches = (
        batch.take(keys.value.admitted(batch["key"].to_numpy())) for batch in batches
    )
    for chunk, words, offsets in hasher.stream(iter_tuples(candidate_batches)):
        doc_ids, row_keys = (
            pa.array([row[column] for row in chunk], pa.int64()) for column in (0, 1)
        )
        texts = [doc_words.tobytes() for doc_words in np.split(words, offsets[1:-1])]
        yield pa.record_batch({"doc_id": doc_ids, "row_key": row_keys, "text": texts})


def _verify_candidate_batches(
    criteria: LeakCriteria, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, _CANDIDATE_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _CANDIDATE_BATCH_SIZE)
    )
    input_cols = ["words", "n_question", "stretch"]
    for candidates in slices:
        candidates = candidates.filter(
            criteria.plausible(
                candidates["words"],
                candidates["n_question"].to_numpy(),
                candidates["stretch"],
            )
        )
        results = [
            criteria.check(unpack_words(words), n_question, unpack_words(span))
            for words, n_question, span in iter_tuples([candidates.select(input_cols)])
        ]
        if any(results):
            overlap, has_answer = map(pa.array, zip(*filter(None, results)))
            leaks = candidates.drop_columns(input_cols).filter(
                [result is not None for result in results]
            )
            yield leaks.append_column("overlap", overlap).append_column(
                "has_answer", has_answer
            )
