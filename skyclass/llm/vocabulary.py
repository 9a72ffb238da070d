"""Per-language vocabularies of terms that meet a minimum document frequency, stored as finite-state transducers.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. The first pass over the texts
selects the terms to keep. These are sorted and split into *shards* of bounded size, and each shard's transducer is
built in a task. The second pass uses the transducers to encode terms as ordinals, which all later steps work with.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod

from skyclass.llm.batches import (
    broadcast,
    chunk_by_weight,
    get_run_lengths,
    find_run_starts,
    iter_tuples,
)
from skyclass.llm.transducer import UNKNOWN, Transducer
from skyclass.operators.running import add_running_totals
from skyclass.sources.workspace import is_small, materialize

SHARD_TERMS = 2**17
# Salting factor for shards that are not broadcast. A shard's range may contain very many rare terms, causing skew.
SHARD_COPIES = 4

_MAX_CHUNK_BYTES = 2**23
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
_TRANSDUCER_FIELDS = [field.name for field in fields(Transducer)]
_SHARDS_SCHEMA = (
    "lang string, first bigint, first_term binary, "
    "arcs array<bigint>, targets array<int>, outputs array<int>, accepting array<boolean>"
)
_ROUTED_SCHEMA = "lang string, first bigint, source string, term binary, n bigint"
_COUNTS_SCHEMA = "lang string, source string, ordinal bigint, n bigint"

# Maps each language to the first terms and first ordinals of its shards.
ShardIndex = Mapping[str, tuple[Sequence[bytes], Sequence[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """Two materialized tables: ``terms`` (``lang``, ``term``, ``ordinal``) and ``shards`` (the transducers)."""

    terms: DataFrame
    shards: DataFrame

    @classmethod
    def fit(cls, texts: DataFrame, min_documents: int) -> Vocabulary:
        """Build a vocabulary from one row per document, with non-null ``lang``, ``source`` and binary ``data``."""
        doc_freqs = texts.mapInArrow(
            _count_document_frequencies, "lang string, term binary, n bigint"
        )
        frequent = materialize(
            doc_freqs.groupBy("lang", "term")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") >= min_documents)
        )
        numbered = add_running_totals(frequent, ["lang"], ["term"], {"number": lit(1)})
        terms = materialize(
            numbered.select("lang", "term", (col("number") - 1).alias("ordinal"))
        )
        sharded = terms.withColumn(
            "first", col("ordinal") - col("ordinal") % SHARD_TERMS
        )
        return cls(
            terms,
            materialize(
                sharded.groupBy("lang", "first").applyInArrow(
                    _build_shard, _SHARDS_SCHEMA
                )
            ),
        )

    def count(self, texts: DataFrame) -> DataFrame:
        """Return the term count ``n`` per ``lang``, ``source`` and ``ordinal``, omitting zero counts.

        Transducers that are small on disk are broadcast. Otherwise each term is shuffled to the shard that covers it.
        """
        shard_starts = sorted(
            self.shards.select("lang", "first_term", "first").collect()
        )
        directory = {
            lang: tuple(zip(*group))[1:]
            for lang, group in groupby(shard_starts, lambda row: row.lang)
        }
        if is_small(self.shards):
            shards = self.shards.toArrow()
            shard_keys = zip(shards["lang"].to_pylist(), shards["first"].to_pylist())
            transducers = {
                key: _load_transducer(shards, row_idx)
                for row_idx, key in enumerate(shard_keys)
            }
            transducers_bc = broadcast(texts.sparkSession, transducers)
            counts = texts.mapInArrow(
                partial(_count_terms_map_side, directory, transducers_bc),
                _COUNTS_SCHEMA,
            )
        else:
            routed = texts.mapInArrow(
                partial(_route_terms_to_shards, directory), _ROUTED_SCHEMA
            )
            salted = routed.withColumn(
                "copy", pmod(F.hash("source", "term", "n"), lit(SHARD_COPIES))
            )
            replicas = self.shards.drop("first_term").withColumn(
                "copy", explode(lit(list(range(SHARD_COPIES))))
            )
            colocated = salted.unionByName(
                replicas, allowMissingColumns=True
            ).repartition("lang", "first", "copy")
            ordered = colocated.sortWithinPartitions(
                "lang", "first", col("term").isNotNull()
            )
            counts = ordered.mapInArrow(_count_routed_terms, _COUNTS_SCHEMA)
        return counts.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class _Chunk:
    """Tokenized documents in one language. Each token has an index into ``terms`` (its code) and a document index."""

    lang: str
    sources: pa.DictionaryArray
    terms: pa.LargeBinaryArray
    codes: np.ndarray
    documents: np.ndarray

    @classmethod
    def of(cls, lang: str, sources: Sequence[str], texts: Sequence[bytes]) -> _Chunk:
        joined = b"\0".join([b"", *texts, b""]).translate(_TERM_TRANSLATION_TABLE)
        is_term_byte = np.frombuffer(joined, np.uint8) != 0
        starts, ends = (
            np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1]).reshape(-1, 2).T
        )
        buffers = [
            None,
            pa.py_buffer(np.append(0, (ends - starts).cumsum())),
            pa.py_buffer(joined.replace(b"\0", b"")),
        ]
        terms = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        doc_offsets = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        documents = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(doc_offsets)
        )
        return cls(
            lang,
            pa.array(sources).dictionary_encode(),
            terms.dictionary,
            terms.indices.to_numpy(),
            documents,
        )

    def count_by(
        self, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count tokens per distinct (term code, group ID) pair and return the codes, group IDs and counts."""
        pairs = np.sort(self.codes.astype(np.int64) << 32 | group_ids)
        run_starts = find_run_starts(pairs)
        return (
            pairs[run_starts] >> 32,
            pairs[run_starts].astype(np.int32),
            get_run_lengths(run_starts, len(pairs)),
        )

    def count_by_source(
        self, term_mask: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        codes, sources, counts = self.count_by(
            self.sources.indices.to_numpy()[self.documents]
        )
        return (
            codes[term_mask[codes]],
            self.sources.dictionary.take(sources[term_mask[codes]]),
            counts[term_mask[codes]],
        )

    def shards(self, directory: ShardIndex) -> np.ndarray:
        """Return, for each term, the first ordinal of the shard whose range covers it."""
        first_terms, first_ordinals = directory[self.lang]
        if len(first_ordinals) == 1:
            return np.zeros(len(self.terms), np.int64)
        shard_indices = np.fromiter(
            map(partial(bisect_right, first_terms[1:]), self.terms.to_pylist()),
            np.int64,
        )
        return np.array(first_ordinals)[shard_indices]

    def batch(self, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {"lang": pa.repeat(self.lang, len(columns["n"])), **columns}
        )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], languages: ShardIndex | None = None
) -> Iterator[_Chunk]:
    for rows in chunk_by_weight(
        iter_tuples(batches), lambda row: len(row[2]) + 100, _MAX_CHUNK_BYTES
    ):
        for lang, group in groupby(
            sorted(rows, key=lambda row: row[0]), lambda row: row[0]
        ):
            if languages is None or lang in languages:
                _, sources, texts = zip(*group)
                yield _Chunk.of(lang, sources, texts)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        yield chunk.batch(
            term=chunk.terms.cast(pa.binary()),
            n=np.bincount(chunk.count_by(chunk.documents)[0]),
        )


def _build_shard(terms: pa.Table) -> pa.Table:
    ordered = terms.sort_by("ordinal")
    transducer = Transducer.build(ordered["term"].to_pylist())
    metadata = {
        "lang": ordered["lang"][:1],
        "first": ordered["first"][:1],
        "first_term": ordered["term"][:1],
    }
    return pa.table(
        metadata | {name: [getattr(transducer, name)] for name in _TRANSDUCER_FIELDS}
    )


def _load_transducer(shards: pa.Table | pa.RecordBatch, row_idx: int) -> Transducer:
    return Transducer(
        *(
            shards[name][row_idx].values.to_numpy(zero_copy_only=False)
            for name in _TRANSDUCER_FIELDS
        )
    )


def _count_terms_map_side(
    directory: ShardIndex, transducers: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, directory):
        shard_offsets = chunk.shards(directory)
        ordinals = np.full(len(chunk.terms), UNKNOWN)
        for shard_offset in np.unique(shard_offsets).tolist():
            term_indices = np.flatnonzero(shard_offsets == shard_offset)
            local_ordinals = transducers.value[chunk.lang, shard_offset].ordinals(
                chunk.terms.take(term_indices)
            )
            ordinals[term_indices] = np.where(
                local_ordinals == UNKNOWN, UNKNOWN, shard_offset + local_ordinals
            )
        codes, sources, counts = chunk.count_by_source(ordinals != UNKNOWN)
        yield chunk.batch(source=sources, ordinal=ordinals[codes], n=counts)


def _route_terms_to_shards(
    directory: ShardIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, directory):
        codes, sources, counts = chunk.count_by_source(np.ones(len(chunk.terms), bool))
        terms = chunk.terms.take(codes).cast(pa.binary())
        yield chunk.batch(
            first=chunk.shards(directory)[codes], source=sources, term=terms, n=counts
        )


def _count_routed_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map routed term counts to ordinals. Rows must be sorted so that each shard directly precedes its terms."""
    transducer = None
    for batch in batches:
        is_shard = batch["term"].is_null().to_numpy(zero_copy_only=False)
        run_starts = find_run_starts(is_shard)
        for start, size in zip(run_starts, get_run_lengths(run_starts, len(batch))):
            rows = batch.slice(start, size)
            if is_shard[start]:
                transducer = _load_transducer(rows, size - 1)
                continue
            local_ordinals = transducer.ordinals(rows["term"].cast(pa.large_binary()))
            with_ordinals = rows.append_column(
                "ordinal", pa.array(rows["first"].to_numpy() + local_ordinals)
            )
            yield with_ordinals.select(["lang", "source", "ordinal", "n"]).filter(
                local_ordinals != UNKNOWN
            )
