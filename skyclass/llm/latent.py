"""A latent semantic space of passages, bucketed by locality-sensitive hashing so similar passages can be joined.

A passage's vector is the TF-IDF-weighted sum of its term embeddings. A *core* is a pair of distinct, nearby rare
words, the rarer of which is the *anchor*. A passage is indexed under the *cell* (LSH bucket) given by the orthant of
its core's vector. A copy or paraphrase that preserves one core therefore gets the same cell, with few false positives.
A passage of only common words has no core, as its cell would be a hot key. It is indexed by its whole vector instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from skyclass.llm.batches import map_rows, mix64, iter_tuples
from skyclass.llm.passages import WordHasher
from skyclass.llm.svd import right_singular_vectors
from skyclass.sources.workspace import materialize

TERM_BITS = 20
PASSAGE_WORDS = 13
# Size of the context window around an anchor, which covers every passage containing that anchor.
CONTEXT_WORDS = 2 * PASSAGE_WORDS - 1
CORE_DISTANCE = 3

_FITTED_PASSAGE_WORDS = 32
# Smoothing added to the corpus word count, since no word in a tiny corpus is frequent enough to cause a hot cell.
_UNSEEN_WORDS = 10**6
_CELL_DIMENSIONS = 64
_RANDOM_ROWS = 2 ** (TERM_BITS // 2)
# One mask row per passage in a context window, with ones at that passage's word positions.
_PASSAGE_MASKS = sliding_window_view(
    np.repeat(np.float32([0, 1, 0]), PASSAGE_WORDS)[1:-1], CONTEXT_WORDS
).copy()


@dataclass(frozen=True)
class RetrievalConfig:
    """Retrieval settings. The space has ``rank`` dimensions (at least 64) and is fitted on the ``fit_terms`` most
    frequent terms, using one passage from each of at most ``fit_passages`` documents and as many items.

    Two words form a core if the product of their relative frequencies is at most ``max_chance``. An item is indexed
    under all its cores below ``slight_chance``, its ``min_cores`` rarest cores, and the rarest core of each passage.
    A passage in the same cell is a candidate if its cosine similarity is at least ``min_cosine``.
    """

    rank: int = 128
    fit_passages: int = 4_000
    fit_terms: int = 4_096
    min_cores: int = 16
    max_chance: float = 2e-6
    slight_chance: float = 1e-9
    min_cosine: float = 0.4
    seed: int = 1


def words_to_terms(words: np.ndarray) -> np.ndarray:
    """Map word hashes to term IDs, which start at 1. Padding (0) maps to 0."""
    return np.maximum(words >> (32 - TERM_BITS), words > 0)


@dataclass(frozen=True)
class LatentSpace:
    """Term weights and embeddings. A term's embedding is its row of ``directions`` times a sign vector from ``flips``.

    ``rarity`` is a term's negative log relative frequency. Both it and ``idf`` are 0 for terms absent from the corpus.
    """

    idf: np.ndarray
    rarity: np.ndarray
    row_of_term: np.ndarray
    directions: np.ndarray
    flips: np.ndarray

    def rarities(self, words: np.ndarray) -> np.ndarray:
        return self.rarity[words_to_terms(words)]

    def vectors(self, words: np.ndarray, dimensions: int | None = None) -> np.ndarray:
        terms = words_to_terms(words)
        rows = self.row_of_term[terms]
        signs = self.flips[:, :dimensions].take(
            np.where(rows < _RANDOM_ROWS, terms // _RANDOM_ROWS, 0), axis=0
        )
        return self.directions[:, :dimensions].take(rows, axis=0) * signs

    def cells(self, *columns: np.ndarray) -> np.ndarray:
        """Hash the sign bits of each row's summed vector into a cell ID. Each column holds one word per row."""
        total = self.vectors(columns[0], _CELL_DIMENSIONS).astype(np.int16)
        for words in columns[1:]:
            total += self.vectors(words, _CELL_DIMENSIONS)
        return mix64(
            np.packbits(total > 0).view(np.uint64) + np.uint64(len(columns))
        ).view(np.int64)

    def cores(
        self, words: np.ndarray, passage_length: int, retrieval: RetrievalConfig
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an item's anchor positions, their partner positions, and the start offsets of passages with no core."""
        weights = np.append(self.rarities(words), np.zeros(CORE_DISTANCE))
        weight_windows = sliding_window_view(
            np.where(weights > 0, weights, -np.inf), CORE_DISTANCE + 1
        )
        next_words = sliding_window_view(
            np.pad(words[1:], (0, CORE_DISTANCE)), CORE_DISTANCE
        )
        pair_scores = np.where(
            words[:, None] == next_words,
            0,
            weight_windows[:, :1] + weight_windows[:, 1:],
        ).ravel()
        pair_scores[pair_scores < -np.log(retrieval.max_chance)] = 0
        top_k = max(
            retrieval.min_cores,
            np.count_nonzero(pair_scores >= -np.log(retrieval.slight_chance)),
        )
        top_pairs = np.argsort(-pair_scores, kind="stable")[:top_k]

        in_passage = (
            np.arange(passage_length)[:, None] + np.arange(1, CORE_DISTANCE + 1)
            < passage_length
        ).ravel()
        passage_scores = (
            sliding_window_view(pair_scores, len(in_passage))[::CORE_DISTANCE]
            * in_passage
        )
        selected = np.union1d(
            top_pairs,
            CORE_DISTANCE * np.arange(len(passage_scores))
            + passage_scores.argmax(axis=1),
        )
        left, gap = np.divmod(selected[pair_scores[selected] > 0], CORE_DISTANCE)
        right = left + gap + 1
        anchors = np.where(weights[left] >= weights[right], left, right)
        return (
            anchors,
            left + right - anchors,
            np.flatnonzero(~passage_scores.any(axis=1)),
        )

    def cosines(
        self, item_contexts: np.ndarray, doc_contexts: np.ndarray
    ) -> np.ndarray:
        """Return the maximum cosine similarity between aligned passages for each pair of context windows."""
        doc_contexts = doc_contexts * (item_contexts > 0)
        similarities = np.ones(len(item_contexts))
        # Identical passages have cosine 1, so skip computing vectors for pairs with an exact match.
        inexact = ((item_contexts != doc_contexts) @ _PASSAGE_MASKS.T).all(axis=1)
        (a, a_squared), (b, b_squared) = self._passages(
            item_contexts[inexact]
        ), self._passages(doc_contexts[inexact])
        similarities[inexact] = (
            np.vecdot(a, b) / np.sqrt(a_squared * b_squared).clip(min=1e-6)
        ).max(axis=1)
        return similarities

    def _passages(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage vectors of each context window and their squared norms.

        Contexts repeat across the candidate pairs of a cell, so they are deduplicated first.
        """
        packed_rows = contexts.view(f"V{CONTEXT_WORDS * contexts.itemsize}").ravel()
        _, unique_indices, inverse = np.unique(
            packed_rows, return_index=True, return_inverse=True
        )
        words = contexts[unique_indices]
        passages = (
            _PASSAGE_MASKS * self.idf[words_to_terms(words)][:, None]
        ) @ self.vectors(words).astype(np.float32)
        return passages[inverse], np.vecdot(passages, passages)[inverse]


def fit_latent_space(
    texts: DataFrame, items: DataFrame, hasher: WordHasher, retrieval: RetrievalConfig
) -> LatentSpace:
    """Fit the space on two DataFrames with a hash ``key`` and a ``text`` column. Term weights use all of ``texts``.

    A term's SVD residual, which is the entire vector for a rare term, is replaced by a random direction.
    Co-occurring terms therefore get similar embeddings, while rare terms remain distinguishable.
    """
    idf, rarity, n_docs = _compute_term_weights(texts, hasher)
    observed_terms = np.flatnonzero(idf)
    vocabulary = np.sort(
        observed_terms[
            np.argsort(idf[observed_terms], kind="stable")[: retrieval.fit_terms]
        ]
    )
    sampled_texts = texts.filter(
        pmod("key", lit(max(n_docs, 1))) < retrieval.fit_passages
    )
    vectorize = partial(_build_tf_idf_rows, hasher, idf, vocabulary)
    item_vectors, doc_vectors = (
        map_rows(
            df.select("key", "text"),
            vectorize,
            "key bigint, columns array<int>, values array<double>",
        )
        .orderBy("key")
        .limit(retrieval.fit_passages)
        for df in (items, sampled_texts)
    )
    rng = np.random.default_rng(retrieval.seed)
    latent = np.zeros((_RANDOM_ROWS + len(vocabulary), retrieval.rank))
    if len(vocabulary):
        matrix = materialize(
            item_vectors.union(doc_vectors).repartition(
                retrieval.fit_passages // 1_000 + 1
            )
        )
        basis = right_singular_vectors(
            matrix, len(vocabulary), retrieval.rank, seed=retrieval.seed
        )
        latent[_RANDOM_ROWS:, : basis.shape[1]] = basis
    residual = rng.normal(size=latent.shape)
    residual *= np.sqrt(
        (1 - np.square(latent).sum(axis=1)).clip(min=0)
        / np.square(residual).sum(axis=1)
    )[:, None]
    row_of_term = np.arange(len(idf), dtype=np.int32) % _RANDOM_ROWS
    row_of_term[vocabulary] = np.arange(_RANDOM_ROWS, len(latent))
    signs = rng.choice(np.array([-1, 1], np.int8), (_RANDOM_ROWS, retrieval.rank))
    signs[0] = 1
    return LatentSpace(
        idf,
        rarity,
        row_of_term,
        np.rint(127 * (latent + residual).clip(-1, 1)).astype(np.int8),
        signs,
    )


def _compute_term_weights(
    texts: DataFrame, hasher: WordHasher
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each term's smoothed IDF and rarity, and the document count."""
    counts = texts.select("text").mapInArrow(
        partial(_count_terms, hasher), "term int, docs bigint, words bigint"
    )
    term_counts = counts.groupBy("term").sum("docs", "words").toArrow()
    doc_freq, term_freq = totals = np.zeros((2, 2**TERM_BITS))
    totals[:, term_counts["term"].to_numpy()] = term_counts.columns[1:]
    idf = 1 + np.log((1 + doc_freq[0]) / (1 + doc_freq))
    rarity = np.log((term_freq.sum() + _UNSEEN_WORDS) / term_freq.clip(min=1))
    return *(
        np.where(term_freq > 0, weights, 0).astype(np.float32)
        for weights in (idf, rarity)
    ), int(doc_freq[0])


def _count_terms(
    hasher: WordHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency and occurrence count. Term 0 holds the total document count."""
    doc_freq, term_freq = np.zeros((2, 2**TERM_BITS), np.int64)
    for chunk, words, text_offsets in hasher.stream(iter_tuples(batches)):
        terms = words_to_terms(words).astype(np.intp)
        np.add.at(term_freq, terms, 1)
        for start, end in pairwise(text_offsets.tolist()):
            doc_freq[terms[start:end]] += 1
        doc_freq[0] += len(chunk)
    observed_terms = np.flatnonzero(doc_freq).astype(np.int32)
    yield pa.record_batch(
        {
            "term": observed_terms,
            "docs": doc_freq[observed_terms],
            "words": term_freq[observed_terms],
        }
    )


def _build_tf_idf_rows(
    hasher: WordHasher, idf: np.ndarray, vocabulary: np.ndarray, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield a sparse TF-IDF vector for one passage per text, sampled deterministically by its key."""
    for key, text in rows:
        words = hasher.words(text)
        start = (key >> 32) % max(1, len(words) - _FITTED_PASSAGE_WORDS + 1)
        terms, counts = np.unique(
            words_to_terms(words[start : start + _FITTED_PASSAGE_WORDS]),
            return_counts=True,
        )
        _, term_indices, columns = np.intersect1d(
            terms, vocabulary, assume_unique=True, return_indices=True
        )
        if len(columns):
            weights = counts * idf[terms]
            yield key, columns.astype(np.int32), weights[term_indices] / np.linalg.norm(
                weights
            )
