"""Executor-side logic for near-duplicate detection: sketch texts and align the candidates within a tile."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from skyclass.llm.alignment import has_common_subsequence
from skyclass.llm.batches import hash_words, mix64, cumulative_count, shingles

SKETCH_SCHEMA = "doc_id bigint, digest binary, size bigint, keys array<bigint>"
SHINGLES_SCHEMA = "doc_id bigint, shingles array<bigint>"
LINKS_SCHEMA = "doc_id bigint, partner bigint"

_RANK_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over shingles of lowercased words.

    Each of the ``tables`` hash tables ranks a text's shingles with its own hash function, takes the ``samples`` lowest,
    and hashes them in text order to form a bucket key. Texts whose shingles have Jaccard similarity j share a given
    key with a probability of about j ** samples. With the defaults, the false negative rate is 1 in 120 at j = 0.5,
    1 in 6,000 at 0.6, and negligible at 0.8.

    Two candidates are similar if their shared shingles cover at least ``threshold`` of the words in each, and their
    best word-level alignment matches at least the same fraction of its columns.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    samples: int = 3
    tables: int = 36
    seed: int = 1

    @property
    def match_share(self) -> float:
        """The minimum number of alignment matches, as a fraction of the two texts' combined word count."""
        return self.threshold / (1 + self.threshold) - 1e-12

    def words(self, text: str) -> np.ndarray:
        return hash_words(text.lower().encode().split())

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return the shingle hashes. A text shorter than one shingle yields a single shingle, or none if it is empty."""
        return shingles(words, max(1, min(self.shingle_words, len(words))))

    def sketch_rows(self, docs: Iterable[tuple[int, str]]) -> Iterator[tuple]:
        salts = np.random.default_rng(self.seed).integers(
            2**64, size=self.tables, dtype=np.uint64
        ) | np.uint64(1)
        for doc_id, text in docs:
            words = self.words(text)
            shingle_hashes = self.shingles(words)
            keys = (
                self._keys(_hash_with_occurrence_numbers(shingle_hashes), salts)
                if len(shingle_hashes)
                else shingle_hashes
            )
            yield doc_id, xxhash.xxh3_128_digest(words), len(shingle_hashes), keys.view(
                np.int64
            )

    def shingle_rows(self, docs: Iterable[tuple[int, str]]) -> Iterator[tuple]:
        return (
            (doc_id, self.shingles(self.words(text)).view(np.int64))
            for doc_id, text in docs
        )

    def _keys(self, shingle_hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
        min_indices = np.empty(
            (len(salts), min(self.samples, len(shingle_hashes))), np.intp
        )
        batch_size = max(1, _RANK_BATCH_SIZE // len(shingle_hashes))
        for start in range(0, len(salts), batch_size):
            ranks = shingle_hashes.astype(np.uint32) * salts[
                start : start + batch_size, None
            ].astype(np.uint32)
            for sample_indices in min_indices[start : start + batch_size].T:
                sample_indices[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), sample_indices] = 2**32 - 1
        keys = salts
        for sampled_hashes in shingle_hashes[np.sort(min_indices, axis=1)].T:
            keys = keys * salts + sampled_hashes
        return mix64(keys)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return enough edges between the two sides of a tile to connect all similar pairs.

        Rows with the same ``label`` are known to be connected. A pair is aligned only if it is not yet
        connected and has enough words in common, ignoring order.
        """
        doc_ids = tile["doc_id"].to_pylist()
        doc_words = list(map(self.words, tile["text"].to_pylist()))
        left_indices, right_indices = sorted(
            (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")),
            key=len,
        )
        _, components = np.unique(tile["label"].to_numpy(), return_inverse=True)
        edges = []
        for left, has_overlap in zip(
            left_indices,
            _find_overlapping_sets(
                list(map(_hash_with_occurrence_numbers, doc_words)),
                left_indices,
                right_indices,
                self.match_share,
            ),
        ):
            for right in right_indices[
                has_overlap & (components[right_indices] != components[left])
            ]:
                if components[left] != components[right] and self.similar(
                    doc_words[left], doc_words[right]
                ):
                    edges.append((doc_ids[right], doc_ids[left]))
                    components[components == components[right]] = components[left]
        pairs = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"doc_id": pairs[:, 0], "partner": pairs[:, 1]})

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        for words, other_words in ((a, b), (b, a)):
            query_shingles = self.shingles(words)
            other_shingles = np.sort(self.shingles(other_words))
            is_shared = (
                other_shingles.take(
                    np.searchsorted(other_shingles, query_shingles), mode="clip"
                )
                == query_shingles
            )
            if (
                np.convolve(is_shared, np.ones(self.shingle_words, bool)).mean()
                < self.threshold
            ):
                return False
        return has_common_subsequence(
            a, b, math.ceil(self.match_share * (len(a) + len(b)))
        )


def _hash_with_occurrence_numbers(hashes: np.ndarray) -> np.ndarray:
    """Rehash each value with its occurrence number, so that repeated values become distinct set elements."""
    return mix64(hashes + cumulative_count(hashes))


def _find_overlapping_sets(
    sets: Sequence[np.ndarray],
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    min_fraction: float,
) -> Iterator:
    """For each left set, yield a mask of the right sets overlapping it by ``min_fraction`` of their combined size."""
    sizes = np.array([len(elements) for elements in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(codes, sizes.cumsum()[:-1])
    right_codes = np.concatenate([encoded_sets[i] for i in right_indices])
    right_offsets = sizes[right_indices].cumsum() - sizes[right_indices]
    for left in left_indices:
        in_left = np.zeros(len(distinct), np.int32)
        in_left[encoded_sets[left]] = 1
        intersection_sizes = np.add.reduceat(
            in_left.take(right_codes), right_offsets, dtype=np.int32
        )
        yield intersection_sizes >= min_fraction * (sizes[left] + sizes[right_indices])
