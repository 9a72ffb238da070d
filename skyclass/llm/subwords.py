"""A linear classifier over averaged embeddings of hashed word and character n-grams (Joulin et al., 2017)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from skyclass.llm.batches import hash_words, cumulative_count, shingles

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_END_OF_TEXT = 0
_REPEATED_BIGRAM = 1
_REPEATED_WORD = 2
# Averaging over many rows shrinks each row's gradient, so the embeddings use a higher learning rate.
_EMBEDDING_LR_MULTIPLIER = 600


@dataclass(frozen=True)
class SubwordHasher:
    """Extracts n-grams from text and hashes them to row indices in an embedding table with ``2 ** bits`` rows."""

    bits: int = 17
    shortest: int = 2
    longest: int = 4

    def groups(self, text: str) -> list[np.ndarray]:
        """Return the row indices of the word n-grams and of the character n-grams. Neither array is ever empty."""
        words = text.encode().split()
        return [
            self._word_rows(hash_words(words)),
            self._character_rows(b" ".join([b"", *words, b""]).decode()),
        ]

    def weighted(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct row indices and their averaging weights. Each n-gram group has equal total weight."""
        groups = self.groups(text)
        rows, inverse = np.unique(np.concatenate(groups), return_inverse=True)
        weights = np.repeat(
            [1 / len(groups) / len(group) for group in groups],
            [len(group) for group in groups],
        )
        return rows.astype(np.int32), np.bincount(inverse, weights).astype(np.float32)

    def _word_rows(self, word_hashes: np.ndarray) -> np.ndarray:
        """Hash words and bigrams. Repeats use reserved rows, as a bag of n-grams cannot otherwise detect repetition."""
        bigrams = shingles(word_hashes, 2)
        shift = np.uint64(64 - self.bits)
        word_rows = (word_hashes >> shift).astype(np.uint32)
        bigram_rows = (bigrams >> shift).astype(np.uint32)
        bigram_rows[cumulative_count(bigrams) > 0] = _REPEATED_BIGRAM
        word_rows[1:][word_hashes[1:] == word_hashes[:-1]] = _REPEATED_WORD
        return np.concatenate(
            [word_rows, bigram_rows, np.array([_END_OF_TEXT], np.uint32)]
        )

    def _character_rows(self, padded_text: str) -> np.ndarray:
        """Hash the character n-grams within each word, using spaces as word boundary markers."""
        codes = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        hashes = codes * _HASH_MULTIPLIER
        in_word = np.ones(len(codes), bool)
        rows = [np.array([_END_OF_TEXT], np.uint32)]
        for n in range(2, self.longest + 1):
            hashes = (hashes[:-1] + codes[n - 1 :]) * _HASH_MULTIPLIER
            in_word = (
                in_word[:-1] & (codes[n - 2 : -1] != ord(" "))
                if n > 2
                else in_word[:-1]
            )
            if n >= self.shortest:
                rows.append(hashes[in_word] >> np.uint32(32 - self.bits))
        return np.concatenate(rows)


@dataclass
class Weights:
    """Model parameters: the embedding table and the softmax output layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, hasher: SubwordHasher, dimensions: int, seed: int) -> Weights:
        output = (
            np.random.default_rng(seed).normal(size=(dimensions, 2)).astype(np.float32)
        )
        return cls(
            np.zeros((2**hasher.bits, dimensions), np.float32),
            output,
            np.zeros(2, np.float32),
        )

    def descend(
        self, examples: Sequence[tuple], learning_rates: np.ndarray, seed: Sequence[int]
    ) -> None:
        """Run one SGD step per learning rate over ``(rows, weights, label)`` examples, reshuffling each epoch."""
        rng = np.random.default_rng(seed)
        epochs = math.ceil(len(learning_rates) / len(examples))
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        for lr, example_idx in zip(learning_rates.astype(np.float32), order):
            rows, weights, label = examples[example_idx]
            vectors = self.embeddings.take(rows, axis=0)
            hidden = weights @ vectors
            logits = hidden @ self.output + self.bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            if abs(error[label]) > 1e-4:
                self.embeddings[rows] = vectors - np.outer(
                    weights, _EMBEDDING_LR_MULTIPLIER * lr * (self.output @ error)
                )
                self.output -= lr * np.outer(hidden, error)
                self.bias -= lr * error

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return each row's log-odds coefficient for label 1 and the intercept, which are sufficient for scoring."""
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0]), float(
            self.bias[1] - self.bias[0]
        )
