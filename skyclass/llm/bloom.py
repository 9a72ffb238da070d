"""A Bloom filter of bounded size, used to drop most non-matching rows before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyclass.llm.batches import broadcast

BITS_PER_KEY = 32
MAX_BITS = 2**28

_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter with no false negatives. Exceeding its capacity only raises the false positive rate."""

    words: np.ndarray

    @classmethod
    def broadcast(cls, keys_df: DataFrame) -> Broadcast:
        """Build and broadcast a filter from ``keys_df``, a materialized single column of 64-bit hashes."""
        n_bits = min(
            MAX_BITS, 1 << (BITS_PER_KEY * keys_df.count() + 2**16).bit_length()
        )
        bit_index_exprs = ", ".join(
            f"shiftright(key, {shift}) & {n_bits - 1}" for shift in _SHIFTS
        )
        bits_df = keys_df.toDF("key").selectExpr(
            f"explode(array({bit_index_exprs})) AS place"
        )
        word = expr("bit_or(shiftleft(1L, int(place % 64))) AS word")
        nonzero_words = (
            bits_df.groupBy(expr("int(place DIV 64) AS number")).agg(word).toArrow()
        )
        words = np.zeros(n_bits // 64, np.int64)
        words[nonzero_words["number"].to_numpy()] = nonzero_words["word"].to_numpy()
        return broadcast(keys_df.sparkSession, cls(words))

    def admitted(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        indices = np.arange(len(keys))
        for shift in _SHIFTS:
            bit_indices = keys >> shift & 64 * len(self.words) - 1
            hits = np.flatnonzero(
                self.words[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            indices, keys = indices[hits], keys[hits]
        return indices
