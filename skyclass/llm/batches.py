"""Helpers for NumPy code that runs in Spark tasks: reading and writing Arrow batches, and hashing words."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_ROWS = 256
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def map_rows(
    df: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``work`` as tuples, converting only a few rows at a time to Python objects."""
    return df.mapInArrow(
        partial(_map_rows, work, to_arrow_schema(StructType.fromDDL(schema))), schema
    )


def _map_rows(
    work: Callable, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in batched(work(iter_tuples(batches)), _SLICE_ROWS):
        yield pa.record_batch(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
            schema,
        )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definition, which Spark would otherwise expect executors to import."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), _SLICE_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(offset, _SLICE_ROWS).columns
                )
            )


def chunk_by_weight(items: Iterable, weight_fn: Callable, limit: int) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each as soon as its total weight reaches ``limit``."""
    chunk, chunk_weight = [], 0
    for item in items:
        chunk.append(item)
        chunk_weight += weight_fn(item)
        if chunk_weight >= limit:
            yield chunk
            chunk, chunk_weight = [], 0
    if chunk:
        yield chunk


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])
    )


def get_run_lengths(starts: np.ndarray, length: int) -> np.ndarray:
    return np.diff(starts, append=length)


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each of the sizes."""
    return np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)


def collect_lists_by_key(name: str, key: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per distinct key, with the values of each column collected into a list."""
    order = np.argsort(key, kind="stable")
    starts = find_run_starts(key[order])
    offsets = pa.array(np.append(starts, len(key)), pa.int32())
    lists = {
        column: pa.ListArray.from_arrays(offsets, values[order])
        for column, values in columns.items()
    }
    return pa.table({name: key[order[starts]], **lists})


def flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit words that diffuses every input bit."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` consecutive word hashes. The result is empty if the input is shorter."""
    n_shingles = max(0, len(word_hashes) - width + 1)
    rolling_hashes = word_hashes[:n_shingles]
    for i in range(1, width):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_GAMMA + word_hashes[i : i + n_shingles]
        )
    return mix64(rolling_hashes)


def cumulative_count(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    sorted_values = np.sort(values)
    counts = np.zeros(len(values), np.uint64)
    if (sorted_values[1:] == sorted_values[:-1]).any():
        counts[np.argsort(values, kind="stable")] = concat_ranges(
            get_run_lengths(find_run_starts(sorted_values), len(values))
        )
    return counts
