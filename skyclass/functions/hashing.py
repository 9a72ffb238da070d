"""Hash expressions for row fingerprinting and deterministic bucketing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, FloatType, StructField

from skyclass.functions.numbers import normalize_negative_zero
from skyclass.functions.sql import quoted

NUM_BUCKETS = 10_000


def hash_bucket(key: str, seed: int) -> str:
    """Assign a bucket using the first eight hex digits of the MD5 of ``<seed>:<key>``, modulo ``NUM_BUCKETS``.

    MD5 is slower than Spark's native hashes, but makes the bucket reproducible in other tools.
    """
    digest = f"md5(concat('{seed:d}:', string({key})))"
    return f"int(bigint(conv(substring({digest}, 1, 8), 16, 10)) % {NUM_BUCKETS})"


def content_hash(fields: Iterable[StructField]) -> str:
    """Compute a 64-bit hash of the given columns. Rows with equal values get the same hash."""
    hash_inputs = []
    for field in fields:
        column = quoted(field.name)
        is_floating_point = isinstance(field.dataType, (FloatType, DoubleType))
        # xxhash64 skips nulls, so without the null flag (1, NULL) and (NULL, 1) would collide.
        hash_inputs += [
            normalize_negative_zero(column) if is_floating_point else column,
            f"{column} IS NULL",
        ]
    return f"xxhash64({', '.join(hash_inputs)})"
