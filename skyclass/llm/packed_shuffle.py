"""Shuffle large numbers of small NumPy records into buckets by packing them into a few compressed rows.

A task emits one row per bucket for which it has records. With millions of buckets, those rows would hold one record
each. A task therefore packs into at most ``FAN_OUT`` *coarse* buckets, and a downstream task for each shard of a
coarse bucket splits it into finer ones. This keeps the row count proportional to the data size.

A record's bucket is the high 32 bits of its first field, the unsigned 64-bit ``anchor``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from skyclass.llm.batches import mix64, find_run_starts

FAN_OUT = 4_096
PACKED_SCHEMA = "bucket int, numbers binary, texts binary"

_HIGH_BITS_SHIFT = np.uint64(32)


@dataclass(frozen=True)
class BucketHierarchy:
    """A hierarchy of ``count`` buckets, ``span`` per coarse bucket. Each level divides the span by ``fan_out``."""

    count: int
    fan_out: int
    span: int

    @classmethod
    def of(cls, count: int) -> BucketHierarchy:
        levels = 1
        while FAN_OUT**levels < count:
            levels += 1
        fan_out = next(n for n in range(1, FAN_OUT + 1) if n**levels >= count)
        return cls(count, fan_out, fan_out ** (levels - 1))

    def anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a bucket (high 32 bits) and a tag that distinguishes hashes within it (low 32 bits)."""
        hashes = mix64(hashes.astype(np.uint64))
        return (hashes >> _HIGH_BITS_SHIFT) % np.uint64(
            self.count
        ) << _HIGH_BITS_SHIFT | hashes & np.uint64(2**32 - 1)

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack one compressed row per coarse bucket. Numeric fields are stored by byte plane, and text is unpadded."""
        compress = zstandard.ZstdCompressor(level=1).compress
        numeric_width = _numeric_field_bytes(records.dtype)
        buckets = (records["anchor"] >> _HIGH_BITS_SHIFT).astype(np.int32) // self.span
        order = np.argsort(buckets, kind="stable")
        run_starts = find_run_starts(buckets[order])
        numbers = []
        texts = []
        for indices in np.split(order, run_starts)[1:]:
            bucket_records = records[indices]
            numbers.append(
                compress(
                    bucket_records.view(np.uint8)
                    .reshape(len(bucket_records), -1)[:, :numeric_width]
                    .T.tobytes()
                )
            )
            texts.append(
                compress(bucket_records["bytes"][filled(bucket_records)])
                if numeric_width < bucket_records.itemsize
                else b""
            )
        columns = (
            buckets[order[run_starts]],
            pa.array(numbers, pa.binary()),
            pa.array(texts, pa.binary()),
        )
        return pa.record_batch(list(columns), names=["bucket", "numbers", "texts"])

    def apply(
        self,
        packed: DataFrame,
        dtype: np.dtype,
        func: Callable[[np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` once per bucket with all of its records. ``packed`` holds the rows produced by ``pack``."""
        if self.span == 1:
            return packed.groupBy("bucket").applyInArrow(
                lambda rows: func(_unpack_records(rows, dtype)), schema
            )
        next_level = replace(self, span=self.span // self.fan_out)
        # A shard is the size of one bucket. It is derived from the source partition id, so retries pick the same one.
        sharded = packed.withColumn(
            "share", pmod(F.hash("bucket", spark_partition_id()), lit(self.span))
        )
        repacked = sharded.groupBy("bucket", "share").applyInArrow(
            lambda rows: pa.table(next_level.pack(_unpack_records(rows, dtype))),
            PACKED_SCHEMA,
        )
        return next_level.apply(repacked, dtype, func, schema)


def filled(records: np.ndarray) -> np.ndarray:
    """Return a mask of the ``bytes`` that hold text: the first ``length`` of each record, or none if ``settled``."""
    lengths = np.where(records["settled"], 0, records["length"])
    return np.arange(records["bytes"].shape[1], dtype=np.int16) < lengths[:, None]


def _unpack_records(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    numeric_width = _numeric_field_bytes(dtype)

    def decompress_column(name: str) -> list[np.ndarray]:
        return [
            np.frombuffer(decompressor.decompress(packed.as_buffer()), np.uint8)
            for packed in rows[name]
        ]

    byte_planes = np.concatenate(
        [chunk.reshape(numeric_width, -1) for chunk in decompress_column("numbers")],
        axis=1,
    )
    records = np.zeros(byte_planes.shape[1], dtype)
    records.view(np.uint8).reshape(len(records), -1)[:, :numeric_width] = byte_planes.T
    if numeric_width < dtype.itemsize:
        records["bytes"][filled(records)] = np.concatenate(decompress_column("texts"))
    return records


def _numeric_field_bytes(dtype: np.dtype) -> int:
    return dtype.fields["bytes"][1] if "bytes" in dtype.names else dtype.itemsize
