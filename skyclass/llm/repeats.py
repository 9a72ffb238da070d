"""Exact substring deduplication: remove byte sequences that also occur in a document with a smaller ID.

The full suffix array is never materialized. It is bucketed by anchor (see ``fragments``), and a first pass
over the anchor hashes drops those that occur in only one document. As a result, the shuffles carry about
seven bytes per anchor, plus only the text that may be duplicated.

Text is compared as UTF-8 bytes, and null text is treated as empty. Matches never cross document boundaries,
repeats within a single document are kept, and all matching is done against the original input. Rows with the
same ID are deduplicated to the one with the greatest text. Rows with a null ID are excluded from matching and
left intact. Text is never truncated, other columns are ignored regardless of name, and empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from skyclass.llm.batches import map_rows
from skyclass.llm.documents import select_id_and_text, deduplicate_by_id
from skyclass.llm.fragments import (
    ANCHOR_BYTES,
    ENTRY_DTYPE,
    RANGE_DTYPE,
    RANGES_SCHEMA,
    SHARED_SCHEMA,
    Fragmenter,
    ranges_by_document,
)
from skyclass.llm.packed_shuffle import PACKED_SCHEMA, BucketHierarchy
from skyclass.sources.workspace import materialize

MIN_REPEAT_BYTES = 50
BUCKET_BYTES = 2**23
HOT_WEIGHT = 4_096
# Cap on the hot anchors spread across buckets to reduce skew. Any other anchor has at most 1/N of the total weight.
MAX_HOT_ANCHORS = 200_000

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame, width: int = MIN_REPEAT_BYTES, hot_weight: int = HOT_WEIGHT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the remaining bytes (``kept``) per document.

    A byte is removed if it is part of a ``width``-byte substring that also occurs in an earlier document. A span
    may split a multi-byte character, so ``kept`` is binary.
    """
    if width < ANCHOR_BYTES:
        raise ValueError(f"width must be at least {ANCHOR_BYTES}")
    texts_df = select_id_and_text(deduplicate_by_id(docs)).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    n_bytes = texts_df.agg(F.sum(length("data"))).first()[0] or 0
    n_buckets = max(
        4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_bytes // BUCKET_BYTES,
    )
    anchor_buckets = BucketHierarchy.of(n_buckets)
    doc_buckets = BucketHierarchy.of(n_bytes // BUCKET_BYTES + 1)
    fragmenter = Fragmenter(width, anchor_buckets, doc_buckets, hot_weight)

    def join_ranges(packed_df: DataFrame) -> DataFrame:
        """Join byte ranges onto the texts. Both calls use a left join so that they reuse one shuffle of the texts."""
        return texts_df.join(
            doc_buckets.apply(
                packed_df, RANGE_DTYPE, ranges_by_document, RANGES_SCHEMA
            ),
            "doc_id",
            "left",
        )

    eligible_df = texts_df.filter(f"doc_id IS NOT NULL AND length(data) >= {width}")
    anchors_df = eligible_df.mapInArrow(fragmenter.list_anchors, PACKED_SCHEMA)
    shared_df = materialize(
        anchor_buckets.apply(
            anchors_df, ENTRY_DTYPE, fragmenter.find_shared, SHARED_SCHEMA
        )
    )
    hot_df = (
        shared_df.filter("hot_anchor IS NOT NULL")
        .orderBy(desc("weight"), "hot_anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    hot_anchors = hot_df.toArrow()["hot_anchor"].to_numpy().astype(np.uint64)

    candidates_df = join_ranges(shared_df.filter("hot_anchor IS NULL"))
    fragments_df = candidates_df.mapInArrow(
        partial(fragmenter.pack_shared, hot_anchors), PACKED_SCHEMA
    )
    repeats_df = anchor_buckets.apply(
        fragments_df, fragmenter.record, fragmenter.find_repeats, PACKED_SCHEMA
    )
    return map_rows(join_ranges(repeats_df), _remove_spans, _RESULT_SCHEMA)


def _remove_spans(docs: Iterable[tuple]) -> Iterator[tuple]:
    for doc_id, data, *ranges in docs:
        starts, ends = (values or [] for values in ranges)
        kept_bytes = b"".join(
            data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
        )
        yield doc_id, len(data), list(zip(starts, ends)), kept_bytes
