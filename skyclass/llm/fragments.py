"""Per-task logic for finding duplicate substrings: split texts into fragments and sort their suffixes.

A *window* is a substring of ``width`` bytes. Its *anchor* (minimizer) is the minimum hash of its 20-byte substrings,
so identical windows always share an anchor and adjacent windows usually do. A *fragment* is a run of windows with
the same anchor. Sorting the suffixes of an anchor's fragments therefore groups all copies of a window together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from skyclass.llm.batches import (
    chunk_by_weight,
    concat_ranges,
    collect_lists_by_key,
    mix64,
    get_run_lengths,
    find_run_starts,
    iter_tuples,
)
from skyclass.llm.packed_shuffle import PACKED_SCHEMA, BucketHierarchy, filled
from skyclass.llm.suffix_sort import deep_shallow_sort

ANCHOR_BYTES = 20
SHARED_SCHEMA = f"{PACKED_SCHEMA}, hot_anchor bigint, weight bigint"
ENTRY_DTYPE = np.dtype(
    [("anchor", "u8"), ("doc_id", "i8"), ("number", "i4"), ("weight", "i4")]
)
RANGE_DTYPE = np.dtype(
    [("anchor", "u8"), ("doc_id", "i8"), ("start", "i4"), ("end", "i4")]
)
RANGES_SCHEMA = "doc_id bigint, starts array<int>, ends array<int>"

_WINDOW_BATCH_SIZE = 2**18
_ANCHOR_BATCH_SIZE = 2**19
_FRAGMENT_BATCH_SIZE = 2**17
_SORT_BATCH_SIZE = 2**13
_HIGH_BITS_SHIFT = np.uint64(32)
_MULTIPLIERS = {0: 0x9E3779B97F4A7C15, 6: 0xC2B2AE3D27D4EB4F, 12: 0xD6E8FEB86659FD93}


@dataclass(frozen=True)
class Fragmenter:
    """Splits texts into fragments and finds duplicates among those that share an anchor.

    An anchor is encoded as a bucket id (high 32 bits) and a tag, and is a hot key if it occurs at least
    ``hot_weight`` times. Results from the anchor ``buckets`` are shuffled back to their documents through ``homes``,
    a separate set of buckets keyed by document id.
    """

    width: int
    buckets: BucketHierarchy
    homes: BucketHierarchy
    hot_weight: int

    @property
    def reach(self) -> int:
        """Maximum number of windows in a fragment."""
        return self.width - ANCHOR_BYTES + 1

    @property
    def record(self) -> np.dtype:
        """Structured dtype of a fragment. ``settled`` marks a known duplicate of text in an earlier document."""
        fields = [
            ("anchor", "u8"),
            ("doc_id", "i8"),
            ("start", "i4"),
            ("length", "i2"),
            ("settled", "?"),
        ]
        return np.dtype([*fields, ("bytes", "u1", self.width + self.reach - 1)])

    def cut(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor hash of each fragment. ``data`` must contain at least one window."""
        starts, min_hashes = [], []
        for batch_start in range(0, len(data) - self.width + 1, _WINDOW_BATCH_SIZE):
            hashes = self._lowest_hashes(
                data[batch_start : batch_start + _WINDOW_BATCH_SIZE + self.width - 1]
            )
            run_starts = find_run_starts(hashes)
            run_lengths = get_run_lengths(run_starts, len(hashes))
            if run_lengths.max() > self.reach:
                fragments_per_run = -(-run_lengths // self.reach)
                run_starts = np.repeat(
                    run_starts, fragments_per_run
                ) + self.reach * concat_ranges(fragments_per_run)
            starts.append(batch_start + run_starts)
            min_hashes.append(hashes[run_starts])
        return np.concatenate(starts), np.concatenate(min_hashes)

    def _lowest_hashes(self, data: bytes) -> np.ndarray:
        words, count = (
            np.ndarray(len(data) - 7, "<u8", data, strides=1).copy(),
            len(data) - ANCHOR_BYTES + 1,
        )
        words ^= words >> _HIGH_BITS_SHIFT
        min_hashes = sum(
            words[offset : offset + count] * np.uint64(multiplier)
            for offset, multiplier in _MULTIPLIERS.items()
        )
        span = 1
        while step := min(span, self.reach - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes

    def _to_documents(
        self, doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        """Merge ranges and pack them by document bucket."""
        merged = merge_ranges(doc_ids, starts, ends)
        return pa.table(
            self.homes.pack(
                _to_structured_array(
                    RANGE_DTYPE,
                    self.homes.anchors(merged[0])
                    >> _HIGH_BITS_SHIFT
                    << _HIGH_BITS_SHIFT,
                    *merged,
                )
            )
        )

    def list_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the anchors of ``(doc_id, data)`` rows, packed by bucket, with their document id and fragment index.

        If several documents in a chunk share an anchor, one entry carries the total weight. The others are
        already known to be shared, so they get weight 0 and are salted into random buckets to avoid skew.
        """
        doc_hashes = (
            (doc_id, self.cut(data)[1]) for doc_id, data in iter_tuples(batches)
        )
        for chunk in chunk_by_weight(
            doc_hashes, lambda pair: len(pair[1]), _ANCHOR_BATCH_SIZE
        ):
            sizes = np.array([len(hashes) for _, hashes in chunk])
            doc_ids = np.repeat([doc_id for doc_id, _ in chunk], sizes)
            fragment_indices = concat_ranges(sizes).astype(np.int32)
            anchors = self.buckets.anchors(
                np.concatenate([hashes for _, hashes in chunk])
            )
            weights = np.ones(len(anchors), np.int32)
            order = np.argsort(anchors)
            run_starts = find_run_starts(anchors[order])
            counts = get_run_lengths(run_starts, len(order))
            is_shared = _spans_multiple_documents(doc_ids[order], run_starts)
            weights[order[np.repeat(is_shared, counts)]] = 0
            weights[order[run_starts[is_shared]]] = counts[is_shared]
            needs_salt = weights == 0
            salted_keys = mix64(doc_ids[needs_salt].view(np.uint64)) + fragment_indices[
                needs_salt
            ].astype(np.uint64)
            anchors[needs_salt] = self.buckets.anchors(salted_keys)
            yield self.buckets.pack(
                _to_structured_array(
                    ENTRY_DTYPE, anchors, doc_ids, fragment_indices, weights
                )
            )

    def find_shared(self, entries: np.ndarray) -> pa.Table:
        """Return packed index ranges of fragments whose anchor occurs in another document, plus a row per hot anchor."""
        order = np.argsort(entries["anchor"])
        anchors, doc_ids, fragment_indices, weights = (
            entries[name][order] for name in ENTRY_DTYPE.names
        )
        run_starts = find_run_starts(anchors)
        is_shared = _spans_multiple_documents(
            doc_ids, run_starts
        ) | np.logical_or.reduceat(weights != 1, run_starts)
        entry_mask = np.repeat(is_shared, get_run_lengths(run_starts, len(anchors)))
        totals = np.add.reduceat(weights, run_starts, dtype=np.int64)
        is_hot = totals >= self.hot_weight
        shared_ranges = self._to_documents(
            doc_ids[entry_mask],
            fragment_indices[entry_mask],
            fragment_indices[entry_mask] + 1,
        )
        hot_anchors = pa.table(
            {
                "hot_anchor": anchors[run_starts[is_hot]].astype(np.int64),
                "weight": totals[is_hot],
            }
        )
        return pa.concat_tables([shared_ranges, hot_anchors], promote_options="default")

    def pack_shared(
        self, hot_anchors: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the fragments in the index ranges of ``(doc_id, data, starts, ends)`` rows, compressed by bucket."""
        shared_fragments = (
            self._fragments(*row) for row in iter_tuples(batches) if row[2]
        )
        for chunk in chunk_by_weight(shared_fragments, len, _FRAGMENT_BATCH_SIZE):
            fragments = np.concatenate(chunk)
            is_hot = np.isin(fragments["anchor"], hot_anchors)
            yield self.buckets.pack(
                np.concatenate([fragments[~is_hot], *self._scatter(fragments[is_hot])])
            )

    def _fragments(
        self, doc_id: int, data: bytes, range_starts: list[int], range_ends: list[int]
    ) -> np.ndarray:
        (starts, hashes), sizes = self.cut(data), np.subtract(range_ends, range_starts)
        fragments = np.zeros(sizes.sum(), self.record)
        fragment_indices = np.repeat(range_starts, sizes) + concat_ranges(sizes)
        max_length = fragments["bytes"].shape[1]
        fragments["anchor"] = self.buckets.anchors(hashes[fragment_indices])
        fragments["doc_id"], fragments["start"] = doc_id, starts[fragment_indices]
        fragments["length"] = (
            get_run_lengths(starts, len(data) - self.width + 1)[fragment_indices]
            + self.width
            - 1
        )
        raw_bytes = np.ndarray(
            (len(data), max_length), np.uint8, data + bytes(max_length), strides=(1, 1)
        )[fragments["start"]]
        fragments["bytes"] = raw_bytes * filled(fragments)
        return fragments

    def _scatter(self, fragments: np.ndarray) -> Iterator[np.ndarray]:
        """Distribute the fragments of hot anchors evenly across buckets to avoid skew.

        Duplicates within this task are resolved locally. Each remaining window is shuffled by a hash of all its bytes.
        """
        salts = mix64(np.arange(1, self.width + 1, dtype=np.uint64))
        for chunk in _chunk_by_anchor(fragments):
            is_duplicate = _flag_duplicate_fragments(chunk)
            windows = self._windows(chunk[~is_duplicate])
            is_duplicate_window = _flag_duplicate_fragments(windows, self.width)
            duplicates = np.concatenate(
                [chunk[is_duplicate], windows[is_duplicate_window]]
            )
            windows = windows[~is_duplicate_window]
            windows["anchor"] = self.buckets.anchors(
                windows["bytes"][:, : self.width] @ salts
            )
            duplicates["anchor"], duplicates["settled"] = (
                self.buckets.anchors(duplicates["doc_id"]),
                True,
            )
            yield from (windows, duplicates)

    def _windows(self, fragments: np.ndarray) -> np.ndarray:
        """Expand fragments into their sliding windows of ``width`` bytes."""
        counts = fragments["length"].astype(np.int64) - self.width + 1
        parent_indices = np.repeat(np.arange(len(fragments)), counts)
        offsets = concat_ranges(counts)
        windows = np.zeros(len(parent_indices), self.record)
        windows["anchor"], windows["doc_id"] = (
            fragments["anchor"][parent_indices],
            fragments["doc_id"][parent_indices],
        )
        windows["start"], windows["length"] = (
            fragments["start"][parent_indices] + offsets,
            self.width,
        )
        windows["bytes"][:, : self.width] = sliding_window_view(
            fragments["bytes"], self.width, axis=1
        )[parent_indices, offsets]
        return windows

    def find_repeats(self, fragments: np.ndarray) -> pa.Table:
        """Return packed byte ranges that also occur in an earlier document, using the bucket's suffix array.

        Whole-fragment duplicates are resolved first, so only the distinct fragments need a suffix sort.
        """
        location_fields = ["doc_id", "start", "length"]
        duplicates = [
            [fragments[name][fragments["settled"]] for name in location_fields]
        ]
        for chunk in _chunk_by_anchor(fragments, np.flatnonzero(~fragments["settled"])):
            is_duplicate = _flag_duplicate_fragments(chunk)
            remaining = chunk[~is_duplicate]
            run_starts = find_run_starts(remaining["anchor"])
            is_shared = np.repeat(
                _spans_multiple_documents(remaining["doc_id"], run_starts),
                get_run_lengths(run_starts, len(remaining)),
            )
            windows = self._windows(remaining[is_shared])
            for records, mask in (
                (chunk, is_duplicate),
                (windows, _flag_duplicate_fragments(windows, self.width)),
            ):
                duplicates.append([records[name][mask] for name in location_fields])
        doc_ids, starts, lengths = map(np.concatenate, zip(*duplicates))
        return self._to_documents(doc_ids, starts, starts + lengths)


def ranges_by_document(ranges: np.ndarray) -> pa.Table:
    """Return one row of merged ranges per document. Merging bounds the range count by the document's byte length."""
    doc_ids, starts, ends = merge_ranges(
        ranges["doc_id"], ranges["start"], ranges["end"]
    )
    return collect_lists_by_key("doc_id", doc_ids, starts=starts, ends=ends)


def merge_ranges(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each document, and return them sorted."""
    unique_ids, ranks = np.unique(doc_ids, return_inverse=True)
    order = np.argsort(ranks << 32 | starts)
    starts = (ranks << 32 | starts)[order]
    max_ends = np.maximum.accumulate((ranks << 32 | ends)[order])
    is_new_range = np.ones(len(order), bool)
    is_new_range[1:] = starts[1:] > max_ends[:-1]
    return (
        unique_ids[starts[is_new_range] >> 32],
        starts[is_new_range].astype(np.int32),
        max_ends[np.roll(is_new_range, -1)].astype(np.int32),
    )


def _to_structured_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(fields, dtype).view(dtype, np.ndarray)


def _spans_multiple_documents(
    doc_ids: np.ndarray, run_starts: np.ndarray
) -> np.ndarray:
    return np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
        doc_ids, run_starts
    )


def _chunk_by_anchor(
    fragments: np.ndarray, indices: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield the selected fragments sorted by anchor, in moderately sized chunks that never split an anchor."""
    indices = np.arange(len(fragments)) if indices is None else indices
    order = indices[np.argsort(fragments["anchor"][indices])]
    run_starts = find_run_starts(fragments["anchor"][order])
    chunk_starts = run_starts[find_run_starts(run_starts // _SORT_BATCH_SIZE)]
    return (
        fragments[order[start:end]]
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(order)])
    )


def _flag_duplicate_fragments(
    fragments: np.ndarray, width: int | None = None
) -> np.ndarray:
    """Return a mask of fragments that duplicate one with a smaller ``doc_id``, ignoring bytes beyond ``width``."""
    buckets = fragments["anchor"] << np.uint64(16) | fragments["length"].astype(
        np.uint64
    )
    order, run_starts = deep_shallow_sort(
        np.ascontiguousarray(fragments["bytes"][:, :width]), buckets
    )
    doc_ids = fragments["doc_id"][order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, run_starts),
        get_run_lengths(run_starts, len(order)),
    )
    return is_duplicate
