"""Per-partition functions that index items by latent-space cell and probe that index with a text's passages.

Computing every passage's cell would be slow, so the Bloom filter of occupied cells also holds *prefilter keys* (the
``gates`` column) for anchor words and for the words of passages with no core. Only passages that pass get a cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import Broadcast

from skyclass.llm.bloom import BloomFilter
from skyclass.llm.latent import (
    CORE_DISTANCE,
    PASSAGE_WORDS,
    LatentSpace,
    RetrievalConfig,
)
from skyclass.llm.passages import WordHasher, unpack_words

# ``length`` is set only for passages with no core. The binary columns hold the context window around the position.
INDEX_SCHEMA = "cell bigint, gates array<bigint>, length int, offset bigint, item_key bigint, own binary"
HITS_SCHEMA = "cell bigint, row_key bigint, place bigint, found binary"

_SHORT_PART = 8


def file_items(
    shared: Broadcast, run: int, retrieval: RetrievalConfig, items: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield at least one index entry for every ``run``-word window of an item, and for a shorter question or answer."""
    space = shared.value
    for key, packed, n_question in items:
        words, entries = unpack_words(packed), {}
        for part_start, part_end in sorted(
            {(0, n_question), (n_question, len(words)), (0, len(words))}
        ):
            length = min(run, PASSAGE_WORDS, part_end - part_start)
            # A very short part only counts as leaked next to the longer part, whose entries already cover that case.
            if length < min(_SHORT_PART, len(words) / 2) or length < 2:
                continue
            anchors, partners, coreless_starts = (
                part_start + positions
                for positions in space.cores(
                    words[part_start:part_end], length, retrieval
                )
            )
            cells, prefilter_keys = (
                space.cells(words[anchors], words[partners]).tolist(),
                _compute_prefilter_keys(words[anchors]).tolist(),
            )
            entries |= {
                (cell, anchor): (cell, [prefilter_key], None, anchor)
                for cell, prefilter_key, anchor in zip(cells, prefilter_keys, anchors)
            }
            for start in coreless_starts:
                if (passage := words[start : start + length]).tobytes() not in entries:
                    entries[passage.tobytes()] = (
                        space.cells(*passage[:, None])[0],
                        ~_compute_prefilter_keys(passage),
                        length,
                        start,
                    )
        contexts = _extract_context_windows(
            words,
            np.array([entry[-1] for entry in entries.values()], int),
            0,
            len(words),
        )
        yield from (
            (*entry, key, context) for entry, context in zip(entries.values(), contexts)
        )


def probe(
    hasher: WordHasher,
    space: Broadcast,
    occupied: Broadcast,
    lengths: Sequence[int],
    texts: Iterable[tuple],
) -> Iterator[tuple]:
    """Yield a hit for each position in each ``(key, text)`` whose cell passes the Bloom filter."""
    for chunk, words, text_offsets in hasher.stream(texts):
        args = space.value, occupied.value, words, text_offsets
        for cells, positions in [
            _compute_core_cells(*args),
            *(_compute_passage_cells(*args, length) for length in lengths),
        ]:
            hits = occupied.value.admitted(cells)
            text_indices = _find_text_indices(text_offsets, positions[hits])
            contexts = _extract_context_windows(
                words,
                positions[hits],
                text_offsets[text_indices],
                text_offsets[text_indices + 1],
            )
            keys = (chunk[text_index][0] for text_index in text_indices.tolist())
            yield from zip(
                cells[hits].tolist(),
                keys,
                (positions[hits] - text_offsets[text_indices]).tolist(),
                contexts,
            )


def _compute_core_cells(
    space: LatentSpace,
    occupied: BloomFilter,
    words: np.ndarray,
    text_offsets: np.ndarray,
) -> tuple:
    """Return the cell and anchor position for each candidate anchor paired with each nearby word that is no rarer."""
    anchors = occupied.admitted(_compute_prefilter_keys(words))
    text_indices = _find_text_indices(text_offsets, anchors)
    neighbors = anchors[:, None] + np.setdiff1d(
        np.arange(-CORE_DISTANCE, CORE_DISTANCE + 1), 0
    )
    is_no_rarer = (
        space.rarities(words.take(neighbors, mode="clip"))
        <= space.rarities(words[anchors])[:, None]
    )
    anchor_indices, neighbor_indices = np.nonzero(
        is_no_rarer
        & (text_offsets[text_indices, None] <= neighbors)
        & (neighbors < text_offsets[text_indices + 1, None])
    )
    return (
        space.cells(
            words[anchors[anchor_indices]],
            words[neighbors[anchor_indices, neighbor_indices]],
        ),
        anchors[anchor_indices],
    )


def _compute_passage_cells(
    space: LatentSpace,
    occupied: BloomFilter,
    words: np.ndarray,
    text_offsets: np.ndarray,
    n: int,
) -> tuple:
    """Return the cell and start of each n-gram whose words all pass the prefilter, dropping consecutive duplicates."""
    candidates = occupied.admitted(~_compute_prefilter_keys(words))
    starts = candidates[: 1 - n][candidates[n - 1 :] - candidates[: 1 - n] == n - 1]
    starts = starts[
        starts + n <= text_offsets[_find_text_indices(text_offsets, starts) + 1]
    ]
    cells = space.cells(*(words[starts + i] for i in range(n)))
    keep_mask = (np.diff(cells, prepend=0) != 0) | (np.diff(starts, prepend=-2) > 1)
    return cells[keep_mask], starts[keep_mask]


def _compute_prefilter_keys(words: np.ndarray) -> np.ndarray:
    return (words * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _find_text_indices(text_offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(text_offsets, positions, side="right") - 1


def _extract_context_windows(
    words: np.ndarray,
    centers: np.ndarray,
    start: np.ndarray | int,
    end: np.ndarray | int,
) -> list[bytes]:
    """Return the context window around each center, zero-padded outside the text bounds ``[start, end)``."""
    positions = centers + np.arange(1 - PASSAGE_WORDS, PASSAGE_WORDS)[:, None]
    return [
        window.tobytes()
        for window in (
            words.take(positions, mode="clip")
            * ((start <= positions) & (positions < end))
        ).T
    ]
