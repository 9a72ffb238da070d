"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all groups with NumPy.

Multikey quicksort orders the strings by their leading bytes, eight at a time. Groups that remain tied
share long prefixes, on which quicksort is slow, so they are sorted with blind tries instead.
"""

from __future__ import annotations

import numpy as np

from skyclass.llm.batches import get_run_lengths, find_run_starts

SHALLOW_BYTES = 16


def deep_shallow_sort(
    strings: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix, at least ``SHALLOW_BYTES`` wide, by bucket and then by content.

    Returns the sort order and the positions in that order where each run of equal rows starts.
    """
    groups = _SortGroups(buckets)
    _multikey_quicksort(
        groups,
        np.ascontiguousarray(strings[:, :SHALLOW_BYTES]).view(">u8").astype(np.uint64),
    )
    _blind_trie_sort(groups, strings)
    return groups.order, np.flatnonzero(groups.opens[:-1])


class _SortGroups:
    """A partially sorted row order, split into groups of rows that are still tied."""

    def __init__(self, buckets: np.ndarray) -> None:
        self.order = np.argsort(buckets)
        self.opens = np.zeros(len(buckets) + 1, bool)
        self.opens[find_run_starts(buckets[self.order])] = self.opens[-1] = True

    def undecided(self, positions: np.ndarray) -> np.ndarray:
        return positions[~(self.opens[positions] & self.opens[positions + 1])]

    def layout(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the group start offsets and group IDs for ``positions``, which must cover whole groups."""
        is_start = self.opens[positions]
        return np.flatnonzero(is_start), is_start.cumsum() - 1

    def split(
        self, positions: np.ndarray, group_ids: np.ndarray, key_bytes: np.ndarray
    ) -> np.ndarray:
        """Sort each group by a one-byte key per row, split it where the key changes, and return the reordered keys."""
        permutation = np.argsort(group_ids << 8 | key_bytes)
        self.order[positions] = self.order[positions[permutation]]
        key_bytes = key_bytes[permutation]
        self.opens[positions[1:]] |= key_bytes[1:] != key_bytes[:-1]
        return key_bytes


def _multikey_quicksort(groups: _SortGroups, keys: np.ndarray) -> None:
    """Three-way partition each group around a random pivot; only rows equal to the pivot advance to the next key."""
    rng = np.random.default_rng(0)
    depth = np.zeros(len(keys), np.int8)
    positions = groups.undecided(np.arange(len(keys)))
    while len(positions):
        starts, group_ids = groups.layout(positions)
        key = keys[groups.order[positions], depth[positions]]
        pivot = key[starts + rng.integers(get_run_lengths(starts, len(positions)))][
            group_ids
        ]
        side = groups.split(
            positions, group_ids, (key >= pivot).astype(np.uint8) + (key > pivot)
        )
        depth[positions] += side == 1
        positions = groups.undecided(positions[depth[positions] < keys.shape[1]])


def _blind_trie_sort(groups: _SortGroups, strings: np.ndarray) -> None:
    """Build each group's trie level by level from the root, storing only the leaf order.

    Each node skips the common prefix of its strings and branches on the first byte where they differ.
    """
    width = strings.shape[1]
    positions = groups.undecided(np.arange(len(strings)))
    while len(positions):
        starts, group_ids = groups.layout(positions)
        rows = strings[groups.order[positions]]
        differs = rows != rows[starts[group_ids]]
        row_idx = np.arange(len(rows))
        mismatch = differs.argmax(axis=1)
        prefix_len = np.minimum.reduceat(
            np.where(differs[row_idx, mismatch], mismatch, width), starts
        )[group_ids]
        is_branching = prefix_len < width
        positions = positions[is_branching]
        groups.split(
            positions,
            group_ids[is_branching],
            rows[row_idx[is_branching], prefix_len[is_branching]],
        )
        positions = groups.undecided(positions)
