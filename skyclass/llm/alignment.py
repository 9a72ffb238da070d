"""Banded longest common subsequence (LCS) computation for two sequences."""

from __future__ import annotations

import numpy as np

_ROW_BATCH_SIZE = 256
_INITIAL_BAND_WIDTH = 32


def has_common_subsequence(a: np.ndarray, b: np.ndarray, min_length: int) -> bool:
    """Return whether two sequences have a common subsequence of at least ``min_length`` elements.

    The common prefix and suffix are trimmed first. The band for the rest starts narrow and doubles until it contains
    such an alignment, so the cost depends on how far the edits shift the sequences relative to each other.
    """
    for _ in ("front", "back"):
        shorter_len = min(len(a), len(b))
        prefix_len = int(np.append(a[:shorter_len] != b[:shorter_len], True).argmax())
        a = a[prefix_len:][::-1]
        b = b[prefix_len:][::-1]
        min_length = min_length - prefix_len
    shorter_len = min(len(a), len(b))
    band_width = _INITIAL_BAND_WIDTH
    while (
        min_length > 0
        and common_subsequence(a, b, max(min_length, shorter_len - band_width))
        < min_length
    ):
        if shorter_len - band_width <= min_length:
            return False
        band_width *= 2
    return True


def common_subsequence(a: np.ndarray, b: np.ndarray, min_length: int = 0) -> int:
    """Return the LCS length if it is at least ``min_length``, otherwise some value below ``min_length``.

    An alignment with that many matches skips few elements of either sequence, which confines it to a diagonal band.
    Each row of the band is stored as one integer, with a zero bit in each column where the length increases, and is
    updated with the bit-parallel recurrence of Crochemore, Iliopoulos, Pinzon and Reid (2001).
    """
    if min(len(a), len(b)) < max(min_length, 1):
        return 0
    max_skips_a = len(a) - int(min_length)
    max_skips_b = len(b) - int(min_length)
    row = finalized_length = band_start = band_end = 0
    for batch_start in range(0, len(a), _ROW_BATCH_SIZE):
        shift = max(0, batch_start - max_skips_a) - band_start
        finalized_length += shift - (row & ((1 << shift) - 1)).bit_count()
        band_start += shift
        overlap = band_end - band_start
        band_end = min(len(b), batch_start + _ROW_BATCH_SIZE + max_skips_b)
        band_mask = (1 << (band_end - band_start)) - 1
        row = (row >> shift) | (band_mask >> overlap << overlap)
        match_masks = np.packbits(
            a[batch_start : batch_start + _ROW_BATCH_SIZE, None]
            == b[band_start:band_end],
            axis=1,
            bitorder="little",
        )
        for match_mask in match_masks[match_masks.any(axis=1)]:
            matched_bits = row & int.from_bytes(match_mask, "little")
            row = ((row + matched_bits) | (row - matched_bits)) & band_mask
    return finalized_length + band_end - band_start - row.bit_count()
