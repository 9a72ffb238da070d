"""Executor-side byte-pair encoding (BPE), based on finding the last token of every prefix of a text.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
So among the tokens that end a prefix, exactly one is compatible with the last token of the preceding text. A *prefix
table* stores that token for each byte. Backtracking through it yields the encoding of any prefix, and it can be
extended without changing existing entries.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import accumulate, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex

# Matches contractions, then letters, digits or symbols after an optional space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which tiktoken treats as symbols.
_NEW_UNICODE_LETTERS = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    r"\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# The leading character class is a fast path that lets most characters skip the long list.
_NEW_UNICODE_LETTER_PATTERN = re.compile(
    rf"[^\x00-\u0557](?<=[{_NEW_UNICODE_LETTERS}])"
)
_MAX_CACHE_ENTRIES = 2**19
_MAX_CACHE_KEY_LENGTH = 32


class _BoundedCache(dict):
    """Memoizes a function for short keys. All entries are evicted when the cache is full."""

    def __init__(self, compute: Callable) -> None:
        self.compute = compute

    def __missing__(self, key: Sequence):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self.compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class Tokenizer:
    """Byte-level BPE tokenizer. ``ranks`` gives the merge order; each ``pattern`` match (*piece*) is encoded separately.

    Token ids and prefix tables are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A byte-level vocabulary has a token for every byte, and no rank twice"
            )
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.longest = max(map(len, ranks))
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._valid, self._ids = _BoundedCache(self._survive_merging), _BoundedCache(
            self._encode_piece
        )

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.ranks, self.pattern.pattern)

    def split(self, text: str) -> list[str]:
        masked, n_masked = _NEW_UNICODE_LETTER_PATTERN.subn("\ufffd", text)
        if n_masked:
            return [
                text[match.start() : match.end()]
                for match in self.pattern.finditer(masked)
            ]
        return self.pattern.findall(text, concurrent=False)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._ids.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes | None:
        """Decode packed token ids to bytes, or return None if an id is truncated or unknown."""
        token_ids = np.frombuffer(ids, "<u4", len(ids) // 4)
        if len(ids) % 4 or token_ids.max(initial=0) >= len(self.tokens):
            return None
        tokens = self._token_array.take(token_ids)
        _, offsets, data = tokens.buffers()
        return (
            None
            if tokens.null_count
            else data[: np.frombuffer(offsets, np.int64)[len(tokens)]].to_pybytes()
        )

    def table(self, text: str) -> bytes:
        return b"".join(
            _pack_ids(self._fill(piece.encode(), [])) for piece in self.split(text)
        )

    def read_ids(self, table: bytes) -> bytes:
        return self._step_back(np.frombuffer(table, "<u4").tolist())

    def revise(self, table: bytes, old_text: str, new_text: str) -> bytes:
        """Update the prefix table of ``old_text`` for ``new_text``, recomputing only the entries near the edit."""
        old_pieces, new_pieces = (
            [piece.encode() for piece in self.split(text)]
            for text in (old_text, new_text)
        )
        prefix_len, suffix_len = _common_prefix_suffix_lengths(old_pieces, new_pieces)
        replaced = old_pieces[prefix_len : len(old_pieces) - suffix_len]
        added = new_pieces[prefix_len : len(new_pieces) - suffix_len]
        offsets = [*accumulate((4 * len(piece) for piece in old_pieces), initial=0)][
            prefix_len : len(old_pieces) - suffix_len + 1
        ]
        old_entries = [
            np.frombuffer(table[start:end], "<u4").tolist()
            for start, end in pairwise(offsets)
        ] or [[]]
        # The first new piece may share a prefix with the first old one, and the last a suffix with the last old one.
        reuse_indices = [0, *[-1] * (len(added) - 1)]
        new_entries = (
            self._refill(piece, (replaced or [b""])[i], old_entries[i])
            for piece, i in zip(added, reuse_indices)
        )
        return b"".join(
            [table[: offsets[0]], *map(_pack_ids, new_entries), table[offsets[-1] :]]
        )

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array(self.tokens, pa.large_binary())

    def _encode_piece(self, piece: str) -> bytes:
        return self._step_back(self._fill(piece.encode(), []))

    def _step_back(self, entries: Sequence[int]) -> bytes:
        ids, end = [], len(entries)
        while end:
            ids.append(entries[end - 1])
            end -= len(self.tokens[ids[-1]])
        return _pack_ids(ids[::-1])

    def _fill(
        self, piece: bytes, entries: list[int], max_length: int | None = None
    ) -> list[int]:
        """Extend a piece's prefix table ``entries`` in place to cover the whole piece, or ``max_length`` bytes."""
        get_rank = self.ranks.get
        is_valid_pair = self._valid
        for end in range(len(entries) + 1, (max_length or len(piece)) + 1):
            for start in range(end - 1, 0, -1):
                token = get_rank(piece[start:end])
                if token is not None and is_valid_pair[entries[start - 1], token]:
                    break
            else:
                token = get_rank(piece[:end])
            entries.append(token)
        # A piece that is itself in the vocabulary is encoded as that token, even if no merges produce it.
        if len(entries) == len(piece) <= self.longest:
            entries[-1] = get_rank(piece, entries[-1])
        return entries

    def _refill(
        self, piece: bytes, old_piece: bytes, old_entries: list[int]
    ) -> list[int]:
        """Recompute entries from the first changed byte until they match the old ones for the maximum token length."""
        prefix_len, suffix_len = _common_prefix_suffix_lengths(old_piece, piece)
        entries = old_entries[: max(prefix_len - 1, 0)]
        while remaining := len(piece) - len(entries):
            old_start = len(old_piece) - remaining - self.longest
            if (
                remaining + self.longest <= suffix_len
                and entries[-self.longest :]
                == old_entries[old_start : old_start + self.longest]
            ):
                return entries + old_entries[-remaining:]
            self._fill(piece, entries, len(entries) + min(remaining, self.longest))
        return entries

    def _survive_merging(self, pair: tuple[int, int]) -> bool:
        """Return whether BPE on the pair's bytes reproduces the pair, merging by lowest rank and then leftmost."""
        left = self.tokens[pair[0]]
        right = self.tokens[pair[1]]
        parts = [bytes([byte]) for byte in left + right]
        get_rank = self.ranks.get
        no_merge_rank = len(self.tokens)
        while True:
            ranks = [get_rank(a + b, no_merge_rank) for a, b in pairwise(parts)]
            if (min_rank := min(ranks, default=no_merge_rank)) == no_merge_rank:
                return parts == [left, right]
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _common_prefix_suffix_lengths(a: Sequence, b: Sequence) -> tuple[int, int]:
    """Return the lengths of the common prefix and of the common suffix that does not overlap it."""
    prefix_len = len(commonprefix([list(a), list(b)]))
    return prefix_len, len(
        commonprefix([list(a[prefix_len:][::-1]), list(b[prefix_len:][::-1])])
    )
