"""Word hashing for decontamination, and the criteria for deciding whether a passage leaks a benchmark item."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyclass.llm.alignment import common_subsequence
from skyclass.llm.batches import chunk_by_weight, mix64

WORD_BYTES = 4

# Scripts written without spaces between words: Thai, Lao and Tibetan; Myanmar; Khmer; kana; CJK ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0FFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x31FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFD),
)
_NUM_CODE_POINTS = 0x40000
_HASH_BASE = 0x9E3779B1
_CHARACTER_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class WordHasher:
    """Converts texts to nonzero 32-bit word hashes, ignoring case, character width and punctuation.

    In scripts without spaces, each character is a word. ``codes`` maps each code point to 0 for a word separator,
    an odd number for a single-character word, and an even number otherwise.
    """

    codes: np.ndarray

    @classmethod
    def build(cls) -> WordHasher:
        normalized = np.zeros(_NUM_CODE_POINTS, np.uint64)
        for character in map(chr, range(_NUM_CODE_POINTS)):
            if unicodedata.category(character)[0] in "LMN":
                normalized[ord(character)] = ord(
                    unicodedata.normalize("NFKC", character).casefold()[0]
                )
        is_unspaced = np.any(
            [
                (low <= normalized) & (normalized <= high)
                for low, high in _UNSPACED_SCRIPT_RANGES
            ],
            axis=0,
        )
        return cls((mix64(normalized) << np.uint64(1)).astype(np.uint32) | is_unspaced)

    def words(self, text: str) -> np.ndarray:
        return self.joined([text])[0]

    def joined(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word hashes and each text's start offset, followed by the total word count."""
        codes = self.codes.take(
            np.frombuffer(" ".join(["", *texts]).encode("utf-32-le"), np.uint32),
            mode="clip",
        )
        in_word = codes > 0
        is_unspaced = (codes & 1).astype(bool)
        word_starts = 1 + np.flatnonzero(
            in_word[1:] & (is_unspaced[1:] | is_unspaced[:-1] | ~in_word[:-1])
        )
        # Compute a polynomial hash over positions in the whole string, then shift it back to each word's start.
        powers = np.full(len(codes), _HASH_BASE, np.uint32).cumprod(dtype=np.uint32)
        shift = powers[-word_starts] * np.uint32(pow(_HASH_BASE, -len(codes), 2**32))
        words = np.add.reduceat(codes * powers, word_starts, dtype=np.uint32) * shift
        return words.clip(min=1), np.searchsorted(
            word_starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )

    def stream(
        self, rows: Iterable[tuple]
    ) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray]]:
        """Yield batches of rows along with the result of ``joined`` on their texts, the last field of each row."""
        for chunk in chunk_by_weight(
            rows, lambda row: len(row[-1]) + 100, _CHARACTER_BATCH_SIZE
        ):
            yield chunk, *self.joined([row[-1] for row in chunk])


def unpack_words(words: bytes) -> np.ndarray:
    return np.frombuffer(words, np.uint32)


def unpack_word_column(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes in a binary column and each row's start offset, followed by the total word count."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    return (
        unpack_words(data[byte_offsets[0] : byte_offsets[-1]]),
        (byte_offsets - byte_offsets[0]) // WORD_BYTES,
    )


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a passage leaks a benchmark item. Any one of these conditions is sufficient:

    - It contains ``overlap`` of the question's words in order, or ``paraphrase_overlap`` of them and ``answer_overlap``
      of the answer, with at least ``min_words`` matching words in total.
    - It contains ``verbatim_words`` consecutive words from the concatenated question and answer.
    - It contains both the question and the answer verbatim.

    If an item has no answer, the last ``closing_words`` words of the question are used instead. Items with fewer than
    ``shortest_item`` words in total would match by chance, so they cannot be searched for.
    """

    overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    answer_overlap: float = 0.8
    verbatim_words: int = 13
    min_words: int = 8
    closing_words: int = 5
    shortest_item: int = 4

    def plausible(
        self, items: pa.Array, question_lengths: np.ndarray, passages: pa.Array
    ) -> np.ndarray:
        """Return a mask of the item-passage pairs that ``check`` might accept, based on the words they share.

        This vectorized prefilter has no false negatives: common subsequences and n-grams both consist of shared words.
        """
        (item_words, item_offsets), (passage_words, passage_offsets) = (
            unpack_word_column(items),
            unpack_word_column(passages),
        )
        item_words = _tag_with_row_index(item_words, item_offsets)
        passage_words = np.sort(_tag_with_row_index(passage_words, passage_offsets))
        is_shared = (
            np.append(passage_words, -1)[np.searchsorted(passage_words, item_words)]
            == item_words
        )
        shared_cumsum = np.append(0, is_shared.cumsum())
        shared_fraction = (
            shared_cumsum[item_offsets[:-1] + question_lengths]
            - shared_cumsum[item_offsets[:-1]]
        ) / question_lengths
        is_candidate = shared_fraction >= min(self.overlap, self.paraphrase_overlap, 1)
        ngram_size = self.verbatim_words
        is_candidate[
            item_words[
                np.flatnonzero(
                    shared_cumsum[ngram_size:] - shared_cumsum[:-ngram_size]
                    == ngram_size
                )
            ]
            >> 32
        ] = True
        return is_candidate

    def check(
        self, item_words: np.ndarray, question_length: int, passage: np.ndarray
    ) -> tuple[float, bool] | None:
        """Return the question overlap and whether the answer is present if the passage leaks the item, else None."""
        question = item_words[:question_length]
        item_answer = item_words[question_length:]
        question_matches = common_subsequence(question, passage)
        overlap = question_matches / question_length
        if (
            overlap < min(self.overlap, self.paraphrase_overlap)
            and question_matches + len(item_answer) < self.verbatim_words
        ):
            return None
        answer = item_answer if len(item_answer) else question[-self.closing_words :]
        answer_matches = common_subsequence(answer, passage)
        has_answer = answer_matches >= self.answer_overlap * len(answer)
        total_matches = question_matches + (
            answer_matches if has_answer and len(item_answer) else 0
        )
        is_leak = (
            (
                total_matches >= self.min_words
                and overlap >= (self.paraphrase_overlap if has_answer else self.overlap)
            )
            or _has_common_ngram(item_words, passage, self.verbatim_words)
            or (
                overlap == 1
                and all(
                    _has_common_ngram(part, passage, len(part))
                    for part in (question, answer)
                )
            )
        )
        return (overlap, has_answer) if is_leak else None


def _tag_with_row_index(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each word hash with its row index in the upper 32 bits."""
    return np.repeat(np.arange(len(offsets) - 1) << 32, np.diff(offsets)) | words


def _has_common_ngram(a: np.ndarray, b: np.ndarray, length: int) -> bool:
    return not set(_iter_ngrams(a, length)).isdisjoint(_iter_ngrams(b, length))


def _iter_ngrams(words: np.ndarray, length: int) -> Iterator[bytes]:
    packed = words.tobytes()
    ngram_bytes = length * WORD_BYTES
    return (
        packed[start : start + ngram_bytes]
        for start in range(0, len(packed) - ngram_bytes + 1, WORD_BYTES)
    )
