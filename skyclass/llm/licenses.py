"""Detect licenses in documents, including notices that are reflowed, commented out or partly reworded.

Each text is streamed once through a suffix automaton built from all license tokens. Long matches that appear in
the same order in the text and in a template are chained into spans covering all or part of that template. Templates
are the built-in notices plus any full license texts loaded from a table. SPDX tags are also parsed.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, and are indexed from 0. Rows are
scanned independently, so duplicate rows get identical results. Null or empty text has no words and no labels. Texts
are never truncated, extra columns are ignored regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from skyclass.llm.batches import map_rows
from skyclass.llm.documents import select_id_and_text
from skyclass.llm.license_texts import NOTICES, PHRASES
from skyclass.llm.suffix_automaton import SuffixAutomaton

# Every task keeps the automaton in memory, at up to a few hundred bytes per byte of template text.
MAX_TEMPLATE_BYTES = 2**22

_SCHEMA = (
    "doc_id bigint, n_words bigint, phrases array<struct<label: string, start: bigint>>, "
    "notices array<struct<label: string, start: bigint, end: bigint, coverage: double>>"
)
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_IDENTIFIER = r"[A-Za-z0-9][A-Za-z0-9.+-]*"
_TAG = re.compile(
    rf"SPDX-License-Identifier:[ \t(]*({_IDENTIFIER}(?:\)* +(?:AND|OR|WITH) +\(*{_IDENTIFIER})*)"
)


def tokenize_license_text(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def find_spdx_tags(text: str) -> Iterator[tuple]:
    """Yield ``(label, start, end, coverage)`` for each license in an SPDX tag. Labels are unversioned identifiers."""
    n_words = char_offset = 0
    for tag in _TAG.finditer(text):
        n_words = n_words + len(tokenize_license_text(text[char_offset : tag.end()]))
        char_offset = tag.end()
        identifiers = re.findall(
            _IDENTIFIER, re.sub(r" (?:AND|OR|WITH +\S+)(?!\S)", "", tag[1])
        )
        for label in sorted(
            {
                re.sub(r"-[0-9].*|[.+-]+$", "", identifier).lower()
                for identifier in identifiers
            }
        ):
            yield label, n_words - len(tokenize_license_text(tag[0])), n_words, 1.0


@dataclass(frozen=True)
class _MatchChain:
    """A sequence of matches in the same order in both the text and a notice. End offsets are exclusive."""

    start: int
    end: int
    notice_end: int
    covered: int

    def followed_by(self, end: int, notice_end: int, length: int) -> _MatchChain:
        """Return the chain extended by one match, excluding words that overlap it in the text or the notice."""
        added_words = min(length, end - self.end, notice_end - self.notice_end)
        return _MatchChain(self.start, end, notice_end, self.covered + added_words)


class _Span(NamedTuple):
    label: str
    start: int
    end: int
    coverage: float
    covered: int

    def yields_to(self, other: _Span) -> bool:
        overlap = min(self.end, other.end) - max(self.start, other.start)
        return (
            self.label != other.label
            and self.covered < other.covered
            and 2 * overlap > self.end - self.start
        )


def _resolve_overlapping_spans(spans: Iterable[_Span]) -> list[_Span]:
    """Sort spans by position and drop those that lie mostly within a longer match of a different license."""
    sorted_spans, suppressed, active = (
        sorted(spans, key=lambda span: span[1:]),
        set(),
        [],
    )
    for span in sorted_spans:
        active = [earlier for earlier in active if earlier.end > span.start]
        suppressed.update(
            a
            for earlier in active
            for a, b in ((earlier, span), (span, earlier))
            if a.yields_to(b)
        )
        active.append(span)
    return [span for span in sorted_spans if span not in suppressed]


class LicenseMatcher:
    """Match text against license ``phrases`` and ``notices``, both given as ``(label, text)`` pairs.

    Phrases and very short notices must match in full. Other notices are detected when matches of at least ``min_match``
    words cover a ``min_coverage`` fraction of the notice, or ``min_fragment`` words. Consecutive matches may be up to
    ``max_gap`` words apart in the text and ``max_skip`` in the notice. Because licenses share wording, a span that lies
    mostly within a longer match of another license is dropped.
    """

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        notices: Sequence[tuple[str, str]] = NOTICES,
        min_match: int = 3,
        max_gap: int = 12,
        min_coverage: float = 0.7,
        max_skip: int = 40,
        min_fragment: int = 30,
    ) -> None:
        sequences = [tokenize_license_text(text) for _, text in (*phrases, *notices)]
        self.labels = [label for label, _ in (*phrases, *notices)]
        self.sizes = list(map(len, sequences))
        self.needed = [
            n if n <= 2 * min_match else min(min_coverage * n, min_fragment)
            for n in self.sizes
        ]
        self.n_phrases = len(phrases)
        self.min_match = min_match
        self.max_gap = max_gap
        self.max_skip = max_skip
        self.automaton = SuffixAutomaton(sequences)

    @classmethod
    def from_table(
        cls, templates: DataFrame, max_bytes: int = MAX_TEMPLATE_BYTES, **options
    ) -> LicenseMatcher:
        """Build a matcher from the built-in notices plus each row's ``label`` and ``text``, skipping rows with nulls.

        Raises ``ValueError`` if the distinct templates exceed ``max_bytes``, as every task keeps them all in memory.
        """
        distinct_templates = templates.select("label", "text").dropna().distinct()
        if (
            distinct_templates.agg(
                F.sum(octet_length("label") + octet_length("text"))
            ).first()[0]
            or 0
        ) > max_bytes:
            raise ValueError(f"The licence templates have more than {max_bytes} bytes")
        return cls(
            notices=[
                *NOTICES,
                *sorted(set(map(tuple, distinct_templates.collect())) - set(NOTICES)),
            ],
            **options,
        )

    def scan_rows(self, docs: Iterable[tuple[int, str]]) -> Iterator[tuple]:
        for doc_id, text in docs:
            words = tokenize_license_text(text)
            phrases, notices = self.find(words)
            yield doc_id, len(words), phrases, sorted(
                [*notices, *find_spdx_tags(text)], key=lambda notice: notice[1:]
            )

    def find(self, words: Sequence[bytes]) -> tuple[list[tuple], list[tuple]]:
        """Return phrase matches as ``(label, start)`` and notice matches as ``(label, start, end, coverage)``."""
        min_length = max(1, min([self.min_match, *filter(None, self.sizes)]))
        phrases, matches = [], defaultdict(dict)
        for end, length, state in self.automaton.matching_statistics(words, min_length):
            for template_id, template_end, match_length in self.automaton.occurrences(
                state, length, min_length
            ):
                if template_id < self.n_phrases:
                    if match_length == self.sizes[template_id]:
                        phrases.append((self.labels[template_id], end - match_length))
                elif match_length >= min(self.min_match, self.sizes[template_id]):
                    # An extended match overwrites the entry for its prefix, so only maximal matches remain.
                    matches[template_id][
                        end - match_length, template_end - match_length
                    ] = match_length
        spans = [
            _Span(
                self.labels[template_id],
                chain.start,
                chain.end,
                chain.covered / self.sizes[template_id],
                chain.covered,
            )
            for template_id, template_matches in matches.items()
            for chain in self._best_chains(template_matches, self.needed[template_id])
        ]
        return sorted(phrases, key=lambda phrase: phrase[::-1]), [
            span[:-1] for span in _resolve_overlapping_spans(spans)
        ]

    def _best_chains(
        self, matches: dict[tuple[int, int], int], min_covered: float
    ) -> list[_MatchChain]:
        """Return chains covering at least ``min_covered`` words. Where they overlap in the text, keep the best one."""
        active_chains, best_chains = [], []
        for (start, notice_start), length in sorted(matches.items()):
            end, notice_end = start + length, notice_start + length
            active_chains = [
                chain for chain in active_chains if start - chain.end <= self.max_gap
            ]
            candidates = [
                chain.followed_by(end, notice_end, length)
                for chain in active_chains
                if chain.end < end
                and notice_start - self.max_skip <= chain.notice_end < notice_end
            ]
            chain = max(
                [_MatchChain(start, end, notice_end, length), *candidates],
                key=lambda chain: chain.covered,
            )
            active_chains.append(chain)
            if chain.covered >= min_covered:
                if not best_chains or best_chains[-1].end <= chain.start:
                    best_chains.append(chain)
                elif best_chains[-1].covered < chain.covered:
                    best_chains[-1] = chain
        return best_chains


def scan_licenses(docs: DataFrame, matcher: LicenseMatcher | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, and matched ``phrases`` and ``notices`` sorted by position."""
    return map_rows(
        select_id_and_text(docs), (matcher or LicenseMatcher()).scan_rows, _SCHEMA
    )
