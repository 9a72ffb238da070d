"""Detect and mask credentials in text using regex patterns and entropy thresholds.

The scan is a single Spark SQL expression per row, with no shuffle or Python UDF. Offsets are zero-based code
point positions with exclusive ends. Rows are scanned independently, so duplicate rows get identical results; null
or empty text has no spans. Texts and candidates are never truncated. Other columns are ignored or passed
through regardless of name, and empty input returns no rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    instr,
    least,
    lit,
    log2,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from skyclass.llm.arrays import (
    nest_row_with_fields,
    let,
    record,
    cumulative_sums,
    prefix_scan,
)
from skyclass.llm.documents import text_or_empty

MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose trailing capture ``group`` is reported as a secret if it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` characters if any ``window`` of them reaches ``bits`` of entropy per character.

    A run shorter than the window is scored as a whole, provided it has at least ``shortest`` characters.
    """

    kind: str
    alphabet: str
    window: int
    bits: float
    shortest: int = 20

    def bits_for(self, length: int) -> float:
        """Return the threshold for a shorter run, at the same margin below expected random entropy as ``bits``."""
        return (
            self.bits + self._random_entropy(length) - self._random_entropy(self.window)
        )

    def _random_entropy(self, n: int) -> float:
        p = 1 / len(self.alphabet)
        binomial_pmf = {
            count: math.comb(n, count) * p**count * (1 - p) ** (n - count)
            for count in range(1, n + 1)
        }
        return (
            sum(
                prob * count / n * math.log2(n / count)
                for count, prob in binomial_pmf.items()
            )
            / p
        )


# Match values assigned to credential-like names, cloud access keys, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, min_length=12),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Each threshold is about two standard deviations below the expected entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 24, 3.05),
    CharacterClass("entropy_base32", ascii_uppercase + "234567", 24, 3.6),
    CharacterClass("entropy_base36", ascii_lowercase + digits, 24, 3.6),
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 24, 4.0),
)

_NON_WORD_PATTERNS = (
    ".*[0-9][A-Za-z]",  # a letter after a digit
    ".*(?:[b-df-hj-np-tv-xz]{6}|[B-DF-HJ-NP-TV-XZ]{6})",  # six consonants in a row
    "(?i:.*[jqxz](?:[a-ik-pr-wy]*+[jqxz]){2})",  # three rare letters in one word
    "(?>.*?[a-z](?=[A-Z](?![a-z]{2}))){3}",  # three mid-word capitals not followed by two lowercase letters
)

# Known false positives of the entropy check.
ALLOW_LIST = (
    f"^(?!{'|'.join(_NON_WORD_PATTERNS)})",  # numbers, words, paths and identifiers
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    "^sha(?:1|256|384|512)-",  # Subresource Integrity hashes
    "(?i:example|placeholder|changeme)",
    "(?i:abcdefgh)|12345678",  # sequential characters
)


def find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return an array of ``(kind, start, end)`` structs, sorted by start and then by detector order.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. The allow list applies
    only to entropy candidates, so pattern matches are always reported. A pattern's span covers only the secret or,
    with ``whole_matches``, the full match, including for example the variable name in an assignment.
    """

    def find_pattern_matches(detector: SecretPattern) -> Column:
        secrets = _find_match_spans(text, detector.pattern, detector.group)
        if whole_matches and detector.group:
            matches = regexp_extract_all(text, lit(detector.pattern), 0)
            secrets = zip_with(
                secrets,
                matches,
                lambda m, full: m.withField("start", m.end - F.length(full)),
            )
        return F.filter(secrets, lambda m: F.length(m.value) >= detector.min_length)

    def find_entropy_matches(char_class: CharacterClass) -> Column:
        def is_secret(match: Column) -> Column:
            is_allowed = match.value.rlike(
                "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
            )
            thresholds = lit(
                [
                    char_class.bits_for(length)
                    for length in range(1, char_class.window + 1)
                ]
            )
            threshold = thresholds[
                least(F.length(match.value), lit(char_class.window)) - 1
            ]
            return when(is_allowed, False).otherwise(
                max_window_entropy(match.value, char_class) >= threshold
            )

        return F.filter(
            _find_match_spans(
                text, f"[{re.escape(char_class.alphabet)}]{{{char_class.shortest},}}"
            ),
            is_secret,
        )

    def add_rank(rank: int, matches: Column) -> Column:
        return transform(
            matches, lambda m: record(start=m.start, rank=lit(rank), end=m.end)
        )

    detector_matches = [
        *map(find_pattern_matches, patterns),
        *map(find_entropy_matches, classes),
    ]
    kinds = lit([detector.kind for detector in (*patterns, *classes)])
    sorted_spans = sort_array(
        concat(
            *(add_rank(rank, matches) for rank, matches in enumerate(detector_matches))
        )
    )
    return transform(
        sorted_spans, lambda s: record(kind=kinds[s.rank], start=s.start, end=s.end)
    )


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy over the candidate's sliding windows, in bits per character.

    A candidate shorter than the window is scored as a whole. A window's entropy is log2(w) - sum(c * log2(c)) / w
    over its character counts c. Sliding by one position changes two counts, so only those two terms of the sum
    are updated. The counts are packed as digits into a few 64-bit words.
    """
    base = char_class.window + 2
    alphabet_size = len(char_class.alphabet)
    counts_per_word = int(62 / math.log2(base))
    place_values = lit(
        [base ** (code % counts_per_word) for code in range(alphabet_size)]
    ).cast("array<bigint>")
    terms = [count * math.log2(max(count, 1)) for count in range(base)]
    term_deltas = lit([current - previous for previous, current in pairwise(terms)])

    def get_slot(character: Column) -> Column:
        code = instr(lit(char_class.alphabet), character) - 1
        return record(
            word=(code / counts_per_word).cast("int"), unit=place_values[code]
        )

    def get_count(slot: Column, counts: Column) -> Column:
        return (call_function("div", get(counts, slot.word), slot.unit) % base).cast(
            "int"
        )

    def get_increment(slot: Column, word: Column) -> Column:
        return when(slot.word == word, slot.unit).otherwise(0)

    def compute_max_entropy(slots: Column) -> Column:
        width = least(size(slots), lit(char_class.window))

        def slide_window(acc: Column, i: Column) -> Column:
            incoming = slots[i]
            outgoing = get(slots, i - char_class.window)
            incoming_count = get_count(incoming, acc.counts)
            outgoing_count = get_count(outgoing, acc.counts)
            delta = term_deltas[incoming_count] - coalesce(
                get(term_deltas, outgoing_count - 1), lit(0.0)
            )
            term_sum = acc.terms + when(outgoing.eqNullSafe(incoming), 0.0).otherwise(
                delta
            )
            counts = transform(
                acc.counts,
                lambda n, word: n
                + get_increment(incoming, word)
                - get_increment(outgoing, word),
            )
            return record(
                counts=counts,
                terms=term_sum,
                least=when(i >= width - 1, least(acc.least, term_sum)),
            )

        zero_counts = array_repeat(
            lit(0).cast("long"), -(-alphabet_size // counts_per_word)
        )
        initial_state = record(
            counts=zero_counts, terms=lit(0.0), least=lit(None).cast("double")
        )
        positions = transform(slots, lambda _, i: i)
        return aggregate(
            positions,
            initial_state,
            slide_window,
            lambda acc: log2(width) - acc.least / width,
        )

    return let(transform(split(candidate, ""), get_slot), compute_max_entropy)


def _find_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return ``(value, start, end)`` for the trailing capture ``group`` of every match.

    Spark does not expose match offsets. The segments from one match's end to the next are contiguous,
    so the cumulative sum of their lengths gives the end offsets.
    """

    def add_offsets(values: Column) -> Column:
        segments = regexp_extract_all(text, lit(rf"\G(?s:.*?)(?:{pattern})"), 0)
        ends = when(
            size(values) > 0,
            cumulative_sums(transform(segments, lambda segment: F.length(segment))),
        )
        return zip_with(
            values,
            coalesce(ends, array()),
            lambda value, end: record(
                value=value, start=end - F.length(value), end=end
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), group), add_offsets)


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each run of overlapping or adjacent spans with a single mask. ``spans`` must be sorted by start."""

    def build_masked_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (span.start > prev_end),
                concat(slice_text(prev_end, span.start), lit(mask)),
            )

        tail = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    ends = prefix_scan(spans.end, greatest)
    masked = let(
        split(text, ""),
        lambda characters: let(
            ends, lambda max_ends: build_masked_text(characters, max_ends)
        ),
    )
    return when(size(spans) > 0, masked).otherwise(text)


def scan_secrets(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` for every row. ``options`` are passed to ``find_secret_spans``."""
    spans_struct = struct(find_secret_spans(text_or_empty(), **options).alias("spans"))
    return nest_row_with_fields(docs, spans_struct).select("row.doc_id", "spans")


def mask_secrets(docs: DataFrame, mask: str = MASK, **options) -> DataFrame:
    """Mask secrets in the ``text`` column. Null text and text without secrets are left unchanged."""
    secret_spans = find_secret_spans(text_or_empty(), **options)
    return docs.withColumn(
        "text", let(secret_spans, lambda spans: mask_spans(col("text"), spans, mask))
    )
