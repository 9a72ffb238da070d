"""Count and ratio features of a text, as Spark SQL expressions. A ratio with a zero denominator is 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from skyclass.llm.arrays import let, total
from skyclass.llm.documents import WORD_PATTERN, split_words

REPEAT_WINDOW = 3

# Count name -> regex for the characters to count.
_CHARACTER_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_marks": "[!?.,;:]",
}

# Ratio name -> (numerator, denominator).
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def counts(text: Column) -> Column:
    """Return a struct of count features for a non-null text.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points. Blank lines are
    ignored; ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts the words covered
    by a word trigram that occurs more than once in the text.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHARACTER_PATTERNS.items()
            },
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def shares() -> dict[str, Column]:
    """Return the ratio expressions by name, computed from the count columns."""
    return {
        name: coalesce(try_divide(num, denom), lit(0.0))
        for name, (num, denom) in RATIO_FEATURES.items()
    }


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams: sort to find duplicates, then sum coverage from the gaps between starts."""

    def build_ngram(_: Column, i: Column) -> Column:
        return concat_ws(" ", *(words[i + offset] for offset in range(REPEAT_WINDOW)))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, k: Column) -> Column:
            prev_entry = get(sorted_entries, k - 1)
            next_entry = get(sorted_entries, k + 1)
            return entry.window.eqNullSafe(prev_entry.window) | entry.window.eqNullSafe(
                next_entry.window
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, k: least(get(starts, k + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    def count_repeats(ngrams: Column) -> Column:
        entries = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sort_array(entries), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    start_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return let(transform(start_words, build_ngram), count_repeats)
