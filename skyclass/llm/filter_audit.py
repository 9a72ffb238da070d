"""Report how many rows each filter removes under every possible filter ordering.

Each document is read once and reduced to a bitmask of the filters it fails. The mask determines the row's
contribution to every step of every ordering, and these counters are packed into one big integer. A group's counts
are the sum of those integers, unpacked at the end. Only masks, their counts and text digests are shuffled.

Null texts and null group values are treated as empty strings, and a null condition counts as a pass. Texts are
never truncated. Every row is counted, including duplicates. Other columns are ignored regardless of their names,
and empty input has no groups and returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    unhex,
)

from skyclass.llm.batches import map_rows
from skyclass.llm.documents import text_or_empty, split_words
from skyclass.operators.joins import lookup
from skyclass.sources.workspace import materialize

FIELD_BYTES = 8
# Seven filters produce 35,280 steps per group, and each additional filter multiplies that by at least nine.
MAX_FILTERS = 7


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that rejects a row if a row with a smaller ``doc_id``, in any group, has the same ``content``.

    Rows tied for the smallest id all pass. Rows with a null id always pass and never cause another row to fail.
    """

    content: Column


def get_default_filters() -> dict[str, Column | DuplicateFilter]:
    """Return filters for short (A), repetitive (B), uppercase-heavy (C), symbol-containing (D) and duplicate (E) texts."""
    text = text_or_empty()
    words = split_words(text)
    n_words = size(words).cast("long")
    n_characters = length(text).cast("long")
    return {
        "A": n_words < 200,
        "B": 100 * size(array_distinct(words)).cast("long") < 50 * n_words,
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long") > 2 * n_characters,
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    group_col: str = "source",
    tracked: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return filter metrics per ``part`` (the value of ``group_col``), ``filter_order`` and ``step``.

    ``filters`` maps a letter to its failure condition. The metrics count rows ``kept`` after the step, ``removed``
    by it, failing its filter but already removed (``redundant``), and failing only its filter (``unique_fails``).
    ``shapley`` sums the filter's removals over all orderings. Each DataFrame in ``tracked`` lists ``doc_id`` values
    and adds a column, named after its key, that counts the removed rows with those ids.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters, each named by one letter")
    tracked = tracked or {}
    counters = PackedCounters("".join(filters), tuple(tracked))
    flagged = _join_tracked_flags(
        _compute_filter_masks(docs, list(filters.values()), group_col),
        list(tracked.values()),
    )
    counts = flagged.groupBy("part", "mask", "flags").agg(count("*").alias("n"))
    group_counts = counts.groupBy("part").agg(collect_list(array("mask", "flags", "n")))
    return map_rows(group_counts, counters.report, counters.schema)


@dataclass(frozen=True)
class PackedCounters:
    """Layout of the packed integers, with one field per ordering, step and metric. Mask bit i maps to ``letters[i]``."""

    letters: str
    tracked: Sequence[str]

    @property
    def measures(self) -> list[str]:
        return [
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *self.tracked,
            "shapley",
        ]

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                "part string, filter_order string, step int",
                *(f"{name} bigint" for name in self.measures),
            ]
        )

    def pack(self, mask: int, flags: int) -> int:
        """Pack one row's contribution to every field. Bit i of ``flags`` is set if the row is in tracked table i."""
        orderings = np.array(list(permutations(range(len(self.letters)))))
        fails = mask >> orderings & 1
        cumulative_fails = fails.cumsum(axis=1)
        removed = fails * (cumulative_fails == 1)
        unique_fails = fails * (mask.bit_count() == 1)
        tracked_removed = [
            removed * (flags >> bit & 1) for bit in range(len(self.tracked))
        ]
        shapley = np.bincount(orderings[removed == 1], minlength=len(self.letters))[
            orderings
        ]
        fields = np.stack(
            [
                cumulative_fails == 0,
                removed,
                fails - removed,
                unique_fails,
                *tracked_removed,
                shapley,
            ],
            axis=2,
        )
        return int.from_bytes(fields.astype(f"<i{FIELD_BYTES}").tobytes(), "little")

    def unpack(self, total: int, n_rows: int) -> Iterator[tuple]:
        """Unpack the sum over ``n_rows`` rows into one ``(ordering, step, *metrics)`` tuple per step."""
        orderings = ["".join(ordering) for ordering in permutations(self.letters)]
        # Each row adds at most 1 per ordering to a field, so below this bound no field can overflow into the next.
        if n_rows * len(orderings) >= 2 ** (8 * FIELD_BYTES - 1):
            raise OverflowError(f"The counts of {n_rows} rows do not fit their fields")
        steps = [
            (ordering, step)
            for ordering in orderings
            for step in range(1, len(ordering) + 1)
        ]
        fields = total.to_bytes(len(steps) * len(self.measures) * FIELD_BYTES, "little")
        values = np.frombuffer(fields, f"<i{FIELD_BYTES}").reshape(len(steps), -1)
        return ((*step, *metrics) for step, metrics in zip(steps, values.tolist()))

    def report(
        self, group_counts: Iterable[tuple[str, list[list[int]]]]
    ) -> Iterator[tuple]:
        cached_pack = cache(self.pack)
        for group, counts in group_counts:
            total = sum(n * cached_pack(mask, flags) for mask, flags, n in counts)
            yield from (
                (group, *step)
                for step in self.unpack(total, sum(n for *_, n in counts))
            )


def _condition_to_bit(condition: Column, position: int) -> Column:
    return coalesce(condition.cast("long"), lit(0)) * (1 << position)


def _compute_filter_masks(
    docs: DataFrame, filters: Sequence[Column | DuplicateFilter], group_col: str
) -> DataFrame:
    """Return ``doc_id``, ``part`` and the failed-filter ``mask`` for each row."""
    dedup_columns = {
        bit: rule.content
        for bit, rule in enumerate(filters)
        if isinstance(rule, DuplicateFilter)
    }
    predicate_mask = sum(
        (
            _condition_to_bit(rule, bit)
            for bit, rule in enumerate(filters)
            if bit not in dedup_columns
        ),
        lit(0).cast("long"),
    )
    digests = (
        unhex(sha2(content, 256)).alias(f"digest_{bit}")
        for bit, content in dedup_columns.items()
    )
    group_key = coalesce(col(group_col).cast("string"), lit(""))
    masks = base_masks = materialize(
        docs.select(
            "doc_id", group_key.alias("part"), predicate_mask.alias("mask"), *digests
        )
    )
    for bit in dedup_columns:
        id_bounds = base_masks.groupBy(f"digest_{bit}").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        canonical_ids = materialize(id_bounds.filter("first < last").drop("last"))
        mask = col("mask") + _condition_to_bit(col("doc_id") > col("first"), bit)
        masks = (
            lookup(masks, canonical_ids, [f"digest_{bit}"], "left")
            .withColumn("mask", mask)
            .drop("first")
        )
    return masks.select("doc_id", "part", "mask")


def _join_tracked_flags(masks: DataFrame, tracked: Sequence[DataFrame]) -> DataFrame:
    if not tracked:
        return masks.withColumn("flags", lit(0))
    tracked_ids, *others = (
        ids.select("doc_id", lit(1 << bit).alias("flag"))
        for bit, ids in enumerate(tracked)
    )
    for other in others:
        tracked_ids = tracked_ids.union(other)
    flags = materialize(
        tracked_ids.dropna().groupBy("doc_id").agg(bit_or("flag").alias("flags"))
    )
    return lookup(masks, flags, ["doc_id"], "left").fillna({"flags": 0})
