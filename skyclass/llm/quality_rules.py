"""Filter out low-quality documents with human-readable rules learned from labelled data.

Two fixed base rules run first: too few words, and mostly repeated words. The learned decision list runs next. All
rules are applied in one Spark SQL projection, with no shuffle or Python UDF. Each row is evaluated independently,
so duplicate rows get the same result; a null or empty text has no words and fails the first rule.
Texts are never truncated, other columns are ignored or passed through regardless of their names, and empty
input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skyclass.llm import decision_list, text_statistics
from skyclass.llm.arrays import nest_row_with_fields
from skyclass.llm.decision_list import Rule
from skyclass.llm.documents import sample_labelled_documents, text_or_empty

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityRules:
    """A decision list: a document is rejected by the first of the ``rules`` that matches, and kept if none does."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        seed: int = 1,
    ) -> QualityRules:
        """Learn rules that predict label 0 from at most ``max_examples`` labelled documents, sampled by hash.

        Only their statistics are collected to the driver. No rules are learned unless both labels are present.
        """
        sample = _with_text_counts(
            sample_labelled_documents(docs, labels, label, max_examples, seed)
        ).filter(~_fails_base_rules())
        features = text_statistics.shares()
        examples = sorted(
            sample.select(
                "row.draw", "row.doc_id", "row.label", *features.values()
            ).collect()
        )
        matrix = np.array([example[2:] for example in examples], float).reshape(
            -1, 1 + len(features)
        )
        return cls(
            decision_list.learn_rules(
                dict(zip(features, matrix.T[1:])), matrix[:, 0] == 0
            )
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, text counts, ``base_failed``, first matching learned ``rule`` and ``kept``."""
        evaluated = self._judged(docs)
        return evaluated.select("row.doc_id", *evaluated.columns[1:])

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass all rules, unchanged."""
        return self._judged(docs).filter("kept").select("row.*")

    def _judged(self, docs: DataFrame) -> DataFrame:
        matched_rule = decision_list.first_matching_rule(
            self.rules, text_statistics.shares()
        )
        result_columns = {
            "base_failed": _fails_base_rules(),
            "rule": matched_rule,
            "kept": ~_fails_base_rules() & matched_rule.isNull(),
        }
        return _with_text_counts(docs).withColumns(result_columns)


def _with_text_counts(docs: DataFrame) -> DataFrame:
    return nest_row_with_fields(docs, text_statistics.counts(text_or_empty()))


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
