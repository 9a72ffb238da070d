"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping):
        """Evaluate the condition on statistics given as NumPy arrays or Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, statistics: Mapping):
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = lit(None).cast("string")
    for rule in reversed(rules):
        case_expr = when(rule.holds(statistics), str(rule)).otherwise(case_expr)
    return case_expr


def learn_rules(
    statistics: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
    max_conditions: int = 4,
) -> tuple[Rule, ...]:
    """Learn rules that cover the positive examples. The examples must be in random order.

    Each rule is grown on two thirds of the uncovered examples and pruned on the remaining third.
    Learning stops at the first rule that covers fewer than ``min_support`` positives or is below ``min_precision``.
    """
    rules = []
    uncovered = np.ones(len(is_positive), bool)
    while True:
        prune_mask = np.zeros(len(is_positive), bool)
        for class_mask in (is_positive, ~is_positive):
            prune_mask[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        conditions = _grow(
            statistics, is_positive, uncovered & ~prune_mask, max_conditions
        )
        if not conditions:
            return tuple(rules)
        candidates = [
            Rule(conditions[:length]) for length in range(1, len(conditions) + 1)
        ]
        rule = max(
            candidates,
            key=lambda rule: _laplace_precision(
                is_positive[rule.holds(statistics) & prune_mask]
            ),
        )
        covered = rule.holds(statistics) & uncovered
        if (
            is_positive[covered].sum() < min_support
            or is_positive[covered].mean() < min_precision
        ):
            return tuple(rules)
        rules.append(rule)
        uncovered &= ~covered


def _laplace_precision(covered_labels: np.ndarray) -> float:
    """Return the Laplace estimate of a rule's precision, given the labels of the examples it covers."""
    return (covered_labels.sum() + 1) / (len(covered_labels) + 2)


def _grow(
    statistics: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    row_mask: np.ndarray,
    max_conditions: int,
) -> tuple[Condition, ...]:
    """Greedily add the highest-scoring condition until no negative example is covered or there is no further gain."""
    conditions = []
    while (
        len(conditions) < max_conditions
        and is_positive[row_mask].any()
        and not is_positive[row_mask].all()
    ):
        candidates = [
            candidate
            for name, values in statistics.items()
            for above in (True, False)
            if (
                candidate := _find_best_threshold(
                    name, above, values[row_mask], is_positive[row_mask]
                )
            )
        ]
        if not candidates:
            break
        conditions.append(max(candidates, key=lambda candidate: candidate[0])[1])
        row_mask = row_mask & conditions[-1].holds(statistics)
    return tuple(conditions)


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, Condition] | None:
    """Return the score and condition of the best split, whose threshold is the midpoint of two adjacent values.

    The score is the FOIL gain, boosted up to 2x by the margin at the split as a fraction of the value range. A split
    placed very close to the negative examples, just to cover one more positive, would generalize poorly.
    """
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = is_positive[order].cumsum()
    splits = np.flatnonzero((values[1:] != values[:-1]) & (true_positives[:-1] > 0))
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / is_positive.mean()
    )
    if not len(splits) or gains.max() <= 0:
        return None
    scores = gains * (1 + np.abs(np.diff(values))[splits] / np.ptp(values))
    best_split = splits[scores.argmax()]
    return scores.max(), Condition(
        name, above, float(values[best_split] + values[best_split + 1]) / 2
    )
