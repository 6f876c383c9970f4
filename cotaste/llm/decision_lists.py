"""Decision lists: ordered threshold rules learned by sequential covering."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_CONDITIONS = 4
_PRUNE_SET_DIVISOR = 3


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    @property
    def sql(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, examples: np.ndarray) -> np.ndarray:
        return (examples[self.feature] > self.threshold) == self.above


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions.

    ``hits`` and ``misses`` count its true and false positives among the examples not covered by earlier rules.
    """

    conditions: tuple[Condition, ...]
    hits: int = 0
    misses: int = 0

    @property
    def sql(self) -> str:
        return " AND ".join(condition.sql for condition in self.conditions)


def first_match_sql(rules: Sequence[Rule]) -> str:
    """Build a SQL expression that evaluates to the text of the first matching rule, or null if none matches."""
    cases = " ".join(f"WHEN {rule.sql} THEN '{rule.sql}'" for rule in rules)
    return f"CASE {cases} END" if rules else "string(NULL)"


def learn_rules(
    examples: np.ndarray, labels: np.ndarray, min_precision: float, max_rules: int
) -> list[Rule]:
    """Learn rules that predict the positive ``labels`` from ``examples``, a shuffled structured array of features.

    Each rule is grown on two thirds of the remaining examples and pruned on the rest, and the examples it covers are
    then removed. To avoid fitting label noise, learning stops at the first rule that the pruning set rejects or whose
    Laplace-smoothed precision is below ``min_precision``.

    Ties in gain are broken by the strictest threshold within a feature, and by the widest margin and then feature
    order across features. Equal values are never split, duplicate examples each count, and empty input gives no rules.
    """
    rules = []
    while labels.any() and len(rules) < max_rules:
        prune_mask = (
            np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _PRUNE_SET_DIVISOR
            == _PRUNE_SET_DIVISOR - 1
        )
        conditions = _prune_rule(
            _grow_rule(examples[~prune_mask], labels[~prune_mask]),
            examples[prune_mask],
            labels[prune_mask],
        )
        covered = _coverage_mask(conditions, examples)
        rule = Rule(
            conditions, int((covered & labels).sum()), int((covered & ~labels).sum())
        )
        if (
            not conditions
            or (rule.hits + 1) / (rule.hits + rule.misses + 2) < min_precision
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        labels = labels[~covered]
    return rules


def _coverage_mask(
    conditions: tuple[Condition, ...], examples: np.ndarray
) -> np.ndarray:
    return np.all(
        [
            np.ones(len(examples), bool),
            *(condition.holds(examples) for condition in conditions),
        ],
        axis=0,
    )


def _grow_rule(examples: np.ndarray, labels: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add up to ``_MAX_CONDITIONS`` conditions by information gain, until only positives are covered."""
    conditions = []
    while labels.any() and not labels.all() and len(conditions) < _MAX_CONDITIONS:
        splits = (
            _find_best_split(examples, labels, feature, above)
            for feature in examples.dtype.names
            for above in (True, False)
        )
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples)
        examples, labels = examples[covered], labels[covered]
    return tuple(conditions)


def _find_best_split(
    examples: np.ndarray, labels: np.ndarray, feature: str, above: bool
) -> tuple[float, float, Condition]:
    """Return the best split on ``feature`` as (gain, margin around the threshold in standard deviations, condition)."""
    order = np.argsort(
        -examples[feature] if above else examples[feature], kind="stable"
    )
    values = examples[feature][order]
    true_positives = np.cumsum(labels[order])[:-1]
    precision = np.maximum(true_positives, 0.5) / np.arange(1, len(values))
    gains = np.where(
        values[1:] != values[:-1],
        true_positives * np.log2(precision / labels.mean()),
        0,
    )
    best = int(np.argmax(gains))
    low, high = sorted(values[best : best + 2].tolist())
    return (
        gains[best],
        (high - low) / (values.std() or 1),
        Condition(feature, above, _round_midpoint(low, high)),
    )


def _round_midpoint(low: float, high: float) -> float:
    """Return the midpoint of ``low`` and ``high``, rounded to a precision based on their difference."""
    return (
        round((low + high) / 2, 1 - math.floor(math.log10(high - low)))
        if low < high
        else low
    )


def _prune_rule(
    conditions: tuple[Condition, ...], examples: np.ndarray, labels: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest prefix of ``conditions`` that maximizes true minus false positives on held-out examples.

    The result is empty if no prefix has a positive score.
    """
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    scores = [
        0,
        *(
            int(np.where(labels, 1, -1)[_coverage_mask(prefix, examples)].sum())
            for prefix in prefixes
        ),
    ]
    return conditions[: int(np.argmax(scores))]
