"""Learn an ordered list of threshold rules by sequential covering (Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]
# Margins for growing rules, in the order they are tried, mapped to the precision a rule must exceed.
_MARGINS = {1.0: 0.9, 0.0: 0.5}


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    value: float

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        values = features[self.statistic]
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples, target: np.ndarray, min_support: int = 2
) -> list[Rule]:
    """Learn rules that cover the positive examples, strongest first. The examples must be in random order.

    Each rule is grown on two folds of the uncovered examples and pruned on the held-out third fold. Rules with a
    wide margin from the negative examples are preferred. Learning stops when no holdout fold yields a rule with
    precision above 0.5 and at least ``min_support`` true positives.
    """
    rules: list[Rule] = []
    while target.any():
        # Stratify by assigning each class to folds round-robin, so even a few positives are spread across all folds.
        folds = np.where(target, np.cumsum(target), np.cumsum(~target)) % 3
        grid = product(_MARGINS, range(3))
        candidates = (
            _learn_next_rule(examples, target, folds == fold, margin, min_support)
            for margin, fold in grid
        )
        rule = next(filter(None, candidates), None)
        if rule is None:
            break
        rules.append(rule)
        examples, target = _select_examples(examples, target, ~rule.holds(examples))
    return rules


def _learn_next_rule(
    examples: Examples,
    target: np.ndarray,
    holdout: np.ndarray,
    margin: float,
    min_support: int,
) -> Rule | None:
    thresholds = _grow_rule(*_select_examples(examples, target, ~holdout), margin)
    if not thresholds:
        return None

    def count_tp_fp(rule: Rule, mask: np.ndarray | bool) -> tuple[int, int]:
        covered = rule.holds(examples) & mask
        return np.count_nonzero(covered & target), np.count_nonzero(covered & ~target)

    def score_rule(rule: Rule) -> tuple[float, ...]:
        """Return Laplace-smoothed precision on the holdout set, then on all examples as a tiebreaker."""
        return tuple(
            (tp + 1) / (tp + fp + 2)
            for tp, fp in (count_tp_fp(rule, holdout), count_tp_fp(rule, True))
        )

    pruned = max(
        (
            _drop_redundant_thresholds(thresholds[:n])
            for n in range(1, len(thresholds) + 1)
        ),
        key=score_rule,
    )
    tp, fp = count_tp_fp(pruned, True)
    is_accepted = (
        score_rule(pruned)[0] >= 0.5
        and tp >= min_support
        and tp > _MARGINS[margin] * (tp + fp)
    )
    return pruned if is_accepted else None


def _grow_rule(
    examples: Examples, target: np.ndarray, margin: float
) -> tuple[Threshold, ...]:
    """Greedily add the highest-gain threshold until only positives are covered or no split has positive gain."""
    thresholds = []
    while target.any() and not target.all():
        candidates = product(examples, (True, False))
        splits = (
            _find_best_split(feature, above, examples[feature], target, margin)
            for feature, above in candidates
        )
        gain, _, threshold = max(
            filter(None, splits), key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        thresholds.append(threshold)
        examples, target = _select_examples(examples, target, threshold.holds(examples))
    return tuple(thresholds)


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, target: np.ndarray, margin: float
) -> tuple[float, float, Threshold] | None:
    """Return (FOIL gain, normalized gap width, threshold) for the highest-gain split in the given direction.

    Both classes are first shifted towards each other by ``margin`` standard deviations of the negative class. This
    penalizes thresholds that barely exclude the negatives and would produce false positives on unseen data.
    """
    values = values + np.where(target == above, -margin, margin) * values[~target].std()
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return None
    n_covered = np.cumsum(np.bincount(value_indices))[:-1]
    tp = np.cumsum(np.bincount(value_indices, target))[:-1]
    if above:
        n_covered = len(target) - n_covered
        tp = target.sum() - tp
    gains = tp * np.log2(np.maximum(tp, 1) / n_covered / target.mean())
    low, high = unique_values[gains.argmax() :][:2]
    return (
        gains.max(),
        (high - low) / values.std(),
        Threshold(feature, above, float((low + high) / 2)),
    )


def _drop_redundant_thresholds(thresholds: tuple[Threshold, ...]) -> Rule:
    """Build a rule from the last threshold for each feature and direction, which is always the strictest."""
    return Rule(
        tuple(
            {
                (threshold.statistic, threshold.above): threshold
                for threshold in thresholds
            }.values()
        )
    )


def _select_examples(
    examples: Examples, target: np.ndarray, mask: np.ndarray
) -> tuple[Examples, np.ndarray]:
    return {feature: values[mask] for feature, values in examples.items()}, target[mask]
