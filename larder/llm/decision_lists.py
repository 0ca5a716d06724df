"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers and pruned on the other
third, as in incremental reduced error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995). All three
splits are tried, so that one unlucky split doesn't stop training early.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

type Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """The predicate `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Examples | Column) -> np.ndarray | Column:
        """Evaluate the condition on arrays of examples or on a Spark struct column."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with the number of examples it covered and its precision on them."""

    conditions: tuple[Condition, ...]
    covered: int
    precision: float

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def _all_hold(
    conditions: Sequence[Condition], features: Examples | Column
) -> np.ndarray | Column:
    return reduce(
        operator.and_, (condition.holds(features) for condition in conditions)
    )


def first_matching_rule(rules: Sequence[Rule], features: Column) -> Column:
    """Build a CASE expression over a feature struct that returns the text of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(_all_hold(rule.conditions, features), str(rule))
    return case_expr


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _pick_readable_threshold(low: float, high: float) -> float:
    """Return a threshold with few significant digits near the midpoint of `low` and `high`."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )


def _find_best_condition(examples: Examples, labels: np.ndarray) -> Condition | None:
    """Find the condition with the highest FOIL gain: true positives times the increase in log precision."""
    best_condition, best_gain = None, 1e-9
    for feature, values in examples.items():
        order = np.argsort(values)
        sorted_values = values[order]
        splits = np.flatnonzero(sorted_values[:-1] < sorted_values[1:])
        if not len(splits):
            continue
        positives_below = labels[order].cumsum()[splits]
        sides = (False, positives_below, splits + 1), (
            True,
            labels.sum() - positives_below,
            len(values) - splits - 1,
        )
        for above, true_positives, n_covered in sides:
            gains = true_positives * np.log(
                np.maximum(true_positives, 1) / n_covered / labels.mean()
            )
            if gains.max() > best_gain:
                split = splits[gains.argmax()]
                best_gain = gains.max()
                best_condition = Condition(
                    feature,
                    above,
                    _pick_readable_threshold(
                        *sorted_values[split : split + 2].tolist()
                    ),
                )
    return best_condition


def _grow_rule(
    examples: Examples, labels: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions: list[Condition] = []
    while (
        len(conditions) < max_conditions
        and labels.any()
        and (condition := _find_best_condition(examples, labels))
    ):
        conditions.append(condition)
        is_covered = condition.holds(examples)
        examples = _select_examples(examples, is_covered)
        labels = labels[is_covered]
    return conditions


def _score_rule(
    examples: Examples, labels: np.ndarray, conditions: list[Condition]
) -> tuple[int, int]:
    """Return a sort key that ranks rules by accuracy on `examples`, breaking ties in favour of shorter rules."""
    covered_labels = labels[_all_hold(conditions, examples)]
    return 2 * covered_labels.sum() - len(covered_labels), -len(conditions)


def _generate_candidate_rules(
    examples: Examples, labels: np.ndarray, max_conditions: int
) -> Iterator[list[Condition]]:
    """For each of three stratified folds, yield a rule grown on the other two and pruned on that fold."""
    folds = np.where(labels, labels.cumsum(), (~labels).cumsum()) % 3
    for prune_mask in (folds == fold for fold in range(3)):
        if conditions := _grow_rule(
            _select_examples(examples, ~prune_mask), labels[~prune_mask], max_conditions
        ):
            prefixes = (conditions[:length] for length in range(1, len(conditions) + 1))
            yield max(
                prefixes,
                key=partial(
                    _score_rule,
                    _select_examples(examples, prune_mask),
                    labels[prune_mask],
                ),
            )


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    *,
    min_covered: int = 3,
    min_precision: float = 0.8,
    max_conditions: int = 4,
) -> tuple[Rule, ...]:
    """Learn an ordered list of rules that match the examples whose boolean `labels` are true.

    Training stops when the next rule would cover fewer than `min_covered` examples or have a precision
    below `min_precision`. No rules are returned unless there are both positive and negative examples.
    """
    rules: list[Rule] = []
    while candidates := list(
        _generate_candidate_rules(examples, labels, max_conditions)
    ):
        conditions = max(candidates, key=partial(_score_rule, examples, labels))
        is_covered = _all_hold(conditions, examples)
        rule = Rule(
            tuple(conditions), int(is_covered.sum()), float(labels[is_covered].mean())
        )
        if rule.covered < min_covered or rule.precision < min_precision:
            break
        rules.append(rule)
        examples = _select_examples(examples, ~is_covered)
        labels = labels[~is_covered]
    return tuple(rules)
