"""Ordered threshold rules, learned by sequential covering and applied as one Spark ``CASE`` expression.

See Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A rule condition: ``feature > value`` if ``above`` is true, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Features) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (features[self.feature] > self.value) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value!r}"


def first_match(rules: Sequence[str]) -> Column:
    """Return the SQL text of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(F.expr(rule), rule)
    return case_expr


def learn_rules(
    features: Features,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[str]:
    """Learn SQL predicates that match the positive examples, most general first. Examples must already be shuffled.

    Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the other third.
    Learning stops before the first rule that covers fewer than ``min_support`` positive examples, or whose precision
    is below ``min_precision`` on either all remaining examples or their holdout subset.
    """
    holdout_mask = np.zeros(len(labels), bool)
    for class_mask in (labels, ~labels):
        holdout_mask[np.flatnonzero(class_mask)[2::3]] = True

    rules, remaining = [], np.ones(len(labels), bool)
    while unpruned_rule := _grow_rule(features, labels, remaining & ~holdout_mask):
        conditions = _prune_rule(
            unpruned_rule, features, labels, remaining & holdout_mask
        )
        covered = remaining & np.logical_and.reduce(
            [condition.holds(features) for condition in conditions]
        )
        meets_precision = all(
            labels[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & holdout_mask)
        )
        if not meets_precision or labels[covered].sum() < min_support:
            break
        rules.append(" AND ".join(map(str, conditions)))
        remaining &= ~covered
    return rules


def _grow_rule(
    features: Features, labels: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Greedily add the highest-gain condition until no negative example is covered or no split has positive gain."""
    conditions = []
    while 0 < labels[covered].sum() < covered.sum():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[covered], labels[covered])
        ]
        gain, _, best_condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(best_condition)
        covered = covered & best_condition.holds(features)
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return the best split in each direction as (FOIL gain, normalised margin, condition). The margin breaks ties."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    positives_below = np.cumsum(np.bincount(value_indices, weights=labels))[:-1]
    counts_by_side = {
        False: (positives_below, rows_below),
        True: (labels.sum() - positives_below, len(values) - rows_below),
    }
    splits = []
    for above, (n_positives, n_rows) in counts_by_side.items():
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_rows / labels.mean()
        )
        low, high = unique_values[gains.argmax() :][:2]
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Threshold(name, above, _pick_round_threshold(low, high)),
            )
        )
    return splits


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval ``[low, high]``."""
    candidates = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    padding = (high - low) / 4
    return next(
        (value for value in candidates if low + padding <= value < high - padding),
        float(low),
    )


def _prune_rule(
    conditions: list[Threshold],
    features: Features,
    labels: np.ndarray,
    holdout_mask: np.ndarray,
) -> list[Threshold]:
    """Return the shortest prefix with the best holdout accuracy, or the full rule if the holdout has no positives."""
    if not labels[holdout_mask].any():
        return conditions
    covered = np.logical_and.accumulate(
        [condition.holds(features)[holdout_mask] for condition in conditions]
    )
    prefix_scores = (covered * np.where(labels[holdout_mask], 1, -1)).sum(axis=1)
    return conditions[: prefix_scores.argmax() + 1]
