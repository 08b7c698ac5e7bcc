"""Decision lists, learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Statistics = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A statistic lies above a threshold, or at or below it."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        """The test, on an array of examples or on a column."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """One CASE expression over the statistics' columns: the text of the first rule that holds, or null."""
    outcome = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        tests = (condition.holds(F.col(condition.statistic)) for condition in rule)
        outcome = outcome.when(reduce(and_, tests), " AND ".join(map(str, rule)))
    return outcome


def _coverage_mask(rule: Rule, statistics: Statistics) -> np.ndarray:
    return reduce(
        and_, (condition.holds(statistics[condition.statistic]) for condition in rule)
    )


def _find_best_condition(
    statistics: Statistics, is_target: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """The cut between two neighbouring values that has the greatest FOIL gain on some rows."""
    targets = is_target[rows]
    best, best_gain = None, 1e-9
    for name, column in statistics.items():
        values, places, counts = np.unique(
            column[rows], return_inverse=True, return_counts=True
        )
        hits_below = np.cumsum(np.bincount(places, targets))[:-1]
        rows_below = np.cumsum(counts)[:-1]
        sides = {
            False: (hits_below, rows_below),
            True: (targets.sum() - hits_below, len(targets) - rows_below),
        }
        for above, (hits, covered) in sides.items():
            gains = hits * np.log(np.maximum(hits, 1) / covered / targets.mean())
            if gains.max(initial=0) > best_gain:
                cut = gains.argmax()
                best = Condition(name, above, float(values[cut] + values[cut + 1]) / 2)
                best_gain = gains[cut]
    return best


def _grow_rule(
    statistics: Statistics, is_target: np.ndarray, rows: np.ndarray, max_conditions: int
) -> Rule:
    """Add conditions until the rule covers only targets among the rows, or none helps."""
    rule: Rule = ()
    while len(rule) < max_conditions and (
        condition := _find_best_condition(statistics, is_target, rows)
    ):
        rule += (condition,)
        rows = rows & _coverage_mask(rule, statistics)
    return rule


def _prune_rule(
    rule: Rule, statistics: Statistics, is_target: np.ndarray, rows: np.ndarray
) -> Rule:
    """The shortest start of a rule that gains most on rows that it was not grown on."""

    def gain(start: Rule) -> int:
        covered = is_target[rows & _coverage_mask(start, statistics)]
        return 2 * covered.sum() - len(covered)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=gain)


def learn_rules(
    statistics: Statistics,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_examples: int = 2,
    max_rules: int = 16,
    max_conditions: int = 4,
) -> list[Rule]:
    """Ordered rules that pick out the target examples, which must come in random order.

    A rule is grown on two thirds of the uncovered examples and pruned on the rest. Learning ends with the first rule
    that is too rare or too imprecise, or that is mostly wrong on its pruning examples.
    """
    uncovered = np.ones(len(is_target), bool)
    for_pruning = np.arange(len(is_target)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < max_rules and (is_target & uncovered & ~for_pruning).any():
        if not (
            rule := _grow_rule(
                statistics, is_target, uncovered & ~for_pruning, max_conditions
            )
        ):
            break
        rule = _prune_rule(rule, statistics, is_target, uncovered & for_pruning)
        covered = uncovered & _coverage_mask(rule, statistics)
        hits = is_target[covered]
        unseen_hits = is_target[covered & for_pruning]
        if (
            hits.sum() < min_examples
            or hits.mean() < min_precision
            or 2 * unseen_hits.sum() < len(unseen_hits)
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules
