"""Histogram-based gradient-boosted trees for binary classification, evaluated as a column expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.llm.training import sigmoid

_MAX_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are plain floats holding their contribution to the log-odds."""

    feature: str
    threshold: float
    low: "Split | float"
    high: "Split | float"


def _tree_to_column(tree: Split | float) -> Column:
    if not isinstance(tree, Split):
        return F.lit(tree)
    return F.when(
        F.col(tree.feature) <= tree.threshold, _tree_to_column(tree.low)
    ).otherwise(_tree_to_column(tree.high))


def probability(trees: Sequence[Split | float]) -> Column:
    """Return the positive-class probability, or 0 if there are no trees. Feature names must match column names."""
    return (
        1 / (1 + F.exp(-reduce(add, map(_tree_to_column, trees))))
        if trees
        else F.lit(0.0)
    )


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    bin_values = np.unique(values)
    if len(bin_values) > _MAX_BINS:
        bin_values = np.unique(
            np.quantile(values, np.linspace(0, 1, _MAX_BINS), method="nearest")
        )
    return (bin_values[:-1] + bin_values[1:]) / 2


def _leaf_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + _L2_REGULARIZATION)


def fit_trees(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    rounds: int = 40,
    depth: int = 4,
    rate: float = 0.3,
) -> list[Split | float]:
    """Fit trees by Newton boosting on the logistic loss. Ties go to the earlier feature and the lower threshold."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    log_odds = np.zeros(len(labels))

    def grow_tree(rows: np.ndarray, remaining_depth: int) -> Split | float:
        """Grow a tree on the given rows and add its leaf values to their log-odds in place."""
        predicted = sigmoid(log_odds[rows])
        gradient = labels[rows] - predicted
        hessian = predicted * (1 - predicted)
        best_split, best_gain = None, _MIN_GAIN
        for name in bins if remaining_depth else ():
            cum_grad, cum_hess = (
                np.cumsum(np.bincount(bins[name][rows], term))
                for term in (gradient, hessian)
            )
            gains = (
                _leaf_score(cum_grad, cum_hess)
                + _leaf_score(cum_grad[-1] - cum_grad, cum_hess[-1] - cum_hess)
                - _leaf_score(cum_grad[-1], cum_hess[-1])
            )
            if gains.max() > best_gain:
                best_split = (name, gains.argmax())
                best_gain = gains.max()
        if best_split is None:
            leaf_value = rate * float(
                gradient.sum() / (hessian.sum() + _L2_REGULARIZATION)
            )
            log_odds[rows] += leaf_value
            return leaf_value
        name, split_bin = best_split
        is_low = bins[name][rows] <= split_bin
        low = grow_tree(rows[is_low], remaining_depth - 1)
        high = grow_tree(rows[~is_low], remaining_depth - 1)
        return Split(name, float(thresholds[name][split_bin]), low, high)

    return [
        grow_tree(np.arange(len(labels)), depth)
        for _ in range(rounds if len(labels) else 0)
    ]
