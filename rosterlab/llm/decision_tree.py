"""A small classification tree evaluated as a Spark expression, including inside arrays."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Split(NamedTuple):
    """A node that sends rows with `feature` <= `threshold` to `low`. Leaves are predicted labels."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    feature_names: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf_size: int,
    min_positive_rate: float = 0.5,
    opening: Sequence[str] = (),
) -> Tree:
    """Fit a tree by splitting greedily on Gini impurity (Breiman et al., 1984).

    `values` has one column per feature name. A leaf predicts true if its fraction of positive labels
    is at least `min_positive_rate`. The root split is restricted to the `opening` features, if any
    are present. A branch is pruned unless it reduces the weighted error by more than a tenth of
    `min_leaf_size` per split, since smaller gains are mostly noise.
    """

    def build_subtree(
        rows: np.ndarray, depth: int, candidate_features: Iterable[str]
    ) -> tuple[Tree, float]:
        n_true = int(labels[rows].sum())
        cost_if_true = (len(rows) - n_true) * min_positive_rate
        cost_if_false = n_true * (1 - min_positive_rate)
        leaf = cost_if_true <= cost_if_false, min(cost_if_true, cost_if_false)
        if depth == max_depth or leaf[1] <= min_leaf_size / 10:
            return leaf
        impurity, column, threshold = min(
            (impurity, column, threshold)
            for column in map(feature_names.index, candidate_features)
            for impurity, threshold in [
                _find_best_split(values[rows, column], labels[rows], min_leaf_size)
            ]
        )
        if impurity == np.inf:
            return leaf
        is_low = values[rows, column] <= threshold
        (low, low_cost), (high, high_cost) = (
            build_subtree(rows[mask], depth + 1, feature_names)
            for mask in (is_low, ~is_low)
        )
        cost = low_cost + high_cost + min_leaf_size / 10
        return (
            (Split(feature_names[column], threshold, low, high), cost)
            if cost < leaf[1]
            else leaf
        )

    return build_subtree(
        np.arange(len(labels)),
        0,
        set(opening).intersection(feature_names) or feature_names,
    )[0]


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Build the tree's prediction as nested `when` expressions over `features`."""
    if isinstance(tree, bool):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_size: int
) -> tuple[float, float]:
    """Return the minimum impurity for one feature and the threshold that achieves it."""
    order = np.argsort(values, kind="stable")
    values, n_low = values[order], np.arange(1, len(values))
    true_low = np.cumsum(labels[order])[:-1]
    n_high = len(values) - n_low
    true_high = labels.sum() - true_low
    impurity = true_low * (1 - true_low / n_low) + true_high * (1 - true_high / n_high)
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_leaf_size)
    ] = np.inf
    best = impurity.argmin()
    return float(impurity[best]), float(values[best : best + 2].mean())
