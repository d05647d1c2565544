"""Gradient-boosted classification trees with monotonic constraints, stored as flat NumPy arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3
_MIN_GAIN = 0.5


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """Tree ensemble stored as flat node arrays.

    A row goes left to ``child``, or right to ``child + 1`` if its feature exceeds the threshold.
    Leaves point to themselves and have an infinite threshold, so further traversal is a no-op.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    intercept: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, vectorised across rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (values > self.threshold[nodes])
        return sigmoid(self.intercept + self.value[nodes].sum(axis=1))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic: Sequence[int],
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit a classifier to 0/1 labels using Newton boosting on the logistic loss.

    ``monotonic`` sets each feature's constraint on the probability: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. With no training rows, the model predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    grower = _TreeGrower(features, np.asarray(monotonic), learning_rate)
    logits = np.full(len(labels), intercept)
    roots = []
    for _ in range(n_trees):
        probs = sigmoid(logits)
        roots.append(len(grower.nodes))
        logits += grower.add_tree(probs - labels, probs * (1 - probs), depth)
    node_arrays = map(np.array, zip(*grower.nodes))
    return BoostedTrees(
        *node_arrays, roots=np.array(roots), depth=depth, intercept=intercept
    )


class _TreeGrower:
    """Grows trees from feature histograms and appends their nodes to a shared list.

    A split on a constrained feature must produce child values in the required order. Their midpoint
    then bounds the values in both subtrees, so deeper splits cannot violate monotonicity.
    """

    def __init__(
        self, features: np.ndarray, monotonic: np.ndarray, learning_rate: float
    ):
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._monotonic = monotonic
        self._learning_rate = learning_rate
        self._cuts = [_find_candidate_splits(column) for column in features.T]
        self._bins = np.array([*map(np.searchsorted, self._cuts, features.T)])

    def add_tree(
        self, gradient: np.ndarray, hessian: np.ndarray, depth: int
    ) -> np.ndarray:
        """Grow one tree and return the logit update for each training row."""
        logit_updates = np.zeros(len(gradient))
        stack = [(len(self.nodes), np.arange(len(gradient)), (-np.inf, np.inf), depth)]
        self.nodes.append(None)
        while stack:
            node, rows, bounds, remaining_depth = stack.pop()
            split = remaining_depth and self._best_split(
                rows, gradient[rows], hessian[rows], bounds
            )
            if not split:
                value, _ = _compute_newton_step(
                    gradient[rows].sum(), hessian[rows].sum(), bounds
                )
                logit_updates[rows] = leaf_value = self._learning_rate * value
                self.nodes[node] = (0, np.inf, node, leaf_value)
                continue
            feature, split_bin, midpoint = split
            child = len(self.nodes)
            is_right = self._bins[feature, rows] > split_bin
            self.nodes[node] = (feature, self._cuts[feature][split_bin], child, 0.0)
            self.nodes += [None, None]
            direction = self._monotonic[feature]
            child_bounds = [(bounds[0], midpoint), (midpoint, bounds[1])]
            left_bounds, right_bounds = (
                child_bounds[::direction] if direction else (bounds, bounds)
            )
            stack.append((child, rows[~is_right], left_bounds, remaining_depth - 1))
            stack.append((child + 1, rows[is_right], right_bounds, remaining_depth - 1))
        return logit_updates

    def _best_split(
        self, rows: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, bounds: tuple
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, bin and child-value midpoint, or None if gain is low."""
        bins = self._bins[:, rows]
        histograms = [
            [np.bincount(b, w, _BINS) for b in bins] for w in (gradient, hessian, None)
        ]
        left_sums = np.cumsum(histograms, axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        left_value, left_gain = _compute_newton_step(left_sums[0], left_sums[1], bounds)
        right_value, right_gain = _compute_newton_step(
            right_sums[0], right_sums[1], bounds
        )
        _, parent_gain = _compute_newton_step(gradient.sum(), hessian.sum(), bounds)

        is_valid = np.minimum(left_sums[2], right_sums[2]) >= _MIN_LEAF_ROWS
        is_valid &= (right_value - left_value) * self._monotonic[:, None] >= 0
        gain = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
        if gain.max() < _MIN_GAIN:
            return None
        feature = int(gain.max(axis=1).argmax())
        # Thresholds with no rows between them tie on gain. Pick the middle for the widest margin.
        best_bins = np.flatnonzero(gain[feature] == gain.max())
        split_bin = int(best_bins[len(best_bins) // 2])
        return (
            feature,
            split_bin,
            (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
        )


def _compute_newton_step(gradient, hessian, bounds: tuple[float, float]):
    """Return the optimal bounded leaf value and its gain from gradient and Hessian sums."""
    value = np.clip(-gradient / (hessian + _L2_PENALTY), *bounds)
    return value, -(gradient * value + (hessian + _L2_PENALTY) * value**2 / 2)


def _find_candidate_splits(column: np.ndarray) -> np.ndarray:
    """Return adjacent-value midpoints at evenly spaced quantiles and in the widest gaps."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    ranks = np.linspace(0, len(column), _BINS * 3 // 4)[1:-1]
    quantile_indices = np.minimum(
        np.searchsorted(np.cumsum(counts), ranks), len(midpoints) - 1
    )
    return midpoints[
        np.union1d(quantile_indices, np.argsort(np.diff(values))[-_BINS // 4 :])
    ]
