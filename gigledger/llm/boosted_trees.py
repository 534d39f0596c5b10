"""Gradient-boosted trees for binary classification with monotonic constraints, as flat arrays.

Splits are chosen from histograms by second-order gain. A split on a constrained feature must give
child values that satisfy the constraint. Their midpoint then bounds all values in both subtrees,
which makes the whole tree monotonic (Chen and Guestrin, "XGBoost", KDD 2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 64
L2_PENALTY = 1.0
MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as parallel node arrays. A leaf's child indices point to itself."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict probabilities by level-wise traversal, vectorized over all rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.threshold[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return logistic(self.bias + self.value[nodes].sum(axis=1))


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic: Sequence[int],
    *,
    trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit the ensemble. Per feature, ``monotonic`` is 1 (increasing), -1 (decreasing) or 0 (none)."""
    bin_edges = [_compute_split_points(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
    )
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    logits, nodes = np.full(len(labels), bias), []

    def grow_tree(
        rows: np.ndarray, remaining_depth: int, lower: float, upper: float
    ) -> int:
        node, probs = len(nodes), logistic(logits[rows])
        residuals = labels[rows] - probs
        hessians = probs * (1 - probs)
        value = (
            learning_rate
            * _compute_leaf_value(residuals.sum(), hessians.sum(), lower, upper)[0]
        )
        nodes.append((0, np.inf, node, node, value))
        split = (
            _find_best_split(bins[rows], residuals, hessians, monotonic, lower, upper)
            if remaining_depth
            else None
        )
        if split is None:
            logits[rows] += value
            return node
        feature, split_bin, midpoint = split
        split_bounds = [(lower, midpoint), (midpoint, upper)]
        child_bounds = (
            split_bounds[:: monotonic[feature]]
            if monotonic[feature]
            else [(lower, upper)] * 2
        )
        left_mask = bins[rows, feature] <= split_bin
        left = grow_tree(rows[left_mask], remaining_depth - 1, *child_bounds[0])
        right = grow_tree(rows[~left_mask], remaining_depth - 1, *child_bounds[1])
        nodes[node] = (feature, bin_edges[feature][split_bin], left, right, 0.0)
        return node

    roots = [
        grow_tree(np.arange(len(labels)), depth, -np.inf, np.inf) for _ in range(trees)
    ]
    return BoostedTrees(bias, depth, np.array(roots), *map(np.array, zip(*nodes)))


def _compute_split_points(column: np.ndarray) -> np.ndarray:
    """Return fewer than ``BINS`` thresholds, each midway between two adjacent distinct values."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    return midpoints[:: len(midpoints) // (BINS - 1) + 1]


def _compute_leaf_value(residual_sum, hessian_sum, lower: float, upper: float) -> tuple:
    """Return the Newton step clipped to the bounds, and the resulting loss reduction."""
    value = np.clip(residual_sum / (hessian_sum + L2_PENALTY), lower, upper)
    return value, value * (residual_sum - value * (hessian_sum + L2_PENALTY) / 2)


def _find_best_split(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    monotonic: Sequence[int],
    lower: float,
    upper: float,
) -> tuple[int, int, float] | None:
    """Return the feature, bin and child-value midpoint of the highest-gain valid split, if any."""
    left_counts, left_residuals, left_hessians = (
        np.cumsum([np.bincount(column, weights, BINS) for column in bins.T], axis=1)
        for weights in (None, residuals, hessians)
    )
    left, left_gain = _compute_leaf_value(left_residuals, left_hessians, lower, upper)
    right, right_gain = _compute_leaf_value(
        residuals.sum() - left_residuals, hessians.sum() - left_hessians, lower, upper
    )
    gain = (
        left_gain
        + right_gain
        - _compute_leaf_value(residuals.sum(), hessians.sum(), lower, upper)[1]
    )
    gain[np.minimum(left_counts, len(bins) - left_counts) < MIN_LEAF_ROWS] = 0
    gain[np.array(monotonic)[:, None] * (right - left) < 0] = 0
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (*best, (left[best] + right[best]) / 2) if gain[best] > 1e-6 else None
