"""Brute-force, single-machine reference implementations of the library's Spark computations."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations
from math import factorial, isnan

import numpy as np

from holdfast.models.trees import Node, TreeEnsemble


def compute_window_measures(
    events: Sequence[tuple], account_id: str, event_type: str, t0: datetime, days: int
) -> dict:
    """Compute one window's count, sum and their trends by filtering ``(account_id, time, type, value)`` tuples."""

    def get_window_values(window_end: datetime) -> list[Fraction]:
        matching_events = [
            (ts, value)
            for account, ts, kind, value in events
            if (account, kind) == (account_id, event_type) and ts
        ]
        return [
            Fraction(str(value or 0))
            for ts, value in matching_events
            if window_end - timedelta(days=days) <= ts < window_end
        ]

    current = get_window_values(t0)
    previous = get_window_values(t0 - timedelta(days=days))
    return {
        "count": len(current),
        "trend_count": (len(current) + 1) / (len(previous) + 1),
        "sum": float(sum(current)),
        "trend_sum": (
            float((sum(current) + 1) / (sum(previous) + 1))
            if sum(previous) != -1
            else None
        ),
    }


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute AUC as the fraction of positive-negative pairs where the positive scores higher; ties count as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


def build_design_matrix(features: np.ndarray, train_features: np.ndarray) -> np.ndarray:
    """Standardize a rows-by-features matrix with the statistics of ``train_features`` and append an intercept column."""
    std = np.where(
        train_features.min(axis=0) < train_features.max(axis=0),
        train_features.std(axis=0),
        1.0,
    )
    return np.column_stack(
        [(features - train_features.mean(axis=0)) / std, np.ones(len(features))]
    )


def logistic_objective(
    design: np.ndarray, y: np.ndarray, c: float, weights: np.ndarray
) -> float:
    margins = design @ weights
    return (weights[:-1] ** 2).sum() / 2 + c * (
        np.logaddexp(0, margins) - y * margins
    ).sum()


def fit_exact_logistic(design: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Find the weights that minimize :func:`logistic_objective` using Newton's method with backtracking."""
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = penalty @ weights + c * design.T @ (probs - y)
        if np.abs(gradient).max() < 1e-7:
            return weights
        step = np.linalg.solve(
            penalty + c * (design.T * probs * (1 - probs)) @ design, gradient
        )
        max_loss = logistic_objective(design, y, c, weights) + 1e-8
        while logistic_objective(design, y, c, weights - step) > max_loss:
            step /= 2
        weights = weights - step
    raise AssertionError("the single-machine fit did not converge")


def split_gain(left_mask: np.ndarray, probs: np.ndarray, y: np.ndarray) -> float:
    """Compute a split's second-order gain with an L2 penalty of 1, or 0 if either child's cover is below 1."""
    masks = (left_mask, ~left_mask, np.ones(len(y), bool))
    gradients, covers = np.array(
        [[(probs - y)[mask].sum(), (probs * (1 - probs))[mask].sum()] for mask in masks]
    ).T
    return float(gradients**2 / (covers + 1) @ [1, 1, -1]) if covers.min() >= 1 else 0.0


def best_split_gain(features: np.ndarray, probs: np.ndarray, y: np.ndarray) -> float:
    """Return the highest gain over all features, all thresholds and both default directions for missing values."""
    return max(
        split_gain(
            (feature <= threshold) | (np.isnan(feature) & missing_left), probs, y
        )
        for feature in features
        for threshold in np.unique(feature)
        for missing_left in (False, True)
    )


def _expected_tree_value(
    node: Node, row: Sequence[float], coalition: set[int]
) -> float:
    if node.is_leaf:
        return node.value
    if node.feature not in coalition:
        return sum(
            child.cover / node.cover * _expected_tree_value(child, row, coalition)
            for child in (node.left, node.right)
        )
    value = row[node.feature]
    goes_left = node.missing_left if isnan(value) else value < node.threshold
    return _expected_tree_value(node.left if goes_left else node.right, row, coalition)


def coalition_value(
    ensemble: TreeEnsemble, row: Sequence[float], coalition: set[int]
) -> float:
    """Compute the expected margin given the row's ``coalition`` features, weighting other splits by cover."""
    return ensemble.base_margin + sum(
        _expected_tree_value(tree, row, coalition) for tree in ensemble.trees
    )


def _features_used(node: Node) -> set[int]:
    return (
        set()
        if node.is_leaf
        else {node.feature} | _features_used(node.left) | _features_used(node.right)
    )


def shapley_values(ensemble: TreeEnsemble, row: Sequence[float]) -> list[float]:
    """Compute each feature's Shapley value by enumerating all coalitions of the other features used in each tree."""
    values = [0.0] * len(row)
    for tree in ensemble.trees:
        tree_features = _features_used(tree)
        for feature in tree_features:
            values[feature] += sum(
                factorial(size)
                * factorial(len(tree_features) - size - 1)
                / factorial(len(tree_features))
                * (
                    _expected_tree_value(tree, row, {*coalition, feature})
                    - _expected_tree_value(tree, row, set(coalition))
                )
                for size in range(len(tree_features))
                for coalition in combinations(tree_features - {feature}, size)
            )
    return values
