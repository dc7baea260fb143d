"""Exact path-dependent Shapley values of a tree ensemble (Lundberg, Erion and Lee, 2018).

The Shapley game decomposes into one game per leaf, whose players are the distinct features on its path.
A row's values depend only on its *pattern*: the branch it would take at each split of that path. Each
leaf's values are therefore precomputed per pattern, and explaining a batch needs only table lookups.
Table size doubles with each level, so very deep leaves are evaluated per row with the same formula.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from holdfast.models.trees import Node, TreeEnsemble

_MAX_LOOKUP_DEPTH = 12


def _compute_quadrature(num_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for up to ``2 * num_points`` features."""
    points, weights = np.polynomial.legendre.leggauss(num_points)
    return (points[:, None, None] + 1) / 2, weights[:, None, None] / 2


_PRECOMPUTED_QUADRATURES = {
    num_points: _compute_quadrature(num_points)
    for num_points in range(1, _MAX_LOOKUP_DEPTH + 1)
}


def _compute_leaf_shapley_values(
    path: Sequence[Node], left_masks: Sequence[np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute each feature's Shapley value for the leaf ending ``path``, given which rows go left at each split.

    The leaf's value function is a product with one factor per feature: an indicator that the row follows
    the path if the feature is present, and the cover fraction that does if it is absent. A feature's
    Shapley value is then an integral over the probability that each other feature is present.
    """
    follows_path, cover_fractions = {}, {}
    for (split, child), goes_left in zip(pairwise(path), left_masks):
        follows_branch = goes_left == (child is split.left)
        follows_path[split.feature] = (
            follows_path.get(split.feature, True) & follows_branch
        )
        cover_fractions[split.feature] = (
            cover_fractions.get(split.feature, 1.0) * child.cover / split.cover
        )

    absent_factors = np.array(list(cover_fractions.values()))[:, None]
    factor_deltas = np.array(list(follows_path.values())) - absent_factors
    num_points = (len(cover_fractions) + 1) // 2
    points, weights = _PRECOMPUTED_QUADRATURES.get(num_points) or _compute_quadrature(
        num_points
    )
    factors = absent_factors + points * factor_deltas
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    integral = (weights * leave_one_out_products).sum(axis=0)
    return dict(zip(cover_fractions, path[-1].value * factor_deltas * integral))


def _expected_value(node: Node) -> float:
    if node.is_leaf:
        return node.value
    return sum(
        child.cover / node.cover * _expected_value(child)
        for child in (node.left, node.right)
    )


def expected_margin(ensemble: TreeEnsemble) -> float:
    """Return the expected margin with no features known, the base value that contributions are added to."""
    return ensemble.base_margin + sum(map(_expected_value, ensemble.trees))


class _Split(NamedTuple):
    """A split node, the lookup tables of its leaf children summed by group, and its child splits."""

    node: Node
    tables: dict[int, np.ndarray]
    below: list[_Split]


class Explainer:
    """Computes contributions and sums them by group; ``groups[f]`` is the group of feature f."""

    def __init__(self, ensemble: TreeEnsemble, groups: Sequence[int]) -> None:
        self.ensemble = ensemble
        self._groups = groups
        self._deep_paths: list[list[Node]] = []
        self._roots = [
            self._tabulate([tree]) for tree in ensemble.trees if not tree.is_leaf
        ]

    def _tabulate(self, path: list[Node]) -> _Split:
        split = _Split(path[-1], defaultdict(float), [])
        for child in (split.node.left, split.node.right):
            if len(path) > _MAX_LOOKUP_DEPTH:
                self._deep_paths.append([*path, child])
            elif child.is_leaf:
                patterns = (
                    np.arange(2 ** len(path)) >> np.arange(len(path))[:, None] & 1
                )
                for feature, shapley_values in _compute_leaf_shapley_values(
                    [*path, child], patterns
                ).items():
                    split.tables[self._groups[feature]] += shapley_values
            else:
                split.below.append(self._tabulate([*path, child]))
        return split

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return a groups-by-rows matrix of log-odds contributions for a features-by-rows matrix."""
        group_sums = np.zeros((max(self._groups, default=-1) + 1, values.shape[1]))
        stack = [(root, 0, 1) for root in self._roots]
        while stack:
            split, patterns, bit = stack.pop()
            patterns = patterns + split.node.goes_left(values) * bit
            for group, table in split.tables.items():
                group_sums[group] += table.take(patterns)
            stack += [(child, patterns, 2 * bit) for child in split.below]

        paths = [*self._deep_paths]
        while paths:
            *splits, last_node = path = paths.pop()
            if last_node.is_leaf:
                for feature, shapley_values in _compute_leaf_shapley_values(
                    path, [split.goes_left(values) for split in splits]
                ).items():
                    group_sums[self._groups[feature]] += shapley_values
            else:
                paths += [[*path, last_node.left], [*path, last_node.right]]
        return group_sums
