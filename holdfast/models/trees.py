"""In-memory tree ensembles and their conversion to and from a flat table of nodes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np


@dataclass
class Node:
    """A leaf with a ``value`` in log-odds, or a split that sends values below a threshold left.

    ``cover`` is the training weight that reached the node, and ``feature`` is an index into the
    ensemble's feature names.
    """

    cover: float = 0.0
    value: float = 0.0
    feature: int = -1
    threshold: float = 0.0
    missing_left: bool = False
    left: Node | None = None
    right: Node | None = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    def leaves(self) -> list[Node]:
        """Return the leaves of this subtree, from left to right."""
        return [self] if self.is_leaf else self.left.leaves() + self.right.leaves()

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that go left, given a features-by-rows matrix. Missing values are NaN."""
        column = values[self.feature]
        return (
            ~(column >= self.threshold)
            if self.missing_left
            else column < self.threshold
        )

    def leaf_values(self) -> np.ndarray:
        """Return the leaf values, from left to right."""
        return np.array([leaf.value for leaf in self.leaves()])

    def leaf_numbers(
        self, goes_left: Callable[[Node], np.ndarray]
    ) -> np.ndarray | np.integer:
        """Return the leaf index of each row, using ``goes_left`` to route rows at each split."""
        num_leaves = len(self.leaves())
        leaf_indices = iter(np.arange(num_leaves, dtype=np.min_scalar_type(num_leaves)))

        def find_leaf_indices(node: Node) -> np.ndarray | np.integer:
            if node.is_leaf:
                return next(leaf_indices)
            left = find_leaf_indices(node.left)
            right = find_leaf_indices(node.right)
            # Arithmetic on small integers is several times faster than conditionally selecting doubles.
            return right - (right - left) * goes_left(node).view(np.uint8)

        return find_leaf_indices(self)

    def predict(self, values: np.ndarray) -> np.ndarray | float:
        """Return the leaf value for each row, given a features-by-rows matrix."""
        return self.leaf_values().take(
            self.leaf_numbers(lambda split: split.goes_left(values))
        )


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree ensemble whose leaf values and base margin sum to the log-odds of churn."""

    feature_names: Sequence[str]
    base_margin: float
    trees: Sequence[Node]

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Compute the log-odds of each row. Rows that reach the same leaves get identical margins."""
        total = np.zeros(values.shape[1])
        for tree in self.trees:
            total += tree.predict(values)
        return self.base_margin + total


def trees_from_rows(
    rows: Iterable[Mapping[str, Any]], feature_names: Sequence[str]
) -> list[Node]:
    """Rebuild one model's trees from its node rows, in ``tree_id`` order."""
    feature_indices = {name: index for index, name in enumerate(feature_names)}
    rows_by_key = {(row["tree_id"], row["node_id"]): row for row in rows}
    split_rows = [row for row in rows_by_key.values() if not row["is_leaf"]]
    child_keys = {
        (row["tree_id"], row[side])
        for row in split_rows
        for side in ("left_id", "right_id")
    }

    def build_subtree(tree_id: int, node_id: int) -> Node:
        row = rows_by_key[tree_id, node_id]
        if row["is_leaf"]:
            return Node(row["cover"], row["leaf_value"])
        return Node(
            cover=row["cover"],
            feature=feature_indices[row["feature"]],
            threshold=row["threshold"],
            missing_left=row["missing_left"],
            left=build_subtree(tree_id, row["left_id"]),
            right=build_subtree(tree_id, row["right_id"]),
        )

    return [
        build_subtree(*root_key) for root_key in sorted(rows_by_key.keys() - child_keys)
    ]


def trees_to_rows(ensemble: TreeEnsemble) -> list[dict[str, Any]]:
    """Flatten the ensemble into one row per node, numbered breadth first within each tree."""
    rows = []
    for tree_id, root in enumerate(ensemble.trees):
        queue = [root]
        for node_id, node in enumerate(queue):
            rows.append(
                {
                    "tree_id": tree_id,
                    "node_id": node_id,
                    "is_leaf": node.is_leaf,
                    "feature": (
                        "" if node.is_leaf else ensemble.feature_names[node.feature]
                    ),
                    "threshold": node.threshold,
                    "left_id": -1 if node.is_leaf else len(queue),
                    "right_id": -1 if node.is_leaf else len(queue) + 1,
                    "missing_left": node.missing_left,
                    "leaf_value": node.value,
                    "cover": node.cover,
                }
            )
            if not node.is_leaf:
                queue += [node.left, node.right]
    return rows
