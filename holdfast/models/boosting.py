"""Gradient-boosted trees with logistic loss, trained on histograms aggregated by Spark.

Each tree is grown level by level on the gradients of the ensemble so far. Every level costs one Spark job
(see ``levels``) regardless of training set size, so jobs are shared and kept cheap:

- Every candidate, fold and feature set of a search advances in the same job.
- Candidates that differ only in their number of trees are prefixes of one tree sequence.
- Only the child with less cover is aggregated. Its sibling's histogram is derived by subtraction from the parent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark import RDD

from holdfast.models.bins import BinningSpec, Bins, find_bins
from holdfast.models.blocks import Block, TrainingSubset
from holdfast.models.histograms import (
    L2_PENALTY,
    MIN_CHILD_COVER,
    MIN_GAIN,
    NodeSplit,
    SplitCandidate,
)
from holdfast.models.levels import BoostedRows
from holdfast.models.trees import Node, TreeEnsemble

DEFAULT_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one boosting candidate. Each feature has at most ``max_bins - 1`` split points."""

    max_depth: int
    n_estimators: int
    learning_rate: float
    max_bins: int = DEFAULT_BINS

    def __post_init__(self) -> None:
        if (
            min(self.max_depth, self.n_estimators, self.learning_rate) <= 0
            or self.max_bins < 2
        ):
            raise ValueError(
                "depth, number of trees and learning rate must be positive, with two bins or more"
            )

    @property
    def params(self) -> dict[str, float]:
        """The hyperparameters recorded in reports and the model store."""
        return {
            "max_depth": self.max_depth,
            "n_estimators": self.n_estimators,
            "learning_rate": self.learning_rate,
        }


def boosting_grid(
    max_depth: Sequence[int],
    n_estimators: Sequence[int],
    learning_rate: Sequence[float],
    max_bins: int = DEFAULT_BINS,
) -> tuple[BoostingParams, ...]:
    """Return the Cartesian product of the hyperparameter values, preserving their order."""
    return tuple(
        BoostingParams(*values, max_bins)
        for values in product(max_depth, n_estimators, learning_rate)
    )


FULL_GRID = boosting_grid(
    max_depth=(2, 3, 4, 6), n_estimators=(100, 300, 600), learning_rate=(0.05, 0.1)
)
QUICK_GRID = (BoostingParams(2, 20, 0.3), BoostingParams(3, 40, 0.1))


class _TreeBuilder:
    """Builds one tree level by level, with nodes numbered as in ``histograms``.

    Attributes:
        summed: the nodes whose histograms the next level aggregates from the rows.
        searched: the nodes that the next level tries to split. The tree is finished when there are none.
    """

    def __init__(self, spec: BoostingParams) -> None:
        self.forks: list[NodeSplit] = []
        self.summed, self.searched = [0], [0]
        self._spec, self._depth = spec, 0
        self._nodes: list[Node] = []

    def _add_leaf(self, cover: float, gradient: float) -> int:
        self._nodes.append(
            Node(cover, -self._spec.learning_rate * gradient / (cover + L2_PENALTY))
        )
        return len(self._nodes) - 1

    def deepen(self, candidates: Sequence[SplitCandidate]) -> None:
        """Grow one level by splitting each ``searched`` node whose best split reduces the loss."""
        frontier, self.summed, self.searched = self.searched, [], []
        self._depth += 1
        for node, (gain, (feature, code, missing_left), left, right) in zip(
            frontier, candidates
        ):
            if not self._nodes:
                self._add_leaf(left[0] + right[0], left[1] + right[1])
            if gain <= MIN_GAIN:
                continue
            self.forks.append((node, feature, code, bool(missing_left)))
            covers = {self._add_leaf(*stats): stats[0] for stats in (left, right)}
            splittable = [
                child for child, cover in covers.items() if cover >= 2 * MIN_CHILD_COVER
            ]
            if splittable and self._depth < self._spec.max_depth:
                self.summed.append(min(covers, key=covers.get))
                self.searched += splittable

    @property
    def values(self) -> list[float]:
        return [node.value for node in self._nodes]

    def decoded(self, bins: Bins) -> Node:
        """Return the root of the finished tree, with bin codes converted to feature thresholds."""
        nodes = [*self._nodes]
        for node, feature, code, missing_left in reversed(self.forks):
            right = nodes.pop()
            left = nodes.pop()
            threshold = bins.upper_limit(feature, code)
            nodes[node] = Node(
                left.cover + right.cover,
                0.0,
                feature,
                threshold,
                missing_left,
                left,
                right,
            )
        return nodes[0]


def _boost(
    rows: BoostedRows, specs: Sequence[BoostingParams], bins: Sequence[Bins]
) -> list[list[Node]]:
    """Train all tree sequences together, adding one tree to each per boosting round."""
    sequences: list[list[Node]] = [[] for _ in specs]
    for round_index in range(max(spec.n_estimators for spec in specs)):
        trees = {
            i: _TreeBuilder(spec)
            for i, spec in enumerate(specs)
            if round_index < spec.n_estimators
        }
        while requests := {
            i: (tree.forks, tree.summed, tree.searched)
            for i, tree in trees.items()
            if tree.searched
        }:
            for i, candidates in rows.best_splits(requests).items():
                trees[i].deepen(candidates)
        rows.add_trees({i: (tree.forks, tree.values) for i, tree in trees.items()})
        for i, tree in trees.items():
            sequences[i].append(tree.decoded(bins[i]))
    return sequences


def fit_boosted(
    blocks: RDD[Block],
    fits: Sequence[tuple[BoostingParams, TrainingSubset]],
    release: Callable[[], None],
) -> list[TreeEnsemble]:
    """Fit several boosted models together. Each subset must contain both classes.

    ``release`` is called as soon as ``blocks`` is no longer needed, before training finishes.
    """
    binnings = list(
        dict.fromkeys(BinningSpec(subset, spec.max_bins) for spec, subset in fits)
    )
    bins = find_bins(blocks, binnings)

    # Fits that differ only in their number of trees share the longest one's sequence.
    keys = [
        (
            replace(spec, n_estimators=1),
            binnings.index(BinningSpec(subset, spec.max_bins)),
        )
        for spec, subset in fits
    ]
    longest_specs = dict(
        sorted(
            zip(keys, (spec for spec, _ in fits)),
            key=lambda entry: entry[1].n_estimators,
        )
    )
    binning_indices = [i for _, i in longest_specs]

    with BoostedRows(
        blocks, [binning.subset for binning in binnings], bins, binning_indices
    ) as rows:
        rows.store()
        release()
        trees = dict(
            zip(
                longest_specs,
                _boost(
                    rows,
                    list(longest_specs.values()),
                    [bins[i] for i in binning_indices],
                ),
            )
        )
    return [
        TreeEnsemble(
            subset.feature_names, subset.base_margin, trees[key][: spec.n_estimators]
        )
        for key, (spec, subset) in zip(keys, fits)
    ]
