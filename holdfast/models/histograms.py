"""Build per-block gradient histograms for boosting and find the best splits from them.

Gradients are quantized to integers, so histograms sum exactly and a fitted model does not
depend on row order, partitioning or task retries. Splits and leaf values follow the second-order
method of Chen and Guestrin (2016), with a learned default direction for missing values.

A partial tree is a list of splits. The root is node 0, and split ``k`` creates nodes ``2k + 1`` and ``2k + 2``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from holdfast.models.bins import MISSING_CODE, Bins
from holdfast.models.blocks import Block, TrainingSubset, sigmoid

L2_PENALTY = 1.0
MIN_CHILD_COVER = 1.0
MIN_GAIN = 1e-6

# With these scales a block's Hessian and gradient sums each fit in 32 bits, so one 64-bit
# addition accumulates both. The Hessian, which is never negative, occupies the low 32 bits.
_SCALES = np.array([2**18, 2**15])
_INVERSE_SCALES = 1 / _SCALES[:, None]

# Up to this many nodes, one pass per node is faster than a single combined pass.
_MAX_NODES_SUMMED_SEPARATELY = 4
_SUM_CHUNK_ROWS = 2**15

# (node, feature, highest bin code that goes left, whether missing values go left)
NodeSplit = tuple[int, int, int, bool]

# A node's best split: (gain, [feature, code, missing_left], left [cover, gradient], right [cover, gradient]).
SplitCandidate = tuple[float, list[int], list[float], list[float]]


def _compute_packed_gradients(margins: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pack each row's quantized Hessian and gradient into one 64-bit integer."""
    probs = sigmoid(margins)
    packed = np.empty((len(y), 2), "<i4")
    packed[:, 0] = np.maximum(np.rint(probs * (1 - probs) * _SCALES[0]), 1)
    packed[:, 1] = np.rint((probs - y) * _SCALES[1])
    return packed.view("<i8").ravel()


class BinnedRows(NamedTuple):
    """An inverted index from histogram slots to a block's rows, kept compact because every level scans it.

    Each feature's most frequent bin is left empty, as its sums can be derived from the total.

    Attributes:
        listed: the row indices, grouped by slot.
        bounds: each slot's start offset in ``listed``, followed by the end offset of the last slot.
        starts: each feature's first slot, followed by the total number of slots.
        usual: each feature's most frequent bin code.
    """

    y: np.ndarray
    listed: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    usual: np.ndarray

    @classmethod
    def of(cls, block: Block, subset: TrainingSubset, bins: Bins) -> BinnedRows:
        y = block.y[: subset.rows_in(block.t0)]
        starts = np.append(bins.starts, bins.slots)
        row_indices = []
        slot_counts = np.zeros(bins.slots + 1, np.int32)
        code_lookups = bins.codes(block.distinct[column] for column in subset.columns)
        for column, lookup, mode_code, (start, end) in zip(
            subset.columns, code_lookups, bins.usual, pairwise(starts)
        ):
            codes = lookup.take(block.places[column][: len(y)])
            rows = np.flatnonzero(codes != mode_code)
            codes = codes.take(rows)
            row_indices.append(
                rows.take(np.argsort(codes, kind="stable")).astype(
                    np.min_scalar_type(len(y))
                )
            )
            slot_counts[start + 1 : end + 1] = np.bincount(codes, minlength=end - start)
        return cls(
            y,
            np.concatenate(row_indices),
            slot_counts.cumsum(dtype=np.int32),
            starts,
            bins.usual,
        )

    def _goes_left(self, feature: int, code: int, missing_left: bool) -> np.ndarray:
        bounds = self.bounds[self.starts[feature] : self.starts[feature + 1] + 1]
        min_code = MISSING_CODE + (not missing_left)
        goes_left = np.full(len(self.y), min_code <= self.usual[feature] <= code)
        goes_left[self.listed[bounds[0] : bounds[-1]]] = False
        goes_left[self.listed[bounds[min_code] : bounds[code + 1]]] = True
        return goes_left

    def reached(self, splits: Sequence[NodeSplit]) -> np.ndarray:
        """Return each row's leaf node after applying the splits."""
        nodes = np.zeros(len(self.y), np.min_scalar_type(2 * len(splits)))
        for index, (node, *condition) in enumerate(splits):
            nodes += (nodes == node) * (
                nodes.dtype.type(2 * index + 2 - node) - self._goes_left(*condition)
            )
        return nodes

    def _pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (slots, row indices, slot offsets) for chunks of non-empty slots that fit in the CPU cache."""
        nonempty = np.flatnonzero(self.bounds[1:] > self.bounds[:-1])
        bounds = np.append(self.bounds.take(nonempty), len(self.listed))
        chunk_starts = np.searchsorted(
            bounds, np.arange(0, len(self.listed), _SUM_CHUNK_ROWS)
        )
        for start, end in pairwise(sorted({*chunk_starts.tolist(), len(nonempty)})):
            rows = self.listed[bounds[start] : bounds[end]].astype(np.intp)
            yield nonempty[start:end], rows, bounds[start:end] - bounds[start]

    def histograms(
        self, margins: np.ndarray, splits: Sequence[NodeSplit], nodes: Sequence[int]
    ) -> np.ndarray:
        """Sum the Hessians and gradients by slot for each of ``nodes``."""
        node_to_position = np.full(2 * len(splits) + 1, -1)
        node_to_position[nodes] = np.arange(len(nodes))
        positions = node_to_position.take(self.reached(splits))
        active_rows = np.flatnonzero(positions >= 0)
        packed_grads = np.zeros(len(self.y), "<i8")
        packed_grads[active_rows] = _compute_packed_gradients(
            margins.take(active_rows), self.y.take(active_rows)
        )

        sums = np.zeros((len(nodes), self.starts[-1]), "<i8")
        if len(nodes) <= _MAX_NODES_SUMMED_SEPARATELY:
            grads_by_node = [
                packed_grads * (positions == position) for position in range(len(nodes))
            ]
            sums[:, Bins.TOTAL_SLOT] = [
                node_grads.sum() for node_grads in grads_by_node
            ]
            for slots, rows, slot_offsets in self._pieces():
                for histogram, node_grads in zip(sums, grads_by_node):
                    histogram[slots] = np.add.reduceat(
                        node_grads.take(rows, mode="wrap"), slot_offsets
                    )
        else:
            node_offsets = np.maximum(positions, 0) * sums.shape[1]
            np.add.at(sums.ravel(), node_offsets + Bins.TOTAL_SLOT, packed_grads)
            for slots, rows, slot_offsets in self._pieces():
                row_slots = slots.repeat(np.diff(slot_offsets, append=len(rows)))
                np.add.at(
                    sums.ravel(),
                    node_offsets.take(rows) + row_slots,
                    packed_grads.take(rows),
                )
        return sums.view("<i4").reshape(*sums.shape, 2)


class SplitFinder:
    """Finds the best splits within a stripe, which is a contiguous range of features.

    Attributes:
        slots: the histogram slots it needs: the total, followed by the slots of its features.
    """

    def __init__(self, bins: Bins, features: np.ndarray) -> None:
        first_slot, end_slot = np.append(bins.starts, bins.slots)[
            [features[0], features[-1] + 1]
        ]
        self.slots = np.append(Bins.TOTAL_SLOT, np.arange(first_slot, end_slot))
        starts = bins.starts - first_slot + 1
        self._starts = starts[features]
        self._usual = (starts + bins.usual)[features]
        self._options = np.array(
            [
                (feature, code, missing_left)
                for feature in features.tolist()
                for missing_left in range(1 + bins.has_missing[feature])
                for code in range(1, len(bins.cuts[feature]) + 2)
            ]
        )
        feature, code, missing_left = self._options.T
        # A candidate's left child covers the slots from ``_before`` (exclusive) to ``_through`` (inclusive).
        self._before = starts[feature] - missing_left
        self._through = starts[feature] + code

    def offer(self, histogram: np.ndarray) -> SplitCandidate:
        """Return a node's best split from this stripe's slice of its histogram. Ties go to the first candidate."""
        sums = histogram.copy()
        totals = sums[:, :1]
        sums[:, self._usual] = totals - np.add.reduceat(sums, self._starts, axis=1)
        prefix_sums = sums.cumsum(axis=1)
        left = (
            prefix_sums.take(self._through, axis=1)
            - prefix_sums.take(self._before, axis=1)
        ) * _INVERSE_SCALES
        parent = totals * _INVERSE_SCALES
        right = parent - left

        def score_node(cover: np.ndarray, gradient: np.ndarray) -> np.ndarray:
            return gradient**2 / (cover + L2_PENALTY)

        gains = score_node(*left) + score_node(*right) - score_node(*parent)
        gains *= np.minimum(left[0], right[0]) >= MIN_CHILD_COVER
        best = gains.argmax()
        return (
            float(gains[best]),
            self._options[best].tolist(),
            left[:, best].tolist(),
            right[:, best].tolist(),
        )
