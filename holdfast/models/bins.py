"""Compute approximately equal-frequency bins for each feature in a few passes over the training set.

Each pass computes the count, minimum and maximum of the values in each interval. The next pass
subdivides the intervals that still have too many rows, until each of those has a single distinct value.
These histograms are small and merge exactly, so unlike a sample or a sketch they give the same bins
regardless of row order or partitioning. Every cut point is an observed value, in full precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from holdfast.models.blocks import Block, TrainingSubset, aggregate, merge_each

MISSING_CODE = 0

_POWERS_OF_TWO = np.ldexp(1.0, np.arange(-1074, 1024))
_INITIAL_EDGES = np.concatenate(
    [[-np.inf], -_POWERS_OF_TWO[::-1], [0.0], _POWERS_OF_TWO]
)
_NEW_EDGES_PER_BIN = 8


class BinningSpec(NamedTuple):
    """The training subset to bin and the maximum bins per feature, excluding the missing-value bin."""

    subset: TrainingSubset
    max_bins: int


class _FeatureHistogram(NamedTuple):
    """Statistics for one feature's non-empty intervals, in ascending order, and its missing-value count."""

    intervals: np.ndarray
    counts: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    missing: int

    @classmethod
    def of(cls, values: np.ndarray, edges: np.ndarray) -> _FeatureHistogram:
        sorted_values = np.sort(values + 0.0)
        bounds = np.searchsorted(sorted_values, np.append(edges, np.nan))
        nonempty = np.flatnonzero(np.diff(bounds))
        starts = bounds[nonempty]
        ends = bounds[nonempty + 1]
        return cls(
            nonempty,
            ends - starts,
            sorted_values[starts],
            sorted_values[ends - 1],
            len(values) - int(bounds[-1]),
        )

    def merged(self, other: _FeatureHistogram) -> _FeatureHistogram:
        intervals, *stats = (
            np.concatenate(pair) for pair in zip(self[:-1], other[:-1])
        )
        order = np.argsort(intervals, kind="stable")
        starts = np.flatnonzero(np.diff(intervals[order], prepend=-1))
        combined = [
            ufunc.reduceat(stat[order], starts)
            for ufunc, stat in zip((np.add, np.minimum, np.maximum), stats)
        ]
        return _FeatureHistogram(
            intervals[order[starts]], *combined, self.missing + other.missing
        )

    def finer_edges(self, max_bins: int) -> np.ndarray | None:
        """Return refined edges for the next pass, or None if no multi-value interval exceeds half a bin's weight."""
        weights = _cap_counts(self.counts, max_bins)
        is_oversized = (self.counts > weights.sum() / (2 * max_bins)) | (
            len(weights) <= max_bins
        )
        to_split = np.flatnonzero(is_oversized & (self.lowest < self.highest))
        if not len(to_split):
            return None
        num_edges = (
            2
            + _NEW_EDGES_PER_BIN
            * max_bins
            * self.counts[to_split]
            // self.counts[to_split].sum()
        )
        new_edges = map(
            np.linspace, self.lowest[to_split], self.highest[to_split], num_edges
        )
        return np.unique(np.concatenate([self.lowest, *new_edges]))


def _cap_counts(counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Cap the counts so that one very frequent value does not use up the bins."""
    return np.minimum(counts, counts.sum() / max_bins)


def _compute_cut_points(histogram: _FeatureHistogram, max_bins: int) -> np.ndarray:
    """Return cut points at weighted quantiles, or between all distinct values if they fit in ``max_bins``."""
    if len(histogram.lowest) <= max_bins:
        return histogram.lowest[1:]
    cum_weights = np.cumsum(_cap_counts(histogram.counts, max_bins))
    positions = (
        np.searchsorted(
            cum_weights, cum_weights[-1] * np.arange(1, max_bins) / max_bins
        )
        + 1
    )
    return histogram.lowest[np.unique(np.minimum(positions, len(cum_weights) - 1))]


def _assign_bin_codes(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    codes = np.searchsorted(cuts, values, side="right") + 1
    return np.where(np.isnan(values), MISSING_CODE, codes).astype(
        np.min_scalar_type(len(cuts) + 1)
    )


class Bins:
    """The cut points of every feature and the layout of its bins in a flat histogram.

    Slot 0 holds a node's total. Each feature then has one slot per bin code: the
    first for missing values, and one for each interval between its cut points.

    Attributes:
        cuts: per feature, the ascending values at which a new bin begins.
        usual: per feature, the most frequent bin code, such as the code for zero in a count feature.
        has_missing: per feature, whether any training row has a missing value.
        starts: per feature, the index of its first slot.
        slots: the total number of slots in a histogram.
    """

    TOTAL_SLOT = 0

    def __init__(self, histograms: Sequence[_FeatureHistogram], max_bins: int) -> None:
        self.cuts = [_compute_cut_points(hist, max_bins) for hist in histograms]
        self.has_missing = [hist.missing > 0 for hist in histograms]
        bin_counts = [
            np.bincount(
                _assign_bin_codes(np.append(hist.lowest, np.nan), cuts),
                np.append(hist.counts, hist.missing),
            )
            for hist, cuts in zip(histograms, self.cuts)
        ]
        self.usual = np.array(
            [counts.argmax() for counts in bin_counts], np.min_scalar_type(max_bins)
        )
        offsets = np.cumsum(
            [self.TOTAL_SLOT + 1, *[len(cuts) + 2 for cuts in self.cuts]]
        )
        self.starts = offsets[:-1]
        self.slots = int(offsets[-1])

    def codes(self, values: Iterable[np.ndarray]) -> list[np.ndarray]:
        """Map each feature's values to bin codes."""
        return [
            _assign_bin_codes(feature, cuts) for feature, cuts in zip(values, self.cuts)
        ]

    def upper_limit(self, feature: int, code: int) -> float:
        """Return the exclusive upper bound of the feature's bin with the given code."""
        return float([*self.cuts[feature], np.finfo(float).max][code - 1])


def _compute_block_histograms(
    binnings: Sequence[BinningSpec],
    edges: Mapping[tuple[int, int], np.ndarray],
    block: Block,
) -> list[_FeatureHistogram]:
    row_counts = [binning.subset.rows_in(block.t0) for binning in binnings]
    return [
        _FeatureHistogram.of(block.feature(column, row_counts[i]), bin_edges)
        for (i, column), bin_edges in edges.items()
    ]


def find_bins(blocks: RDD[Block], binnings: Sequence[BinningSpec]) -> list[Bins]:
    """Compute each subset's bins from its own rows, in shared passes. Subsets with the same rows share histograms."""
    keys = [(subset.until_micros, max_bins) for subset, max_bins in binnings]
    features = [
        [(keys.index(key), column) for column in binning.subset.columns]
        for key, binning in zip(keys, binnings)
    ]
    edges, histograms = {
        feature: _INITIAL_EDGES for group in features for feature in group
    }, {}
    while edges:
        histograms |= zip(
            edges,
            aggregate(
                blocks, partial(_compute_block_histograms, binnings, edges), merge_each
            ),
        )
        refined = {
            feature: histograms[feature].finer_edges(binnings[feature[0]].max_bins)
            for feature in edges
        }
        edges = {
            feature: new_edges
            for feature, new_edges in refined.items()
            if new_edges is not None
        }
    return [
        Bins([histograms[feature] for feature in group], binning.max_bins)
        for group, binning in zip(features, binnings)
    ]
