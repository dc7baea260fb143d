"""The Spark job that grows many trees by one level, and the cached RDDs that it reads.

Map tasks build histograms for their partitions. These are shuffled by *stripe* (a contiguous range of features),
so each reduce task merges and searches one slice of every histogram. Only each stripe's best splits reach the driver.

Rows are binned and checkpointed once. Their margins are stored in a separate, small RDD that is updated
once per finished tree. A fit runs thousands of these jobs, so the code and the bins are broadcast,
and job arguments and cached records contain only plain tuples and arrays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from math import ceil
from operator import itemgetter
from typing import Self

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer

from holdfast.models.bins import Bins
from holdfast.models.blocks import Block, TrainingSubset
from holdfast.models.histograms import (
    BinnedRows,
    NodeSplit,
    SplitCandidate,
    SplitFinder,
)
from holdfast.models.shipping import freeze_worker_gc, once_per_worker

_TREES_PER_CHECKPOINT = 10
_PARTITIONS_PER_STRIPE = 2

# RDDs read at every level are cached in memory up to this size per core. Larger ones are persisted to disk.
_MEMORY_BYTES_PER_CORE = 2**27
_BYTES_PER_BINNED_VALUE, _BYTES_PER_MARGIN = 2, 8

# Per tree sequence: the current tree's splits, the nodes to aggregate from rows, and the nodes to find splits for.
LevelRequests = Mapping[int, tuple[list[NodeSplit], list[int], list[int]]]

# Per tree sequence: a finished tree's splits and node values.
FinishedTrees = Mapping[int, tuple[list[NodeSplit], list[float]]]

# A block's binned rows for each binning, and its margins for each tree sequence.
_State = tuple[list[tuple], list[np.ndarray]]


class _Tasks:
    """Executor-side logic for one fit. ``binning_indices`` maps each sequence to its index in ``subsets`` and ``bins``."""

    def __init__(
        self,
        subsets: Sequence[TrainingSubset],
        bins: Sequence[Bins],
        binning_indices: Sequence[int],
        num_stripes: int,
    ):
        self._subsets = subsets
        self._bins = bins
        self._learnt_from = binning_indices
        self._stripes = num_stripes
        finders = [
            [
                SplitFinder(b, stripe)
                for stripe in np.array_split(range(len(b.cuts)), num_stripes)
            ]
            for b in bins
        ]
        self._splitters = [finders[i] for i in binning_indices]

    def settled(self) -> Self:
        freeze_worker_gc()
        return self

    def binned(self, block: Block) -> list[tuple]:
        return [
            tuple(BinnedRows.of(block, subset, bins))
            for subset, bins in zip(self._subsets, self._bins)
        ]

    def _rows(self, binned: list[tuple], sequence: int) -> BinnedRows:
        return BinnedRows(*binned[self._learnt_from[sequence]])

    def base_margins(self, binned: list[tuple]) -> list[np.ndarray]:
        return [
            np.full(len(BinnedRows(*binned[i]).y), self._subsets[i].base_margin)
            for i in self._learnt_from
        ]

    def boosted(self, trees: FinishedTrees, state: _State) -> list[np.ndarray]:
        binned, margins = state
        for sequence, (splits, values) in trees.items():
            margins[sequence] = margins[sequence] + np.take(
                values, self._rows(binned, sequence).reached(splits)
            )
        return margins

    def histograms(
        self, requests: LevelRequests, states: Iterable[_State]
    ) -> Iterator[tuple[int, dict]]:
        """Yield a partition's histograms per stripe as (non-empty slots, sums), keyed by sequence and nodes."""
        totals = {}
        for binned, margins in states:
            for sequence, (splits, nodes_to_sum, _) in requests.items():
                key = (sequence, *nodes_to_sum)
                block_sums = self._rows(binned, sequence).histograms(
                    margins[sequence], splits, nodes_to_sum
                )
                totals[key] = (
                    np.add(totals[key], block_sums, dtype=np.int64)
                    if key in totals
                    else block_sums
                )
        for stripe in range(self._stripes):
            partials = {}
            for key, histograms in totals.items():
                sums = histograms.take(
                    self._splitters[key[0]][stripe].slots, axis=1
                ).reshape(-1, 2)
                nonempty = np.flatnonzero(sums[:, 0] != 0)
                partials[key] = nonempty.astype(np.int32), sums.take(nonempty, axis=0)
            yield stripe, partials

    def offers(
        self,
        requests: LevelRequests,
        stripe: int,
        map_outputs: Iterable[tuple[int, dict]],
    ) -> dict[int, list[SplitCandidate]]:
        """Find the best splits in one stripe. Histograms that were not aggregated are derived as parent minus sibling."""
        totals, histograms = {}, defaultdict(dict)
        for _, partials in map_outputs:
            for key in (key for key in partials if key[0] in requests):
                (sequence, *nodes), (nonempty, sums) = key, partials[key]
                if key not in totals:
                    totals[key] = np.zeros(
                        (2, len(nodes), len(self._splitters[sequence][stripe].slots)),
                        np.int64,
                    )
                    histograms[sequence] |= zip(nodes, totals[key].swapaxes(0, 1))
                for total, partial_sums in zip(totals[key], sums.T):
                    np.add.at(total.ravel(), nonempty, partial_sums.astype(np.int64))

        candidates = {}
        for sequence, (splits, _, nodes_to_split) in requests.items():
            node_hists = histograms[sequence]
            for node in sorted(node_hists)[1:]:
                (parent, *_), sibling = splits[(node - 1) // 2], (
                    node + 1 if node % 2 else node - 1
                )
                node_hists[sibling] = node_hists[parent] - node_hists[node]
            candidates[sequence] = [
                self._splitters[sequence][stripe].offer(node_hists[node])
                for node in nodes_to_split
            ]
        return candidates


def _cache_block_values(rdd: RDD, size: int) -> RDD:
    """Persist an RDD of about ``size`` bytes with a batch size of 1, so it can be zipped without reserialization."""
    fits_in_memory = size <= _MEMORY_BYTES_PER_CORE * rdd.context.defaultParallelism
    storage_level = (
        StorageLevel.MEMORY_AND_DISK_DESER if fits_in_memory else StorageLevel.DISK_ONLY
    )
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        storage_level
    )


class BoostedRows:
    """The binned training rows and their margins for every tree sequence. Use as a context manager.

    Margins are checkpointed every few trees to truncate the lineage and limit recomputation after executor loss.
    """

    def __init__(
        self,
        blocks: RDD[Block],
        subsets: Sequence[TrainingSubset],
        bins: Sequence[Bins],
        binning_indices: Sequence[int],
    ):
        self._stripes = min(
            ceil(blocks.getNumPartitions() / _PARTITIONS_PER_STRIPE),
            *[len(b.cuts) for b in bins],
        )
        self._tasks = tasks = once_per_worker(
            blocks.context,
            _Tasks(subsets, bins, binning_indices, self._stripes).settled,
        )
        num_values = sum(subset.rows * len(subset.columns) for subset in subsets)
        self._binned = _cache_block_values(
            blocks.map(lambda block: tasks().binned(block)),
            _BYTES_PER_BINNED_VALUE * num_values,
        )
        self._margin_bytes = _BYTES_PER_MARGIN * sum(
            subsets[i].rows for i in binning_indices
        )
        self._margins: list[RDD] = []
        self._trees = 0
        self._begin_tree(self._binned.map(lambda binned: tasks().base_margins(binned)))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for rdd in (self._binned, *self._margins):
            rdd.unpersist()

    def store(self) -> None:
        """Checkpoint and materialize the binned rows, so the source blocks are never read again."""
        self._binned.checkpoint()
        self._binned.count()

    def _begin_tree(self, margins: RDD) -> None:
        self._margins.append(_cache_block_values(margins, self._margin_bytes))
        self._states, self._summed = self._binned.zip(self._margins[-1]), None

    def best_splits(self, requests: LevelRequests) -> dict[int, list[SplitCandidate]]:
        """Find the best splits for one level. Reduce tasks read parent histograms from earlier levels' shuffle files."""
        tasks = self._tasks
        partials = self._states.mapPartitions(
            lambda states: tasks().histograms(requests, states)
        )
        by_stripe = partials.partitionBy(self._stripes, int)
        self._summed = (
            by_stripe if self._summed is None else self._summed.union(by_stripe)
        )
        results = self._summed.mapPartitionsWithIndex(
            lambda *args: [tasks().offers(requests, *args)]
        ).collect()
        while len(self._margins) > 1:
            self._margins.pop(0).unpersist()

        # Stripes are ordered by feature, so ties go to the first feature regardless of the number of stripes.
        max_by_gain = partial(max, key=itemgetter(0))
        return {
            sequence: list(
                map(max_by_gain, zip(*[candidates[sequence] for candidates in results]))
            )
            for sequence in requests
        }

    def add_trees(self, trees: FinishedTrees) -> None:
        """Update each sequence's margins with the predictions of at most one finished tree."""
        tasks = self._tasks
        self._begin_tree(self._states.map(lambda state: tasks().boosted(trees, state)))
        self._trees += 1
        if self._trees % _TREES_PER_CHECKPOINT == 0:
            self._margins[-1].checkpoint()
