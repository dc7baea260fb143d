"""Jaccard set-similarity self-join using a signature tree.

Each set is encoded as a token bitmap. Each node stores the bitwise OR of its descendants' bitmaps and their
size range. A node pair gives an upper bound on the overlap of any two sets below it, so a dual-tree traversal
can prune the pair when that bound is too low, or when all its sets are already known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    run_start_mask,
    run_starts_and_lengths,
)

_FAN_OUT = 4
_LEFT_CHILD, _RIGHT_CHILD = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
_BITS_PER_TOKEN = 12
_WORDS_PER_STEP = 2**17


class _TreeLevel(NamedTuple):
    """One level of the tree. ``shared`` and ``hidden`` are maxima over the sets below a node.

    ``shared`` counts a set's tokens that also occur in another set. ``hidden`` counts those lost to bit collisions.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    shared: np.ndarray
    hidden: np.ndarray

    def parents(self) -> _TreeLevel:
        group_starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        return _TreeLevel(
            *[
                reducer.reduceat(field, group_starts)
                for reducer, field in zip(reducers, self)
            ]
        )

    def promising(
        self, left: np.ndarray, right: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node pairs whose overlap upper bound meets the threshold for their smallest sets."""
        min_overlap = -(
            -percent * (self.smallest[left] + self.smallest[right]) // (100 + percent)
        )
        smaller = np.minimum(self.largest[left], self.largest[right])
        larger = np.maximum(self.smallest[left], self.smallest[right])
        mask = (100 * smaller >= percent * larger) & (
            np.minimum(self.shared[left], self.shared[right]) >= min_overlap
        )
        left = left[mask]
        right = right[mask]
        min_overlap = min_overlap[mask]

        intersection = self.bitmaps.take(left, axis=0) & self.bitmaps.take(
            right, axis=0
        )
        bit_counts = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
        mask = (
            bit_counts + np.minimum(self.hidden[left], self.hidden[right])
            >= min_overlap
        )
        return left[mask], right[mask]


class SignatureTree:
    """Tree index over sets of token hashes, passed as one concatenated array plus the set sizes.

    ``classes`` gives each set a component label; sets known to be connected share a label. An empty set
    never matches another set.
    """

    def __init__(
        self, tokens: np.ndarray, sizes: np.ndarray, classes: np.ndarray, percent: int
    ) -> None:
        # Assign shared tokens ids by descending frequency so the most common ones do not collide on a bit.
        hash_order = np.argsort(tokens)
        _, frequencies = run_starts_and_lengths(run_start_mask(tokens[hash_order]))
        repeated = np.flatnonzero(frequencies > 1)
        id_lookup = np.full(len(frequencies), -1)
        id_lookup[repeated[np.argsort(-frequencies[repeated], kind="stable")]] = (
            np.arange(len(repeated))
        )
        token_ids = np.empty(len(tokens), np.int64)
        token_ids[hash_order] = np.repeat(id_lookup, frequencies)
        set_ids = lengths_to_run_ids(sizes)[token_ids >= 0]
        token_ids = token_ids[token_ids >= 0]
        shared = np.bincount(set_ids, minlength=len(sizes))

        width = 64 * (
            min(len(repeated), _BITS_PER_TOKEN * len(token_ids) // len(sizes)) // 64 + 1
        )
        bits = np.zeros((len(sizes), width), bool)
        bits[set_ids, token_ids % width] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        collisions = shared - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

        # Sort leaves by component, size and shared token count to keep the node bounds tight.
        order = np.lexsort(
            (
                shared,
                sizes,
                np.where(np.bincount(classes)[classes] > _FAN_OUT, classes, -1),
            )
        )
        self._leaves = order[
            100 * shared[order] >= np.maximum(percent * sizes[order], 1)
        ]
        self._levels = [
            _TreeLevel(
                *[
                    field[self._leaves]
                    for field in (bitmaps, sizes, sizes, shared, collisions)
                ]
            )
        ]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())

        self._percent = percent
        self._sizes = sizes
        self._classes = classes.copy()
        self._shared_tokens = np.split(token_ids, lengths_to_offsets(shared)[1:-1])
        self._marks = np.zeros(len(repeated), bool)
        self._class_of = self._node_classes()
        self.compared_pairs = 0

    def connect(self) -> np.ndarray:
        """Merge the components of all pairs that meet the similarity threshold and return the labels."""
        for left, right in self._candidates():
            if self._merge_similar(left, right):
                self._class_of = self._node_classes()
        return self._classes

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of all cross-component pairs that meet the similarity threshold, with their overlaps."""
        for left, right in self._candidates():
            overlaps = np.fromiter(
                map(self._overlap, left.tolist(), right.tolist()), np.int64, len(left)
            )
            is_similar = self._is_enough(overlaps, left, right)
            yield left[is_similar], right[is_similar], overlaps[is_similar]

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the tree against itself and yield the candidate set pairs left after pruning."""
        root = np.zeros(min(1, len(self._leaves)), np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        batch_size = max(1, _WORDS_PER_STEP // self._levels[0].bitmaps.shape[1])
        while stack:
            level, left, right = stack.pop()
            labels = self._class_of[level]
            unconnected = (labels[left] != labels[right]) | (labels[left] < 0)
            left, right = self._levels[level].promising(
                left[unconnected], right[unconnected], self._percent
            )
            if level > 0:
                left = (_FAN_OUT * left[:, None] + _LEFT_CHILD).ravel()
                right = (_FAN_OUT * right[:, None] + _RIGHT_CHILD).ravel()
                is_valid = (left <= right) & (right < len(self._class_of[level - 1]))
                left, right = left[is_valid], right[is_valid]
                batches = [
                    slice(start, start + batch_size)
                    for start in range(0, len(left), batch_size)
                ]
                stack.extend(
                    (level - 1, left[batch], right[batch]) for batch in batches
                )
            else:
                yield self._leaves[left], self._leaves[right]

    def _node_classes(self) -> list[np.ndarray]:
        """Return each node's component label by level, or -1 where its sets span multiple components."""
        levels = [self._classes[self._leaves]]
        while len(levels[-1]) > 1:
            starts = np.arange(0, len(levels[-1]), _FAN_OUT)
            min_labels = np.minimum.reduceat(levels[-1], starts)
            max_labels = np.maximum.reduceat(levels[-1], starts)
            levels.append(np.where(min_labels == max_labels, min_labels, -1))
        return levels

    def _merge_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        classes, merged = self._classes, False
        for i, j in zip(left.tolist(), right.tolist()):
            if classes[i] != classes[j] and self._is_enough(self._overlap(i, j), i, j):
                classes[classes == classes[j]] = classes[i]
                merged = True
        return merged

    def _overlap(self, left: int, right: int) -> int:
        self.compared_pairs += 1
        self._marks[self._shared_tokens[left]] = True
        overlap = np.count_nonzero(self._marks[self._shared_tokens[right]])
        self._marks[self._shared_tokens[left]] = False
        return overlap

    def _is_enough(
        self, overlap: np.ndarray | int, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (
            self._sizes[left] + self._sizes[right] - overlap
        )
