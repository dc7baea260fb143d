"""Candidate generation with an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

In each tree, a set has a *label* of a few digits, each the MinHash of its shingles under a different hash
function. Two sets match on a digit with probability equal to their Jaccard similarity. A tree is represented
by its sorted labels, so the sets with the longest common prefix are adjacent. That order is split into
*regions* (LSH buckets), whose members form candidate pairs. Where labels are sparse, a region contains all sets
that share a short prefix. Where they are dense, the prefix is extended until the region is small enough or the
label ends. Regions are never truncated: all sets with the same label share a region, regardless of its size.

Subtrees are sorted in separate tasks. Hot prefixes, detected by sampling, would be extended anyway, so their
labels are partitioned by a longer prefix. A full label that is still a hot key needs no sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    run_starts_and_lengths,
)
from holdfast.llm.columns import map_texts, row_batches
from holdfast.llm.postings import (
    TAG_FIELD,
    Postings,
    sample_common_keys,
    shuffle_by_key,
)
from holdfast.llm.texts import TextBatch
from holdfast.llm.workers import broadcast_per_worker

_REGION_FIELDS = "region long, node long, depth int"


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters.

    Attributes:
        trees: The number of prefix trees.
        min_depth: The minimum prefix length that candidates must share.
        max_depth: The number of digits in a label.
        region_sets: Regions with more sets than this are split on the next digit.
        common_sets: The approximate number of sets at which a prefix becomes a hot key. Affects performance only.
    """

    trees: int = 48
    min_depth: int = 5
    max_depth: int = 8
    region_sets: int = 16
    common_sets: int = 2048

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_depth < self.max_depth
            or self.trees < 1
            or not 1 < self.region_sets <= self.common_sets
        ):
            raise ValueError(
                "a forest needs a tree, 0 < min_depth < max_depth, and 1 < region_sets <= common_sets"
            )

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets never share a region, in the worst case where all labels are dense."""
        return (1 - similarity**self.max_depth) ** self.trees

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures of concatenated sets, indexed by (set, tree, digit). Empty sets get zeros."""
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        values = shingles.astype(np.uint32) | np.uint32(1)
        multipliers = mix64(
            GOLDEN_RATIO_64
            * np.arange(1, self.trees * self.max_depth + 1, dtype=np.uint64)
        ).astype(np.uint32)
        min_hashes = np.empty((len(multipliers), len(non_empty)), np.uint32)
        hashed = np.empty_like(values)
        for min_hash_row, multiplier in zip(min_hashes, multipliers | np.uint32(1)):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=hashed), starts, out=min_hash_row
            )
        digits = np.zeros((len(sizes), len(multipliers)), np.uint16)
        # The high bits of a minimum hash are mostly zero, and its lowest bit is always one.
        digits[non_empty] = (min_hashes >> np.uint32(1)).T
        return digits.reshape(len(sizes), self.trees, self.max_depth)

    @property
    def entry(self) -> np.dtype:
        """The dtype of a subtree entry, including the subtree's prefix ``depth`` and the digits after ``min_depth``."""
        return np.dtype(
            [
                TAG_FIELD,
                ("node", "<i8"),
                ("depth", "u1"),
                ("rest", "<u2", (self.max_depth - self.min_depth,)),
            ]
        )


def _signatures_to_labels(signatures: TextBatch, forest: ForestConfig) -> np.ndarray:
    return np.frombuffer(signatures.data, np.uint16).reshape(
        -1, forest.trees, forest.max_depth
    )


def _prefix_keys(labels: np.ndarray, forest: ForestConfig) -> np.ndarray:
    """Return a hash of each prefix and its tree, indexed by (depth, set, tree) with depths starting at ``min_depth``."""
    keys = [np.arange(1, forest.trees + 1, dtype=np.uint64)]
    for position in range(forest.max_depth):
        keys.append(mix64(keys[-1] * GOLDEN_RATIO_64 + labels[:, :, position]))
    return np.stack(keys[forest.min_depth :])


def _prefix_keys_with_row_indices(
    signatures: TextBatch, forest: ForestConfig
) -> tuple[np.ndarray, np.ndarray]:
    keys = _prefix_keys(_signatures_to_labels(signatures, forest), forest)
    return keys.ravel(), np.arange(keys.size) // forest.trees % len(signatures)


def _assign_subtrees(
    labels: np.ndarray, common: HashIndex, forest: ForestConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key and depth of each label's shortest non-hot prefix, and whether all its prefixes are hot."""
    keys = _prefix_keys(labels, forest).reshape(-1, len(labels) * forest.trees)
    is_hot_prefix = np.zeros(keys.shape, bool)
    is_hot_prefix.flat[common.find(keys.ravel())[0]] = True
    num_hot_levels = np.logical_and.accumulate(is_hot_prefix).sum(axis=0)
    level = np.minimum(num_hot_levels, len(keys) - 1)
    return (
        keys[level, np.arange(len(level))],
        forest.min_depth + level,
        num_hot_levels == len(keys),
    )


def _subtree_postings(
    batches: Iterator[pa.RecordBatch],
    common: Callable[[], HashIndex],
    forest: ForestConfig,
) -> Postings:
    for signatures, rows in row_batches(batches):
        labels = _signatures_to_labels(signatures, forest)
        keys, depths, is_hot_label = _assign_subtrees(labels, common(), forest)
        entries = np.zeros(len(keys), forest.entry)
        entries["node"], entries["depth"] = (
            np.repeat(rows["node"].to_numpy(), forest.trees),
            depths,
        )
        entries["rest"] = labels.reshape(len(keys), -1)[:, forest.min_depth :]
        yield keys[~is_hot_label], entries[~is_hot_label]


def _hot_key_regions(
    signatures: TextBatch,
    rows: pa.RecordBatch,
    common: Callable[[], HashIndex],
    forest: ForestConfig,
) -> dict:
    keys, depths, is_hot_label = _assign_subtrees(
        _signatures_to_labels(signatures, forest), common(), forest
    )
    nodes = np.repeat(rows["node"].to_numpy(), forest.trees)
    return {
        "region": keys[is_hot_label].view(np.int64),
        "node": nodes[is_hot_label],
        "depth": depths[is_hot_label],
    }


def _split_into_regions(entries: np.ndarray, forest: ForestConfig) -> dict:
    """Sort each subtree's labels and start a new region wherever adjacent labels share too short a prefix."""
    subtree_order = np.argsort(entries["tag"])
    _, sizes = run_starts_and_lengths(run_start_mask(entries["tag"][subtree_order]))
    entries = entries.take(subtree_order[np.repeat(sizes > 1, sizes)])
    entries = entries.take(np.lexsort([*entries["rest"].T[::-1], entries["tag"]]))

    prefix_matches = np.logical_and.accumulate(
        entries["rest"] == np.roll(entries["rest"], 1, axis=0), axis=1
    )
    common_prefix_lengths = np.where(
        run_start_mask(entries["tag"]), 0, forest.min_depth + prefix_matches.sum(axis=1)
    )
    depths = entries["depth"].astype(np.int32)
    while True:
        starts, sizes = run_starts_and_lengths(common_prefix_lengths < depths)
        needs_split = np.repeat(sizes > forest.region_sets, sizes) & (
            depths < forest.max_depth
        )
        if not needs_split.any():
            break
        depths += needs_split

    # Derive the region id from its members, so identical regions in different trees get the same id.
    region_ids = np.add.reduceat(
        mix64(entries["node"].astype(np.uint64) + GOLDEN_RATIO_64), starts
    ).view(np.int64)
    has_candidates = np.repeat(sizes > 1, sizes)
    return {
        "region": np.repeat(region_ids, sizes)[has_candidates],
        "node": entries["node"][has_candidates],
        "depth": depths[has_candidates],
    }


def forest_regions(
    signatures: DataFrame, rows: int, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return a (``region``, ``node``, ``depth``) row per region member, once for each tree containing the region.

    Args:
        signatures: A materialized DataFrame of about ``rows`` rows, each with a ``node`` and its binary ``signature``.
    """
    packed_df = signatures.selectExpr("node", "signature AS text")
    hot_keys = sample_common_keys(
        packed_df,
        partial(_prefix_keys_with_row_indices, forest=forest),
        rows,
        forest.common_sets,
    )["key"]
    routing_kwargs = {
        "common": broadcast_per_worker(packed_df.sparkSession, HashIndex, hot_keys),
        "forest": forest,
    }
    emit_postings = partial(_subtree_postings, **routing_kwargs)
    split_regions = partial(_split_into_regions, forest=forest)
    regions_df = shuffle_by_key(
        packed_df,
        emit_postings,
        forest.entry,
        rows * forest.trees,
        split_regions,
        _REGION_FIELDS,
    )
    return (
        regions_df.union(
            map_texts(
                packed_df, partial(_hot_key_regions, **routing_kwargs), _REGION_FIELDS
            )
        )
        if len(hot_keys)
        else regions_df
    )
