"""Word shingles as sets of 64-bit hashes, with bitmaps that give an upper bound on the overlap of two sets.

A bitmap uses four to eight bits per shingle, so it is about a twelfth of the size of its set.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from holdfast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)
from holdfast.llm.columns import make_text_udf, with_struct_fields
from holdfast.llm.texts import NOT_SPACE, TextBatch, WordBatch

# Fixed per-document overhead in a task, measured in shingles.
DOCUMENT_WEIGHT = 32

_SHINGLES_PER_WORD = 16


def shingle_sets(texts: TextBatch, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the text index of each hash."""
    words = WordBatch.of(texts.lower(), NOT_SPACE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = lengths_to_run_ids(shingle_counts)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    ngram_sizes = np.minimum(words.counts, shingle_words)
    shingles = np.zeros(len(starts), np.uint64)
    for size in np.unique(ngram_sizes[ngram_sizes > 0]).tolist():
        indices = np.flatnonzero(np.repeat(ngram_sizes == size, shingle_counts))
        shingles[indices] = words.gram_hashes(size, starts[indices])
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, text_indices)
    return shingles[distinct_mask], text_indices[distinct_mask]


def set_digests(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Return a 16-byte digest of each set. Equal sets have equal digests."""
    return [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    ]


def _sets_with_bitmaps(texts: TextBatch, shingle_words: int) -> dict:
    shingles, text_indices = shingle_sets(texts, shingle_words)
    sizes = np.bincount(text_indices, minlength=len(texts))
    widths = 64 << np.ceil(np.log2(np.maximum(sizes / _SHINGLES_PER_WORD, 1))).astype(
        np.int64
    )
    offsets = lengths_to_offsets(widths)
    bits = np.zeros(offsets[-1], bool)
    bits[
        offsets[text_indices] + (shingles.view(np.int64) & (widths - 1)[text_indices])
    ] = True
    return {
        "size": sizes,
        "shingles": binary_array(shingles, 8 * lengths_to_offsets(sizes)),
        "bitmap": binary_array(np.packbits(bits), offsets // 8),
    }


def to_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the binary ``text`` column with its shingle set: ``size``, packed ``shingles`` and ``bitmap``."""
    build_sets = partial(_sets_with_bitmaps, shingle_words=shingle_words)
    return with_struct_fields(
        texts,
        make_text_udf(build_sets, "size long, shingles binary, bitmap binary")("text"),
    ).drop("text")


def unpack_uint64(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a ``shingles`` or ``bitmap`` column into a flat uint64 array and the value count of each row."""
    packed = TextBatch.of(column)
    return np.frombuffer(packed.data, np.uint64), packed.lengths // 8


def is_similar(
    overlap: np.ndarray,
    left_size: np.ndarray | int,
    right_size: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return whether the Jaccard similarity of two sets, as a percentage, is at least ``percent``."""
    return 100 * overlap >= percent * (left_size + right_size - overlap)


class _FixedWidthBitmaps(NamedTuple):
    """Equal-width bitmaps stored as matrix columns. ``hidden`` counts each set's shingles lost to bit collisions."""

    members: np.ndarray
    words: np.ndarray
    sizes: np.ndarray
    hidden: np.ndarray
    smallest: int
    largest: int


class BitmapFilter:
    """Prunes candidate pairs among rows with a ``size`` and a ``bitmap``, with no false negatives."""

    def __init__(self, rows: pa.RecordBatch, percent: int) -> None:
        self._words, widths = unpack_uint64(rows["bitmap"])
        self._offsets = lengths_to_offsets(widths)
        self._sizes = rows["size"].to_numpy()
        self._percent = percent
        self._by_width = []
        for width in set(widths.tolist()):
            row_indices = np.flatnonzero(widths == width)
            words = self._words[self._offsets[row_indices] + np.arange(width)[:, None]]
            sizes = self._sizes[row_indices]
            collisions = sizes - np.bitwise_count(words).sum(axis=0, dtype=np.int32)
            self._by_width.append(
                _FixedWidthBitmaps(
                    row_indices, words, sizes, collisions, sizes.min(), sizes.max()
                )
            )

    def later_partners(self, row_index: int) -> np.ndarray:
        """Return the indices of later rows whose maximum possible overlap with this row meets the threshold."""
        bitmap = self._words[self._offsets[row_index] : self._offsets[row_index + 1]]
        size = self._sizes[row_index]
        candidates = []
        for row_indices, words, sizes, collisions, min_size, max_size in self._by_width:
            if 100 * min(size, max_size) < self._percent * max(size, min_size):
                continue
            # Widths are powers of two, so a bitmap can be OR-folded to a narrower width or tiled to a wider one.
            folded = np.bitwise_or.reduce(
                bitmap.reshape(-1, min(len(bitmap), len(words)))
            )
            later_rows = slice(np.searchsorted(row_indices, row_index, "right"), None)
            shared_bits = (
                words[:, later_rows]
                & np.tile(folded, len(words) // len(folded))[:, None]
            )
            collision_bound = np.minimum(
                collisions[later_rows], size - int(np.bitwise_count(folded).sum())
            )
            max_overlap = np.minimum(
                np.bitwise_count(shared_bits).sum(axis=0, dtype=np.int32)
                + collision_bound,
                size,
            )
            candidates.append(
                row_indices[later_rows][
                    is_similar(max_overlap, size, sizes[later_rows], self._percent)
                ]
            )
        return np.concatenate(candidates)
