"""Count and locate code points using content-defined chunking and cached chunk summaries.

A chunk ends where a rolling hash of the last few bytes falls below a threshold. Boundaries depend only on
content, so a repeated passage splits into the same chunks regardless of position. Summaries are cached by
chunk bytes, which are compared in full on lookup, and then combined to describe the whole text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import mix64
from holdfast.llm.texts import TextBatch, build_byte_class_table

MIN_CHUNK_BYTES, MAX_CHUNK_BYTES = 64, 1024

# The Gear hash shifts left by one bit and adds a random value per byte, so a 16-bit hash has a 16-byte window.
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_WINDOW_DOUBLINGS = (1, 2, 4, 8)
_CHUNK_BOUNDARY_THRESHOLD = 2**16 // 256

_IS_CODE_POINT_START = build_byte_class_table(rb"[^\x80-\xBF]")


def chunk_bounds(texts: TextBatch) -> Iterator[list[int]]:
    """Yield each text's chunk start offsets within the batch, followed by the end offset of its last chunk."""
    hashes = _GEAR_TABLE.take(np.frombuffer(texts.data, np.uint8))
    for width in _WINDOW_DOUBLINGS:
        hashes[width:] += hashes[:-width] << np.uint16(width)
    candidates = [
        *(np.flatnonzero(hashes < _CHUNK_BOUNDARY_THRESHOLD) + 1).tolist(),
        len(texts.data) + MIN_CHUNK_BYTES,
    ]

    for start, end in pairwise(texts.offsets.tolist()):
        bounds = [start]
        while start < end:
            start = min(
                candidates[bisect_left(candidates, start + MIN_CHUNK_BYTES)],
                start + MAX_CHUNK_BYTES,
                end,
            )
            bounds.append(start)
        yield bounds


class ChunkSummary(NamedTuple):
    """Cached metadata for one chunk.

    Attributes:
        boundaries: Per-byte mask that is 1 where a code point starts. A chunk may end inside a code point.
        head, tail: Leading and trailing bytes, used to detect markers that span a chunk boundary.
    """

    code_points: int
    boundaries: bytes
    holds_marker: bool
    head: bytes
    tail: bytes


class ChunkedText(NamedTuple):
    """A text's chunk summaries, with prefix sums of byte and code point counts that end with the totals."""

    summaries: list[ChunkSummary]
    bytes_before: list[int]
    code_points_before: list[int]
    holds_marker: bool

    @property
    def code_points(self) -> int:
        return self.code_points_before[-1]

    def byte_offset(self, code_point_offset: int) -> int:
        """Convert a code point offset to a byte offset, scanning at most one chunk's boundary mask."""
        if code_point_offset == self.code_points:
            return self.bytes_before[-1]
        chunk_idx = bisect_right(self.code_points_before, code_point_offset) - 1
        boundaries = np.flatnonzero(
            np.frombuffer(self.summaries[chunk_idx].boundaries, bool)
        )
        return self.bytes_before[chunk_idx] + int(
            boundaries[code_point_offset - self.code_points_before[chunk_idx]]
        )


class ChunkCache:
    """Builds :class:`ChunkedText` objects using an LRU cache of up to ``capacity`` chunk summaries.

    Markers must be no longer than ``MIN_CHUNK_BYTES``.
    """

    def __init__(self, markers: Sequence[bytes], capacity: int) -> None:
        self._find_marker = re.compile(b"|".join(map(re.escape, markers))).search
        self._edge = max(map(len, markers))
        self.summary = lru_cache(capacity)(self._summarise)

    def _summarise(self, chunk: bytes) -> ChunkSummary:
        boundaries = chunk.translate(_IS_CODE_POINT_START)
        has_marker = self._find_marker(chunk) is not None
        return ChunkSummary(
            boundaries.count(1),
            boundaries,
            has_marker,
            chunk[: self._edge],
            chunk[-self._edge :],
        )

    def outlines(self, texts: TextBatch) -> Iterator[ChunkedText]:
        for bounds in chunk_bounds(texts):
            summaries = [
                self.summary(texts.data[start:end]) for start, end in pairwise(bounds)
            ]
            boundary_windows = (
                left.tail + right.head for left, right in pairwise(summaries)
            )
            yield ChunkedText(
                summaries,
                [bound - bounds[0] for bound in bounds],
                list(
                    accumulate(
                        (summary.code_points for summary in summaries), initial=0
                    )
                ),
                any(summary.holds_marker for summary in summaries)
                or any(map(self._find_marker, boundary_windows)),
            )
