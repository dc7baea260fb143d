"""Text batches stored as contiguous UTF-8 buffers, with words represented as spans and 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

# Sized so that the arrays derived from a batch fit in the CPU cache.
BATCH_BYTES = 2**18

_ROW_OVERHEAD_BYTES = 256
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class TextBatch:
    """A batch of concatenated texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(self.data.lower(), self.offsets)

    def flags(self, byte_class: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``byte_class``, a table from ``build_byte_class_table``."""
        return np.frombuffer(self.data.translate(byte_class), bool)

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count each text's bytes in ``byte_class``, a table from ``build_byte_class_table``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.flags(byte_class)), self.offsets)
        )


def iter_text_batches(
    column: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Split a column into batches of whole texts and yield each with its row slice."""
    for row_slice in bounded_slices(
        _byte_lengths(column) + _ROW_OVERHEAD_BYTES, batch_bytes
    ):
        yield row_slice, TextBatch.of(column[row_slice])


def _byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy()


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each position as a uint64, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_byte_ngrams(data: bytes, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes."""
    window_size = min(length, 8)
    hashes = mix64(
        _sliding_uint64_view(data)[: len(data) - window_size + 1]
        & _LOW_BYTE_MASKS[window_size]
    )
    while window_size < length:
        step = min(window_size, length - window_size)
        extended_hashes = hashes[:-step] * (
            GOLDEN_RATIO_64 + np.uint64(2 * window_size)
        )
        extended_hashes += hashes[step:]
        hashes = extended_hashes
        window_size = window_size + step
    return hashes


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    windows = _sliding_uint64_view(data)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = windows[starts[span_ids] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[span_ids] - offsets, mode="clip"
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(chunks) + offsets.view(np.uint64)),
        lengths_to_offsets(n_extra_chunks)[:-1],
    )
    return hashes


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch as flat arrays. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, byte_class: bytes) -> WordBatch:
        """Split texts into words, defined as maximal runs of bytes in ``byte_class``."""
        in_word = texts.flags(byte_class)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            starts,
            ends,
            _hash_spans(texts.data, starts, ends - starts),
            offsets,
            lengths_to_run_ids(np.diff(offsets)),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def gram_hashes(self, n: int, starts: np.ndarray | None = None) -> np.ndarray:
        """Hash the word n-grams at ``starts``. Defaults to all n-grams, including those crossing text boundaries."""
        count = max(0, len(self.hashes) - n + 1)
        ngram_hashes = np.zeros(count if starts is None else len(starts), np.uint64)
        for offset in range(n):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes += (
                self.hashes[offset : offset + count]
                if starts is None
                else self.hashes[starts + offset]
            )
        return mix64(ngram_hashes)

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the start indices of word n-grams that lie within a single text."""
        end_text_ids = self.owners[n - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)
