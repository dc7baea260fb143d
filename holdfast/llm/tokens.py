"""Text tokenization using a ``tokenizers`` file, with a cache for fast lookup of previously seen words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from holdfast.files import read_text
from holdfast.llm.arrays import (
    binary_array,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)
from holdfast.llm.texts import TextBatch, build_byte_class_table
from holdfast.llm.workers import broadcast_per_worker

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each batch is matched against the entire word cache, so large batches amortize the cost.
ENCODING_BATCH_BYTES = 2**22

_REMEMBERED_BYTES = 2**26
_PIECES_PER_STEP = 2**15
_CHARACTERS_PER_CALL = 2**14
_WORDS_PER_LINE = 32

# UTF-8 lead bytes of non-whitespace characters, excluding the few blocks that also contain whitespace.
_VISIBLE_LEAD_BYTE = build_byte_class_table(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_ASCII_LETTER = build_byte_class_table(rb"[A-Za-z]")
_CLAUSE_DELIMITER = build_byte_class_table(rb"[.,;:!?\n]")

# Normalizers and pre-tokenizers known to end a token at every boundary from ``_find_word_boundaries``.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTABLE_PIPELINES = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise LookupError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return f"{folder}/{name}"


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Return a mask of spaces before a visible character and punctuation marks after an ASCII letter."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = (
        texts.flags(_ASCII_LETTER)[:-1] & texts.flags(_CLAUSE_DELIMITER)[1:]
    )
    can_start_word = texts.flags(_VISIBLE_LEAD_BYTE).copy()
    can_start_word[texts.offsets[texts.offsets < len(can_start_word)]] = False
    is_boundary[:-2] |= (
        np.frombuffer(texts.data, np.uint8)[:-1] == ord(" ")
    ) & can_start_word[1:]
    return is_boundary


def _is_word_splittable(config: dict) -> bool:
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer")
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    steps = steps + (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer]) if pre_tokenizer else []
    )
    may_cross_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" .,;:!?\n")
        for token in config.get("added_tokens", [])
    )
    return (
        steps in _WORD_SPLITTABLE_PIPELINES
        and not may_cross_boundary
        and not config["model"].get("dropout")
    )


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer is known to encode words independently, texts are split into words and only cache
    misses are encoded. Other tokenizers receive whole texts. Output is never truncated or padded, and
    invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_wise = _is_word_splittable(json.loads(tokenizer_json))
        self._pieces = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(
        self, texts: TextBatch, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        slots, piece_offsets = self._slots(texts)
        starts = self._offsets[slots]
        lengths = self._offsets[1:][slots] - starts
        batches = [
            slice(i, i + _PIECES_PER_STEP)
            for i in range(0, len(slots) + 1, _PIECES_PER_STEP)
        ]
        ids = np.concatenate(
            [
                self._ids.take(concat_ranges(starts[batch], lengths[batch]))
                for batch in batches
            ]
        )
        offsets = lengths_to_offsets(lengths)[piece_offsets]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def count(self, texts: TextBatch) -> np.ndarray:
        """Return the token count of each text."""
        slots, piece_offsets = self._slots(texts)
        return np.diff(lengths_to_offsets(np.diff(self._offsets)[slots])[piece_offsets])

    def _slots(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into pieces and return each piece's cache slot and each text's offset into the pieces."""
        if self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Common words are cached early, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._offsets = self._pieces[:half], self._offsets[: half + 1]
            self._ids = self._ids[: self._offsets[-1]]

        is_boundary = (
            _find_word_boundaries(texts)
            if self._word_wise
            else np.zeros(len(texts.data) + 1, bool)
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(texts.data, boundaries).dictionary_encode()

        dictionary_indices = (
            pc.index_in(self._pieces, pieces.dictionary).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(dictionary_indices >= 0)
        slots = np.full(len(pieces.dictionary), -1)
        slots[dictionary_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(slots < 0)
        slots[cache_misses] = self._learn(pieces.dictionary.take(cache_misses))
        return slots[pieces.indices.to_numpy()], np.searchsorted(
            boundaries, texts.offsets
        )

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache new pieces, and return their cache slots."""
        strings = np.array(
            [piece.decode(errors="replace") for piece in TextBatch.of(pieces)], object
        )
        is_word = np.array(
            [
                self._word_wise and piece.lstrip(" ").rstrip(".,").isalpha()
                for piece in strings
            ],
            bool,
        )
        word_ids, word_lengths = self._encode_words(strings[is_word].tolist())
        other_ids, other_lengths = self._encode_apart(strings[~is_word].tolist())

        order = np.argsort(~is_word, kind="stable")
        slots = len(self._pieces) + np.argsort(order, kind="stable")
        ends = self._offsets[-1] + np.cumsum(
            np.concatenate([word_lengths, other_lengths])
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces.take(order)])
        self._ids = np.concatenate([self._ids, word_ids, other_ids])
        self._offsets = np.concatenate([self._offsets, ends])
        return slots

    def _encode_apart(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each string separately and return the concatenated ids and per-string token counts."""
        ids, lengths = [np.zeros(0, np.uint32)], []
        for batch in bounded_slices(
            np.fromiter(map(len, strings), np.int64), _CHARACTERS_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                strings[batch], add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths.extend(map(len, batch_ids))
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_apart``, but join digit-free words with a digit separator, which is always its own token."""
        if not words:
            return self._encode_apart([])
        lines = [
            "0".join(words[i : i + _WORDS_PER_LINE]) + "0"
            for i in range(0, len(words), _WORDS_PER_LINE)
        ]
        ids, _ = self._encode_apart(lines)
        separator_positions = np.flatnonzero(np.isin(ids, ids[-1:]))
        if len(separator_positions) != len(words):
            return self._encode_apart(words)
        return (
            np.delete(ids, separator_positions),
            np.diff(separator_positions, prepend=-1) - 1,
        )


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's encoder.

    A path without a URI scheme is read from the driver's local file system.
    """
    tokenizer_json = (
        read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    return broadcast_per_worker(spark, Encoder, tokenizer_json)
