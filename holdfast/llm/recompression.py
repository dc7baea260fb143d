"""A run-length grammar built by recompression (Jeż, 2015), with longest common extension queries (I, 2017).

Two steps alternate until each sequence is a single symbol. *Block compression* replaces every maximal run of
one symbol with a nonterminal. *Pair compression* partitions the symbols into left and right sets and replaces
every adjacent left-right pair with a nonterminal. Both steps are position-independent, so equal substrings get
equal symbols except near their boundaries. Comparing two positions therefore takes about O(height) steps.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_run_ids,
    run_start_mask,
    run_starts_and_lengths,
)

EMPTY = 0

_QUERIES_PER_STEP = 2**14


class Grammar(NamedTuple):
    """Production rules of the form ``symbol -> head tail ... tail``, where the tail occurs ``repeats`` times.

    A pair rule has one tail, and a block rule's tail equals its head. Symbols of length 1 are terminals.

    Attributes:
        lengths: The number of terminals each symbol expands to.
        roots: The root symbol of each sequence, or ``EMPTY``.
        height: The maximum number of rules on a path from a root to a terminal.
    """

    heads: np.ndarray
    tails: np.ndarray
    repeats: np.ndarray
    lengths: np.ndarray
    roots: np.ndarray
    height: int

    def forward(
        self, sequence_ids: np.ndarray, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the longest common extension, in terminals, of each pair of positions within a sequence."""
        match_lengths = np.zeros(len(sequence_ids), np.int64)
        for start in range(0, len(sequence_ids), _QUERIES_PER_STEP):
            chunk = slice(start, start + _QUERIES_PER_STEP)
            match_lengths[chunk] = self._compare(
                *[
                    _Suffixes(self, sequence_ids[chunk], pos[chunk])
                    for pos in (positions_a, positions_b)
                ]
            )
        return match_lengths

    def backward(
        self, sequence_ids: np.ndarray, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Like ``forward``, for the terminals before the positions. Swapping heads and tails reverses every rule."""
        ends = self.lengths[self.roots[sequence_ids]]
        return self._replace(heads=self.tails, tails=self.heads).forward(
            sequence_ids, ends - positions_a, ends - positions_b
        )

    def _compare(self, suffixes_a: _Suffixes, suffixes_b: _Suffixes) -> np.ndarray:
        """Skip matching symbols and expand the longer on a mismatch, until two terminals differ or a suffix ends."""
        match_lengths = np.zeros(len(suffixes_a), np.int64)
        rows = np.arange(len(suffixes_a))
        while len(rows):
            (symbol_a, count_a), (symbol_b, count_b) = suffixes_a.front(
                rows
            ), suffixes_b.front(rows)
            length_a = self.lengths[symbol_a]
            length_b = self.lengths[symbol_b]
            both_nonempty = (symbol_a != EMPTY) & (symbol_b != EMPTY)
            is_match = both_nonempty & (symbol_a == symbol_b)
            can_expand = both_nonempty & ~is_match & (length_a + length_b > 2)

            skip_counts = np.minimum(count_a, count_b)[is_match]
            match_lengths[rows[is_match]] += skip_counts * length_a[is_match]
            for suffixes, is_longer in (
                (suffixes_a, length_a >= length_b),
                (suffixes_b, length_b >= length_a),
            ):
                suffixes.skip(rows[is_match], skip_counts)
                suffixes.open(rows[can_expand & is_longer])
            rows = rows[is_match | can_expand]
        return match_lengths


class _Suffixes:
    """A batch of sequence suffixes, each stored as a stack of (symbol, count) entries above an ``EMPTY`` sentinel."""

    def __init__(
        self, grammar: Grammar, sequence_ids: np.ndarray, positions: np.ndarray
    ) -> None:
        stack_size = grammar.height + 3
        self._grammar = grammar
        self._tops = stack_size * np.arange(len(sequence_ids))
        self._symbols, self._counts = np.zeros(
            (2, stack_size * len(sequence_ids)), np.int32
        )

        rows = np.flatnonzero(positions < grammar.lengths[grammar.roots[sequence_ids]])
        symbols = grammar.roots[sequence_ids[rows]]
        positions = positions[rows]
        while len(rows):
            is_interior = positions > 0
            self._push(rows[~is_interior], symbols[~is_interior], 1)
            rows = rows[is_interior]
            symbols = symbols[is_interior]
            positions = positions[is_interior]
            heads = grammar.heads[symbols]
            tails = grammar.tails[symbols]
            tail_indices, tail_offsets = np.divmod(
                positions - grammar.lengths[heads], grammar.lengths[tails]
            )
            in_head = tail_indices < 0
            self._push(
                rows,
                tails,
                grammar.repeats[symbols] - np.where(in_head, 0, tail_indices + 1),
            )
            symbols = np.where(in_head, heads, tails)
            positions = np.where(in_head, positions, tail_offsets)

    def __len__(self) -> int:
        return len(self._tops)

    def _push(
        self, rows: np.ndarray, symbols: np.ndarray, counts: np.ndarray | int
    ) -> None:
        tops = self._tops[rows] + 1
        self._symbols[tops], self._counts[tops] = symbols, counts
        self._tops[rows] = tops - (counts == 0)

    def front(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first symbol of each selected suffix and its known repeat count."""
        tops = self._tops[rows]
        return self._symbols[tops], self._counts[tops]

    def skip(self, rows: np.ndarray, counts: np.ndarray | int) -> None:
        tops = self._tops[rows]
        self._counts[tops] -= counts
        self._tops[rows] = tops - (self._counts[tops] == 0)

    def open(self, rows: np.ndarray) -> None:
        """Expand the first symbol into the right-hand side of its rule."""
        symbols, _ = self.front(rows)
        self.skip(rows, 1)
        self._push(rows, self._grammar.tails[symbols], self._grammar.repeats[symbols])
        self._push(rows, self._grammar.heads[symbols], 1)


class _GrammarBuilder:
    """Incremental grammar builder. Every rule shortens the sequences, so there are fewer rules than input terminals."""

    def __init__(self, alphabet_size: int, n_terminals: int) -> None:
        self._size = 1 + alphabet_size
        self._columns = np.zeros((5, self._size + n_terminals), np.int32)
        *_, self._lengths, self._heights = self._columns
        self._lengths[1 : self._size] = 1

    def _add(
        self, heads: np.ndarray, tails: np.ndarray, repeats: np.ndarray
    ) -> np.ndarray:
        first_id, self._size = self._size, self._size + len(heads)
        lengths = self._lengths[heads] + repeats * self._lengths[tails]
        heights = 1 + np.maximum(self._heights[heads], self._heights[tails])
        self._columns[:, first_id : self._size] = (
            heads,
            tails,
            repeats,
            lengths,
            heights,
        )
        return np.arange(first_id, self._size)

    def blocks(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(symbols << 32 | counts, return_inverse=True)
        symbols, counts = np.divmod(unique_keys, 1 << 32)
        return self._add(symbols, symbols, counts - 1)[inverse]

    def pairs(self, left_symbols: np.ndarray, right_symbols: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(
            left_symbols << 32 | right_symbols, return_inverse=True
        )
        return self._add(*np.divmod(unique_keys, 1 << 32), np.ones_like(unique_keys))[
            inverse
        ]

    def grammar(self, roots: np.ndarray) -> Grammar:
        return Grammar(
            *self._columns[:4, : self._size], roots, int(self._heights.max())
        )


def recompress(terminals: np.ndarray, sizes: np.ndarray) -> Grammar:
    """Build one grammar for concatenated sequences of the given ``sizes``. Terminal ids are zero-based."""
    builder = _GrammarBuilder(int(terminals.max(initial=-1)) + 1, len(terminals))
    symbols = terminals.astype(np.int64) + 1
    sequence_ids = lengths_to_run_ids(sizes)
    for iteration in count():
        run_starts, run_lengths = run_starts_and_lengths(
            run_start_mask(symbols, sequence_ids)
        )
        symbols = symbols[run_starts]
        sequence_ids = sequence_ids[run_starts]
        block_indices = np.flatnonzero(run_lengths > 1)
        symbols[block_indices] = builder.blocks(
            symbols[block_indices], run_lengths[block_indices]
        )

        same_sequence = sequence_ids[:-1] == sequence_ids[1:]
        if not same_sequence.any():
            break
        # Hash symbols into left and right sets, which merges a quarter of adjacent pairs on average.
        is_left = (
            mix64(
                symbols.view(np.uint64) * GOLDEN_RATIO_64 + np.uint64(iteration)
            ).view(np.int64)
            < 0
        )
        pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:] & same_sequence)
        symbols[pair_starts] = builder.pairs(
            symbols[pair_starts], symbols[pair_starts + 1]
        )
        symbols = np.delete(symbols, pair_starts + 1)
        sequence_ids = np.delete(sequence_ids, pair_starts + 1)

    roots = np.full(len(sizes), EMPTY)
    roots[sequence_ids] = symbols
    return builder.grammar(roots)
