"""External-memory suffix array construction using recursive induced sorting and disk-backed priority queues.

This follows SA-IS (Nong, Zhang and Chan, 2009) in the queue-driven form of Bingmann, Fischer and Osipov
(2013). An *LMS* (leftmost S-type) suffix is smaller than both of its neighbours. Given the sorted LMS suffixes,
one ascending and one descending pass induce the order of all suffixes: each suffix popped from the queue
pushes the one that starts a symbol earlier. The first induction only sorts the LMS substrings. Their ranks
form a reduced text of at most half the length, whose suffix array gives the order of the LMS suffixes.

In the final induction, each tuple also carries its longest common prefix (LCP) with the previous suffix. Two
suffixes pushed consecutively under one symbol have an LCP of one plus the minimum LCP between their sources.

Tuples are only read and written in sequential runs. The text and its ranks are memory-mapped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from holdfast.llm.spill import SpillQueue, Workspace

# Each tuple is packed into one integer: the position in the high bits and the LCP in the low bits.
_PREFIX_BITS = 16
_UNKNOWN_LCP = 2**_PREFIX_BITS - 1
_SAMPLED_PER_BLOCK = 16

# Nearly all induction chains leave a block within this many steps. The rest advance one run at a time.
_SINGLE_STEPS = 3
_EMPTY_ARRAY = np.zeros(0, np.int64)


class _LcpCalculator:
    """Computes LCP values that cannot be induced by comparing suffixes directly, up to a limit."""

    def __init__(self, text: np.ndarray, limit: int, workspace: Workspace) -> None:
        padded = chain(
            (text[chunk] for chunk in workspace.slices(len(text))),
            [np.zeros(limit, np.uint8)],
        )
        self._windows = sliding_window_view(workspace.collect(padded, np.uint8), limit)
        self._length, self.limit = len(text), limit

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = np.ones((len(left), self.limit + 1), bool)
        np.not_equal(self._windows[left], self._windows[right], out=mismatches[:, :-1])
        return np.minimum(
            mismatches.argmax(axis=1), self._length - np.maximum(left, right)
        )


class _SuffixBatch(NamedTuple):
    """A batch of consecutive suffixes from one induction pass.

    Attributes:
        common: The LCP of each suffix with the previous one.
        induced: Mask of the suffixes that came from the queue. The rest are the pass's seeds.
        targets: The block into which each suffix induces its predecessor, which starts one symbol earlier.
    """

    positions: np.ndarray
    common: np.ndarray
    induced: np.ndarray
    targets: np.ndarray


class _InducedSorter:
    """Runs both induction passes over a text. Queue priorities are *blocks*: symbol ranges delimited by ``bounds``.

    Single-symbol blocks are streamed regardless of size. Multi-symbol blocks are small and are sorted
    in memory. Computing LCP values requires single-symbol blocks.
    """

    def __init__(
        self,
        text: np.ndarray,
        bounds: np.ndarray,
        workspace: Workspace,
        lcp_calculator: _LcpCalculator | None = None,
    ) -> None:
        self._text = text
        self._bounds = bounds.tolist()
        self._workspace = workspace
        self._prefixes = lcp_calculator
        symbol_chunks = (
            np.arange(chunk.start, chunk.stop)
            for chunk in workspace.slices(self._bounds[-1])
        )
        blocks = (
            np.searchsorted(bounds, symbols, "right") - 1 for symbols in symbol_chunks
        )
        self._block_of = workspace.collect(blocks, np.min_scalar_type(len(bounds)))
        self._no_block = self._block_of.dtype.type(len(bounds))

    def valleys(self, seeds: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield LMS positions in descending LMS substring order, given all LMS positions in any order."""
        for positions, _, induced, targets in self.suffixes(seeds, complete=False):
            yield positions.compress(
                induced & (targets == self._no_block) & (positions > 0)
            )

    def suffixes(
        self, descending_lms: Iterable[np.ndarray], complete: bool = True
    ) -> Iterator[_SuffixBatch]:
        """Yield suffixes in descending order. Unless ``complete``, those that lead to no LMS suffix may be omitted."""
        with SpillQueue(self._workspace) as lms_queue, SpillQueue(
            self._workspace
        ) as l_type_queue:
            for positions in descending_lms:
                blocks = self._block_of.take(self._text.take(positions))
                order = np.argsort(blocks, kind="stable")
                lms_queue.push_grouped(
                    blocks.take(order),
                    positions.take(order) << _PREFIX_BITS | _UNKNOWN_LCP,
                )
            for block, (positions, lcps, induced, targets) in self._sweep(
                lms_queue, ascending=True
            ):
                # These are read in reverse, so store each suffix's LCP with the next one.
                tuples = positions << _PREFIX_BITS | np.append(
                    lcps[1:], np.uint16(_UNKNOWN_LCP)
                )
                l_type_queue.push(
                    block,
                    tuples.compress(
                        induced if complete else induced & (targets == self._no_block)
                    ),
                )
            for _, batch in self._sweep(l_type_queue, ascending=False):
                yield batch

    def _sweep(
        self, seeds: SpillQueue, ascending: bool
    ) -> Iterator[tuple[int, _SuffixBatch]]:
        """Run one induction pass, yielding the seed and induced suffixes in order, block by block."""
        last_position = len(self._text)
        with SpillQueue(self._workspace) as queue:
            if ascending:
                queue.push(
                    int(self._block_of[self._text[-1]]),
                    np.array([(last_position - 1) << _PREFIX_BITS | _UNKNOWN_LCP]),
                )
            for block in range(len(self._bounds) - 1)[:: 1 if ascending else -1]:
                is_streamed = self._bounds[block + 1] - self._bounds[block] == 1
                process_block = self._stream_block if is_streamed else self._order_block
                for batch in process_block(
                    block,
                    queue.drain(block),
                    seeds.drain(block, newest_first=True),
                    ascending,
                ):
                    if self._prefixes:
                        unknown = np.flatnonzero(batch.common == _UNKNOWN_LCP)
                        prev_positions = np.where(
                            unknown > 0, batch.positions[unknown - 1], last_position
                        )
                        batch.common[unknown] = self._prefixes.between(
                            prev_positions, batch.positions[unknown]
                        )
                        last_position = batch.positions[-1]
                    should_enqueue = (batch.targets != self._no_block) & (
                        is_streamed or batch.targets != block
                    )
                    self._push_earlier(queue, batch, np.flatnonzero(should_enqueue))
                    yield block, batch

    def _push_earlier(
        self, queue: SpillQueue, batch: _SuffixBatch, sources: np.ndarray
    ) -> None:
        sources = sources.take(np.argsort(batch.targets.take(sources), kind="stable"))
        targets = batch.targets.take(sources)
        induced_lcps = np.full(len(sources), _UNKNOWN_LCP, np.uint16)
        if self._prefixes and len(sources):
            min_lcps = np.minimum.reduceat(
                np.append(batch.common, batch.common[:1]), sources + 1
            )[:-1]
            np.minimum(
                min_lcps + 1,
                self._prefixes.limit,
                out=induced_lcps[1:],
                where=targets[1:] == targets[:-1],
            )
        queue.push_grouped(
            targets, (batch.positions.take(sources) - 1) << _PREFIX_BITS | induced_lcps
        )

    def _look_back(
        self,
        positions: np.ndarray,
        symbols: np.ndarray | int,
        induced: np.ndarray,
        ascending: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the preceding symbol and target block of each given suffix."""
        prev_symbols = self._text.take(positions - 1)
        is_ahead = prev_symbols > symbols if ascending else prev_symbols < symbols
        is_chain_end = ~(is_ahead | (induced & (prev_symbols == symbols))) | (
            positions == 0
        )
        return prev_symbols, np.maximum(
            self._block_of.take(prev_symbols), is_chain_end * self._no_block
        )

    def _run_lengths(self, ends: np.ndarray) -> np.ndarray:
        """Return the length of the run of equal symbols ending at each position, doubling the lookback each step."""
        lengths = np.ones(len(ends), np.int64)
        active = np.arange(len(ends))
        window = 2
        while len(active):
            indices = (ends[active] - lengths[active])[:, None] - np.arange(window)
            matches = (
                self._text.take(indices, mode="clip")
                == self._text.take(ends[active])[:, None]
            ) & (indices >= 0)
            all_match = matches.all(axis=1)
            lengths[active] += np.where(all_match, window, matches.argmin(axis=1))
            active, window = active[all_match], 2 * window
        return lengths

    def _stream_block(
        self,
        block: int,
        queued_batches: Iterator[np.ndarray],
        seed_batches: Iterator[np.ndarray],
        ascending: bool,
    ) -> Iterator[_SuffixBatch]:
        """Stream a single-symbol block: induced suffixes first, then seeds. Both are already sorted."""
        for stream in (queued_batches, seed_batches):
            for tuples in stream:
                positions = tuples >> _PREFIX_BITS
                induced = np.full(len(tuples), stream is queued_batches)
                _, targets = self._look_back(
                    positions, self._bounds[block], induced, ascending
                )
                yield _SuffixBatch(
                    positions, tuples.astype(np.uint16), induced, targets
                )

    def _order_block(
        self,
        block: int,
        queued_batches: Iterator[np.ndarray],
        seed_batches: Iterator[np.ndarray],
        ascending: bool,
    ) -> Iterator[_SuffixBatch]:
        """Sort a multi-symbol block in memory, including the suffixes induced from within the block."""
        seeds = np.concatenate([_EMPTY_ARRAY, *seed_batches])
        frontier = np.concatenate([seeds, *queued_batches]) >> _PREFIX_BITS
        symbols = self._text.take(frontier)
        sources = np.arange(len(frontier))
        levels = []
        count = 0
        while len(frontier):
            indices = np.arange(count, count := count + len(frontier))
            prev_symbols, targets = self._look_back(
                frontier, symbols, indices >= len(seeds), ascending
            )
            levels.append((frontier, symbols, targets, sources))
            in_block = targets == block
            active = np.flatnonzero(
                in_block & (prev_symbols != symbols)
                if len(levels) > _SINGLE_STEPS
                else in_block
            )
            frontier = frontier[active] - 1
            symbols = prev_symbols[active]
            sources = indices[active]
            if len(levels) >= _SINGLE_STEPS and len(frontier):
                # Within a run of equal symbols, each suffix induces the next.
                lengths = self._run_lengths(frontier)
                offsets = concat_ranges(0, lengths)
                frontier = np.repeat(frontier, lengths) - offsets
                symbols = np.repeat(symbols, lengths)
                sources = np.where(
                    offsets,
                    count - 1 + np.arange(len(offsets)),
                    np.repeat(sources, lengths),
                )
        if not levels:
            return

        positions, symbols, targets, sources = map(np.concatenate, zip(*levels))
        low = self._bounds[block]
        high = self._bounds[block + 1] - 1
        keys = 2 * (symbols - low if ascending else high - symbols).astype(
            np.min_scalar_type(2 * (high - low) + 1)
        )
        keys[: len(seeds)] += 1
        order = np.argsort(keys, kind="stable")
        intra_block_slots = np.flatnonzero(order >= len(levels[0][0]))
        if len(intra_block_slots) > 1:
            _break_ties_by_source(order, intra_block_slots, keys, sources)
        unknown_lcps = np.full(count, _UNKNOWN_LCP, np.uint16)
        yield _SuffixBatch(
            positions.take(order),
            unknown_lcps,
            order >= len(seeds),
            targets.take(order),
        )


def _break_ties_by_source(
    order: np.ndarray, slots: np.ndarray, keys: np.ndarray, sources: np.ndarray
) -> None:
    """Reorder ``order[slots]`` in place, breaking ties between equal keys by source rank using prefix doubling."""
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    indices = order[slots]
    is_group_start = run_start_mask(keys[indices])
    while not is_group_start.all():
        ranks[indices] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        rank_pairs = ranks[indices] * len(order) + ranks[sources[indices]]
        pair_order = np.argsort(rank_pairs)
        indices = indices[pair_order]
        is_group_start = run_start_mask(rank_pairs[pair_order])
        sources[indices] = sources[sources[indices]]
    order[slots] = indices


def _find_lms_positions(text: np.ndarray, workspace: Workspace) -> Iterator[np.ndarray]:
    """Yield the LMS positions, where the symbol value has just decreased and its next change is an increase."""
    run_starts = _EMPTY_ARRAY
    for chunk in workspace.slices(len(text) - 1):
        run_starts = np.concatenate(
            [
                run_starts[-1:],
                chunk.start + 1 + np.flatnonzero(text[1:][chunk] != text[chunk]),
            ]
        )
        is_descent = text[run_starts] < text[run_starts - 1]
        yield run_starts[:-1].compress(is_descent[:-1] & ~is_descent[1:])


def _block_bounds(text: np.ndarray, alphabet_size: int, batch_size: int) -> np.ndarray:
    """Sample bounds for blocks of about half a batch of suffixes. A symbol with more suffixes gets its own block."""
    sample = np.random.default_rng(0).integers(
        len(text), size=2 * _SAMPLED_PER_BLOCK * (len(text) // batch_size + 4)
    )
    splitters, counts = np.unique(
        np.sort(text[sample])[::_SAMPLED_PER_BLOCK].astype(np.int64), return_counts=True
    )
    return np.unique(
        np.concatenate([[0, alphabet_size], splitters, splitters[counts > 1] + 1])
    )


def _rank_lms_substrings(
    text: np.ndarray,
    lms_positions: np.ndarray,
    descending_batches: Iterable[np.ndarray],
    workspace: Workspace,
) -> tuple[np.ndarray, int]:
    """Return each LMS substring's dense rank and the number of ranks, given the substrings in descending order."""
    dtype = np.int32 if len(lms_positions) < 2**31 else np.int64
    lms_lookup = workspace.zeros(len(text) // 2 + 1, dtype)
    ranks = workspace.zeros(len(lms_positions), dtype)
    for chunk in workspace.slices(len(lms_positions)):
        lms_lookup[lms_positions[chunk] >> 1] = np.arange(chunk.start, chunk.stop)

    starts, rank = _EMPTY_ARRAY, 0
    for batch in filter(len, descending_batches):
        starts = np.concatenate([starts[-1:], batch])
        lms_indices = lms_lookup[starts >> 1].astype(np.int64)
        # The last LMS substring extends to the end of the text. Its computed length is 1, which is unique.
        lengths = lms_positions.take(lms_indices + 1, mode="clip") - starts + 1
        ties = np.flatnonzero(lengths[1:] == lengths[:-1])
        positions = concat_ranges(starts[ties], lengths[ties])
        mismatches = (
            text[positions]
            != text[
                positions + np.repeat(starts[ties + 1] - starts[ties], lengths[ties])
            ]
        )
        is_new_rank = np.ones(len(starts) - 1, bool)
        is_new_rank[ties] = np.diff(
            lengths_to_offsets(mismatches)[lengths_to_offsets(lengths[ties])]
        )
        ranks[lms_indices], rank = rank + lengths_to_offsets(
            is_new_rank
        ), rank + np.count_nonzero(is_new_rank)
    for chunk in workspace.slices(len(lms_positions)):
        ranks[chunk] = rank - ranks[chunk]
    return ranks, int(rank) + 1


def _descending_lms_positions(
    text: np.ndarray, sorter: _InducedSorter, workspace: Workspace
) -> Iterator[np.ndarray]:
    lms_positions = workspace.collect(_find_lms_positions(text, workspace), np.int64)
    if len(lms_positions):
        sorted_by_substring = sorter.valleys(
            lms_positions[chunk] for chunk in workspace.slices(len(lms_positions))
        )
        ranks, alphabet_size = _rank_lms_substrings(
            text, lms_positions, sorted_by_substring, workspace
        )
        yield from (
            lms_positions[indices]
            for indices in _descending_positions(ranks, alphabet_size, workspace)
        )


def _descending_positions(
    text: np.ndarray, alphabet_size: int, workspace: Workspace
) -> Iterator[np.ndarray]:
    if alphabet_size == len(text):
        order = workspace.zeros(len(text), np.int64)
        for chunk in workspace.slices(len(text)):
            order[alphabet_size - 1 - text[chunk]] = np.arange(chunk.start, chunk.stop)
        return (order[chunk] for chunk in workspace.slices(len(text)))
    sorter = _InducedSorter(
        text, _block_bounds(text, alphabet_size, workspace.batch), workspace
    )
    return (
        batch.positions
        for batch in sorter.suffixes(_descending_lms_positions(text, sorter, workspace))
    )


def descending_suffixes(
    text: np.ndarray, limit: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of a byte array in batches, in descending order.

    Each batch holds the suffix positions and each suffix's LCP with the previously yielded one, capped at ``limit``.
    """
    if not 0 < limit < _UNKNOWN_LCP:
        raise ValueError(f"the limit must lie between 1 and {_UNKNOWN_LCP - 1}")
    if len(text):
        lms_sorter = _InducedSorter(
            text, _block_bounds(text, 256, workspace.batch), workspace
        )
        final_sorter = _InducedSorter(
            text, np.arange(257), workspace, _LcpCalculator(text, limit, workspace)
        )
        for batch in final_sorter.suffixes(
            _descending_lms_positions(text, lms_sorter, workspace)
        ):
            yield batch.positions, batch.common
