"""Detect and collapse periodic runs: spans in which a text repeats the same word sequence back to back.

In a *run* of period ``q``, enough consecutive words match the word ``q`` positions later that sampling at a
stride of about ``3q`` always hits one. Sample counts across periods follow the harmonic series, so a text of
``n`` words has only about ``n log(n) / 3`` candidates. Each is extended in both directions using the text's
``recompression`` grammar, which is exact and needs neither a suffix array nor word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    binary_array,
    bounded_slices,
    list_array,
    merge_spans,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    struct_array,
)
from holdfast.llm.columns import make_text_udf, utf8_bytes, with_struct_fields
from holdfast.llm.recompression import recompress
from holdfast.llm.texts import NOT_SPACE, TextBatch, WordBatch

_RUN = "struct<start: long, length: long, period: long>"
_FIELDS = f"n_words long, n_dropped_words long, runs array<{_RUN}>, collapsed binary"
_STRONGEST_RUN = """
    aggregate(runs, get(runs, 0), (best, run) -> if(run.length * best.period > best.length * run.period, run, best))
"""

# Building and querying a grammar takes dozens of passes regardless of batch size.
_BATCH_BYTES = 2**20
_CANDIDATES_PER_STEP = 2**20


@dataclass(frozen=True)
class RunThresholds:
    """Minimum length of a run: at least ``min_words`` words and at least ``min_periods`` times its period."""

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self) -> None:
        if self.min_periods < 2:
            raise ValueError("a run must hold its period at least twice")


def _candidates(
    word_ids: np.ndarray, sizes: np.ndarray, rule: RunThresholds
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text index, position, period and stride of each sampled word that recurs one period later."""
    max_periods = sizes // rule.min_periods
    text_offsets = lengths_to_offsets(sizes)
    text_ids = lengths_to_run_ids(max_periods)
    periods = concat_ranges(1, max_periods)
    strides = np.maximum(rule.min_words, rule.min_periods * periods) - periods
    sample_counts = (sizes[text_ids] - periods) // strides
    for chunk in bounded_slices(sample_counts, _CANDIDATES_PER_STEP):
        grid_ids = chunk.start + lengths_to_run_ids(sample_counts[chunk])
        positions = strides[grid_ids] * concat_ranges(1, sample_counts[chunk]) - 1
        flat_positions = text_offsets[text_ids[grid_ids]] + positions
        is_match = (
            word_ids[flat_positions] == word_ids[flat_positions + periods[grid_ids]]
        )
        grid_ids = grid_ids[is_match]
        yield text_ids[grid_ids], positions[is_match], periods[grid_ids], strides[
            grid_ids
        ]


def periodic_runs(
    word_ids: np.ndarray, sizes: np.ndarray, rule: RunThresholds = RunThresholds()
) -> np.ndarray:
    """Return a four-row array of each run's text index, start, length and period, sorted by text, start and period.

    Args:
        word_ids: The concatenated words of all texts, dictionary-encoded as zero-based ids.
    """
    grammar = recompress(word_ids, sizes)
    runs = [np.zeros((4, 0), np.int64)]
    for text_ids, positions, periods, strides in _candidates(word_ids, sizes, rule):
        backward_lengths = grammar.backward(text_ids, positions, positions + periods)
        # A match that extends back to the previous sample was already found from that sample.
        is_first = backward_lengths < strides
        text_ids, positions, periods, strides, backward_lengths = np.stack(
            [text_ids, positions, periods, strides, backward_lengths]
        )[:, is_first]
        match_lengths = backward_lengths + grammar.forward(
            text_ids, positions, positions + periods
        )
        runs.append(
            np.stack(
                [
                    text_ids,
                    positions - backward_lengths,
                    match_lengths + periods,
                    periods,
                ]
            )[:, match_lengths >= strides]
        )

    # Deduplicate: the same span is also found at multiples of its period.
    # If two distinct runs share a start, the longer run has the longer period.
    runs = np.hstack(runs)
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_start_mask(*runs[:3])]


def _collapse_runs(texts: TextBatch, rule: RunThresholds) -> dict:
    word_spans = WordBatch.of(texts, NOT_SPACE)
    word_bytes = np.frombuffer(texts.data, np.uint8)[texts.flags(NOT_SPACE)]
    words = binary_array(
        word_bytes, lengths_to_offsets(word_spans.ends - word_spans.starts)
    )
    text_ids, starts, lengths, periods = periodic_runs(
        words.dictionary_encode().indices.to_numpy(), word_spans.counts, rule
    )

    flat_starts = word_spans.offsets[text_ids] + starts
    drop_starts, drop_ends = merge_spans(flat_starts + periods, flat_starts + lengths)
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(drop_starts, drop_ends - drop_starts)] = False
    collapsed_offsets = lengths_to_offsets(keep_mask)[word_spans.offsets]
    runs = struct_array(
        start=starts.copy(), length=lengths.copy(), period=periods.copy()
    )
    return {
        "n_words": word_spans.counts,
        "n_dropped_words": word_spans.counts - np.diff(collapsed_offsets),
        "runs": list_array(np.searchsorted(text_ids, np.arange(len(texts) + 1)), runs),
        "collapsed": pc.binary_join(
            list_array(collapsed_offsets, words.filter(keep_mask)), b" "
        ),
    }


def find_periodic_runs(
    documents: DataFrame, rule: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add the periodic ``runs`` of each ``text`` and a copy ``collapsed`` to one period per run, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Each run is maximal and has a ``start`` (a
    zero-based word index), a ``length`` and its smallest ``period``. Runs may overlap or nest, and are
    sorted by start, then period. ``strongest_run`` is the run with the most repetitions (the first on a
    tie), or null if there are no runs. A word is dropped if it falls in a run after that run's first
    period; ``collapsed`` joins the remaining words with single spaces. ``n_words`` and ``n_dropped_words``
    are the total and dropped word counts.

    Null text is treated as empty, and long texts are never truncated. Ids are not used, so duplicate rows
    get the same result.
    """
    runs_df = with_struct_fields(
        documents,
        make_text_udf(partial(_collapse_runs, rule=rule), _FIELDS, _BATCH_BYTES)(
            utf8_bytes()
        ),
    )
    return runs_df.withColumns(
        {
            "collapsed": F.col("collapsed").cast("string"),
            "strongest_run": F.expr(_STRONGEST_RUN),
        }
    )
