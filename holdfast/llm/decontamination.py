"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of consecutive words is the minimum hash of the shorter k-grams it contains.
Identical windows have identical fingerprints, so joining on fingerprints gives no false negatives,
while adjacent windows usually share a fingerprint. Each candidate match is then expanded to the full
windows with that fingerprint, and is kept only where one of them matches a benchmark window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    HashIndex,
    list_array,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    sliding_minimum,
    struct_array,
)
from holdfast.llm.columns import (
    unique_column_name,
    map_batches,
    row_batches,
    make_text_udf,
    utf8_bytes,
    with_struct_fields,
)
from holdfast.llm.texts import LETTER_OR_DIGIT, TextBatch, WordBatch
from holdfast.llm.workers import broadcast_per_worker
from holdfast.scratch import materialize, releases_scratch

_HIT_FIELDS = "n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>"


def winnow(words: WordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and fingerprint of each window of ``size`` words, using k-grams half that long."""
    gram_size = (size + 1) // 2
    starts = words.gram_starts(size)
    return (
        starts,
        sliding_minimum(words.gram_hashes(gram_size), size - gram_size + 1)[starts],
    )


def _words(texts: TextBatch) -> WordBatch:
    return WordBatch.of(texts.lower(), LETTER_OR_DIGIT)


def _fingerprint_benchmark_windows(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[dict]:
    for texts, items in row_batches(batches):
        words = _words(texts)
        sizes = np.minimum(words.counts, window_words)
        for size in np.unique(sizes[sizes > 0]).tolist():
            starts, fingerprints = winnow(words, size)
            size_mask = sizes[words.owners[starts]] == size
            yield {
                "size": np.full(size_mask.sum(), size),
                "fingerprint": fingerprints[size_mask].view(np.int64),
                "window": words.gram_hashes(size, starts[size_mask]).view(np.int64),
                "item_id": items["item_id"].take(words.owners[starts[size_mask]]),
            }


def _summarize_coverage(
    texts: TextBatch, words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Compute per-text word counts and hit spans from matching windows, given as word ranges in the batch."""
    # Shift by the text index so that spans from adjacent texts are not merged.
    text_indices = words.owners[starts]
    starts, ends = merge_spans(starts + text_indices, ends + text_indices)
    span_offsets = np.searchsorted(
        starts, words.offsets + np.arange(len(words.offsets))
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(span_offsets))
    spans = struct_array(
        start=words.starts[starts - text_indices] - texts.offsets[text_indices],
        end=words.ends[ends - text_indices - 1] - texts.offsets[text_indices],
    )
    return {
        "n_words": words.counts,
        "n_hit": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "hit_spans": list_array(span_offsets, spans),
    }


class _WindowIndex:
    """Lookup index for benchmark windows of a single size."""

    def __init__(
        self,
        size: int,
        fingerprints: np.ndarray,
        windows: np.ndarray,
        item_indices: np.ndarray,
    ) -> None:
        order = np.argsort(windows)
        self._size = size
        self._first_items, self._item_counts = run_starts_and_lengths(
            run_start_mask(windows[order])
        )
        self._fingerprints = HashIndex(np.unique(fingerprints))
        self._windows = HashIndex(windows[order][self._first_items])
        self._items = item_indices[order]

    def match(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and ends of matching windows, and index pairs packed as ``text << 32 | item``."""
        starts, fingerprints = winnow(words, self._size)
        candidate_starts = starts[self._fingerprints.find(fingerprints)[0]]
        verified, slots = self._windows.find(
            words.gram_hashes(self._size, candidate_starts)
        )
        starts = candidate_starts[verified]
        text_indices, slots = np.divmod(
            np.unique(words.owners[starts] << 32 | slots), 1 << 32
        )
        item_indices = self._items[
            concat_ranges(self._first_items[slots], self._item_counts[slots])
        ]
        return (
            starts,
            starts + self._size,
            np.repeat(text_indices, self._item_counts[slots]) << 32 | item_indices,
        )


class _BenchmarkIndex:
    """In-memory index of all windows in a benchmark that is small enough to broadcast."""

    def __init__(self, windows: pa.Table) -> None:
        encoded_ids = (
            windows["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        sizes = windows["size"].to_numpy()
        columns = [
            windows[name].to_numpy().view(np.uint64)
            for name in ("fingerprint", "window")
        ]
        columns.append(encoded_ids.indices.to_numpy())
        self._item_ids = encoded_ids.dictionary
        self._by_size = [
            _WindowIndex(size, *[column[sizes == size] for column in columns])
            for size in np.unique(sizes).tolist() or [1]
        ]

    def hits(self, texts: TextBatch) -> dict:
        words = _words(texts)
        starts, ends, pairs = map(
            np.concatenate, zip(*[index.match(words) for index in self._by_size])
        )
        text_indices, item_indices = np.divmod(np.unique(pairs), 1 << 32)
        item_ids = list_array(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            self._item_ids.take(item_indices),
        )
        return _summarize_coverage(texts, words, starts, ends) | {"item_ids": item_ids}


def _join_by_broadcast(documents: DataFrame, windows: DataFrame) -> DataFrame:
    get_index = broadcast_per_worker(
        documents.sparkSession, _BenchmarkIndex, windows.toArrow()
    )
    return with_struct_fields(
        documents,
        make_text_udf(lambda texts: get_index().hits(texts), _HIT_FIELDS)(utf8_bytes()),
    )


def _document_fingerprints(
    batches: Iterator[pa.RecordBatch], sizes: list[int]
) -> Iterator[dict]:
    for texts, rows in row_batches(batches):
        words = _words(texts)
        for size in sizes:
            starts, fingerprints = winnow(words, size)
            run_starts, run_lengths = run_starts_and_lengths(
                run_start_mask(fingerprints, words.owners[starts])
            )
            text_indices = words.owners[starts[run_starts]]
            yield {
                "row": rows["row"].take(text_indices),
                "size": np.full(len(run_starts), size),
                "fingerprint": fingerprints[run_starts].view(np.int64),
                "first": starts[run_starts] - words.offsets[text_indices],
                "windows": list_array(
                    lengths_to_offsets(run_lengths),
                    words.gram_hashes(size, starts).view(np.int64),
                ),
            }


def _aggregate_hits(texts: TextBatch, matches: pa.Array, item_ids: pa.Array) -> dict:
    words, windows = _words(texts), matches.flatten()
    word_offsets = np.repeat(words.offsets[:-1], matches.value_lengths().fill_null(0))
    starts = word_offsets + windows.field("start").to_numpy()
    return _summarize_coverage(
        texts, words, starts, starts + windows.field("size").to_numpy()
    ) | {"item_ids": item_ids}


def _join_by_shuffle(
    documents: DataFrame, windows: DataFrame, sizes: list[int]
) -> DataFrame:
    row_hash = F.unhex(
        F.md5(
            F.concat(
                F.hex(F.xxhash64("doc_id")).cast("binary"), F.lit(b" "), utf8_bytes()
            )
        )
    )
    fingerprints = map_batches(
        documents.select(row_hash.alias("row"), utf8_bytes().alias("text")),
        partial(_document_fingerprints, sizes=sizes),
        "row binary, size int, fingerprint long, first long, windows array<long>",
    )
    join_key_col = unique_column_name()
    matches_col = unique_column_name()
    item_ids_col = unique_column_name()
    # Both joins read directly from their shuffles, so AQE can split partitions skewed by a heavily duplicated passage.
    matches_df = (
        fingerprints.join(windows, ["size", "fingerprint"], "left_semi")
        .select("row", "size", "first", F.posexplode("windows").alias("step", "window"))
        .join(windows, ["size", "window"])
        .groupBy(F.col("row").alias(join_key_col))
        .agg(
            F.collect_set(F.struct(F.expr("first + step AS start"), "size")).alias(
                matches_col
            ),
            F.collect_set("item_id").alias(item_ids_col),
        )
    )
    hits = make_text_udf(_aggregate_hits, _HIT_FIELDS)(
        utf8_bytes(), F.col(matches_col), F.coalesce(item_ids_col, F.array())
    )
    return with_struct_fields(
        documents.join(matches_df, row_hash == F.col(join_key_col), "left"), hits
    ).drop(join_key_col, matches_col, item_ids_col)


@releases_scratch
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_windows: int = 2_000_000,
) -> DataFrame:
    """Annotate each document (``doc_id``, ``text``) with its overlap with the benchmark (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter item. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by matching windows.
    - ``hit_spans``: the byte ranges of the maximal runs of matched words.
    - ``item_ids``: the ids of items with a matching window, as sorted distinct strings.
    - ``contaminated``: whether any word is matched.

    A benchmark with up to ``max_broadcast_windows`` windows is broadcast, so documents are not shuffled.
    A larger benchmark uses a shuffle join on the document fingerprints, with the same result.

    Null or empty text has no words, in either input. An item with a null id still matches but is omitted
    from ``item_ids``, and duplicate items count once. Each document is evaluated on its own full text,
    regardless of its id.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes().alias("text")
    )
    fingerprint_windows = partial(
        _fingerprint_benchmark_windows, window_words=window_words
    )
    windows = materialize(
        map_batches(
            items,
            fingerprint_windows,
            "size int, fingerprint long, window long, item_id string",
        )
    )
    counts_by_size = dict(windows.groupBy("size").count().collect())
    if sum(counts_by_size.values()) <= max_broadcast_windows:
        annotated_df = _join_by_broadcast(documents, windows)
    else:
        annotated_df = _join_by_shuffle(
            documents, materialize(windows.distinct()), sorted(counts_by_size)
        )
    sorted_item_ids = F.array_sort(F.array_compact("item_ids"))
    return annotated_df.drop("contaminated").withColumns(
        {"item_ids": sorted_item_ids, "contaminated": F.col("n_hit") > 0}
    )
