"""Exact substring deduplication: use suffix arrays to remove later occurrences of long repeated byte strings.

A *window* is ``min_bytes`` consecutive bytes of one text. Suffix arrays are built per shard, but the result
is exact for the whole corpus because identical windows are always routed to the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its byte n-grams. Identical windows have the same
   anchor, and dozens of adjacent windows share one, so a few records represent all of them.
2. Windows with a unique anchor cannot repeat. The rest are routed to the shard of their anchor's first
   occurrence, so a duplicated passage stays contiguous and is co-located with its original.
3. Each shard is sorted by ``induced_sort``. Among adjacent suffixes whose common prefix spans a full window,
   all but the earliest are repeats. Byte-identical passages are deduplicated before sorting.

A hot (very frequent) anchor would skew its shard. Its windows are sorted map-side instead, one shard-sized
buffer at a time. Only the first occurrence of each window is searched further, with the full window's hash
as its anchor. Shard size therefore does not grow with corpus or partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.files import qualified
from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    bounded_slices,
    list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    sliding_minimum,
    struct_array,
)
from holdfast.llm.columns import (
    unique_column_name,
    map_groups,
    map_texts,
    row_batches,
    make_text_udf,
    utf8_bytes,
    with_struct_fields,
)
from holdfast.llm.copies import distinct_texts
from holdfast.llm.induced_sort import descending_suffixes
from holdfast.llm.postings import (
    TAG_FIELD,
    Postings,
    sample_common_keys,
    shuffle_by_key,
)
from holdfast.llm.spill import Workspace
from holdfast.llm.steps import materialize_step
from holdfast.llm.texts import TextBatch, hash_byte_ngrams
from holdfast.llm.workers import broadcast_per_worker
from holdfast.scratch import create_job_folder, releases_scratch
from holdfast.session import get_shuffle_partitions

# Locates a range of consecutive windows in one text. Rows that share an id are distinguished by a text hash.
_LOCATION_COLUMNS = ("doc_id", "variant", "start", "windows")
_LOCATION_FIELDS = "doc_id long, variant int, start int, windows int"
_REMOVAL_FIELDS = (
    "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)
_RECORD = np.dtype(
    [
        TAG_FIELD,
        ("start", "<i4"),
        ("windows", "<i2"),
        ("state", "i1"),
        ("doc_id", "<i8"),
        ("variant", "<i4"),
    ]
)

# State of a record's windows: unresolved, possibly repeating each other, or confirmed repeats.
_OPEN, _SELF_SIMILAR, _REPEATED = range(3)

_TASKS_PER_PARTITION = 4
_PASSAGE_WINDOWS = 2**12
_HASHED_BYTES = 2**16
_POSITION_MASK = np.uint64(2 * _HASHED_BYTES - 1)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """The minimum repeat length, plus tuning options that do not affect the result.

    Attributes:
        min_bytes: Window length in bytes.
        shard_bytes: Target amount of text per shard.
        common_occurrences: Approximate occurrence count at which an anchor is treated as hot.
        memory_bytes: Memory limit for each of the sorter's arrays and queues before it spills.
        spill_folder: A directory mounted on every executor. Defaults to the cluster's shared directory
            if that is mounted. On HDFS or an object store, shards are sorted in memory, which takes
            about twenty times ``shard_bytes``.
    """

    min_bytes: int = 100
    shard_bytes: int = 2**22
    common_occurrences: int = 2**13
    memory_bytes: int = 2**24
    spill_folder: str | None = None

    @property
    def anchor_bytes(self) -> int:
        return max(1, min(48, self.min_bytes // 2))

    @property
    def anchor_choices(self) -> int:
        """The number of anchor-length n-grams in a window."""
        return self.min_bytes - self.anchor_bytes + 1


def _workspace(spark: SparkSession, search: RepeatSearchConfig) -> Workspace:
    if search.spill_folder:
        return Workspace(search.spill_folder, search.memory_bytes)
    spill_uri = urlsplit(qualified(spark, create_job_folder(spark, "spill")))
    return Workspace(
        spill_uri.path if spill_uri.scheme == "file" else None, search.memory_bytes
    )


class _Shard:
    """Concatenated passages, with a flag on each window that also occurs earlier in the corpus."""

    def __init__(
        self,
        passages: Iterable[tuple[np.ndarray, bytes]],
        width: int,
        workspace: Workspace,
    ) -> None:
        locations = [np.zeros(0, _RECORD)]
        rng = np.random.default_rng(0)

        def iter_with_separators() -> Iterator[np.ndarray]:
            # Two random bytes after each passage keep duplicates from forming runs, which slow down induced sorting.
            for records, data in passages:
                locations.append(records)
                ends = np.repeat(
                    lengths_to_offsets(records["windows"].astype(np.int64) + width - 1)[
                        1:
                    ],
                    2,
                )
                yield np.insert(
                    np.frombuffer(data, np.uint8),
                    ends,
                    rng.integers(256, size=len(ends)),
                )

        self._text = workspace.collect(iter_with_separators(), np.uint8)
        self._places = np.concatenate(locations)
        self._width = width
        self._workspace = workspace
        self._offsets = lengths_to_offsets(
            self._places["windows"].astype(np.int64) + width + 1
        )
        self._window_ends = self._offsets[:-1] + self._places["windows"]
        self._passage_near = (
            np.searchsorted(
                self._offsets, np.arange(0, len(self._text), width), "right"
            )
            - 1
        )
        self._repeated = workspace.zeros(len(self._text), bool)
        self._flag_repeats()

    def _passages_at(self, positions: np.ndarray) -> np.ndarray:
        approx_indices = self._passage_near[positions // self._width]
        return approx_indices + (positions >= self._offsets[approx_indices + 1])

    def _flag_repeats(self) -> None:
        text_order = np.lexsort((self._places["variant"], self._places["doc_id"]))
        text_ranks = np.empty(len(text_order), np.int64)
        text_ranks[text_order] = np.cumsum(
            run_start_mask(
                self._places["doc_id"][text_order], self._places["variant"][text_order]
            )
        )
        corpus_shifts = (text_ranks << 32) + self._places["start"] - self._offsets[:-1]

        # Carry over the earliest windows of each batch's last group, which may continue in the next batch.
        carryover = np.zeros(0, np.int64)
        for positions, lcp_lengths in descending_suffixes(
            self._text, self._width, self._workspace
        ):
            groups = np.concatenate(
                [
                    np.zeros(len(carryover), np.int64),
                    np.cumsum(lcp_lengths < self._width),
                ]
            )
            positions = np.concatenate([carryover, positions])
            last_group = groups[-1]
            passage_indices = self._passages_at(positions)
            full_windows = np.flatnonzero(
                positions < self._window_ends[passage_indices]
            )
            positions = positions[full_windows]
            groups = groups[full_windows]
            corpus_positions = positions + corpus_shifts[passage_indices[full_windows]]
            group_starts, group_sizes = run_starts_and_lengths(run_start_mask(groups))
            is_repeat = corpus_positions > np.repeat(
                np.minimum.reduceat(corpus_positions, group_starts), group_sizes
            )
            self._repeated[positions.compress(is_repeat)] = True
            carryover = positions[~is_repeat & (groups == last_group)]

    def _records(
        self, positions: np.ndarray, windows: np.ndarray | int, state: int
    ) -> np.ndarray:
        passage_indices = self._passages_at(positions)
        records = self._places.take(passage_indices)
        records["start"] += positions - self._offsets[passage_indices]
        records["windows"], records["state"] = windows, state
        return records

    def repeats(self) -> Iterator[np.ndarray]:
        """Yield records for the ranges of repeated windows."""
        for chunk in _hash_slices(len(self._text)):
            bounds = np.flatnonzero(
                np.diff(self._repeated[chunk], prepend=False, append=False)
            )
            yield self._records(
                chunk.start + bounds[::2], bounds[1::2] - bounds[::2], _REPEATED
            )

    def first_passages(self) -> Iterator[tuple[np.ndarray, bytes]]:
        """Yield the ranges of first-occurrence windows, with their bytes."""
        for chunk in _hash_slices(len(self._text) - self._width):
            positions = self._first_positions(chunk)
            run_starts, windows = run_starts_and_lengths(
                run_start_mask(positions - np.arange(len(positions)))
            )
            data = self._text[
                concat_ranges(positions[run_starts], windows + self._width - 1)
            ].tobytes()
            yield self._records(positions[run_starts], windows, _OPEN), data

    def _first_positions(self, chunk: slice) -> np.ndarray:
        positions = chunk.start + np.flatnonzero(~self._repeated[chunk])
        return positions[positions < self._window_ends[self._passages_at(positions)]]

    def firsts(self) -> Postings:
        """Yield a record for each first-occurrence window, keyed by the hash of its bytes."""
        for chunk in _hash_slices(len(self._text) - self._width):
            positions = self._first_positions(chunk)
            hashes = hash_byte_ngrams(
                self._text[chunk.start : chunk.stop + self._width].tobytes(),
                self._width,
            )
            yield hashes[positions - chunk.start], self._records(positions, 1, _OPEN)


def _hash_slices(length: int) -> list[slice]:
    return [
        slice(start, min(length, start + _HASHED_BYTES))
        for start in range(0, length, _HASHED_BYTES)
    ]


class _WindowRanges(NamedTuple):
    """Ranges of consecutive windows: text index within the batch, start offset in that text, and window count."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def take(self, indices: np.ndarray) -> _WindowRanges:
        return _WindowRanges(*[field[indices] for field in self])

    def cut(self) -> tuple[_WindowRanges, np.ndarray]:
        """Split into ranges of bounded length, and return them with the index of each one's source range."""
        split_counts = -(-self.windows // _PASSAGE_WINDOWS)
        source_indices = lengths_to_run_ids(split_counts)
        offsets = _PASSAGE_WINDOWS * concat_ranges(0, split_counts)
        text_indices, starts, windows = self.take(source_indices)
        return (
            _WindowRanges(
                text_indices,
                starts + offsets,
                np.minimum(windows - offsets, _PASSAGE_WINDOWS),
            ),
            source_indices,
        )

    def joined(self) -> _WindowRanges:
        """Merge adjacent ranges, up to the maximum range length."""
        packed_starts = (self.owners << 32) + self.starts
        starts, ends = merge_spans(packed_starts, packed_starts + self.windows)
        return _WindowRanges(*np.divmod(starts, 1 << 32), ends - starts).cut()[0]

    def places(self, rows: pa.RecordBatch) -> dict:
        key_columns = {
            name: rows[name].take(self.owners) for name in ("doc_id", "variant")
        }
        return key_columns | {"start": self.starts, "windows": self.windows}

    def passages(self, texts: TextBatch, width: int) -> list[bytes]:
        starts = texts.offsets[self.owners] + self.starts
        ends = starts + self.windows + width - 1
        return [
            texts.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]


def _as_records(locations: dict | pa.RecordBatch) -> np.ndarray:
    records = np.zeros(len(locations["start"]), _RECORD)
    for name in _LOCATION_COLUMNS:
        records[name] = locations[name]
    return records


def _anchored_ranges(
    texts: TextBatch, search: RepeatSearchConfig
) -> tuple[np.ndarray, _WindowRanges, np.ndarray]:
    """Group consecutive windows by anchor. Return the anchors, the ranges, and whether the anchor recurs in each."""
    change_points = [np.zeros(1, np.int64)]
    anchors = [np.zeros(1, np.uint64)]
    for chunk in _hash_slices(len(texts.data) - search.min_bytes + 1):
        hashes = hash_byte_ngrams(
            texts.data[chunk.start : chunk.stop + search.min_bytes - 1],
            search.anchor_bytes,
        )
        # Pack the position into the low bits so that a recurring hash counts as a new minimum.
        packed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = sliding_minimum(packed_hashes, search.anchor_choices)
        change_offsets = np.flatnonzero(run_start_mask(minimizers))
        change_points.append(chunk.start + change_offsets)
        anchors.append(hashes[minimizers[change_offsets] & _POSITION_MASK])
    change_points = np.concatenate(change_points)

    starts = np.sort(np.concatenate([change_points, texts.offsets[:-1]]))
    starts = starts[run_start_mask(starts)]
    anchors = np.concatenate(anchors)[
        np.searchsorted(change_points, starts, "right") - 1
    ]
    text_indices = np.searchsorted(texts.offsets[:-1], starts, "right") - 1
    run_starts, occurrences = run_starts_and_lengths(
        run_start_mask(anchors, text_indices)
    )
    starts = starts[run_starts]
    text_indices = text_indices[run_starts]
    ends = np.minimum(
        np.append(starts[1:], len(texts.data)),
        texts.offsets[text_indices + 1] - search.min_bytes + 1,
    )
    ranges, source_indices = _WindowRanges(
        text_indices, starts - texts.offsets[text_indices], np.maximum(ends - starts, 0)
    ).cut()
    return anchors[run_starts[source_indices]], ranges, occurrences[source_indices] > 1


def _anchor_keys(
    texts: TextBatch, search: RepeatSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    anchors, ranges, _ = _anchored_ranges(texts, search)
    return anchors, ranges.owners


class _HotAnchorBuffer:
    """Buffers a task's hot-anchor passages and deduplicates them whenever they fill a shard.

    First occurrences are carried over to the next shard as long as there are few of them. A task therefore
    emits each distinct window about once, no matter how many shards it fills with duplicates.
    """

    def __init__(self, search: RepeatSearchConfig, workspace: Workspace) -> None:
        self._search, self._workspace = search, workspace
        self._held: list[tuple[np.ndarray, bytes]] = []
        self._held_bytes = 0

    def _hold(self, locations: np.ndarray, data: bytes) -> None:
        self._held.append((locations, data))
        self._held_bytes += len(data)

    def add(
        self, ranges: _WindowRanges, texts: TextBatch, rows: pa.RecordBatch
    ) -> Postings:
        width = self._search.min_bytes
        max_bytes = self._search.shard_bytes
        for chunk in map(
            ranges.take, bounded_slices(ranges.windows + width, max_bytes // 4)
        ):
            self._hold(
                _as_records(chunk.places(rows)), b"".join(chunk.passages(texts, width))
            )
            if self._held_bytes >= max_bytes:
                yield from self.sort(room=max_bytes // 2)

    def sort(self, room: int = 0) -> Postings:
        """Yield postings for the buffered repeats, and for first occurrences unless they fit in ``room`` bytes."""
        shard = _Shard(self._held, self._search.min_bytes, self._workspace)
        self._held, self._held_bytes = [], 0
        for records in shard.repeats():
            yield records["doc_id"].astype(np.uint64) * GOLDEN_RATIO_64 + records[
                "start"
            ].astype(np.uint64), records
        for passages in shard.first_passages():
            self._hold(*passages)
            if self._held_bytes > room:
                self._held, self._held_bytes = [], 0
                yield from shard.firsts()
                return


def _anchor_postings(
    batches: Iterator[pa.RecordBatch],
    common: Callable[[], HashIndex],
    search: RepeatSearchConfig,
    workspace: Workspace,
) -> Postings:
    hot_buffer = _HotAnchorBuffer(search, workspace)
    for texts, rows in row_batches(batches):
        anchors, ranges, is_self_similar = _anchored_ranges(texts, search)
        records = _as_records(ranges.places(rows))
        records["state"] = np.where(is_self_similar, _SELF_SIMILAR, _OPEN)
        hot_indices, _ = common().find(anchors)
        cold_indices = np.delete(np.arange(len(anchors)), hot_indices)
        yield anchors[cold_indices], records.take(cold_indices)
        yield from hot_buffer.add(ranges.take(hot_indices).joined(), texts, rows)
    yield from hot_buffer.sort()


def _route_to_shards(records: np.ndarray, shard_bytes: int) -> dict:
    """Return candidate ranges with their shard key (``home``), and confirmed repeats with a null key."""
    confirmed = np.flatnonzero(records["state"] == _REPEATED)
    unresolved = np.flatnonzero(records["state"] != _REPEATED)
    tags = records["tag"][unresolved]
    tag_order = np.argsort(tags)
    _, tag_counts = run_starts_and_lengths(run_start_mask(tags[tag_order]))
    unresolved = unresolved[tag_order]
    candidates = records.take(
        unresolved[
            np.repeat(tag_counts > 1, tag_counts)
            | (records["state"][unresolved] == _SELF_SIMILAR)
        ]
    )

    tag_starts, tag_counts = run_starts_and_lengths(run_start_mask(candidates["tag"]))
    first_doc_ids = np.minimum.reduceat(candidates["doc_id"], tag_starts)
    first_doc_starts = np.where(
        candidates["doc_id"] == np.repeat(first_doc_ids, tag_counts),
        candidates["start"],
        2**31 - 1,
    )
    # The more duplicates a passage has, the smaller the block of it that shares a shard key.
    block_sizes = 2 ** np.log2(
        np.clip(shard_bytes // (4 * tag_counts), 64, 2**16)
    ).astype(np.int64)
    block_starts = (
        np.minimum.reduceat(first_doc_starts, tag_starts) // block_sizes * block_sizes
    )
    shard_keys = mix64(
        first_doc_ids.view(np.uint64) * GOLDEN_RATIO_64 + block_starts.view(np.uint64)
    ).astype(np.int32)

    locations = {
        name: np.concatenate([candidates[name], records[name][confirmed]])
        for name in _LOCATION_COLUMNS
    }
    return locations | {
        "home": pa.concat_arrays(
            [
                pa.array(np.repeat(shard_keys, tag_counts)),
                pa.nulls(len(confirmed), pa.int32()),
            ]
        )
    }


def _extract_passages(texts: TextBatch, rows: pa.RecordBatch, width: int) -> dict:
    """Extract the bytes of each text's ``sought`` ranges, merging adjacent ranges with the same shard key."""
    candidates = rows["sought"].flatten()
    shard_keys, starts, windows = (
        candidates.field(name).to_numpy() for name in ("home", "start", "windows")
    )
    text_indices = lengths_to_run_ids(rows["sought"].value_lengths().to_numpy())
    order = np.lexsort((shard_keys, text_indices))
    group_starts, group_sizes = run_starts_and_lengths(
        run_start_mask(shard_keys[order], text_indices[order])
    )
    packed_starts = (lengths_to_run_ids(group_sizes) << 32) + starts[order]
    starts, ends = merge_spans(packed_starts, packed_starts + windows[order])
    groups, offsets = np.divmod(starts, 1 << 32)
    first_indices = order[group_starts[groups]]
    merged, source_indices = _WindowRanges(
        text_indices[first_indices], offsets, ends - starts
    ).cut()
    return merged.places(rows) | {
        "home": shard_keys[first_indices[source_indices]],
        "text": merged.passages(texts, width),
    }


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], width: int, workspace: Workspace
) -> Iterator[dict]:
    """Yield the repeated ranges in a shard. A passage with empty text is an exact duplicate of an earlier one."""
    duplicates = []

    def iter_unique_passages() -> Iterator[tuple[np.ndarray, bytes]]:
        for texts, rows in row_batches(batches):
            locations = _as_records(rows)
            is_duplicate = texts.lengths == 0
            duplicates.append(locations[is_duplicate])
            yield locations[~is_duplicate], texts.data

    shard = _Shard(iter_unique_passages(), width, workspace)
    repeats = np.concatenate([*shard.repeats(), *duplicates])
    yield {name: np.ascontiguousarray(repeats[name]) for name in _LOCATION_COLUMNS}


def _collect_ranges_by_text(ranges: DataFrame, name: str) -> DataFrame:
    """Collect ranges into one list per text. The list's size is bounded by the text's length."""
    fields = F.struct(
        *[column for column in ranges.columns if column not in ("doc_id", "variant")]
    )
    grouped = ranges.repartition("doc_id", "variant").groupBy("doc_id", "variant")
    return grouped.agg(F.collect_list(fields).alias(name))


def _group_by_shard(passages: DataFrame, num_shards: int) -> GroupedData:
    """Group passages by shard, keeping the text only for the earliest of identical passages.

    Shards are assigned to tasks round-robin. Each is expensive, and hash partitioning would cause collisions.
    """
    num_tasks = min(
        num_shards, _TASKS_PER_PARTITION * get_shuffle_partitions(passages.sparkSession)
    )
    sharded = passages.withColumn(
        "shard", F.pmod("home", F.lit(num_shards))
    ).withColumn("task", F.col("shard") % num_tasks)
    dedup_window = Window.partitionBy("task", "shard", "home", "text").orderBy(
        "doc_id", "variant", "start"
    )
    return (
        sharded.repartitionById(num_tasks, F.col("task"))
        .withColumn(
            "text",
            F.when(F.rank().over(dedup_window) == 1, F.col("text")).otherwise(
                F.lit(b"")
            ),
        )
        .groupBy("task", "shard")
    )


@releases_scratch
def repeated_windows(
    documents: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the ranges (``doc_id``, ``variant``, ``start``, ``windows``) of windows seen earlier in the corpus."""
    spark = documents.sparkSession
    width = search.min_bytes
    texts = distinct_texts(documents).select(
        "doc_id", F.hash("text").alias("variant"), "text"
    )
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= width))
    num_rows, total_bytes = texts.agg(F.count("*"), F.sum(F.length("text"))).first()
    workspace = _workspace(spark, search)

    hot_anchors = sample_common_keys(
        texts, partial(_anchor_keys, search=search), num_rows, search.common_occurrences
    )
    emit_postings = partial(
        _anchor_postings,
        common=broadcast_per_worker(spark, HashIndex, hot_anchors["key"]),
        search=search,
        workspace=workspace,
    )
    estimated_anchors = 2 * (total_bytes or 0) // (search.anchor_choices + 1)
    route = partial(_route_to_shards, shard_bytes=search.shard_bytes)
    routed = materialize_step(
        shuffle_by_key(
            texts,
            emit_postings,
            _RECORD,
            estimated_anchors,
            route,
            f"{_LOCATION_FIELDS}, home int",
        )
    )

    candidates = routed.filter("home IS NOT NULL")
    # Most ranges merge with adjacent ones, but an isolated window is shuffled at its full width.
    candidate_bytes = (
        candidates.selectExpr(f"sum(if(windows = 1, {width}, windows))").first()[0] or 0
    )
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        ceil(candidate_bytes / search.shard_bytes),
    )
    candidate_texts = texts.join(
        _collect_ranges_by_text(candidates, "sought"), ["doc_id", "variant"]
    )
    passages = map_texts(
        candidate_texts,
        partial(_extract_passages, width=width),
        f"{_LOCATION_FIELDS}, home int, text binary",
    )
    search_shard = partial(_find_shard_repeats, width=width, workspace=workspace)
    repeats = map_groups(
        _group_by_shard(passages, num_shards), search_shard, _LOCATION_FIELDS
    )
    return materialize_step(repeats.union(routed.filter("home IS NULL").drop("home")))


def _strip_repeated_spans(
    texts: TextBatch, repeats: pa.Array, width: int, as_text: bool
) -> dict:
    ranges = repeats.flatten()
    packed_starts = (
        lengths_to_run_ids(repeats.value_lengths().fill_null(0).to_numpy()) << 32
    ) + ranges.field("start").to_numpy()
    starts, ends = merge_spans(
        packed_starts, packed_starts + ranges.field("windows").to_numpy() + width - 1
    )
    span_offsets = np.searchsorted(starts >> 32, np.arange(len(texts) + 1))
    starts, ends = starts % (1 << 32), ends % (1 << 32)

    remainders = []
    for text, (first, last) in zip(texts, pairwise(span_offsets.tolist())):
        parts = [
            text[start:end]
            for start, end in zip(
                [0, *ends[first:last]], [*starts[first:last], len(text)]
            )
        ]
        remainders.append(
            "".join(part.decode(errors="ignore") for part in parts)
            if as_text
            else b"".join(parts)
        )
    return {
        "n_bytes": texts.lengths,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "removed_spans": list_array(span_offsets, struct_array(start=starts, end=ends)),
        "remainder": remainders,
    }


def _with_removal_result(
    documents: DataFrame, search: RepeatSearchConfig, name: str, as_text: bool
) -> DataFrame:
    """Add each text's removal result as the struct column ``name``."""
    doc_id_col = unique_column_name()
    variant_col = unique_column_name()
    repeats_col = unique_column_name()
    repeats_by_text = _collect_ranges_by_text(
        repeated_windows(documents, search), repeats_col
    ).toDF(doc_id_col, variant_col, repeats_col)
    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        F.hash(utf8_bytes()) == F.col(variant_col)
    )
    strip_udf = make_text_udf(
        partial(_strip_repeated_spans, width=search.min_bytes, as_text=as_text),
        f"{_REMOVAL_FIELDS}, remainder {'string' if as_text else 'binary'}",
    )
    joined = documents.join(repeats_by_text, join_condition, "left")
    return joined.withColumn(name, strip_udf(utf8_bytes(), F.col(repeats_col))).drop(
        doc_id_col, variant_col, repeats_col
    )


def find_repeats(
    documents: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Annotate each document with the spans covered by repeated windows and the rest of its ``text``.

    A window is repeated when the same bytes also occur in a document with a smaller ``doc_id``, or earlier in
    the same one. Occurrences may overlap, never cross documents, and are matched against the original input.
    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans``, and the binary ``remainder``.

    Null text is treated as empty, and texts are never truncated. A row with a null id is unchanged and does
    not affect other rows. Duplicate rows count as one document and get the same result. Different texts with
    the same id are ordered by their hash.
    """
    result_col = unique_column_name()
    return with_struct_fields(
        _with_removal_result(documents, search, result_col, as_text=False),
        F.col(result_col),
    ).drop(result_col)


def remove_repeats(
    documents: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from each ``text``, preserving all rows and columns.

    Partially removed characters are dropped entirely so that the text stays valid UTF-8. Nulls stay null.
    """
    result_col = unique_column_name()
    deduped_text = F.when(
        F.col(result_col).n_removed > 0, F.col(result_col).remainder
    ).otherwise(F.col("text"))
    return (
        _with_removal_result(documents, search, result_col, as_text=True)
        .withColumn("text", deduped_text)
        .drop(result_col)
    )
