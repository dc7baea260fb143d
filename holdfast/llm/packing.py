"""Pack documents into training sequences with the sum-of-squares bin packing algorithm.

Let ``N(g)`` be the number of open sequences with room for exactly ``g`` more tokens. Each piece is placed
to minimise the sum of all ``N(g)`` squared (Csirik et al., 2006). This keeps a few gaps of every size
available, so most later pieces find an exact fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import binary_array, lengths_to_run_ids, concat_ranges
from holdfast.llm.columns import map_batches, map_texts
from holdfast.llm.copies import number_text_copies
from holdfast.llm.texts import TextBatch
from holdfast.llm.tokens import ENCODING_BATCH_BYTES, broadcast_encoder
from holdfast.session import get_shuffle_partitions

_PIECE_FIELDS = "doc_id long, piece int, start long, length long"
_GROUPS_PER_PARTITION = 4
_PIECES_PER_STEP = 512


def place_pieces(
    lengths: np.ndarray, capacity: int, opens_freely: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence and offset by the sum-of-squares rule, in input order. Ties go to the smallest gap.

    Args:
        opens_freely: Whether a new sequence may be opened even when the piece fits an existing one.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    placements = np.zeros((len(lengths), 2), np.int64)
    num_sequences = 0
    for piece_idx, length in enumerate(lengths.tolist()):
        remainders = gap_counts[length:].nonzero()[0]
        cost_deltas = 2 * (
            gap_counts[remainders] - gap_counts[length:][remainders] + 1
        ) - (remainders == 0)
        new_sequence_delta = 2 * gap_counts[capacity - length] + 1
        if len(remainders) and not (
            opens_freely and new_sequence_delta < cost_deltas.min()
        ):
            gap = length + int(remainders[cost_deltas.argmin()])
            sequence = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            sequence = num_sequences
            num_sequences = num_sequences + 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence)
            gap_counts[gap - length] += 1
        placements[piece_idx] = sequence, capacity - gap
    return placements[:, 0], placements[:, 1]


def _choose_best_packing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack longest-first and in input order, and return the result with fewer sequences.

    The random input order works best for similar lengths, and longest-first for varied ones.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    sequences, offsets = place_pieces(
        lengths[longest_first], capacity, opens_freely=False
    )
    inverse_order = np.argsort(longest_first)
    packings = [
        (sequences[inverse_order], offsets[inverse_order]),
        place_pieces(lengths, capacity, opens_freely=True),
    ]
    return min(packings, key=lambda packing: packing[0].max())


def _sets_to_pack(
    batches: Iterator[pa.RecordBatch], capacity: int, most: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield sets of pieces to pack together, emitting full pieces immediately and buffering about ``most`` others."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), _PIECES_PER_STEP):
            chunk = batch.slice(start, _PIECES_PER_STEP)
            is_full = chunk["length"].to_numpy() == capacity
            yield [chunk.filter(is_full)]
            buffer.append(chunk.filter(~is_full))
            if sum(map(len, buffer)) >= most:
                yield buffer
                buffer = []
    yield buffer


def _pack_group(
    batches: Iterator[pa.RecordBatch], capacity: int, most: int
) -> Iterator[dict]:
    num_sequences = 0
    for chunks in _sets_to_pack(batches, capacity, most):
        if not any(map(len, chunks)):
            continue
        sequences, offsets = _choose_best_packing(
            np.concatenate([chunk["length"] for chunk in chunks]), capacity
        )
        split_indices = np.cumsum([len(chunk) for chunk in chunks])
        for chunk, sequence, offset in zip(
            chunks, np.split(sequences, split_indices), np.split(offsets, split_indices)
        ):
            placements = {
                "sequence_id": (chunk["group"].to_numpy() << 32)
                + num_sequences
                + sequence,
                "offset": offset,
            }
            yield dict(zip(chunk.column_names, chunk.columns)) | placements
        num_sequences += int(sequences.max()) + 1


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split only the documents that exceed ``capacity`` tokens.

    Each piece has its ``doc_id``, its index ``piece``, the ``start`` and ``length`` of its tokens in the
    document, and the token ``ids`` as little-endian 32-bit integers. ``copy`` numbers duplicate rows from 1.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(texts: TextBatch, rows: pa.RecordBatch) -> dict:
        token_ids, offsets = get_encoder().encode(texts, eos_token_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        row_indices = lengths_to_run_ids(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        bounds = np.append(
            offsets[row_indices] + piece_indices * capacity, len(token_ids)
        )
        return {
            "doc_id": rows["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(bounds),
            "ids": binary_array(token_ids.astype("<u4", copy=False), 4 * bounds),
            "copy": rows["copy"].take(row_indices),
        }

    return map_texts(
        number_text_copies(documents),
        tokenize_and_split,
        f"{_PIECE_FIELDS}, ids binary, copy long",
        ENCODING_BATCH_BYTES,
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    group_documents: int = 8192,
    with_ids: bool = True,
) -> DataFrame:
    """Return the pieces from ``split_into_pieces``, each with a ``sequence_id`` and a contiguous ``offset`` within it.

    Pieces are hash-partitioned into groups of about ``group_documents`` documents, which are packed independently.
    Each group reflects the corpus's length distribution regardless of source, and packing is deterministic. The
    group count is capped based on the session's shuffle partitions; larger groups are packed in bounded batches.
    If ``with_ids`` is false, token ids are replaced by ``ids_crc32`` before the shuffle; the packing is unchanged.

    A null or empty text produces one piece containing only ``eos_token_id``. Every row is packed, including those
    with a null or duplicate ``doc_id``. Other columns are ignored.
    """
    max_groups = _GROUPS_PER_PARTITION * get_shuffle_partitions(documents.sparkSession)
    num_groups = max(1, min(ceil(documents.count() / group_documents), max_groups))
    payload_field, unused_column = (
        ("ids binary", "ids_crc32") if with_ids else ("ids_crc32 long", "ids")
    )
    pieces_df = (
        split_into_pieces(documents, tokenizer_path, capacity, eos_token_id)
        .withColumn("ids_crc32", F.crc32("ids"))
        .withColumn("draw", F.xxhash64("doc_id", "copy", "piece", "ids_crc32"))
        .withColumn("group", F.pmod("draw", F.lit(num_groups)))
        .drop(unused_column)
        .repartitionById(num_groups, F.col("group").cast("int"))
        .sortWithinPartitions("draw")
    )
    pack_partition = partial(_pack_group, capacity=capacity, most=2 * group_documents)
    return map_batches(
        pieces_df,
        pack_partition,
        f"{_PIECE_FIELDS}, {payload_field}, sequence_id long, offset long",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids``, and the ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
