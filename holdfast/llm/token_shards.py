"""Storage for a corpus as one sequence of token ids, with a wavelet matrix per shard.

Each shard is a single-row, zstd-compressed Parquet file, so it works with Spark's commit protocol and
any supported file system. The row stores whole documents: their ids and lengths, plus the matrix's alphabet,
bit-planes and rank directory. Codes are assigned by frequency, so the upper planes compress well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from holdfast.llm.columns import map_batches, row_batches
from holdfast.llm.copies import number_text_copies
from holdfast.llm.tokens import ENCODING_BATCH_BYTES, Encoder, broadcast_encoder
from holdfast.llm.wavelet import WaveletMatrix

# ``part`` identifies the range partition of documents written by one task.
_SHARD_FIELDS = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet binary, planes binary, directory binary"
)
_MATRIX_FIELDS = ("alphabet", "planes", "directory")
_SHARD_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def locate(self, positions: np.ndarray) -> dict:
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.offsets[doc_indices],
        }


def _shard_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[list[tuple[int, int | None, np.ndarray]]]:
    """Tokenize documents and yield one list of ``(part, doc_id, tokens)`` tuples per shard."""
    shard_docs, n_tokens = [], 0
    for texts, rows in row_batches(batches, ENCODING_BATCH_BYTES):
        ids, offsets = encoder.encode(texts, end_id)
        for document in zip(
            rows["part"].to_pylist(),
            rows["doc_id"].to_pylist(),
            np.split(ids, offsets[1:-1]),
        ):
            shard_docs.append(document)
            n_tokens += len(document[-1])
            if n_tokens >= shard_tokens:
                yield shard_docs
                shard_docs, n_tokens = [], 0
    if shard_docs:
        yield shard_docs


@dataclass(frozen=True)
class TokenShards:
    """A directory of token shards. Positions are zero-based and global across the corpus."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        tokenizer_path: str,
        folder: str,
        end_id: int = 0,
        shard_tokens: int = 2**21,
    ) -> TokenShards:
        """Tokenize each ``text``, append ``end_id``, and write the ids to a new folder in ascending ``doc_id`` order.

        A shard is closed once it reaches ``shard_tokens``; documents are never split across shards. A null
        or empty text is stored as just ``end_id``. All rows are stored: null ids sort last, and ties on id
        are broken by a hash of the text. Other columns are ignored.
        """
        get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            start = 0
            for shard_docs in _shard_documents(
                batches, get_encoder(), end_id, shard_tokens
            ):
                partition_ids, doc_ids, tokens = zip(*shard_docs)
                matrix = WaveletMatrix.build(np.concatenate(tokens))
                row = {
                    "part": partition_ids[0],
                    "start_in_part": start,
                    "n_tokens": matrix.length,
                }
                row |= {"doc_ids": doc_ids, "doc_lengths": [len(ids) for ids in tokens]}
                row |= {
                    name: getattr(matrix, name).tobytes() for name in _MATRIX_FIELDS
                }
                yield {name: [value] for name, value in row.items()}
                start += matrix.length

        sort_keys = [F.asc_nulls_last("doc_id"), F.asc("tie"), F.asc("copy")]
        sorted_df = (
            number_text_copies(documents)
            .withColumn("tie", F.xxhash64("text"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("part", F.spark_partition_id())
        )
        map_batches(sorted_df, build_shards, _SHARD_FIELDS).write.options(
            **_SHARD_WRITE_OPTIONS
        ).parquet(folder)
        return cls(documents.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_shard(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": binary_array(shard.matrix.decode(), 4 * shard.offsets),
            }

        return self._ask(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` and ``n_documents`` for each ``token_id``, using only rank queries."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> dict:
            counts = [
                np.diff(shard.matrix.rank(token, shard.offsets)) for token in unique_ids
            ]
            return {
                "token_id": unique_ids,
                "n_occurrences": [per_doc_counts.sum() for per_doc_counts in counts],
                "n_documents": [
                    np.count_nonzero(per_doc_counts) for per_doc_counts in counts
                ],
            }

        counts_df = self._ask(
            count_tokens, "token_id long, n_occurrences long, n_documents long"
        )
        return counts_df.groupBy("token_id").agg(
            *[F.sum(name).alias(name) for name in counts_df.columns[1:]]
        )

    def find(self, phrase: Sequence[int]) -> DataFrame:
        """Return the ``position``, ``doc_id`` and ``offset`` of each match of a non-empty token id sequence.

        Within each shard, select the occurrences of the phrase's rarest token, then check the surrounding tokens.
        """
        if not phrase:
            raise ValueError("a phrase needs at least one token")

        def search_shard(shard: _Shard) -> dict:
            counts = [shard.matrix.rank(token, shard.offsets[-1:]) for token in phrase]
            rarest_index = int(np.argmin(counts))
            anchors = shard.matrix.select(
                phrase[rarest_index], concat_ranges(0, counts[rarest_index])
            )
            ends = np.searchsorted(shard.offsets, anchors, "right")
            starts = anchors - rarest_index
            starts = starts[
                (starts >= shard.offsets[ends - 1])
                & (starts + len(phrase) <= shard.offsets[ends])
            ]
            for index, token in enumerate(phrase):
                if index != rarest_index:
                    starts = starts[shard.matrix.access(starts + index) == token]
            return shard.locate(starts)

        return self._ask(search_shard, "position long, doc_id long, offset long")

    def access(self, positions: Sequence[int]) -> DataFrame:
        """Return ``doc_id``, ``offset`` and ``token_id`` per valid ``position``, reading only the partitions needed."""
        targets = np.unique(np.array(positions, np.int64))

        def look_up_tokens(shard: _Shard) -> dict:
            offsets = (
                targets[
                    (targets >= shard.start)
                    & (targets < shard.start + shard.matrix.length)
                ]
                - shard.start
            )
            return shard.locate(offsets) | {"token_id": shard.matrix.access(offsets)}

        partition_ids = np.unique(
            np.searchsorted(self._part_starts.value, targets, "right") - 1
        ).tolist()
        shards_df = self._rows.filter(F.col("part").isin(partition_ids))
        return self._ask(
            look_up_tokens,
            "position long, doc_id long, offset long, token_id long",
            shards_df,
        )

    @cached_property
    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_FIELDS).parquet(self.folder)

    @cached_property
    def _part_starts(self) -> Broadcast:
        """Broadcast of each partition's start position, with one entry per write task."""
        token_counts = dict(self._rows.groupBy("part").sum("n_tokens").collect())
        lengths = np.array(
            [
                token_counts.get(part, 0)
                for part in range(max(token_counts, default=0) + 1)
            ]
        )
        return self.spark.sparkContext.broadcast(lengths_to_offsets(lengths))

    def _ask(
        self,
        query_fn: Callable[[_Shard], dict],
        schema: str,
        shards_df: DataFrame | None = None,
    ) -> DataFrame:
        part_starts = self._part_starts

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                start = (
                    int(part_starts.value[row["part"].as_py()])
                    + row["start_in_part"].as_py()
                )
                buffers = [row[name].as_buffer() for name in _MATRIX_FIELDS]
                matrix = WaveletMatrix.from_buffers(row["n_tokens"].as_py(), *buffers)
                offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
                yield query_fn(_Shard(start, row["doc_ids"].values, offsets, matrix))

        return map_batches(
            self._rows if shards_df is None else shards_df, query_shards, schema
        )
