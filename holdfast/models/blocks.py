"""Cache the training set as numeric blocks for iterative solvers.

This is the only place that converts a DataFrame to an RDD. A fit makes up to hundreds of passes that each
sum a few arrays per partition, and planning a new query for every pass would cost more than the pass itself.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from holdfast.models.inference import to_feature_matrix, select_model_input
from holdfast.operators.packed import FeatureReader

T = TypeVar("T")

# Boosting relies on a block having fewer than 2**15 rows, so that its sums fit in 32 bits.
BLOCK_ROWS = 30_000

_MIN_PARTITION_ROWS = 4_000
_MAX_PARTITION_ROWS = 1_000_000
_MERGE_FAN_IN = 32
_COPY_CHUNK_ROWS = 1_000


class Block:
    """Up to ``BLOCK_ROWS`` training rows sorted by time, with each feature's ``values`` dictionary-encoded.

    Window features have low cardinality, so dictionary encoding stores them losslessly in a fraction of the
    space. It also lets solvers apply element-wise transforms once per distinct value instead of once per row.

    Attributes:
        distinct: per feature, the dictionary of distinct values.
        places: per feature, each row's index into that dictionary.
    """

    def __init__(
        self, t0: np.ndarray, y: np.ndarray, values: Iterable[np.ndarray]
    ) -> None:
        self.t0, self.y = t0, y
        self.distinct: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        for feature in values:
            encoded = pa.array(
                np.ascontiguousarray(feature, np.float64).view(np.int64)
            ).dictionary_encode()
            self.distinct.append(encoded.dictionary.to_numpy().view(np.float64))
            self.places.append(
                encoded.indices.to_numpy().astype(
                    np.min_scalar_type(len(encoded.dictionary))
                )
            )

    @classmethod
    def loads(cls, data: bytes) -> Block:
        block = cls.__new__(cls)
        vars(block).update(pickle.loads(data))
        return block

    def dumps(self) -> bytes:
        """Serialize only the arrays, so they can be loaded on a worker that cannot import this class."""
        return pickle.dumps(vars(self), pickle.HIGHEST_PROTOCOL)

    def feature(self, column: int, num_rows: int) -> np.ndarray:
        """Decode one feature's values for the first ``num_rows`` rows."""
        return self.distinct[column].take(self.places[column][:num_rows])

    def matrix(
        self, dictionaries: Sequence[np.ndarray], columns: Iterable[int], rows: slice
    ) -> np.ndarray:
        """Decode a (features, rows) matrix using ``dictionaries``, each column's transformed ``distinct`` values."""
        dtype = np.result_type(np.uint8, *{values.dtype for values in dictionaries})
        matrix = np.empty((len(dictionaries), len(self.y[rows])), dtype)
        for feature, values, column in zip(matrix, dictionaries, columns):
            values.astype(dtype, copy=False).take(
                self.places[column][rows], out=feature, mode="clip"
            )
        return matrix


class TrainingSubset(NamedTuple):
    """The data available to one fit: selected columns of the rows up to a cutoff time, with exact counts."""

    until_micros: int
    rows: int
    positives: int
    columns: tuple[int, ...]
    feature_names: tuple[str, ...]

    @property
    def base_margin(self) -> float:
        """The log-odds of the positive class."""
        return math.log(self.positives / (self.rows - self.positives))

    def rows_in(self, t0: np.ndarray) -> int:
        """Count the leading rows at or before the cutoff. ``t0`` must be sorted in ascending order."""
        return int(np.searchsorted(t0, self.until_micros, side="right"))


def _pack_blocks(
    read: FeatureReader, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block as one binary value, so converting to an RDD does not create a Python object per row.

    Batches of any size are copied into one buffer as they arrive, so a block's raw values are only in memory once.
    """
    t0 = np.empty(BLOCK_ROWS, np.int64)
    y = np.empty(BLOCK_ROWS, np.int8)
    values = np.empty((width, BLOCK_ROWS))
    num_buffered = 0

    def serialize_buffer() -> pa.RecordBatch:
        order = np.argsort(t0[:num_buffered], kind="stable")
        block = Block(t0[order], y[order], (feature.take(order) for feature in values))
        return pa.record_batch([[block.dumps()]], ["block"])

    for batch in batches:
        while batch.num_rows:
            chunk = batch.slice(0, min(_COPY_CHUNK_ROWS, BLOCK_ROWS - num_buffered))
            rows = slice(num_buffered, num_buffered + chunk.num_rows)
            t0[rows], y[rows] = chunk["t0"].to_numpy(), chunk["y"].to_numpy()
            values[:, rows] = to_feature_matrix(read(chunk["features"]))
            batch, num_buffered = batch.slice(chunk.num_rows), rows.stop
            if num_buffered == BLOCK_ROWS:
                yield serialize_buffer()
                num_buffered = 0
    if num_buffered:
        yield serialize_buffer()


def _choose_num_partitions(num_rows: int, num_cores: int) -> int:
    """Use the fewest full task waves the partition size limits allow, as each task adds overhead to every pass."""
    return min(
        math.ceil(num_rows / _MIN_PARTITION_ROWS),
        num_cores * math.ceil(num_rows / (num_cores * _MAX_PARTITION_ROWS)),
    )


def cache_blocks(
    training_df: DataFrame, features: Sequence[str], num_rows: int
) -> RDD[Block]:
    """Persist about ``num_rows`` training rows as blocks on executor disks. The caller must unpersist them.

    When caching a partition in memory, Spark only estimates its size once every several records. With records
    as large as blocks, a few tasks would exhaust the heap between estimates.
    """
    input_df, read = select_model_input(
        training_df, ["unix_micros(t0) AS t0", "tinyint(y) AS y"], features
    )
    return (
        input_df.coalesce(
            _choose_num_partitions(
                num_rows, training_df.sparkSession.sparkContext.defaultParallelism
            )
        )
        .mapInArrow(partial(_pack_blocks, read, len(features)), "block binary")
        .rdd.map(lambda row: Block.loads(row.block))
        .persist(StorageLevel.DISK_ONLY)
    )


def aggregate(
    blocks: RDD, map_func: Callable[..., T], merge_func: Callable[[T, T], T]
) -> T:
    """Map every block and tree-reduce the results, so that neither the driver nor any task receives too many."""
    return tree_reduce(blocks.map(map_func), merge_func)


def tree_reduce(results: RDD[T], merge_func: Callable[[T, T], T]) -> T:
    """Run ``treeReduce`` with enough depth to keep the fan-in small."""
    return results.treeReduce(
        merge_func,
        max(1, math.ceil(math.log(results.getNumPartitions(), _MERGE_FAN_IN))),
    )


def merge_each(ours: Sequence, theirs: Sequence) -> list:
    """Merge two equal-length lists element-wise using each element's ``merged`` method."""
    return [left.merged(right) for left, right in zip(ours, theirs)]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities, clipping to avoid overflow."""
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))
