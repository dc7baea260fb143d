"""Feature tables that pack all of a row's features into one binary value.

Spark converts rows to and from Arrow one value at a time, which for a wide table costs far more than
the model itself. The ``PACKED`` column stores little-endian doubles instead, with feature names in its metadata.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from holdfast.functions.arrays import feature_array

# Pickle this module by value so that workers do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED = "packed_features"

# Null is encoded as a NaN payload that arithmetic on numbers never produces.
_NULL_BITS = 0x7FF8_0000_0000_0001
NULL = np.int64(_NULL_BITS).view(np.float64)

# Converts an Arrow column to a (rows, features) matrix, which may be read-only.
FeatureReader = Callable[[pa.Array], np.ndarray]


def is_null(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that match the ``NULL`` sentinel."""
    return values.view(np.int64) == _NULL_BITS


def packed_field(features: Sequence[str]) -> StructField:
    """Return the schema field for the packed column, with the feature names in its metadata."""
    return StructField(PACKED, BinaryType(), metadata={"features": list(features)})


def pack_features(features: Sequence[np.ndarray]) -> pa.Array:
    """Pack per-feature arrays into one binary value per row."""
    matrix = np.array(features, "<f8").T.copy()
    offsets = (
        np.arange(len(matrix) + 1, dtype=np.int64) * matrix.itemsize * len(features)
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix)]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )


def _matrix_from_bytes(
    width: int, columns: Sequence[int], packed: pa.Array
) -> np.ndarray:
    _, offsets, data = (packed := packed.cast(pa.binary())).buffers()
    start = (
        np.frombuffer(offsets, np.int32, packed.offset + 1)[-1] if len(packed) else 0
    )
    values = np.frombuffer(data or b"", "<f8", len(packed) * width, start).reshape(
        len(packed), width
    )
    return (
        values
        if columns == list(range(width))
        else values.take(np.array(columns, int), axis=1)
    )


def _matrix_from_lists(width: int, lists: pa.ListArray) -> np.ndarray:
    flattened = lists.flatten()
    values = flattened.to_numpy(zero_copy_only=False)
    if flattened.null_count:
        values[flattened.is_null().to_numpy(zero_copy_only=False)] = NULL
    return values.reshape(len(lists), width)


def resolve_feature_source(
    frame: DataFrame, features: Sequence[str]
) -> tuple[Column, FeatureReader]:
    """Return the ``features`` column to send to workers and its reader, for a packed or unpacked table.

    Raises:
        ValueError: if any requested feature is missing from the table.
    """
    available = (
        frame.schema[PACKED].metadata["features"]
        if PACKED in frame.columns
        else frame.columns
    )
    missing = sorted(set(features) - set(available))
    if missing:
        raise ValueError(f"features missing for the model: {', '.join(missing)}")
    if PACKED in frame.columns:
        return F.col(PACKED).alias("features"), partial(
            _matrix_from_bytes, len(available), list(map(available.index, features))
        )
    return feature_array(features).alias("features"), partial(
        _matrix_from_lists, len(features)
    )


def unpack_features(
    frame: DataFrame, keep: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and one column per requested feature, unpacking if necessary."""
    if PACKED not in frame.columns:
        return frame.select(*keep, *features)
    features_col, read = resolve_feature_source(frame, features)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough, packed = batch.columns
            columns = [
                pa.array(values, mask=is_null(values))
                for values in read(packed).T.copy()
            ]
            yield pa.record_batch([*passthrough, *columns], [*keep, *features])

    fields = [
        *[frame.schema[name] for name in keep],
        *[StructField(name, DoubleType()) for name in features],
    ]
    return frame.select(*keep, features_col).mapInArrow(unpack, StructType(fields))
