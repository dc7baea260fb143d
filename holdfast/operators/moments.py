"""Counts, means and sums of squared deviations for many features, without exploding to one row per value."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.packed import FeatureReader, resolve_feature_source, is_null

# Pickle this module by value so that workers do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = "index int, label double, n bigint, total double, mean double, squares double, example double"
_FEATURE_WINDOW = "OVER (PARTITION BY index)"


class _Moments(NamedTuple):
    n: np.ndarray
    total: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    example: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, compress: bool) -> _Moments:
        valid_mask = ~is_null(values)
        if compress:
            values = np.where(np.isfinite(values), values, 0.0)
            valid_mask = np.ones_like(valid_mask)
        first_valid_idx = valid_mask.argmax(axis=0), np.arange(values.shape[1])
        n = valid_mask.sum(axis=0)
        example = values[first_valid_idx]
        values = (
            np.copysign(np.log1p(np.abs(values)), values)
            if compress
            else np.where(valid_mask, values, 0.0)
        )
        total = values.sum(axis=0)
        origin = values[first_valid_idx]
        # Shift by an observed value so that a constant feature has exactly zero variance, with no rounding error.
        values -= origin
        values *= valid_mask
        shifted_mean = values.sum(axis=0) / np.maximum(n, 1)
        values -= shifted_mean
        values *= valid_mask
        return cls(
            n,
            total,
            origin + shifted_mean,
            np.einsum("ij,ij->j", values, values),
            example,
        )

    def merged(self, other: _Moments) -> _Moments:
        weight = other.n / np.maximum(self.n + other.n, 1)
        delta = other.mean - self.mean
        return _Moments(
            self.n + other.n,
            self.total + other.total,
            self.mean + delta * weight,
            self.squares + other.squares + self.n * weight * delta * delta,
            np.where(self.n > 0, self.example, other.example),
        )


def _measure(
    read: FeatureReader, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    by_label: dict[float | None, _Moments] = {}
    for batch in batches:
        values = read(batch["features"])
        labels = batch["label"].dictionary_encode(null_encoding="encode")
        for code, label in enumerate(labels.dictionary.to_pylist()):
            with np.errstate(all="ignore"):
                moments = _Moments.of(
                    values[labels.indices.to_numpy() == code], compress
                )
                by_label[label] = (
                    by_label[label].merged(moments) if label in by_label else moments
                )
    for label, moments in by_label.items():
        keys = [
            np.arange(len(moments.n), dtype=np.int32),
            pa.array([label] * len(moments.n), pa.float64()),
        ]
        yield pa.record_batch([*keys, *moments], ["index", "label", *moments._fields])


def partial_moments(
    frame: DataFrame, features: Sequence[str], label: Column, compress: bool = False
) -> DataFrame:
    """Compute partial moments of non-null values, with one row per task, feature ``index`` and class ``label``.

    ``n``, ``total`` and ``squares`` are additive across a feature's rows. ``squares`` is the sum of squared deviations
    from ``centre``, the feature's global mean, and ``example`` is a sample value. With ``compress``, null and
    non-finite values are replaced with 0, and a signed ``log1p`` is applied to all values except ``example``.
    """
    features_col, read = resolve_feature_source(frame, features)
    shifted_mean_expr = f"try_divide(sum(n * (mean - origin)) {_FEATURE_WINDOW}, sum(n) {_FEATURE_WINDOW})"
    return (
        frame.select(label.cast("double").alias("label"), features_col)
        .mapInArrow(partial(_measure, read, compress), _SCHEMA)
        .withColumn("origin", F.expr(f"max_by(mean, n) {_FEATURE_WINDOW}"))
        .withColumn("centre", F.expr(f"origin + {shifted_mean_expr}"))
        .withColumn(
            "squares", F.expr("squares + n * (mean - centre) * (mean - centre)")
        )
        .drop("mean", "origin")
    )
