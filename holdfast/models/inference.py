"""Apply models to a feature table, one Arrow batch at a time and without a shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from holdfast.functions.arrays import lookup_by_index
from holdfast.functions.feature_names import origin_of, origins_of
from holdfast.functions.time import to_micros
from holdfast.models.shapley import Explainer, expected_margin
from holdfast.models.shipping import once_per_worker
from holdfast.models.trees import TreeEnsemble
from holdfast.operators.folds import DateRange
from holdfast.operators.packed import FeatureReader, resolve_feature_source

_TRANSPOSE_CHUNK_ROWS = 256


class Model(Protocol):
    """A model that predicts log-odds from a (features, rows) matrix."""

    feature_names: Sequence[str]

    def margins(self, values: np.ndarray) -> np.ndarray: ...


def margin_to_score(margin_col: str) -> Column:
    """Convert a margin to a score between 0 and 1 using the sigmoid function."""
    return F.expr(f"1 / (1 + exp(-{margin_col}))")


def select_model_input(
    df: DataFrame, exprs: Sequence[str], features: Sequence[str]
) -> tuple[DataFrame, FeatureReader]:
    """Select the SQL ``exprs``, then the named features as one column. Also return a reader for that column."""
    features_col, read = resolve_feature_source(df, features)
    return df.select(*map(F.expr, exprs), features_col), read


def to_feature_matrix(row_matrix: np.ndarray) -> np.ndarray:
    """Transpose a (rows, features) matrix to (features, rows), with NaN for null and infinite values."""
    values = row_matrix.T.copy()
    values[np.isinf(values)] = np.nan
    return values


def _to_feature_submatrix(
    row_matrix: np.ndarray, rows: np.ndarray, columns: Sequence[int]
) -> np.ndarray:
    """Like :func:`to_feature_matrix` for selected rows and columns, transposing in chunks that fit in the CPU cache."""
    values = np.empty((len(columns), len(rows)))
    column_indexer = (
        slice(None)
        if list(columns) == list(range(row_matrix.shape[1]))
        else np.array(columns, int)
    )
    for start in range(0, len(rows), _TRANSPOSE_CHUNK_ROWS):
        chunk = row_matrix.take(rows[start : start + _TRANSPOSE_CHUNK_ROWS], axis=0)
        chunk[np.isinf(chunk)] = np.nan
        values[:, start : start + _TRANSPOSE_CHUNK_ROWS] = chunk.T[column_indexer]
    return values


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per column, replacing NaN with null."""
    offsets = np.arange(matrix.shape[1] + 1, dtype=np.int32) * matrix.shape[0]
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.T.ravel(), from_pandas=True)
    )


def _select_schema(df: DataFrame, keep: Sequence[str]) -> StructType:
    return StructType([df.schema[name] for name in keep])


def with_margins(
    df: DataFrame,
    models: Sequence[Model],
    keep: Sequence[str],
    periods: Sequence[DateRange] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns and a ``margins`` array with one entry per model, computed in a single pass.

    With ``periods``, each model only scores the rows in its own period and its margin is null elsewhere.
    """
    features = list(
        dict.fromkeys(name for model in models for name in model.feature_names)
    )
    # A model used for several periods scores them all in one call.
    spans_by_model = defaultdict(dict)
    for index, model in enumerate(models):
        span = (
            (to_micros(periods[index].start), to_micros(periods[index].end))
            if periods
            else (0, 0)
        )
        spans_by_model[id(model)][index] = span
    # Models that read the same rows and columns share one input matrix.
    models_by_input = defaultdict(list)
    for spans in spans_by_model.values():
        columns = tuple(map(features.index, models[min(spans)].feature_names))
        models_by_input[tuple(spans.values()), columns].append(list(spans))

    timestamp_expr = "unix_micros(t0) AS moment" if periods else "0L AS moment"
    input_df, read = select_model_input(df, [*keep, timestamp_expr], features)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough, timestamps, packed_features = batch.columns
            t0, row_matrix = timestamps.to_numpy(), read(packed_features)
            margins = np.full((len(models), batch.num_rows), np.nan)
            for (spans, columns), index_groups in models_by_input.items():
                in_period = np.array(
                    [(start <= t0) & (t0 <= end) for start, end in spans]
                )
                rows = np.flatnonzero(in_period.any(axis=0))
                inputs = _to_feature_submatrix(row_matrix, rows, columns)
                for indices in index_groups:
                    model_margins = models[indices[0]].margins(inputs)
                    margins[np.ix_(indices, rows)] = np.where(
                        in_period.take(rows, axis=1), model_margins, np.nan
                    )
            yield pa.record_batch(
                [*passthrough, _matrix_to_list_array(margins)], [*keep, "margins"]
            )

    schema = _select_schema(df, keep).add("margins", ArrayType(DoubleType()))
    return input_df.mapInArrow(score_batches, schema)


def predict(df: DataFrame, model: Model, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns with the model's ``margin`` and ``score``."""
    scored_df = with_margins(df, [model], keep).selectExpr(
        *keep, "margins[0] AS margin"
    )
    return scored_df.withColumn("score", margin_to_score("margin"))


def explode_model_scores(scored_df: DataFrame) -> DataFrame:
    """Explode ``margins`` into one row per non-null entry, with the model's ``index`` and ``score``."""
    return (
        scored_df.selectExpr(
            "* EXCEPT (margins)", "posexplode(margins) AS (index, score)"
        )
        .where("score IS NOT NULL")
        .withColumn("score", margin_to_score("score"))
    )


def _explain(
    df: DataFrame, ensemble: TreeEnsemble, keep: Sequence[str], groups: Sequence[int]
) -> DataFrame:
    explainer = once_per_worker(
        df.sparkSession.sparkContext, partial(Explainer, ensemble, groups)
    )
    input_df, read = select_model_input(df, keep, ensemble.feature_names)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough, packed_features = batch.columns
            values = to_feature_matrix(read(packed_features))
            outputs = [
                pa.array(explainer().ensemble.margins(values)),
                _matrix_to_list_array(explainer().contributions(values)),
            ]
            yield pa.record_batch(
                [*passthrough, *outputs], [*keep, "margin", "contributions"]
            )

    schema = (
        _select_schema(df, keep)
        .add("margin", DoubleType())
        .add("contributions", ArrayType(DoubleType()))
    )
    return input_df.mapInArrow(explain_batches, schema).withColumn(
        "score", margin_to_score("margin")
    )


def explain_by_origin(
    df: DataFrame, ensemble: TreeEnsemble, keep: Sequence[str]
) -> DataFrame:
    """Return the :func:`predict` output plus a ``contributions`` array, one entry per origin in ascending order."""
    origins = origins_of(ensemble.feature_names)
    groups = [origins.index(origin_of(name)) for name in ensemble.feature_names]
    return _explain(df, ensemble, keep, groups)


def explain_by_feature(
    df: DataFrame, ensemble: TreeEnsemble, keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and ``feature``. The contributions plus ``bias`` sum to the margin."""
    explained_df = _explain(df, ensemble, keep, range(len(ensemble.feature_names)))
    return explained_df.selectExpr(
        *keep, "posexplode(contributions) AS (index, contribution)"
    ).select(
        *keep,
        lookup_by_index(ensemble.feature_names).alias("feature"),
        "contribution",
        F.lit(expected_margin(ensemble)).alias("bias"),
    )
