"""Feature drift between a model's training data and the accounts being scored.

The distance is the two-sample Kolmogorov-Smirnov statistic: the maximum gap between two empirical CDFs.
It is exact, but only a few values need sorting. The first pass counts both datasets in narrow bins, which
gives the gap at each bin's upper edge and an upper bound on the gap inside it. The second pass sorts only
the bins whose upper bound exceeds the maximum gap found so far, splitting very large bins into slices.

To treat values within a tolerance as equal, each scoring value becomes a narrow interval from ``opens``
(just below it) to ``closes`` (just above it). A gap only counts if it holds for any position in that interval.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.features import feature_cells
from holdfast.operators.joins import join_dimension
from holdfast.operators.ordering import running_totals
from holdfast.operators.packed import FeatureReader, resolve_feature_source
from holdfast.scratch import materialize
from holdfast.session import create_small_dataframe

# Pickle this module by value so that workers do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE = 1e-9

# Bins have equal width on a log scale. No finite double has a logarithm above 710, which bounds the bin count.
_BINS_PER_UNIT = 256
_BINS_PER_FEATURE = 2 * 711 * _BINS_PER_UNIT
_KINDS = ("trained", "opened", "closed")
_VALUE_COUNTS_SCHEMA = "index int, value double, copies bigint"


def _unpivot_finite_values(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return feature_cells(rows, [], features).filter("abs(value) < double('infinity')")


def _count_batch_values(
    read: FeatureReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        values = read(batch["features"]).T.copy()
        values.sort()
        is_run_start = np.ones(values.shape, bool)
        is_run_start[:, 1:] = values[:, 1:] != values[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        columns = [
            (run_starts // len(batch)).astype(np.int32),
            values.take(run_starts),
            np.diff(run_starts, append=values.size),
        ]
        yield pa.record_batch(columns, ["index", "value", "copies"]).filter(
            np.isfinite(columns[1])
        )


def _count_finite_values(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each finite value per feature and batch as ``copies``. Window features have low cardinality."""
    source, read = resolve_feature_source(rows, features)
    return rows.select(source).mapInArrow(
        partial(_count_batch_values, read), _VALUE_COUNTS_SCHEMA
    )


def _build_cdf_steps(
    training_counts: DataFrame, scoring_intervals: DataFrame
) -> DataFrame:
    """Return each ``value`` at which a cumulative count increases, with its feature ``index``, ``kind`` and ``bin``."""
    endpoints = scoring_intervals.selectExpr(
        "index", "stack(2, opens, 1, closes, 2) AS (value, kind)", "1L AS copies"
    )
    bin_offset = f"bigint(rint(signum(value) * log1p(abs(value)) * {_BINS_PER_UNIT}))"
    steps = training_counts.selectExpr("index", "value", "0 AS kind", "copies").union(
        endpoints
    )
    return steps.selectExpr("*", f"{_BINS_PER_FEATURE}L * index + {bin_offset} AS bin")


def _counts() -> list[Column]:
    return [
        F.expr(f"sum(if(kind = {kind_index}, copies, 0)) AS {kind}")
        for kind_index, kind in enumerate(_KINDS)
    ]


def _cdf_gap(upper_suffix: str, lower_suffix: str) -> Column:
    """Return the larger one-sided CDF gap between the ``<kind>_<upper_suffix>`` and ``<kind>_<lower_suffix>`` counts."""
    return F.greatest(
        F.expr(
            f"try_divide(trained_{upper_suffix}, training_n) - try_divide(opened_{lower_suffix}, scoring_n)"
        ),
        F.expr(
            f"try_divide(closed_{upper_suffix}, scoring_n) - try_divide(trained_{lower_suffix}, training_n)"
        ),
    )


def _bins(steps: DataFrame) -> DataFrame:
    """Compute each bin's preceding counts (``<kind>_before``), gap upper bound (``ceiling``) and feature statistics."""
    training_value = F.when(F.col("kind") == 0, F.col("value"))
    total = F.sum(training_value * F.col("copies"))
    feature_window = Window.partitionBy("index")
    cumulative_counts = {
        f"{kind}_through": F.sum(kind).over(feature_window.orderBy("bin"))
        for kind in _KINDS
    }
    feature_aggs = {
        "training_n": F.sum("trained"),
        "scoring_n": F.sum("opened"),
        "total": F.sum("total"),
        "lowest": F.min("lowest"),
        "highest": F.max("highest"),
    }
    return (
        steps.groupBy("index", "bin")
        .agg(
            *_counts(),
            total.alias("total"),
            F.min(training_value).alias("lowest"),
            F.max(training_value).alias("highest"),
        )
        .withColumns(
            cumulative_counts
            | {name: agg.over(feature_window) for name, agg in feature_aggs.items()}
        )
        .withColumns(
            {
                f"{kind}_before": F.col(f"{kind}_through") - F.col(kind)
                for kind in _KINDS
            }
        )
        .withColumn("ceiling", _cdf_gap("through", "before"))
        .withColumn(
            "widest_at_ends", F.max(_cdf_gap("through", "through")).over(feature_window)
        )
    )


def _max_gap_within_bins(steps: DataFrame, bins: DataFrame) -> DataFrame:
    """Compute each feature's maximum CDF gap within the bins whose upper bound exceeds the gap at every bin edge."""
    count_columns = ["training_n", "scoring_n", *[f"{kind}_before" for kind in _KINDS]]
    candidate_bins = materialize(
        bins.filter("ceiling > widest_at_ends").select("bin", "index", *count_columns)
    )
    candidate_steps = join_dimension(
        steps.drop("index"), candidate_bins.select("bin"), "bin", "left_semi"
    )
    value_counts = materialize(candidate_steps.groupBy("bin", "value").agg(*_counts()))
    cumulative_counts = running_totals(
        value_counts, ["bin"], "value", {kind: F.col(kind) for kind in _KINDS}
    )
    return (
        join_dimension(cumulative_counts, candidate_bins, "bin", "inner")
        .withColumns(
            {f"{kind}_here": F.col(f"{kind}_before") + F.col(kind) for kind in _KINDS}
        )
        .groupBy("index")
        .agg(F.max(_cdf_gap("here", "here")).alias("widest_inside"))
    )


def feature_drift(
    training: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each dataset's count and mean, the KS ``distance`` (0 to 1) and ``out_of_range`` per ``feature``.

    ``out_of_range`` counts the scoring values outside the training range. Both it and the distance treat values
    within ``TOLERANCE`` (relative for magnitudes above 1) as equal, and are null when either dataset has no values.
    Missing and infinite values are ignored. Both inputs are scanned twice, so they should be materialized.
    """
    tolerance_sql = f"{TOLERANCE}D * greatest(abs(value), 1D)"
    endpoint_exprs = [
        f"value - {tolerance_sql} AS opens",
        f"value + {tolerance_sql} AS closes",
    ]
    intervals = _unpivot_finite_values(scoring, features).selectExpr(
        "*", *endpoint_exprs
    )
    steps = _build_cdf_steps(_count_finite_values(training, features), intervals)
    bins = materialize(_bins(steps))

    stat_exprs = [
        "training_n",
        "try_divide(total, training_n) AS training_mean",
        "lowest",
        "highest",
        "widest_at_ends",
    ]
    training_stats = bins.selectExpr("index", *stat_exprs).distinct()
    # One row per feature, so the broadcast does not grow with the data.
    scoring_stats = (
        intervals.join(F.broadcast(training_stats), "index")
        .groupBy("index")
        .agg(
            F.expr("count(*) AS scoring_n"),
            F.expr("avg(value) AS scoring_mean"),
            F.expr("sum(bigint(closes < lowest OR opens > highest)) AS out_of_range"),
        )
    )
    feature_rows = [
        {"index": index, "feature": name} for index, name in enumerate(features)
    ]
    return (
        create_small_dataframe(
            training.sparkSession, feature_rows, "index int, feature string"
        )
        .join(training_stats, "index", "left")
        .join(scoring_stats, "index", "left")
        .join(_max_gap_within_bins(steps, bins), "index", "left")
        .selectExpr(
            "feature",
            "coalesce(training_n, 0) AS training_n",
            "coalesce(scoring_n, 0) AS scoring_n",
            "training_mean",
            "scoring_mean",
            "greatest(widest_at_ends, widest_inside) AS distance",
            "out_of_range",
        )
    )
