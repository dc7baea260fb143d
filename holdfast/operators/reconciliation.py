"""Reconcile a training set against values recomputed from the journal, independently of the feature logic.

Features are computed as differences of running totals. Reconciliation takes the opposite approach: it fans out
each day's events to every observation date whose window covers that day, then aggregates them per date.

The fan-out greatly increases the row count, so it runs after the only shuffle. Each account's daily aggregates and
training rows are co-located in one task, which processes a few accounts at a time and emits only totals.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arrays import constant_array
from holdfast.functions.feature_names import window_feature_name
from holdfast.functions.time import DAY_MICROS, EPOCH, to_micros
from holdfast.layouts import REVENUE_STATE
from holdfast.operators.panel import Panel
from holdfast.session import estimate_expansion_tasks, create_small_dataframe

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOLERANCE = 1e-6

# Row kinds in a task's unioned input. Each row covers the dates from ``first`` (inclusive) to ``stop`` (exclusive).
_FLOW, _REVENUE, _OBSERVED, _BUILT = range(4)
_FIELD_TYPES = {
    "type": "int",
    "day": "int",
    "first": "int",
    "stop": "int",
    "count": "bigint",
    "sum": "double",
}
_TOTALS_SCHEMA = (
    "figure bigint, count_total bigint, sum_total double, mismatches bigint"
)


class _CalendarIndex:
    """Maps timestamps to zero-based calendar indices and to day offsets from the start of the calendar."""

    def __init__(self, calendar: Sequence[datetime]) -> None:
        self._origin = calendar[0] if calendar else EPOCH
        self.days = days = [(timestamp - self._origin).days for timestamp in calendar]
        self._following = [
            bisect_right(days, day) for day in range(-1, max(days, default=0) + 1)
        ]

    def day_of(self, timestamp_column: str) -> Column:
        elapsed_micros = (
            f"(unix_micros({timestamp_column}) - {to_micros(self._origin)})"
        )
        return F.expr(
            f"int(({elapsed_micros} - pmod({elapsed_micros}, {DAY_MICROS})) div {DAY_MICROS})"
        )

    def first_after(self, day: Column) -> Column:
        """Return the index of the first calendar date strictly after the given day offset."""
        clamped_index = F.least(
            F.greatest(day + 1, F.lit(0)), F.lit(len(self._following) - 1)
        )
        return F.get(constant_array(self._following, "int"), clamped_index)

    def number_of(self, timestamp_column: str) -> Column:
        return self.first_after(self.day_of(timestamp_column) - 1)


def _to_union_schema(rows: DataFrame, kind: int) -> DataFrame:
    """Project rows onto the schema shared by all row kinds, filling missing numeric fields with 0."""
    fields = [
        f"{sql_type}({f'coalesce(`{name}`, 0)' if name in rows.columns else 0}) AS `{name}`"
        for name, sql_type in _FIELD_TYPES.items()
    ]
    metrics_sql = (
        "figures" if kind == _BUILT else "cast(NULL AS array<double>) AS figures"
    )
    return rows.selectExpr("account_id", f"{kind} AS kind", *fields, metrics_sql)


def _aggregate_daily_flows(panel: Panel, dates: _CalendarIndex) -> DataFrame:
    """Count and sum events per account, day and ``type``, the zero-based index of the flow type."""
    flow_types = panel.settings.flow_types
    type_index = (
        F.array_position(constant_array(flow_types, "string"), F.col("event_type")) - 1
    )
    return (
        panel.events.filter(
            F.col("event_type").isin(*flow_types)
            & F.isnotnull("event_ts")
            & F.isnotnull("account_id")
        )
        .groupBy(
            "account_id",
            type_index.alias("type"),
            dates.day_of("event_ts").alias("day"),
        )
        .agg(F.count("*").alias("count"), F.sum("event_value").alias("sum"))
        .withColumn("first", dates.first_after(F.col("day")))
    )


def _build_revenue_intervals(panel: Panel, dates: _CalendarIndex) -> DataFrame:
    """Return each revenue value with its effective date range, from ``first`` to ``stop``."""
    next_start = F.lead("first", default=len(panel.labelled_calendar))
    return (
        panel.events.filter(F.col("event_type") == REVENUE_STATE)
        .dropna()
        .groupBy(
            "account_id", dates.first_after(dates.day_of("event_ts")).alias("first")
        )
        .agg(F.expr("max(struct(event_ts, event_value)).event_value AS sum"))
        .withColumn(
            "stop", next_start.over(Window.partitionBy("account_id").orderBy("first"))
        )
        .withColumn("count", F.expr("1L"))
    )


def _get_observation_ranges(panel: Panel, dates: _CalendarIndex) -> DataFrame:
    """Return the date range of each account's labelled pairs. The dates are consecutive, so the bounds suffice."""
    date_index = dates.number_of("t0")
    return (
        panel.labelled_pairs()
        .groupBy("account_id")
        .agg(F.min(date_index).alias("first"), F.max(date_index + 1).alias("stop"))
    )


def _extract_training_values(
    training: DataFrame, windows: Sequence[tuple[str, int]], dates: _CalendarIndex
) -> DataFrame:
    """Extract the training set's counts, sums and revenue. Nulls become NaN so that they never match."""
    feature_names = [
        *[
            window_feature_name(measure, *window)
            for measure in ("count", "sum")
            for window in windows
        ],
        "mrr",
    ]
    metrics_sql = ", ".join(
        f"coalesce({name}, double('nan'))" for name in feature_names
    )
    return training.select(
        "account_id",
        dates.number_of("t0").alias("first"),
        F.expr(f"array({metrics_sql}) AS figures"),
    )


def _rebatch_by_account(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``account_hash`` so that no account is split across tables."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        hashes = table["account_hash"].to_numpy()
        split_index = int(np.searchsorted(hashes, hashes[-1]))
        if split_index:
            yield table.slice(0, split_index)
        pending = table.slice(split_index).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges, returning each element's range index and its offset within that range."""
    lengths = np.maximum(stops - starts, 0)
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) - (np.cumsum(lengths) - lengths)[range_ids],
    )


def _reconcile_batch(
    rows: pa.Table, days: Sequence[int], types: int, windows_days: Sequence[int]
) -> pa.RecordBatch:
    """Recompute totals and count mismatches for a batch of accounts, by ``figure``: each type's windows, then revenue."""
    kind, flow_type, day, first, stop, count, amount = (
        rows[name].to_numpy() for name in ("kind", *_FIELD_TYPES)
    )
    flow_rows, revenue_rows, observed_rows, training_rows = (
        np.flatnonzero(kind == k) for k in (_FLOW, _REVENUE, _OBSERVED, _BUILT)
    )
    account = (
        rows["account_id"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
    observed_start, observed_stop = np.zeros((2, account.max() + 1), np.int64)
    observed_start[account[observed_rows]], observed_stop[account[observed_rows]] = (
        first[observed_rows],
        stop[observed_rows],
    )

    # Encode every (account, date) pair that is expected or present in the training set as an integer key.
    base_key = account * (len(days) + 1)
    revenue_index = types * len(windows_days)
    range_ids, offsets = _expand_ranges(first[observed_rows], stop[observed_rows])
    pair_keys = np.union1d(
        (base_key + first)[observed_rows][range_ids] + offsets,
        (base_key + first)[training_rows],
    )
    counts, sums = np.zeros((2, len(pair_keys), revenue_index + 1))

    def scatter_add(
        source_rows: np.ndarray, metric_indices: np.ndarray, stops: np.ndarray
    ) -> None:
        starts = np.maximum(first[source_rows], observed_start[account[source_rows]])
        range_ids, offsets = _expand_ranges(
            starts, np.minimum(stops, observed_stop[account[source_rows]])
        )
        flat_indices = (
            np.searchsorted(pair_keys, base_key[source_rows] + starts)[range_ids]
            + offsets
        ) * (revenue_index + 1) + metric_indices[range_ids]
        np.add.at(
            counts.ravel(), flat_indices, count[source_rows].astype(float)[range_ids]
        )
        np.add.at(sums.ravel(), flat_indices, amount[source_rows][range_ids])

    for window_index, length in enumerate(windows_days):
        scatter_add(
            flow_rows,
            flow_type[flow_rows] * len(windows_days) + window_index,
            np.searchsorted(days, day[flow_rows] + length, "right"),
        )
    scatter_add(
        revenue_rows, np.full(len(revenue_rows), revenue_index), stop[revenue_rows]
    )

    actual = np.zeros((len(pair_keys), 2 * revenue_index + 1))
    flat_indices = np.searchsorted(pair_keys, (base_key + first)[training_rows])[
        :, None
    ] * actual.shape[1] + np.arange(actual.shape[1])
    np.add.at(
        actual.ravel(),
        flat_indices.ravel(),
        rows["figures"].combine_chunks().flatten().to_numpy(),
    )

    # A recomputed sum of NaN cannot be compared, so it does not count as a mismatch.
    is_mismatch = ~(
        np.abs(sums - actual[:, revenue_index:])
        <= _TOLERANCE * np.maximum(np.abs(sums), 1)
    ) & ~np.isnan(sums)
    is_mismatch[:, :revenue_index] |= (
        counts[:, :revenue_index] != actual[:, :revenue_index]
    )
    return pa.record_batch(
        {
            "figure": np.arange(revenue_index + 1),
            "count_total": counts.sum(axis=0).astype(np.int64),
            "sum_total": sums.sum(axis=0),
            "mismatches": is_mismatch.sum(axis=0),
        }
    )


def reconcile_window_features(
    panel: Panel, training: DataFrame | None = None
) -> DataFrame:
    """Return the recomputed totals and the number of mismatched ``training`` pairs per event type and window.

    Effective revenue is reported with a window of 0 days, and its count is the number of (account, date)
    pairs with known revenue. ``training`` defaults to the panel's own training set.
    """
    dates = _CalendarIndex(panel.labelled_calendar)
    settings = panel.settings
    num_tasks = estimate_expansion_tasks(panel.events)
    windows = list(product(settings.flow_types, settings.windows_days))
    training_values = _to_union_schema(
        _extract_training_values(
            panel.training_set() if training is None else training, windows, dates
        ),
        _BUILT,
    )
    builders = {
        _FLOW: _aggregate_daily_flows,
        _REVENUE: _build_revenue_intervals,
        _OBSERVED: _get_observation_ranges,
    }
    journal = reduce(
        DataFrame.union,
        [
            _to_union_schema(build(panel, dates), kind)
            for kind, build in builders.items()
        ],
    )

    reconcile = partial(
        _reconcile_batch,
        days=dates.days,
        types=len(settings.flow_types),
        windows_days=settings.windows_days,
    )
    # A training set built here already has this partitioning, so its rows are not shuffled again.
    totals = (
        journal.repartition(num_tasks, "account_id")
        .union(training_values.repartition(num_tasks, "account_id"))
        .repartition(num_tasks, "account_id")
        .withColumn("account_hash", F.xxhash64("account_id"))
        .sortWithinPartitions("account_hash")
        .mapInArrow(
            lambda batches: map(reconcile, _rebatch_by_account(batches)), _TOTALS_SCHEMA
        )
        .groupBy("figure")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("count_total", "sum_total", "mismatches")
            ]
        )
    )
    metrics = create_small_dataframe(
        panel.events.sparkSession,
        [
            {
                "figure": metric_index,
                "event_type": event_type,
                "window_days": days,
                "pairs": panel.history.rows,
            }
            for metric_index, (event_type, days) in enumerate(
                [*windows, (REVENUE_STATE, 0)]
            )
        ],
        "figure bigint, event_type string, window_days int, pairs bigint",
    )
    return metrics.join(totals, "figure", "left").drop("figure").fillna(0)
