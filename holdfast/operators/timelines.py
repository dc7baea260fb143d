"""Compute timeline features for one group of accounts, whose rows Spark has co-located as shuffle blocks.

A cell is an (account, day, event type) group, and a pair is an (account, observation time) row.

A window function would copy every running total onto every row, once per offset. Here the totals are stored
per cell and looked up for each pair. The arithmetic matches ``asof.FlowSpec`` bit for bit.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from holdfast.functions.time import DAY_MICROS
from holdfast.operators.packed import NULL, is_null, pack_features
from holdfast.operators.parcels import GROUP, ShuffleBlocks, coalesce_tables

# Pickle by value so that workers do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values are summed as fixed-point components: units, billionths, and a remainder in binary fractions of a
# billionth, which matches the precision of any double above 0.005. Integer sums are exact, so totals are
# independent of row order and subtracting two totals loses no precision.
BILLION = 10**9
FRACTION_SCALE = 2**30
TOTAL_COMPONENTS = ("events", "units", "billionths", "rest")

_EXACT_SUM_LIMIT = 2**53

# At or above this magnitude, doubles are more than a billionth apart, so there is no remainder.
COARSE_VALUE_THRESHOLD = 2**23

_FLOWS, _STATES = 0, 1
_LOOKUP_BYTES = 2**22
_PAIRS_PER_BATCH = 4096


def _encode_account_ids(rows: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the account ids, returning the distinct ids and each row's index into them."""
    encoded = rows["account_id"].combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _group_into_cells(
    rows: pa.Table, accounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows by account, day and type, and each cell's start index in that order."""
    days = rows["_day"].to_numpy()
    types = rows["_type"].to_numpy()
    days = days - days.min()
    cell_keys = (accounts * (int(days.max()) + 1) + days) * (
        int(types.max()) + 1
    ) + types
    order = np.argsort(cell_keys)
    return order, np.flatnonzero(np.diff(cell_keys.take(order), prepend=-1))


def partial_cells(events: pa.Table) -> pa.Table:
    """Pre-aggregate events into ``TOTAL_COMPONENTS`` per cell.

    This bounds the shuffle size of a high-volume account by its number of days rather than its number of events.
    """
    order, starts = _group_into_cells(events, _encode_account_ids(events)[1])
    values = events["value"].to_numpy().take(order)
    units = np.rint(values)
    billionths = np.rint((values - units) * BILLION)
    with np.errstate(all="ignore"):
        residual = np.where(
            np.abs(values) < COARSE_VALUE_THRESHOLD,
            values - (units * BILLION + billionths) / BILLION,
            0,
        )
        remainder = np.rint(residual * float(BILLION * FRACTION_SCALE))
        components = (
            np.ones(len(values), np.int64),
            units + 0.0,
            billionths.astype(np.int64),
            remainder.astype(np.int64),
        )
        sums = [np.add.reduceat(component, starts) for component in components]
    keys = events.select([GROUP, "account_id", "_day", "_type"]).take(
        order.take(starts)
    )
    return pa.table([*keys.columns, *sums], [*keys.column_names, *TOTAL_COMPONENTS])


def _propagate_carries(
    events: np.ndarray, units: np.ndarray, billionths: np.ndarray, remainder: np.ndarray
) -> np.ndarray:
    """Normalize fully aggregated cells by carrying each component's overflow into the next larger one."""
    fractions = np.fmod(remainder, FRACTION_SCALE)
    billionths = billionths + (remainder - fractions) // FRACTION_SCALE
    normalized_billionths = np.fmod(billionths, BILLION)
    return np.array(
        [
            events,
            units + (billionths - normalized_billionths) // BILLION,
            normalized_billionths,
            fractions,
        ],
        np.float64,
    )


def _compute_running_totals(amounts: np.ndarray, accounts: np.ndarray) -> np.ndarray:
    """Return each component's cumulative sum per account, by cell. A leading zero column means no matching cell."""
    totals = np.zeros((len(amounts), len(accounts) + 1))
    if np.abs(amounts).sum() < _EXACT_SUM_LIMIT:
        np.cumsum(amounts, axis=1, out=totals[:, 1:])
        totals[:, 1:] -= totals.take(np.searchsorted(accounts, accounts), axis=1)
    else:
        # Sum each account separately: a very large value would cause precision loss for later accounts.
        by_account = np.split(amounts, np.flatnonzero(np.diff(accounts)) + 1, axis=1)
        totals[:, 1:] = np.hstack(
            [account_amounts.cumsum(axis=1) for account_amounts in by_account]
        )
    return totals


def _compute_window_measures(
    current: np.ndarray, previous: np.ndarray
) -> list[np.ndarray]:
    """Compute the count, count trend, sum and sum trend from the components of two consecutive windows."""
    total, previous_total = (
        (units * BILLION + billionths + remainder * (1 / FRACTION_SCALE)) / BILLION
        for _, units, billionths, remainder in (current, previous)
    )
    trend = np.where(previous_total == -1, NULL, (total + 1) / (previous_total + 1))
    return [
        current[0].astype(np.int64),
        (current[0] + 1) / (previous[0] + 1),
        total,
        trend,
    ]


def _is_not_null(rows: pa.RecordBatch, name: str) -> np.ndarray:
    return rows[name].is_valid().to_numpy(zero_copy_only=False)


def _compute_tenure_days(pairs: pa.RecordBatch) -> np.ndarray:
    t0, start = (
        pairs[name].cast(pa.int64()).fill_null(0).to_numpy()
        for name in ("t0", "started_at")
    )
    return np.where(_is_not_null(pairs, "started_at"), (t0 - start) / DAY_MICROS, NULL)


class _CellIndex:
    """An index of cells sorted by account and time. ``order`` and ``starts`` map each cell to its input rows."""

    def __init__(self, rows: pa.Table) -> None:
        self._ids, accounts = _encode_account_ids(rows)
        self.order, self.starts = _group_into_cells(rows, accounts)
        first_indices = self.order.take(self.starts)
        self.accounts = accounts.take(first_indices)
        self.types = rows["_type"].to_numpy().take(first_indices)
        self._moments = (self.accounts << 32) + rows["_day"].to_numpy().take(
            first_indices
        )

    def seen_by(
        self, pairs: pa.Table, offsets: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's as-of cell range: its account's start index and an exclusive end index per day offset."""
        accounts = (
            pc.index_in(pairs["account_id"], self._ids)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        lookup_keys = (
            (accounts << 32) + pairs["_day"].to_numpy() - np.array(offsets)[:, None]
        )
        return np.searchsorted(self.accounts, accounts), np.searchsorted(
            self._moments, lookup_keys, side="right"
        )


class _FlowTotals:
    """The running totals of some accounts, from their :func:`partial_cells`."""

    def __init__(
        self, tables: Sequence[pa.Table], types: int, windows: Sequence[int]
    ) -> None:
        self._types = types
        self._windows = windows
        self._by_type = {}
        self._offsets = sorted(
            {0} | {days * multiplier for days in windows for multiplier in (1, 2)}
        )
        if not tables:
            return
        rows = pa.concat_tables(tables)
        self._cells = cells = _CellIndex(rows)
        amounts = _propagate_carries(
            *[
                np.add.reduceat(
                    rows[component].to_numpy().take(cells.order), cells.starts
                )
                for component in TOTAL_COMPONENTS
            ]
        )
        for type_id in np.flatnonzero(np.bincount(cells.types)):
            type_mask = cells.types == type_id
            totals = _compute_running_totals(
                amounts.compress(type_mask, axis=1), cells.accounts[type_mask]
            )
            self._by_type[type_id] = (
                np.append(False, type_mask).cumsum(dtype=np.int32),
                totals,
            )

    def _figures(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        by_window = [[] for _ in self._windows]
        no_event_measures = _compute_window_measures(
            *np.zeros((2, len(TOTAL_COMPONENTS), len(starts)))
        )
        for type_id in range(1, self._types + 1):
            totals_at = {}
            if type_id in self._by_type:
                prefix_counts, totals = self._by_type[type_id]
                end_counts = prefix_counts.take(ends)
                latest_indices = end_counts * (end_counts > prefix_counts.take(starts))
                totals_at = {
                    offset: totals.take(indices, axis=1)
                    for offset, indices in zip(self._offsets, latest_indices)
                }
            for measures, days in zip(by_window, self._windows):
                measures += (
                    _compute_window_measures(
                        totals_at[0] - totals_at[days],
                        totals_at[days] - totals_at[2 * days],
                    )
                    if totals_at
                    else no_event_measures
                )
        return [measure for measures in by_window for measure in measures]

    def features(
        self, pairs: pa.Table, batches: Sequence[slice]
    ) -> Iterator[list[np.ndarray]]:
        """Yield the rolling features for each batch of pairs, in model order."""
        zero_indices = np.zeros(len(pairs), int)
        starts, ends = (
            self._cells.seen_by(pairs, self._offsets)
            if self._by_type
            else (zero_indices, zero_indices[None])
        )
        for batch in batches:
            with np.errstate(all="ignore"):
                measures = self._figures(starts[batch], ends[:, batch])
            yield measures


class _RevenueHistory:
    """Revenue history for a group of accounts, with one value per cell."""

    def __init__(self, tables: Sequence[pa.Table]) -> None:
        self._cells = None
        if tables:
            rows = pa.concat_tables(tables)
            self._cells = _CellIndex(rows)
            self._values = rows["value"].to_numpy().take(self._cells.order)

    def in_force(self, pairs: pa.Table) -> np.ndarray:
        """Return the latest revenue as of each pair's observation time, or 0 if there is none."""
        if self._cells is None:
            return np.zeros(len(pairs))
        starts, [ends] = self._cells.seen_by(pairs, [0])
        return np.where(ends > starts, self._values.take(ends - 1), 0.0)


def _to_arrow_array(values: np.ndarray) -> pa.Array:
    null_mask = is_null(values)
    return pa.array(values, mask=null_mask if null_mask.any() else None)


def feature_batches(
    parcels: ShuffleBlocks,
    names: Sequence[str],
    keep: Sequence[str],
    types: int,
    windows: Sequence[int],
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield record batches of each pair's ``keep`` columns and features, with ``names`` as the column names.

    If ``packed``, the features are packed into one column, and only tenure and revenue also get their own.
    ``parcels`` must hold the flows, the states and then the pairs of the same accounts. The pairs are processed
    in chunks rather than loaded into memory all at once.
    """
    flows = _FlowTotals([], types, windows)
    revenue = _RevenueHistory([])
    for source, source_blocks in groupby(parcels, itemgetter(0)):
        tables = map(itemgetter(1), source_blocks)
        if source == _FLOWS:
            with np.errstate(all="ignore"):
                flows = _FlowTotals(list(tables), types, windows)
        elif source == _STATES:
            revenue = _RevenueHistory(list(tables))
        else:
            for pairs in coalesce_tables(tables, _LOOKUP_BYTES):
                [rows] = pairs.combine_chunks().to_batches()
                structural = _compute_tenure_days(rows), revenue.in_force(pairs)
                batches = [
                    slice(start, start + _PAIRS_PER_BATCH)
                    for start in range(0, len(pairs), _PAIRS_PER_BATCH)
                ]
                for batch, rolling in zip(batches, flows.features(pairs, batches)):
                    features = [*rolling, *[values[batch] for values in structural]]
                    columns = (
                        [*map(_to_arrow_array, features[-2:]), pack_features(features)]
                        if packed
                        else map(_to_arrow_array, features)
                    )
                    yield pa.record_batch(
                        [*rows.select(keep)[batch].columns, *columns], names
                    )
