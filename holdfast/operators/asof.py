"""Strict as-of reads of the event journal: what was known about an account before an observation time.

A calendar and its offsets define a short list of *boundaries*, the cutoff times ``t0 - offset`` at
which values are read. Events between the same two boundaries can be combined, so the journal is
first pre-aggregated to one row per account, event type and boundary. That step uses map-side
aggregation, and the calendar caps the rows per account regardless of its event count.

Four read strategies use these aggregates, and all produce bit-identical values:

- ``read_as_of`` sorts aggregates and pairs together once, and reads every offset from that timeline.
- ``read_as_of_batched`` shuffles the aggregates once, in blocks (see ``parcels``), and computes features in NumPy.
- ``read_lifetime_totals`` has a single offset and no differences to compute, so its timeline is much narrower.
- ``read_as_of_single_date`` uses only conditional sums and needs no timeline.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from holdfast.functions.arrays import constant_array
from holdfast.functions.feature_names import STRUCTURAL_FEATURES, feature_names
from holdfast.functions.numeric import finite_or_zero, zero_if_null
from holdfast.functions.time import DAY_MICROS, EPOCH, to_micros
from holdfast.operators.journal_index import events_before, events_from, events_of_types
from holdfast.operators.packed import packed_field
from holdfast.operators.parcels import account_shard, to_shuffle_blocks, map_groups
from holdfast.operators.timelines import (
    BILLION,
    COARSE_VALUE_THRESHOLD,
    FRACTION_SCALE,
    TOTAL_COMPONENTS,
    feature_batches,
    partial_cells,
)
from holdfast.session import estimate_expansion_tasks

# A worker holds the aggregates of about this many events at a time, and sends this many bytes of rows at a time.
_EVENTS_PER_SHARE = 600_000
_SENT_BYTES = 2**24

_TIMELINE_WINDOW = "PARTITION BY account_id ORDER BY _day"
_CUMULATIVE_WINDOW = f"OVER ({_TIMELINE_WINDOW} RANGE UNBOUNDED PRECEDING)"
_RUNNING_TOTAL = (
    f"coalesce(sum(if(_type = {{number}}L, _{{part}}, 0D)) {_CUMULATIVE_WINDOW}, 0D)"
)


def _combine_sum_parts(units: str, billionths: str, remainder: str) -> str:
    return f"(({units} * {BILLION}D + {billionths} + {remainder} * {1 / FRACTION_SCALE!r}D) / {BILLION}D)"


@dataclass(frozen=True)
class FlowSpec:
    """Specify the flow totals that :func:`read_as_of` adds, and build SQL expressions to read them.

    Attributes:
        event_types: the event types to count and sum.
        offsets: the boundaries at which totals are read, in days before ``t0``. Only differences between
            two offsets are meaningful, because events before the earliest boundary are not scanned.
    """

    event_types: Sequence[str]
    offsets: Sequence[int]

    def __post_init__(self) -> None:
        if min(self.offsets) < 0:
            raise ValueError("a negative offset would read the future")

    def _part(self, part: str, event_type: str, until: int, since: int) -> str:
        field = f"{part}_{self.event_types.index(event_type) + 1}"
        return f"(_totals_{until}.{field} - _totals_{since}.{field})"

    def count(self, event_type: str, until: int, since: int) -> str:
        """Return SQL for the event count in ``[t0 - since, t0 - until)``, with offsets in days."""
        return self._part("events", event_type, until, since)

    def sum(self, event_type: str, until: int, since: int) -> str:
        """Return SQL for the sum of event values over the same interval as :meth:`count`."""
        return _combine_sum_parts(
            *[
                self._part(part, event_type, until, since)
                for part in TOTAL_COMPONENTS[1:]
            ]
        )


def _assign_next_bound(
    events: DataFrame, calendar: Sequence[datetime], offsets: Sequence[int]
) -> DataFrame:
    """Keep events before the last boundary and add their next boundary as ``_day``, in days since ``calendar[0]``."""
    bounds = sorted(
        {(t0 - calendar[0]).days - offset for t0 in calendar for offset in offsets}
    )
    bound_by_day = [
        bounds[bisect_left(bounds, day)] for day in range(bounds[0], bounds[-1] + 1)
    ]
    origin_micros = to_micros(calendar[0]) + (bounds[0] - 1) * DAY_MICROS
    elapsed_days = F.expr(
        f"int(greatest(unix_micros(event_ts) - {origin_micros}, 0) div {DAY_MICROS})"
    )
    return (
        events_before(events, calendar[0] + timedelta(days=bounds[-1]))
        .filter("account_id IS NOT NULL")
        .withColumn("_day", F.get(constant_array(bound_by_day, "int"), elapsed_days))
    )


def _select_flow_events(
    events: DataFrame, flow_spec: FlowSpec, calendar: Sequence[datetime]
) -> DataFrame:
    """Select each flow event's account, boundary, finite ``value`` and 1-based event type index ``_type``."""
    type_index = F.array_position(
        constant_array(flow_spec.event_types, "string"), F.col("event_type")
    )
    binned_events = _assign_next_bound(
        events_of_types(events, *flow_spec.event_types), calendar, flow_spec.offsets
    )
    return binned_events.select(
        "account_id",
        "_day",
        type_index.alias("_type"),
        finite_or_zero("event_value").alias("value"),
    )


def _aggregate_flows(
    events: DataFrame, flow_spec: FlowSpec, calendar: Sequence[datetime]
) -> DataFrame:
    """Count and sum events per account, boundary and ``_type``."""
    residual_sql = f"if(abs(value) < {COARSE_VALUE_THRESHOLD}, value - (rint(value) * {BILLION}D + billionths) / {BILLION}D, 0D)"
    return (
        _select_flow_events(events, flow_spec, calendar)
        .withColumn("billionths", F.expr(f"rint((value - rint(value)) * {BILLION}D)"))
        .groupBy("account_id", "_day", "_type")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("sum(rint(value)) AS units"),
            F.expr("sum(bigint(billionths)) AS billionths"),
            F.expr(
                f"sum(bigint(rint({residual_sql} * {BILLION * FRACTION_SCALE}D))) AS rest"
            ),
        )
        .withColumn("billionths", F.expr(f"billionths + rest div {FRACTION_SCALE}"))
        .selectExpr(
            "account_id",
            "_day",
            "_type",
            "double(events) AS _events",
            f"units + billionths div {BILLION} AS _units",
            f"double(billionths % {BILLION}) AS _billionths",
            f"double(rest % {FRACTION_SCALE}) AS _rest",
        )
    )


def _filter_recent_events(
    events: DataFrame, flow_spec: FlowSpec, calendar: Sequence[datetime]
) -> DataFrame:
    return events_from(events, calendar[0] - timedelta(days=max(flow_spec.offsets)))


def _aggregate_recent_flows(
    events: DataFrame, flow_spec: FlowSpec, calendar: Sequence[datetime]
) -> DataFrame:
    return _aggregate_flows(
        _filter_recent_events(events, flow_spec, calendar), flow_spec, calendar
    )


def _aggregate_latest_state(
    events: DataFrame, state_type: str, calendar: Sequence[datetime]
) -> DataFrame:
    """Return the latest state per account and boundary, breaking timestamp ties by the largest value."""
    state_events = events_of_types(events, state_type).filter("event_value IS NOT NULL")
    return (
        _assign_next_bound(state_events, calendar, [0])
        .groupBy("account_id", "_day")
        .agg(F.expr("max(struct(event_ts AS since, event_value AS value)) AS _state"))
    )


def _totals(flow_spec: FlowSpec, template: str) -> str:
    """Build SQL for a struct of all totals, so that one window function can read them at an offset."""
    fields = [
        f"{template.format(part=part, number=type_index)} AS {part}_{type_index}"
        for type_index in range(1, len(flow_spec.event_types) + 1)
        for part in TOTAL_COMPONENTS
    ]
    return f"struct({', '.join(fields)})"


def _last_value_before_sql(column: str, offset: int) -> str:
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING"
    return f"last({column}, true) OVER ({_TIMELINE_WINDOW} {frame})"


def _validate_calendar(calendar: Sequence[datetime]) -> list[datetime]:
    sorted_calendar = sorted(calendar) or [EPOCH]
    if any((t0 - sorted_calendar[0]) % timedelta(days=1) for t0 in sorted_calendar):
        raise ValueError("observation instants must share one time of day")
    return sorted_calendar


def _with_day(
    pairs: DataFrame, calendar: Sequence[datetime], offset: int = 0
) -> DataFrame:
    days_sql = f"int((unix_micros(t0) - {to_micros(calendar[0])}) div {DAY_MICROS})"
    return pairs.selectExpr("*", f"{days_sql} - {offset} AS _day")


def _with_flow_aggregates(
    timeline: DataFrame,
    events: DataFrame,
    flow_spec: FlowSpec,
    calendar: Sequence[datetime],
) -> DataFrame:
    timeline = timeline.unionByName(
        _aggregate_recent_flows(events, flow_spec, calendar), allowMissingColumns=True
    )
    # Keeping columns non-nullable at every step avoids null checks in the many downstream expressions.
    return timeline.withColumns(
        {f"_{name}": zero_if_null(f"_{name}") for name in ("type", *TOTAL_COMPONENTS)}
    )


def _repartition_and_sort(timeline: DataFrame, events: DataFrame) -> DataFrame:
    # Sort explicitly so that the sort runs while the rows are still narrow.
    return timeline.repartition(
        estimate_expansion_tasks(events), "account_id"
    ).sortWithinPartitions("account_id", "_day", "t0")


def read_as_of(
    pairs: DataFrame,
    events: DataFrame,
    calendar: Sequence[datetime],
    flow_spec: FlowSpec | None = None,
    state_type: str | None = None,
) -> DataFrame:
    """Enrich each ``(account_id, t0)`` pair with flow totals and state from events strictly before ``t0``.

    Args:
        pairs: the rows to enrich; every ``t0`` must be in ``calendar``.
        events: the event journal.
        calendar: the observation times, all at the same time of day.
        flow_spec: the flow totals to add, read with the expressions from :class:`FlowSpec`.
        state_type: the event type whose latest value is added as the struct ``state`` (``since``, ``value``);
            the struct is null when no value is known yet.
    """
    calendar = _validate_calendar(calendar)
    timeline, window_exprs, output_exprs = _with_day(pairs, calendar), {}, []
    if state_type:
        timeline = timeline.unionByName(
            _aggregate_latest_state(events, state_type, calendar),
            allowMissingColumns=True,
        )
        window_exprs["state"] = _last_value_before_sql("_state", 0)
        output_exprs.append("state")
    if flow_spec and flow_spec.event_types:
        timeline = _with_flow_aggregates(timeline, events, flow_spec, calendar)
        window_exprs |= {
            "_totals": _totals(flow_spec, _RUNNING_TOTAL),
            "_next_day": f"lead(_day) OVER ({_TIMELINE_WINDOW})",
        }
        for offset in flow_spec.offsets:
            prior_totals = f"coalesce({_last_value_before_sql('_totals', offset)}, {_totals(flow_spec, '0D')})"
            output_exprs.append(
                f"{prior_totals if offset else '_totals'} AS _totals_{offset}"
            )

    timeline = _repartition_and_sort(timeline, events).selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in window_exprs.items()]
    )
    if "_totals" in window_exprs:
        # Reading the offsets makes rows much wider. An account's rows for a day share the same totals, so one is enough.
        timeline = timeline.filter("t0 IS NOT NULL OR _next_day > _day")
    return timeline.selectExpr(*pairs.columns, *output_exprs).filter("t0 IS NOT NULL")


def read_as_of_batched(
    pairs: DataFrame,
    events: DataFrame,
    calendar: Sequence[datetime],
    flow_spec: FlowSpec,
    windows_days: Sequence[int],
    state_type: str,
    packed: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add all features to the pairs and drop ``started_at``. ``flow_spec`` must include every window's offsets.

    The events are counted first, to split the accounts into shards that fit in a worker's memory.
    """
    calendar = _validate_calendar(calendar)
    tasks = tasks or estimate_expansion_tasks(events)
    shard = account_shard(
        tasks * max(1, ceil(events.count() / (tasks * _EVENTS_PER_SHARE)))
    )
    recent_flows = _select_flow_events(
        _filter_recent_events(events, flow_spec, calendar), flow_spec, calendar
    )
    states = _aggregate_latest_state(events, state_type, calendar).selectExpr(
        "account_id", "_day", "0S AS _type", "_state.value"
    )
    sources = [
        to_shuffle_blocks(
            recent_flows.withColumn("_type", F.expr("smallint(_type)")),
            shard,
            partial_cells,
            _SENT_BYTES,
        ),
        to_shuffle_blocks(states, shard, held_bytes=_SENT_BYTES),
        to_shuffle_blocks(
            _with_day(pairs, calendar).filter("t0 IS NOT NULL"),
            shard,
            held_bytes=_SENT_BYTES,
        ),
    ]
    passthrough = pairs.drop("started_at")
    features = feature_names(flow_spec.event_types, windows_days)
    schema = passthrough.schema.toNullable()
    for name in STRUCTURAL_FEATURES if packed else features:
        schema.add(name, LongType() if name.startswith("count_") else DoubleType())
    if packed:
        schema.add(packed_field(features))
    feature_options = {
        "types": len(flow_spec.event_types),
        "windows": windows_days,
        "packed": packed,
    }
    compute_features = partial(
        feature_batches, names=schema.names, keep=passthrough.columns, **feature_options
    )
    return map_groups(sources, tasks, compute_features, schema)


def read_lifetime_totals(
    pairs: DataFrame,
    events: DataFrame,
    calendar: Sequence[datetime],
    event_types: Sequence[str],
    offset: int,
) -> DataFrame:
    """Add ``count_<type>`` and ``sum_<type>`` over all events strictly before ``t0`` minus ``offset`` days.

    Running sums are computed exactly and their components combined while each row holds one event type,
    before the union with the pairs. Only one value per total then needs to be forward-filled.
    """
    calendar = _validate_calendar(calendar)
    tasks = estimate_expansion_tasks(events)

    # IDs often share a prefix. Sorting by their hash first resolves most comparisons without reading the rows.
    def repartition_by_account(df: DataFrame) -> DataFrame:
        return df.repartition(tasks, "account_id").selectExpr(
            "*", "xxhash64(account_id) AS _hash"
        )

    type_window = "OVER (PARTITION BY _hash, account_id, _type ORDER BY _day ROWS UNBOUNDED PRECEDING)"
    running_count, *sum_parts = (
        f"sum(_{part}) {type_window}" for part in TOTAL_COMPONENTS
    )
    totals = repartition_by_account(
        _aggregate_flows(events, FlowSpec(event_types, [offset]), calendar)
    ).selectExpr(
        "account_id",
        "_hash",
        "_day",
        "_type",
        f"bigint({running_count}) AS _count",
        f"{_combine_sum_parts(*sum_parts)} AS _sum",
    )

    fill_window = "OVER (PARTITION BY _hash, account_id ORDER BY _day, _type NULLS LAST ROWS UNBOUNDED PRECEDING)"
    forward_fill_exprs = [
        f"coalesce(last(if(_type = {type_index}L, _{metric}, NULL), true) {fill_window}, 0) AS {metric}_{event_type}"
        for type_index, event_type in enumerate(event_types, 1)
        for metric in ("count", "sum")
    ]
    # Both sides are co-partitioned, so their union is sorted without another shuffle.
    return (
        repartition_by_account(_with_day(pairs, calendar, offset))
        .unionByName(totals, allowMissingColumns=True)
        .selectExpr(*pairs.columns, *forward_fill_exprs)
        .filter("t0 IS NOT NULL")
    )


def read_as_of_single_date(
    pairs: DataFrame,
    events: DataFrame,
    t0: datetime,
    flow_spec: FlowSpec,
    metrics_sql: str,
    state_type: str,
) -> DataFrame:
    """Add ``state`` and ``figures`` to pairs that all have the same ``t0``, without a window or a join.

    Args:
        metrics_sql: SQL for one event type's metrics, built from the ``flow_spec`` expressions for its first type.
            It is evaluated for each type with recent events, giving the ``figures`` map keyed by 1-based type index.
    """

    def build_totals_sql(offset: int) -> str:
        sums = [
            f"sum(if(_day <= {-offset}, _{part}, 0D)) AS {part}_1"
            for part in TOTAL_COMPONENTS
        ]
        return f"struct({', '.join(sums)}) AS _totals_{offset}"

    tasks = estimate_expansion_tasks(events)
    metrics_by_type = (
        _aggregate_recent_flows(events, flow_spec, [t0])
        .repartition(tasks, "account_id")
        .groupBy("account_id", "_type")
        .agg(*[F.expr(build_totals_sql(offset)) for offset in flow_spec.offsets])
        .selectExpr("account_id", f"struct(_type, {metrics_sql}) AS _figures")
    )
    pairs_and_states = pairs.select(
        "account_id", F.struct(*pairs.columns).alias("_pair")
    ).unionByName(
        _aggregate_latest_state(events, state_type, [t0]).drop("_day"),
        allowMissingColumns=True,
    )
    # Both sides are co-partitioned, so their union is grouped without another shuffle.
    return (
        pairs_and_states.repartition(tasks, "account_id")
        .unionByName(metrics_by_type, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            F.expr("collect_list(_pair) AS _pairs"),
            F.expr("get(collect_list(_state), 0) AS state"),
            F.expr("map_from_entries(collect_list(_figures)) AS figures"),
        )
        .select(F.inline("_pairs"), "state", "figures")
    )
