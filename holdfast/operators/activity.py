"""Summaries of the journal per account: weekly activity, current revenue and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import zero_if_null
from holdfast.functions.time import calendar_week
from holdfast.layouts import EVENT_FAMILIES, FLOW_TYPES, REVENUE_STATE
from holdfast.operators.accounts import AccountIds, filter_by_accounts
from holdfast.operators.ordering import running_totals


def _filter_attributable_events(
    events: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    """Keep events of the given types that have a non-null account id and timestamp."""
    attributable_events = events.filter(
        "account_id IS NOT NULL AND event_ts IS NOT NULL"
    )
    return attributable_events.filter(F.col("event_type").isin(*event_types))


def weekly_activity(
    events: DataFrame,
    event_types: Sequence[str] = EVENT_FAMILIES["PRODUCT"],
    only: AccountIds | None = None,
) -> DataFrame:
    """Count and sum events per account, Monday-to-Sunday week and type. ``events`` may be a stream."""
    return (
        _filter_attributable_events(filter_by_accounts(events, only), event_types)
        .groupBy(
            "account_id", calendar_week("event_ts").alias("week_start"), "event_type"
        )
        .agg(
            F.count("*").alias("events"),
            zero_if_null(F.sum("event_value")).alias("total"),
        )
    )


def current_revenue(events: DataFrame) -> DataFrame:
    """Return each account's latest revenue, taking the largest on timestamp ties. ``events`` may be a stream."""
    return (
        _filter_attributable_events(events, [REVENUE_STATE])
        .filter("event_value IS NOT NULL")
        .groupBy("account_id")
        .agg(F.max(F.struct("event_ts", "event_value")).alias("latest"))
        .selectExpr(
            "account_id",
            "latest.event_value AS revenue",
            "latest.event_ts AS known_since",
        )
    )


def cumulative_journal(
    events: DataFrame, event_types: Sequence[str] = FLOW_TYPES
) -> DataFrame:
    """Compute a running count and sum per account and type. Events with the same timestamp are added together."""
    increments = {"running_count": F.lit(1), "running_sum": zero_if_null("event_value")}
    flow_events = _filter_attributable_events(events, event_types)
    return running_totals(
        flow_events, ["account_id", "event_type"], "event_ts", increments
    )
