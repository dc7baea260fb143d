"""Streaming jobs built on the batch operators. Results do not depend on micro-batch boundaries or arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.layouts import BILLING, ACCOUNT_EVENTS, USAGE
from holdfast.operators import activity
from holdfast.operators.billing import distinct_transactions
from holdfast.operators.journal import validate_events, usage_events
from holdfast.operators.quality import check_events
from holdfast.settings import BillingRules
from holdfast.streaming.tables import (
    ParquetStreamSource,
    StreamingTable,
    sum_by,
    upsert_by,
)


def stream_deduplicated_transactions(
    spark: SparkSession,
    source: ParquetStreamSource,
    folder: str,
    rules: BillingRules = BillingRules(),
) -> StreamingTable:
    """Stream valid billing rows, deduplicated across micro-batches no matter how late a duplicate arrives."""
    return StreamingTable(
        distinct_transactions([source.read(spark, BILLING)], rules), folder
    )


def stream_usage_events(
    accounts: DataFrame,
    source: ParquetStreamSource,
    folder: str,
    rules: BillingRules = BillingRules(),
) -> StreamingTable:
    """Stream the usage events that fall within the contract period of an account in ``accounts``.

    The join runs per micro-batch so it can detect that batch's skewed account keys and redistribute them.
    """
    events = usage_events(source.read(accounts.sparkSession, USAGE))
    return StreamingTable(
        events,
        folder,
        per_batch=lambda batch_df: validate_events(batch_df, accounts, rules).kept(),
    )


def stream_daily_violations(
    accounts: DataFrame, source: ParquetStreamSource, folder: str
) -> StreamingTable:
    """Count the events that violate each data contract invariant, by reported event date in UTC."""
    return StreamingTable(
        source.read(accounts.sparkSession, ACCOUNT_EVENTS),
        folder,
        per_batch=lambda batch_df: check_events(batch_df, accounts, per="event_date"),
        merge=sum_by("invariant", "event_date"),
    )


def stream_weekly_activity(
    spark: SparkSession, source: ParquetStreamSource, folder: str
) -> StreamingTable:
    """Aggregate product activity by account and week. Late events update the week in which they occurred."""
    weekly_df = activity.weekly_activity(source.read(spark, ACCOUNT_EVENTS))
    return StreamingTable(
        weekly_df, folder, merge=upsert_by("account_id", "week_start", "event_type")
    )


def stream_current_revenue(
    spark: SparkSession, source: ParquetStreamSource, folder: str
) -> StreamingTable:
    """Maintain each account's current revenue. An older event never overwrites a newer one."""
    revenue_df = activity.current_revenue(source.read(spark, ACCOUNT_EVENTS))
    return StreamingTable(revenue_df, folder, merge=upsert_by("account_id"))
