"""Account profiles and event history as of the scoring date, optionally limited to the accounts in ``only``."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import nulls_last, zero_if_null
from holdfast.functions.time import as_instant, timestamp_literal, utc_date
from holdfast.layouts import EVENT_FAMILIES, ACCOUNT_EVENTS
from holdfast.operators.accounts import AccountIds, contract_spans, filter_by_accounts
from holdfast.operators.journal_index import PARTITION_COLUMNS, events_before
from holdfast.operators.ordering import with_row_numbers

ACTIVE_DAYS_WINDOW = 30
RECENT_FINANCE_EVENTS = 15


def filter_known_events(
    events: DataFrame, cutoff: date | datetime, only: AccountIds | None = None
) -> DataFrame:
    """Return events strictly before the cutoff that have an account id, pruning partitions of a partitioned journal."""
    known_events = events_before(events, as_instant(cutoff)).filter(
        "account_id IS NOT NULL"
    )
    return filter_by_accounts(known_events, only).drop(*PARTITION_COLUMNS)


def account_history(
    events: DataFrame, cutoff: date | datetime, only: AccountIds | None = None
) -> DataFrame:
    """Return each account's events before the cutoff, numbered chronologically in ``seq``."""
    sort_keys = [
        "event_ts",
        *nulls_last("event_type"),
        *nulls_last(F.negative("event_value")),
    ]
    known_events = filter_known_events(events, cutoff, only).select(
        *ACCOUNT_EVENTS.columns
    )
    return with_row_numbers(
        known_events, ["account_id"], sort_keys, "seq", has_copies=True
    )


def _summarise_behaviour(known_events: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate login activity, cancellations and auto-renew opt-outs per account."""
    is_login = F.col("event_type") == "login"
    is_recent = F.col("event_ts") >= timestamp_literal(
        cutoff - timedelta(days=ACTIVE_DAYS_WINDOW)
    )
    event_date = utc_date("event_ts")
    # A bitmask with one bit per recent day counts distinct days without a second shuffle.
    day_bit = F.call_function(
        "shiftleft", F.expr("1L"), F.datediff(F.lit(cutoff.date()), event_date)
    )
    return (
        known_events.filter("event_type IN ('login', 'cancellation', 'auto_renew_off')")
        .groupBy("account_id")
        .agg(
            F.max(F.when(is_login, event_date)).alias("last_login"),
            F.bit_count(F.bit_or(F.when(is_login & is_recent, day_bit)))
            .cast("bigint")
            .alias("active_days"),
            F.expr("count_if(event_type = 'cancellation') AS cancellations"),
            F.expr("count_if(event_type = 'auto_renew_off') AS auto_renew_offs"),
        )
    )


def _get_latest_invoices(known_events: DataFrame) -> DataFrame:
    return (
        known_events.filter("event_type = 'invoice_issued'")
        .groupBy("account_id")
        .agg(F.max(F.struct("event_ts", "event_value")).alias("invoice"))
    )


def build_account_profiles(
    accounts: DataFrame,
    events: DataFrame,
    cutoff: date | datetime,
    only: AccountIds | None = None,
) -> DataFrame:
    """Return one row per account with its tenure, last login, last invoice and churn signals."""
    cutoff = as_instant(cutoff)
    known_events = filter_known_events(events, cutoff, only)
    cutoff_date = F.lit(cutoff.date())
    return (
        contract_spans(filter_by_accounts(accounts, only))
        .join(_summarise_behaviour(known_events, cutoff), "account_id", "left")
        .join(_get_latest_invoices(known_events), "account_id", "left")
        .select(
            "account_id",
            utc_date("started_at").alias("registered"),
            F.datediff(cutoff_date, utc_date("started_at")).alias("tenure_days"),
            "last_login",
            F.datediff(cutoff_date, "last_login").alias("days_since_login"),
            zero_if_null("active_days").alias("active_days"),
            utc_date("invoice.event_ts").alias("last_invoice"),
            F.col("invoice.event_value").alias("last_invoice_amount"),
            zero_if_null("cancellations").alias("cancellations"),
            zero_if_null("auto_renew_offs").alias("auto_renew_offs"),
        )
    )


def get_recent_finance_events(
    events: DataFrame,
    cutoff: date | datetime,
    limit: int = RECENT_FINANCE_EVENTS,
    only: AccountIds | None = None,
) -> DataFrame:
    """Return each account's latest finance events before the cutoff, ranked by ``recency``.

    Spark applies the limit in every map task, which avoids shuffling all events of a high-volume account.
    """
    recency_window = Window.partitionBy("account_id").orderBy(
        F.desc("event_ts"), "event_type", F.desc_nulls_last("event_value")
    )
    return (
        filter_known_events(events, cutoff, only)
        .filter(F.col("event_type").isin(*EVENT_FAMILIES["FINANCE"]))
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= limit)
    )
