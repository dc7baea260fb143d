"""Build the event journal from billing and usage data, validate it, and inject data quality faults."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import uniform_draw
from holdfast.functions.time import add_days, parse_compact_date, utc_midnight
from holdfast.layouts import ACCOUNT_EVENTS, REVENUE_STATE
from holdfast.operators.accounts import contract_spans
from holdfast.operators.billing import monthly_revenue
from holdfast.operators.joins import join_dimension
from holdfast.operators.ordering import explode_copies
from holdfast.operators.screening import FilterStage
from holdfast.scratch import materialize
from holdfast.settings import DEFAULT_SEED, BillingRules


class _EventSpec(NamedTuple):
    """An event derived from a raw row: its type, a SQL value expression, and a SQL predicate for emitting it."""

    event_type: str
    value: str
    occurs: str = "true"


_BILLING_EVENT_SPECS = (
    _EventSpec("invoice_issued", "plan_list_price"),
    _EventSpec(REVENUE_STATE, "revenue"),
    _EventSpec("payment_shortfall", "unpaid", occurs="unpaid > 0"),
    _EventSpec("cancellation", "1", occurs="is_cancel = 1"),
    _EventSpec("auto_renew_off", "1", occurs="is_auto_renew = 0"),
)
_USAGE_EVENT_SPECS = (
    _EventSpec("login", "num_unq"),
    _EventSpec("usage_minutes", "total_secs / 60"),
    _EventSpec("completion_rate", "CASE WHEN plays > 0 THEN num_100 / plays END"),
)
_PLAY_COUNTS = ("num_25", "num_50", "num_75", "num_985", "num_100")
_USAGE_COLUMNS = ("msno", "usage_date", *_PLAY_COUNTS, "num_unq", "total_secs")

EnrichFn = Callable[[DataFrame], DataFrame]


def _emit_events(
    raw_df: DataFrame,
    date_column: str,
    event_specs: Sequence[_EventSpec],
    enrich: EnrichFn | None,
) -> DataFrame:
    """Explode each raw row into one event per matching spec, in a single scan."""
    select_exprs, event_structs = [], []
    for index, (event_type, value, condition) in enumerate(event_specs):
        select_exprs.append(f"double({value}) AS _value_{index}")
        if condition != "true":
            select_exprs.append(f"{condition} AS _occurs_{index}")
            condition = f"_occurs_{index}"
        event_structs.append(
            f"struct('{event_type}' AS event_type, _value_{index} AS event_value, {condition} AS occurs)"
        )
    timestamped_df = raw_df.withColumn(
        "event_ts", utc_midnight(parse_compact_date(date_column))
    )
    projected_df = timestamped_df.selectExpr(
        "msno AS account_id", "event_ts", *select_exprs
    )
    enriched_df = enrich(projected_df) if enrich else projected_df
    added_columns = [
        name for name in enriched_df.columns if name not in projected_df.columns
    ]
    return (
        enriched_df.selectExpr(
            "account_id",
            "event_ts",
            f"inline(array({', '.join(event_structs)}))",
            *added_columns,
        )
        .filter("occurs")
        .drop("occurs")
    )


def billing_events(
    transactions: DataFrame, enrich: EnrichFn | None = None
) -> DataFrame:
    """Emit invoice and revenue events per transaction, plus any shortfall, cancellation or auto-renew-off event."""
    amount_columns = {
        "revenue": monthly_revenue("plan_list_price", "payment_plan_days"),
        "unpaid": F.expr("double(plan_list_price) - actual_amount_paid"),
    }
    return _emit_events(
        transactions.withColumns(amount_columns),
        "transaction_date",
        _BILLING_EVENT_SPECS,
        enrich,
    )


def usage_events(usage: DataFrame, enrich: EnrichFn | None = None) -> DataFrame:
    """Emit ``login``, ``usage_minutes`` and ``completion_rate`` events for each usage row."""
    total_plays = F.expr(" + ".join(f"coalesce({name}, 0D)" for name in _PLAY_COUNTS))
    return _emit_events(
        usage.withColumn("plays", total_plays), "usage_date", _USAGE_EVENT_SPECS, enrich
    )


def raw_events(
    transactions: DataFrame, usage: Sequence[DataFrame], enrich: EnrichFn | None = None
) -> DataFrame:
    """Union the events derived from merged transactions and any number of usage extracts.

    Args:
        enrich: adds columns by ``account_id``. Applied before the explode, once per raw row rather than per event.
    """
    events = billing_events(transactions, enrich)
    if not usage:
        return events
    combined_usage_df = reduce(
        DataFrame.union, [extract.select(*_USAGE_COLUMNS) for extract in usage]
    )
    return events.union(usage_events(combined_usage_df, enrich))


def _contract_spans_with_grace(accounts: DataFrame, grace_days: int) -> DataFrame:
    return contract_spans(accounts).withColumns(
        {"open_until": add_days("ended_at", grace_days), "is_known": F.lit(True)}
    )


def with_contract(
    events: DataFrame, accounts: DataFrame, grace_days: int = 0
) -> DataFrame:
    """Add the account's ``started_at``, ``ended_at`` and ``open_until`` to each event.

    ``open_until`` is the contract end plus the grace period. ``is_known`` is null for unknown accounts.
    """
    return join_dimension(
        events,
        _contract_spans_with_grace(accounts, grace_days),
        "account_id",
        "left",
        narrow=True,
    )


def event_spans(events: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` event timestamps for each account."""
    return events.groupBy("account_id").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last")
    )


def with_breached_contract(
    events: DataFrame,
    accounts: DataFrame,
    grace_days: int = 0,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`with_contract`, but leave the dates null for accounts with no out-of-contract events.

    Violations are detected from each account's first and last event. Events are not shuffled if the
    violating accounts fit in a broadcast. ``events`` is scanned twice, so pass a materialized DataFrame.

    Args:
        spans: materialized :func:`event_spans` of the same ``events``, if available. Saves one scan.
    """
    spans = materialize(event_spans(events)) if spans is None else spans
    contracts_df = _contract_spans_with_grace(accounts, grace_days)
    contract_aggs = [
        F.max(name).alias(name) for name in contracts_df.columns if name != "account_id"
    ]
    # Combine spans and contracts with a spillable hash aggregate; a join would sort both sides.
    violations_df = materialize(
        spans.unionByName(contracts_df, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *contract_aggs)
        .filter(
            "account_id IS NOT NULL AND (is_known IS NULL OR first < started_at OR last > open_until)"
        )
        .selectExpr("* EXCEPT (first, last, is_known)", "is_known IS NULL AS is_orphan")
    )
    is_known = F.expr("if(is_orphan OR account_id IS NULL, NULL, true)")
    joined_df = join_dimension(events, violations_df, "account_id", "left", narrow=True)
    return joined_df.withColumn("is_known", is_known).drop("is_orphan")


def validate_events(
    events: DataFrame | Callable[[EnrichFn], DataFrame],
    accounts: DataFrame,
    rules: BillingRules = BillingRules(),
) -> FilterStage:
    """Build a filter stage with rejection reasons for events that are not within a known account's contract.

    Args:
        events: a DataFrame, or :func:`raw_events` with its inputs bound. The latter joins raw rows to contracts
            before exploding them into events, which shuffles about a third as many rows.
    """
    enrich = partial(with_contract, accounts=accounts, grace_days=rules.grace_days)
    enriched_df = enrich(events) if isinstance(events, DataFrame) else events(enrich)
    enriched_df = enriched_df.withColumn(
        "confirmed_at", add_days("ended_at", rules.renewal_days)
    )
    rejection_rules = {
        "bad_date": "event_ts IS NULL",
        "unknown_account": "is_known IS NULL",
        "before_start": "event_ts < started_at",
        "unconfirmed_end": "event_ts > open_until AND event_ts < confirmed_at",
        "after_end": "event_ts > open_until",
    }
    return FilterStage(
        "events", enriched_df, rejection_rules, list(ACCOUNT_EVENTS.columns)
    )


def build_journal(
    transactions: DataFrame,
    usage: Sequence[DataFrame],
    accounts: DataFrame,
    rules: BillingRules = BillingRules(),
) -> DataFrame:
    """Materialize the journal of billing and usage events within each account's contract period."""
    return validate_events(
        partial(raw_events, transactions, usage), accounts, rules
    ).store_kept()


def journal_totals(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Add each account's event count, first and last event timestamps, and total event value."""
    totals_df = events.groupBy("account_id").agg(
        F.count("*").alias("events"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
        F.sum("event_value").alias("value_total"),
    )
    return accounts.join(totals_df, "account_id", "left").fillna(
        0, ["events", "value_total"]
    )


def perturb_journal(
    events: DataFrame,
    duplicate_rate: float = 0.10,
    null_rate: float = 0.05,
    drop_rate: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Simulate a dirty feed by randomly duplicating events, then nulling values and dropping rows.

    Identical rows are numbered first so that each is sampled independently. The result is
    deterministic for the given rows and seed.
    """
    if not all(0 <= rate <= 1 for rate in (duplicate_rate, null_rate, drop_rate)):
        raise ValueError("rates must lie between 0 and 1")
    columns = list(ACCOUNT_EVENTS.columns)

    def draw_uniform(fault_type: str, *extra_columns: str) -> Column:
        return uniform_draw(seed, F.lit(fault_type), "row_hash", *extra_columns)

    copy_indices = F.when(
        draw_uniform("copy") < duplicate_rate, F.lit([0, 1])
    ).otherwise(F.lit([0]))
    perturbed_value = F.when(
        draw_uniform("blank", "copy") >= null_rate, F.col("event_value")
    )
    return (
        explode_copies(events.groupBy(*columns).count(), "count", "occurrence")
        .withColumn("row_hash", F.xxhash64("occurrence", *columns))
        .withColumn("copy", F.explode(copy_indices))
        .filter(draw_uniform("drop", "copy") >= drop_rate)
        .withColumn("event_value", perturbed_value)
        .select(*columns)
    )
