"""Build the details a call agent needs for a small set of accounts, one row per account."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.layouts import FACTOR_COLUMNS
from holdfast.operators.accounts import filter_by_accounts
from holdfast.operators.activity import weekly_activity
from holdfast.operators.call_list import account_contributions
from holdfast.operators.factors import to_reason_columns
from holdfast.operators.profiles import (
    build_account_profiles,
    filter_known_events,
    get_recent_finance_events,
)
from holdfast.scratch import materialize
from holdfast.session import create_small_dataframe


def _get_factor_actions(
    rows: DataFrame, contributions: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return the suggested action for each ``factor`` in a call list.

    Contributions, when available, disambiguate origins that share a label.
    """
    contribution_window = Window.partitionBy("account_id").orderBy(
        F.desc("contribution"), "origin"
    )
    ranked_origins_df = contributions.filter("actionable").select(
        "account_id",
        (F.row_number().over(contribution_window) - 1).alias("slot"),
        F.col("origin").alias("picked"),
    )
    return (
        rows.select(
            "account_id", F.posexplode(F.array(*FACTOR_COLUMNS)).alias("slot", "factor")
        )
        .filter("factor != ''")
        .join(
            to_reason_columns(mapping)
            .filter("actionable")
            .withColumnRenamed("label", "factor"),
            "factor",
            "left",
        )
        .join(ranked_origins_df, ["account_id", "slot"], "left")
        .groupBy("account_id", "slot", "factor")
        .agg(
            F.expr(
                "min_by(action, struct(NOT origin <=> picked, origin)) AS suggested_action"
            )
        )
    )


def _collect_sorted_array(
    rows: DataFrame, name: str, sort_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(*sort_cols, F.struct(*fields).alias("entry")))
    )
    return rows.groupBy("account_id").agg(sorted_entries["entry"].alias(name))


def build_account_details(
    accounts: DataFrame,
    events: DataFrame,
    rows: DataFrame,
    contributions: DataFrame,
    mapping: DataFrame,
    cutoff: date | datetime,
    ids: Collection[str],
) -> DataFrame:
    """Return one row per distinct id with its call list rank, its profile and four non-null array columns.

    The arrays are ``actions``, ``contributions``, weekly ``activity`` and the latest ``finance_events``. The id
    filter is pushed down to every scan, and the journal is read once. Unknown ids get nulls and zero counts.
    """
    ids_df = create_small_dataframe(
        accounts.sparkSession,
        [{"account_id": account_id} for account_id in set(ids)],
        "account_id string",
    )
    accounts = filter_by_accounts(accounts, ids).unionByName(
        ids_df, allowMissingColumns=True
    )
    rows = filter_by_accounts(rows, ids)
    contributions = filter_by_accounts(contributions, ids)
    known_events_df = materialize(filter_known_events(events, cutoff, ids))

    array_specs = {
        "actions": (
            _get_factor_actions(rows, contributions, mapping),
            ["slot"],
            ["factor", "suggested_action"],
        ),
        "contributions": (
            account_contributions(rows, contributions),
            ["strength_rank"],
            ["origin", "label", "contribution", "status"],
        ),
        "activity": (
            weekly_activity(known_events_df),
            ["week_start", "event_type"],
            ["week_start", "event_type", "events", "total"],
        ),
        "finance_events": (
            get_recent_finance_events(known_events_df, cutoff),
            ["recency"],
            ["event_ts", "event_type", "event_value"],
        ),
    }
    detail_dfs = [
        rows.select("account_id", "priority_rank", "risk_decile", "is_top_k", "mrr"),
        build_account_profiles(accounts, known_events_df, cutoff),
        known_events_df.groupBy("account_id").agg(F.count("*").alias("history_events")),
        *[
            _collect_sorted_array(df, name, sort_cols, fields)
            for name, (df, sort_cols, fields) in array_specs.items()
        ],
    ]
    joined_df = reduce(
        lambda acc, df: acc.join(df, "account_id", "left"), detail_dfs, ids_df
    )
    return joined_df.fillna(0, "history_events").withColumns(
        {name: F.coalesce(name, F.array()) for name in array_specs}
    )
