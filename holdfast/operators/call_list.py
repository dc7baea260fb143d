"""Summary, search and outcome queries over a generated call list."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import zero_if_null
from holdfast.functions.time import add_days, timestamp_literal, utc_midnight
from holdfast.layouts import FACTOR_COLUMNS
from holdfast.operators.accounts import AccountIds, contract_spans, filter_by_accounts
from holdfast.operators.metrics import TIE_TOLERANCE
from holdfast.operators.ordering import rank_with_tolerance
from holdfast.settings import Settings


def summarise_call_list(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count scored ``accounts`` and top-k rows (``head_rows``), with the fraction of top-k rows lacking a risk factor."""
    is_top_k = F.col("is_top_k")
    missing_factor_rate = F.try_divide(
        F.count_if(is_top_k & (F.col("factor_1") == "")), F.count_if(is_top_k)
    )
    return rows.groupBy(*keys).agg(
        F.count("*").alias("accounts"),
        F.count_if(is_top_k).alias("head_rows"),
        zero_if_null(missing_factor_rate).alias("head_without_factor"),
    )


def search_call_list(
    rows: DataFrame,
    top_only: bool = False,
    deciles: Collection[int] = (),
    text: str = "",
) -> DataFrame:
    """Return the rows that match all given filters. ``text`` is a literal substring of the account ID."""
    if top_only:
        rows = rows.filter("is_top_k")
    if deciles:
        rows = rows.filter(F.col("risk_decile").isin(list(deciles)))
    return (
        rows.filter(F.col("account_id").contains(text.strip()))
        if text.strip()
        else rows
    )


def factor_coverage(rows: DataFrame) -> DataFrame:
    """Count accounts by number of risk factors (zero to three), overall and within the top k."""
    num_factors = sum((F.col(name) != "").cast("int") for name in FACTOR_COLUMNS)
    factor_counts = range(len(FACTOR_COLUMNS) + 1)
    scopes = {"all": F.lit(True), "top_k": F.col("is_top_k")}
    counts_by_first_factor = rows.groupBy("factor_1").agg(
        *[
            F.count_if(in_scope & (num_factors == factor_count)).alias(
                f"{scope}_{factor_count}"
            )
            for scope, in_scope in scopes.items()
            for factor_count in factor_counts
        ]
    )

    def build_coverage_row(scope: str, factor_count: int) -> Column:
        scope_accounts = sum(F.col(f"{scope}_{n}") for n in factor_counts)
        frequency_key = F.struct((-scope_accounts).alias("fewer"), "factor_1")
        most_common = F.min(
            F.when((F.col("factor_1") != "") & (scope_accounts > 0), frequency_key)
        )
        accounts = zero_if_null(F.sum(f"{scope}_{factor_count}"))
        return F.struct(
            F.lit(scope).alias("scope"),
            F.lit(factor_count).alias("factors"),
            accounts.alias("accounts"),
            F.try_divide(accounts, F.sum(scope_accounts)).alias("share"),
            most_common["factor_1"].alias("commonest_factor"),
            zero_if_null(-most_common["fewer"]).alias("commonest_accounts"),
        )

    coverage_rows = F.array(
        *[
            build_coverage_row(scope, factor_count)
            for scope in scopes
            for factor_count in factor_counts
        ]
    )
    return counts_by_first_factor.agg(coverage_rows.alias("lines")).select(
        F.inline("lines")
    )


def account_contributions(
    rows: DataFrame, contributions: DataFrame, account_ids: AccountIds | None = None
) -> DataFrame:
    """Rank each account's contributions, largest first, and mark them as shown, not_shown or structural."""
    rows = filter_by_accounts(rows, account_ids)
    contributions = filter_by_accounts(contributions, account_ids)
    status = (
        F.when(F.array_contains(F.array(*FACTOR_COLUMNS), F.col("label")), "shown")
        .when(F.col("actionable"), "not_shown")
        .otherwise("structural")
    )
    ranked = rank_with_tolerance(
        contributions,
        ["account_id"],
        "contribution",
        "origin",
        TIE_TOLERANCE,
        "strength_rank",
    )
    return ranked.join(rows, "account_id").select(
        "account_id",
        "origin",
        "priority_rank",
        "label",
        "contribution",
        "strength_rank",
        status.alias("status"),
    )


def call_list_outcomes(
    rows: DataFrame,
    accounts: DataFrame,
    data_cutoff: datetime | None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Count subsequently churned accounts and top-k hits per ``scoring_date`` and ``risk_decile``.

    A date is ``resolved`` once all its churn would be confirmed by ``data_cutoff``. Until then, its
    ``departures``, ``hits``, ``departure_rate`` and ``cumulative_recall`` are null to avoid undercounting.
    """
    is_resolved = (
        F.lit(False)
        if data_cutoff is None
        else add_days("t0", settings.resolution_days) <= timestamp_literal(data_cutoff)
    )
    is_churned = (F.col("ended_at") > F.col("t0")) & (
        F.col("ended_at") <= add_days("t0", settings.horizon_days)
    )
    date_window = Window.partitionBy("scoring_date")
    recall = F.try_divide(
        F.sum("departures").over(date_window.orderBy("risk_decile")),
        F.sum("departures").over(date_window),
    )
    return (
        rows.join(contract_spans(accounts), "account_id", "left")
        .withColumn("t0", utc_midnight("scoring_date"))
        .groupBy("scoring_date", "risk_decile")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if("is_top_k").alias("calls"),
            F.every(is_resolved).alias("resolved"),
            F.when(F.every(is_resolved), F.count_if(is_churned)).alias("departures"),
            F.when(
                F.every(is_resolved), F.count_if(is_churned & F.col("is_top_k"))
            ).alias("hits"),
        )
        .withColumns(
            {
                "departure_rate": F.expr("departures / accounts"),
                "cumulative_recall": recall,
            }
        )
    )
