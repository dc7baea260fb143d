"""Billing transactions: merging extracts, ordering each member's transactions and deriving their plan."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import nulls_last, uniform_draw
from holdfast.layouts import BILLING
from holdfast.operators.ordering import SortKeys, sort_key, with_row_numbers
from holdfast.operators.screening import FilterStage
from holdfast.settings import DEFAULT_SEED, BillingRules

DEFAULT_SAMPLE_SIZE = 50_000

_DAYS_PER_MONTH = 30
_PLAN_COLUMNS = ("plan_list_price", "payment_plan_days", "payment_method_id")
_TIE_BREAKS = (*_PLAN_COLUMNS, "actual_amount_paid", "is_auto_renew")


def union_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    """Union the billing extracts by column name."""
    return reduce(
        DataFrame.union, [extract.select(*BILLING.columns) for extract in extracts]
    )


def _has_implausible_expiry(rules: BillingRules) -> str:
    return f"membership_expire_date >= {rules.implausible_expiry}"


def distinct_transactions(
    extracts: Sequence[DataFrame], rules: BillingRules = BillingRules()
) -> DataFrame:
    """Drop exact duplicates and rows with implausible expiry dates. Supports streaming extracts."""
    return (
        union_extracts(extracts)
        .filter(f"({_has_implausible_expiry(rules)}) IS NOT TRUE")
        .distinct()
    )


def validate_transactions(
    extracts: Sequence[DataFrame], rules: BillingRules = BillingRules()
) -> FilterStage:
    """Build a filter stage equivalent to :func:`distinct_transactions` that also tracks dropped rows."""
    counts_df = union_extracts(extracts).groupBy(*BILLING.columns).count()
    return FilterStage(
        "billing",
        counts_df,
        {"absurd_expiry": _has_implausible_expiry(rules)},
        list(BILLING.columns),
        "count",
    )


def merge_transactions(
    extracts: Sequence[DataFrame], rules: BillingRules = BillingRules()
) -> DataFrame:
    """Materialize the result of :func:`distinct_transactions` for reuse and log the dropped row count."""
    return validate_transactions(extracts, rules).store_kept()


def sample_accounts(
    extracts: Sequence[DataFrame],
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``size`` distinct billed account IDs uniformly, regardless of their transaction counts.

    Select the IDs with the smallest seeded random values. An approximate distinct count sets a
    prefilter threshold, so only about ``2 * size`` candidates are shuffled and sorted.
    """
    if size < 1:
        raise ValueError("the sample size must be positive")
    accounts_df = union_extracts(extracts).select(
        F.expr("msno AS account_id"), uniform_draw(seed, "msno").alias("draw")
    )
    approx_account_count = accounts_df.agg(
        F.approx_count_distinct("account_id")
    ).first()[0]
    candidates_df = accounts_df.filter(
        F.col("draw") < 2 * size / max(approx_account_count, 1)
    ).distinct()
    if candidates_df.count() < size:
        candidates_df = accounts_df.distinct()
    return candidates_df.orderBy("draw", "account_id").limit(size).drop("draw")


def transaction_order(tie_breaks: Sequence[str] = _TIE_BREAKS) -> SortKeys:
    """Return ascending sort keys that order a member's transactions as the renewal label requires.

    Within a day, sort by plan signature in descending lexicographic order, then subscriptions before
    cancellations, then expiry date (ascending for subscriptions, descending for cancellations).
    Callers only need to include ``tie_breaks`` up to the last column they read.
    """
    signature = F.coalesce(F.concat(*_PLAN_COLUMNS), F.lit(""))
    # Invert the character order and append a high sentinel so an ascending sort yields descending
    # signatures, with missing ones last. This makes the keys usable with ``min`` and ``max``.
    inverted_signature = F.concat(
        F.translate(signature, "-0123456789", ":9876543210"), F.lit("~")
    )
    expiry_sort_key = F.expr(
        "if(is_cancel = 1, ~membership_expire_date, membership_expire_date)"
    )
    nulls_last_keys = [
        key for column in (expiry_sort_key, *tie_breaks) for key in nulls_last(column)
    ]
    return ["transaction_date", inverted_signature, "is_cancel", *nulls_last_keys]


def order_transactions(transactions: DataFrame) -> DataFrame:
    """Add a 1-based row number ``seq`` to the merged transactions, partitioned by member."""
    return with_row_numbers(transactions, ["msno"], transaction_order(), "seq")


def _plan_length(days: str) -> str:
    return f"greatest(coalesce({days}, {_DAYS_PER_MONTH}), 1)"


def monthly_revenue(price: str, days: str) -> Column:
    """Normalize a plan's price to 30 days, clamped at 0 and rounded half to even to two decimal places."""
    monthly_price_sql = (
        f"greatest({price}, 0) / {_plan_length(days)} * {_DAYS_PER_MONTH}"
    )
    return F.expr(f"rint({monthly_price_sql} * 100) / 100")


def contract_type(days: str, rules: BillingRules = BillingRules()) -> Column:
    """Map a plan length to its contract type."""
    bucket_cases = [
        F.when(F.expr(f"{_plan_length(days)} <= {max_days}"), name)
        for max_days, name in sorted(rules.contract_buckets)
    ]
    return F.coalesce(*bucket_cases, F.lit("annual"))


def latest_plan(
    transactions: DataFrame, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Return each account's latest non-null plan length and price, with the derived MRR and contract type."""

    def last_non_null(column_name: str) -> Column:
        return F.expr(
            f"max_by({column_name}, position) FILTER (WHERE {column_name} IS NOT NULL)"
        )

    return (
        transactions.withColumn(
            "position",
            sort_key(transaction_order(["plan_list_price", "payment_plan_days"])),
        )
        .groupBy(F.col("msno").alias("account_id"))
        .agg(
            last_non_null("payment_plan_days").alias("plan_days"),
            last_non_null("plan_list_price").alias("list_price"),
        )
        .withColumn("mrr", monthly_revenue("list_price", "plan_days"))
        .withColumn("contract_type", contract_type("plan_days", rules))
    )
