"""Monthly churn labels rebuilt from subscriptions and cancellations.

A member is labelled in the month their membership expires, based on the last transaction of the
previous month. They have churned if they do not subscribe again within the renewal window. All
months are labelled together.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.time import parse_compact_date, utc_midnight
from holdfast.operators.billing import transaction_order
from holdfast.operators.ordering import sort_key
from holdfast.settings import BillingRules


def _compact_transactions(transactions: DataFrame, rules: BillingRules) -> DataFrame:
    """Aggregate each member-month into one row for subscriptions and one row per cancellation expiry date.

    Each row has the ``position`` and ``day`` of its first transaction, and ``closing`` holds the position
    and expiry of its last. The row count per member is bounded by the calendar rather than by their
    number of transactions.
    """
    parsed = transactions.select(
        F.expr("msno AS account_id"),
        parse_compact_date("transaction_date").alias("day"),
        parse_compact_date("membership_expire_date").alias("expiry"),
        F.expr("is_cancel = 0 AS subscribes"),
        sort_key(transaction_order(tie_breaks=())).alias("position"),
    ).filter(F.col("day") >= F.add_months(F.lit(rules.first_label_month), -1))
    return parsed.groupBy(
        "account_id",
        F.least(F.trunc("day", "month"), F.lit(rules.last_label_month)).alias("month"),
        "subscribes",
        F.expr("if(subscribes, NULL, expiry) AS cancelled_to"),
    ).agg(
        F.min("position").alias("position"),
        F.min("day").alias("day"),
        F.expr(
            "max(struct(position, expiry)) FILTER (WHERE expiry IS NOT NULL) AS closing"
        ),
    )


def _build_month_end_snapshots(
    transactions: DataFrame, rules: BillingRules
) -> DataFrame:
    """Return the effective ``expiry`` per member and label month, with the next renewal and cancellation in ``ahead``."""
    # In reverse order, a run consists of one subscription and the cancellations that preceded it.
    reverse_window = Window.partitionBy("account_id").orderBy(F.desc("position"))
    run_window = Window.partitionBy("account_id", "run").orderBy(F.desc("position"))
    lookahead = F.struct(
        F.min(F.when(F.col("subscribes"), F.col("day")))
        .over(run_window)
        .alias("renewed_on"),
        F.min("cancelled_to").over(run_window).alias("cancelled_to"),
    )
    return (
        _compact_transactions(transactions, rules)
        .withColumn("run", F.count_if("subscribes").over(reverse_window))
        .withColumn("outlook", lookahead)
        .groupBy("account_id", "month")
        .agg(
            F.max("closing")["expiry"].alias("expiry"),
            F.min_by("outlook", "position").alias("outlook"),
        )
        .select(
            "account_id",
            F.add_months("month", 1).alias("label_month"),
            "expiry",
            F.lead("outlook")
            .over(Window.partitionBy("account_id").orderBy("month"))
            .alias("ahead"),
        )
        .filter(
            F.col("expiry").isNotNull()
            & (F.col("label_month") <= rules.last_label_month)
        )
        .withColumn("is_candidate", F.trunc("expiry", "month") == F.col("label_month"))
    )


def get_effective_expiry(
    transactions: DataFrame, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Return each member's expiry per label month, as set by their last transaction of the previous month."""
    cutoff = F.date_sub("label_month", 1).alias("cutoff")
    return _build_month_end_snapshots(transactions, rules).select(
        "account_id", "label_month", cutoff, "expiry", "is_candidate"
    )


def compute_renewal_gaps(
    transactions: DataFrame, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Compute each churn label along with its cancellation-adjusted expiry, renewal date and renewal gap.

    ``is_censored`` flags members labelled as churned whose renewal window extends past the
    last label month, so a later extract may still change their label.
    """
    gap_days = F.datediff("renewed_on", "adjusted_expiry")
    renewal_deadline = F.date_add("adjusted_expiry", rules.renewal_days - 1)
    is_window_open = renewal_deadline > F.last_day(F.lit(rules.last_label_month))
    return (
        _build_month_end_snapshots(transactions, rules)
        .filter("is_candidate")
        .select(
            "account_id",
            "label_month",
            "expiry",
            F.least("expiry", "ahead.cancelled_to").alias("adjusted_expiry"),
            "ahead.renewed_on",
        )
        .withColumn("renewal_gap", gap_days)
        .withColumn("is_churn", F.coalesce(gap_days >= rules.renewal_days, F.lit(True)))
        .withColumn("is_censored", F.col("renewed_on").isNull() & is_window_open)
    )


def build_churn_labels(
    transactions: DataFrame, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Return one churn label per member and month in which their membership expired."""
    return compute_renewal_gaps(transactions, rules).select(
        "account_id", "label_month", "expiry", "renewal_gap", "is_churn"
    )


def build_label_calendar(
    transactions: DataFrame, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Return one row per label month with its lookback period, label counts and churn rate."""
    months = F.sequence(
        F.lit(rules.first_label_month),
        F.lit(rules.last_label_month),
        F.expr("INTERVAL 1 MONTH"),
    )
    calendar = transactions.sparkSession.range(1, numPartitions=1).select(
        F.explode(months).alias("label_month")
    )
    label_counts = (
        compute_renewal_gaps(transactions, rules)
        .groupBy("label_month")
        .agg(
            F.count("*").alias("candidates"),
            F.count_if("is_churn").alias("churned"),
            F.count_if("is_censored").alias("censored"),
        )
    )
    return (
        calendar.withColumns(
            {
                "history_start": F.add_months("label_month", -1),
                "cutoff": F.date_sub("label_month", 1),
            }
        )
        .join(label_counts, "label_month", "left")
        .fillna(0)
        .withColumn("churn_rate", F.try_divide("churned", "candidates"))
    )


def derive_termination_dates(labels: DataFrame) -> DataFrame:
    """Derive each account's end date from the expiry in its first churn month, ignoring later reactivations."""
    return (
        labels.filter("is_churn")
        .groupBy("account_id")
        .agg(
            F.min("label_month").alias("label_month"),
            utc_midnight(F.min_by("expiry", "label_month")).alias("ended_at"),
        )
    )


def compute_label_agreement(
    labels: DataFrame, supplied_labels: DataFrame, month: date
) -> DataFrame:
    """Return a one-row summary of the agreement between a month's rebuilt and provider-supplied labels."""
    rebuilt_churn = F.col("is_churn")
    supplied_churn = F.col("supplied_churn")
    reference_labels = supplied_labels.select(
        F.col("msno").alias("account_id"),
        (F.col("is_churn") == 1).alias("supplied_churn"),
    )
    shared_count = F.count_if(rebuilt_churn.isNotNull() & supplied_churn.isNotNull())
    agreement_count = F.count_if(rebuilt_churn == supplied_churn)
    return (
        labels.filter(F.col("label_month") == month)
        .join(reference_labels, "account_id", "full")
        .agg(
            shared_count.alias("shared"),
            F.count_if(supplied_churn.isNull()).alias("only_rebuilt"),
            F.count_if(rebuilt_churn.isNull()).alias("only_supplied"),
            agreement_count.alias("agreeing"),
            F.count_if(rebuilt_churn & ~supplied_churn).alias("rebuilt_churn_only"),
            F.count_if(supplied_churn & ~rebuilt_churn).alias("supplied_churn_only"),
            F.try_divide(agreement_count, shared_count).alias("agreement"),
            # Gaps are whole days, so the exact median only needs a small frequency table.
            F.median(
                F.when(supplied_churn & ~rebuilt_churn, F.col("renewal_gap"))
            ).alias("disputed_median_gap"),
        )
    )
