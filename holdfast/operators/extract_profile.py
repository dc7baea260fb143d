"""Profiling metrics for raw extracts, used to justify the data preparation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.time import parse_compact_date
from holdfast.layouts import BILLING

# SQL predicates that flag invalid values in each member column. Negative codes mean "unknown".
_IMPLAUSIBLE_PREDICATES = {
    "city": "city < 0",
    "bd": "bd NOT BETWEEN 10 AND 100",
    "gender": "trim(gender) = ''",
    "registered_via": "registered_via < 0",
    "registration_init_time": "registration_init_time IS NOT NULL AND registered_on IS NULL",
}


def billing_overlap(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Measure the overlap between the recent and historical extracts per transaction month.

    ``copied_rows`` counts recent rows that duplicate a history row, and ``new_transactions`` the
    distinct ones that do not. Rows without a valid date are grouped under a null month.
    """
    tagged = history.selectExpr(*BILLING.columns, "false AS is_recent").union(
        recent.selectExpr(*BILLING.columns, "true AS is_recent")
    )
    return (
        tagged.groupBy(*BILLING.columns)
        .agg(
            F.expr("count_if(NOT is_recent) AS in_history"),
            F.expr("count_if(is_recent) AS in_recent"),
        )
        .groupBy(
            F.trunc(parse_compact_date("transaction_date"), "month").alias(
                "transaction_month"
            )
        )
        .agg(
            F.expr("sum(in_history) AS history_rows"),
            F.expr("sum(in_recent) AS recent_rows"),
            F.expr("sum(if(in_history > 0, in_recent, 0)) AS copied_rows"),
            F.expr("count_if(in_history = 0) AS new_transactions"),
        )
    )


def member_column_quality(members: DataFrame) -> DataFrame:
    """Compute ``missing`` and ``implausible`` counts and ``usable_share`` for each member attribute column."""
    metric_exprs = [
        f"struct('{name}' AS column_name, count(*) AS members, "
        f"count_if({name} IS NULL) AS missing, count_if({predicate}) AS implausible)"
        for name, predicate in _IMPLAUSIBLE_PREDICATES.items()
        if name in members.columns
    ]
    return (
        members.withColumn(
            "registered_on", parse_compact_date("registration_init_time")
        )
        .selectExpr(f"inline(array({', '.join(metric_exprs)}))")
        .withColumn(
            "usable_share",
            F.expr("try_divide(members - missing - implausible, members)"),
        )
    )
