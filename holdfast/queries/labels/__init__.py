"""Queries that derive churn labels from the consumer source's billing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import billing, renewals
from holdfast.queries.tables import Tables
from holdfast.settings import BillingRules


def order_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Number each member's transactions in the order used to derive labels."""
    return billing.order_transactions(Tables(spark, folder).stored_transactions)


def expiry_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's effective expiry date as of the day before each label month."""
    return renewals.get_effective_expiry(Tables(spark, folder).transactions)


def renewal_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the adjusted expiry and renewal for each label, and whether the label is provisional."""
    return renewals.compute_renewal_gaps(Tables(spark, folder).transactions)


def churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Build monthly churn labels based on whether each expiring membership was renewed in time."""
    return renewals.build_churn_labels(Tables(spark, folder).transactions)


def label_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expiring membership count and churn rate for each label month."""
    return renewals.build_label_calendar(Tables(spark, folder).transactions)


def termination_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the termination date of each churned account."""
    return renewals.derive_termination_dates(churn_labels(spark, folder))


def label_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between derived and provider-supplied labels for the last label month."""
    supplied_labels_df = Tables(spark, folder)["supplied_labels"]
    label_month = BillingRules().last_label_month
    return renewals.compute_label_agreement(
        churn_labels(spark, folder), supplied_labels_df, label_month
    )
