"""Queries for business account profiles and activity as of the scoring date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import activity, profiles
from holdfast.queries.tables import SCORING_DATE, Tables


def account_history(
    spark: SparkSession, folder: str, cutoff: date = SCORING_DATE
) -> DataFrame:
    """Return each account's events, numbered chronologically."""
    return profiles.account_history(Tables(spark, folder)["account_events"], cutoff)


def account_profiles(
    spark: SparkSession, folder: str, cutoff: date = SCORING_DATE
) -> DataFrame:
    """Build one summary row per account for use in retention calls."""
    dataset = Tables(spark, folder).business
    return profiles.build_account_profiles(dataset.accounts, dataset.events, cutoff)


def weekly_activity(
    spark: SparkSession, folder: str, cutoff: date = SCORING_DATE
) -> DataFrame:
    """Aggregate product event counts and totals by account and calendar week."""
    events_df = Tables(spark, folder)["account_events"]
    return activity.weekly_activity(profiles.filter_known_events(events_df, cutoff))


def recent_finance_events(
    spark: SparkSession, folder: str, cutoff: date = SCORING_DATE
) -> DataFrame:
    """Return the 15 latest finance events for each account."""
    return profiles.get_recent_finance_events(
        Tables(spark, folder)["account_events"], cutoff
    )
