"""Queries for the business source's observation grid and point-in-time features."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.feature_names import FINANCE_FAMILIES, filter_by_families
from holdfast.functions.time import datetime_range, explode_timestamps
from holdfast.operators import activity, features
from holdfast.operators.accounts import contract_spans
from holdfast.queries.tables import Tables
from holdfast.session import create_small_dataframe


def observation_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observation timestamp with its label availability and eligible account count."""
    panel = Tables(spark, folder).panel
    labelled_dates = set(panel.labelled_calendar)
    calendar_rows = [
        {"t0": t0, "is_labelled": t0 in labelled_dates} for t0 in panel.calendar
    ]
    account_counts_df = (
        panel.eligible_pairs().groupBy("t0").agg(F.count("*").alias("accounts"))
    )
    calendar_df = create_small_dataframe(
        spark, calendar_rows, "t0 timestamp, is_labelled boolean"
    )
    return calendar_df.join(account_counts_df, "t0", "left").fillna(0)


def eligible_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eligible (account, observation date) pairs for each Monday."""
    return Tables(spark, folder).panel.eligible_pairs()


def labelled_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30-day churn label for each account and Monday with a known outcome."""
    return Tables(spark, folder).panel.labelled_grid()


def cumulative_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running counts and sums per account and flow type, one row per timestamp."""
    return activity.cumulative_journal(Tables(spark, folder)["account_events"])


def asof_totals(spark: SparkSession, folder: str, offset_days: int = 30) -> DataFrame:
    """Return each eligible pair's lifetime totals as of ``offset_days`` before its observation date."""
    panel = Tables(spark, folder).panel
    pairs_df = panel.eligible_pairs().select("account_id", "t0")
    return features.with_lifetime_totals(
        pairs_df, panel.events, panel.calendar, offset_days
    )


def asof_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each eligible pair's point-in-time revenue and when that value became known."""
    panel = Tables(spark, folder).panel
    pairs_df = panel.eligible_pairs().select("account_id", "t0")
    return features.with_revenue(pairs_df, panel.events, panel.calendar)


def window_features(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2024, 4, 1),
    end_date: date = date(2026, 3, 1),
) -> DataFrame:
    """Compute rolling counts, sums and trends at each month start for all accounts, including inactive ones."""
    dataset = Tables(spark, folder).business
    calendar = datetime_range(start_date, end_date, "monthly")
    pairs_df = contract_spans(dataset.accounts).select(
        "account_id", explode_timestamps(calendar).alias("t0")
    )
    return features.window_features(pairs_df, dataset.events, calendar)


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled grid with all 146 features."""
    return Tables(spark, folder).panel.training_set()


def scoring_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return all 146 features for the accounts eligible on the last Monday in the event journal."""
    return Tables(spark, folder).panel.scoring_set()


def feature_families(
    spark: SparkSession, folder: str, families: Collection[str] = FINANCE_FAMILIES
) -> DataFrame:
    """Return the scoring features of the given families in long format, with their origin and family."""
    panel = Tables(spark, folder).panel
    scoring_df = panel.scoring_set(needed=filter_by_families(panel.features, families))
    return features.features_by_family(scoring_df, panel.features, families)


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Impute, compress and scale the scoring features using training set statistics."""
    panel = Tables(spark, folder).batched_panel
    return features.prepare_features(
        panel.scoring_set(), panel.model_rows(), panel.features
    )
