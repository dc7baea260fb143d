"""Queries that transform the consumer source's raw tables into accounts and an event journal."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.layouts import ACCOUNTS, ACCOUNT_EVENTS
from holdfast.operators import billing, extract_profile, journal
from holdfast.plans import refresh
from holdfast.queries.tables import BUSINESS, Tables
from holdfast.scratch import create_scratch_folder
from holdfast.settings import BillingRules
from holdfast.sources.datasets import DatasetFolder
from holdfast.sources.extracts import REQUIRED_EXTRACTS, USAGE_EXTRACTS, RawExtracts

QUICK_SAMPLE_SIZE = 200


def billing_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per month, the recent billing rows that duplicate the history and those that are new."""
    return extract_profile.billing_overlap(*Tables(spark, folder).billing)


def member_column_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing and implausible values in each member attribute column."""
    return extract_profile.member_column_quality(Tables(spark, folder)["members"])


def sample_accounts(
    spark: SparkSession, folder: str, sample_size: int = QUICK_SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic uniform sample of billed account IDs."""
    return billing.sample_accounts(Tables(spark, folder).billing, sample_size)


def merge_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Union both billing extracts, dropping exact duplicates and rows with implausible expiry dates."""
    return Tables(spark, folder).stored_transactions


def latest_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each billed account's latest plan, with its revenue per 30 days and contract type."""
    return billing.latest_plan(Tables(spark, folder).transactions)


def build_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the accounts table from billed members, with their plan, categories and termination date."""
    return Tables(spark, folder).consumer_accounts


def billing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each transaction into two to five journal events."""
    return journal.billing_events(Tables(spark, folder).transactions)


def usage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each usage row into login, minutes and completion events."""
    return journal.usage_events(
        reduce(DataFrame.unionByName, Tables(spark, folder).usage)
    )


def build_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Build the journal from billing and usage events within each account's contract period."""
    tables = Tables(spark, folder)
    return journal.build_journal(
        tables.stored_transactions, tables.usage, tables.consumer_accounts
    )


def refresh_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the accounts table from the billing history, then merge in the recent extract."""
    tables = Tables(spark, folder)
    rules = BillingRules()
    members_df, (history_df, recent_df) = tables["members"], tables.billing
    target_path = create_scratch_folder(spark, "accounts")
    initial_load_rules = replace(rules, last_label_month=date(2017, 2, 1))
    refresh.store_accounts(target_path, members_df, [history_df], initial_load_rules)
    return refresh.refresh_accounts(
        target_path, members_df, [history_df], recent_df, rules
    )


def dataset_round_trip(
    spark: SparkSession, folder: str, resolution: str = "s"
) -> DataFrame:
    """Write the business dataset, read it back and return the union of both tables."""
    dataset_folder = DatasetFolder(
        spark, create_scratch_folder(spark, "datasets"), BUSINESS
    )
    dataset_folder.write(Tables(spark, folder).business_as_delivered)
    dataset = dataset_folder.read(resolution)
    accounts_df = dataset.accounts.select(F.lit(ACCOUNTS.name).alias("table_name"), "*")
    events_df = dataset.events.select(
        F.lit(ACCOUNT_EVENTS.name).alias("table_name"), "*"
    )
    return accounts_df.unionByName(events_df, allowMissingColumns=True)


def perturb_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Inject duplicates, missing values and gaps into the business event journal using a fixed seed."""
    return journal.perturb_journal(Tables(spark, folder)["account_events"])
