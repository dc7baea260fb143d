"""Queries that validate the business source against the data contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import quality
from holdfast.queries.tables import EXTRACTED_AT, Tables
from holdfast.sources.datasets import read_table


def check_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account IDs that violate a data quality rule, with their invalid row counts."""
    return quality.check_accounts(read_table(spark, folder, "accounts"), EXTRACTED_AT)


def check_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account IDs whose events violate a data quality rule, with their invalid event counts."""
    dataset = Tables(spark, folder).business
    return quality.check_events(dataset.events, dataset.accounts)


def validate_dataset(
    spark: SparkSession, folder: str, blocking: bool = False
) -> DataFrame:
    """Report all rule violations across both tables, with sample IDs."""
    dataset = Tables(spark, folder).business_as_delivered
    return quality.validate_dataset(
        dataset.accounts, dataset.events, EXTRACTED_AT, blocking
    )
