"""Input tables for the predefined queries, each stored as ``<folder>/<name>.parquet``.

- The consumer source consists of raw extracts: ``members``, ``billing_history``, ``billing_recent``,
  ``usage_history``, ``usage_recent`` and ``supplied_labels``.
- The business source is already a dataset: ``accounts`` and ``account_events``.
- ``model_registry``, ``model_nodes`` and ``factor_mapping`` hold saved models and their business labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from holdfast.layouts import (
    ACCOUNTS,
    FACTOR_MAPPING,
    ACCOUNT_EVENTS,
    MODEL_NODES,
    MODEL_REGISTRY,
)
from holdfast.models.registry import ModelRegistry, SavedModel
from holdfast.operators.accounts import build_accounts
from holdfast.operators.billing import distinct_transactions, merge_transactions
from holdfast.operators.panel import Panel
from holdfast.plans.scoring import CallListJob
from holdfast.settings import Source
from holdfast.sources.datasets import Dataset, read_raw_dataset, read_table
from holdfast.sources.extracts import BILLING_EXTRACTS, EXTRACT_LAYOUTS, USAGE_EXTRACTS

BUSINESS = Source("business")
CONSUMER = Source("consumer")

# Extraction timestamp of the business tables, and the last Monday before it.
EXTRACTED_AT = datetime(2026, 4, 1, tzinfo=timezone.utc)
SCORING_DATE = date(2026, 3, 30)

_LAYOUTS = EXTRACT_LAYOUTS | {
    layout.name: layout
    for layout in (
        ACCOUNTS,
        ACCOUNT_EVENTS,
        MODEL_REGISTRY,
        MODEL_NODES,
        FACTOR_MAPPING,
    )
}


@dataclass(frozen=True)
class Tables:
    """Lazy accessor for the tables in a folder."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, _LAYOUTS.get(name))

    @cached_property
    def billing(self) -> list[DataFrame]:
        return [self[name] for name in BILLING_EXTRACTS]

    @cached_property
    def usage(self) -> list[DataFrame]:
        return [self[name] for name in USAGE_EXTRACTS]

    @property
    def transactions(self) -> DataFrame:
        """Merged and deduplicated billing rows, left unmaterialized for a single read."""
        return distinct_transactions(self.billing)

    @cached_property
    def stored_transactions(self) -> DataFrame:
        """Merged and deduplicated billing rows, materialized for reuse."""
        return merge_transactions(self.billing)

    @cached_property
    def consumer_accounts(self) -> DataFrame:
        return build_accounts(self["members"], self.stored_transactions)

    @cached_property
    def business(self) -> Dataset:
        """The business dataset, read with its declared schema."""
        return Dataset(BUSINESS, self[ACCOUNTS.name], self[ACCOUNT_EVENTS.name])

    @cached_property
    def business_as_delivered(self) -> Dataset:
        """The raw business dataset, read without schema enforcement."""
        return read_raw_dataset(self.spark, self.folder, BUSINESS)

    @cached_property
    def panel(self) -> Panel:
        return Panel(self.business.accounts, self.business.events)

    @cached_property
    def batched_panel(self) -> Panel:
        """A variant of ``panel`` for jobs that read most of the training set's features."""
        return self.business.panel()

    @cached_property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self["model_registry"], self["model_nodes"])

    @cached_property
    def model(self) -> SavedModel:
        """The latest model for the business source."""
        return self.registry.model(BUSINESS)

    @cached_property
    def mapping(self) -> DataFrame:
        return self["factor_mapping"]

    def call_list_job(self, model_version: str | None = None) -> CallListJob:
        """Create the call list job for the business source, using the latest model by default."""
        return CallListJob(
            self.business, self.registry.model(BUSINESS, model_version), self.mapping
        )
