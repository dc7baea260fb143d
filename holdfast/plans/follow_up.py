"""Query and evaluate exported call lists without rescoring."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from holdfast.operators.call_list import call_list_outcomes
from holdfast.operators.sheets import build_account_details
from holdfast.settings import Settings
from holdfast.sources.datasets import Dataset
from holdfast.sources.exports import ExportFolder


def look_up_accounts(
    dataset: Dataset,
    exports: ExportFolder,
    mapping: DataFrame,
    scoring_date: date,
    ids: Collection[str],
) -> DataFrame:
    """Return account details as of the ``scoring_date`` call list. Accepts a dataset read with ``missing_ok``."""
    batch = exports.load(scoring_date)
    events_df = dataset.prunable_events
    return build_account_details(
        dataset.accounts,
        events_df,
        batch.rows,
        batch.contributions,
        mapping,
        scoring_date,
        ids,
    )


def evaluate_exports(
    dataset: Dataset, exports: ExportFolder, settings: Settings = Settings()
) -> DataFrame:
    """Evaluate every exported call list of a source against the churn recorded in its dataset."""
    _, journal_end = dataset.panel(settings).journal_span or (None, None)
    return call_list_outcomes(
        exports.load_rows(exports.dates()), dataset.accounts, journal_end, settings
    )
