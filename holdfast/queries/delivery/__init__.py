"""Queries that build, export and inspect the weekly call list for the business source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.time import utc_date
from holdfast.layouts import FACTOR_COLUMNS
from holdfast.operators import call_list
from holdfast.operators.ranking import with_priority
from holdfast.plans.follow_up import evaluate_exports
from holdfast.plans.scoring import ScoredAccounts
from holdfast.queries.tables import BUSINESS, SCORING_DATE, Tables
from holdfast.scratch import materialize, create_scratch_folder
from holdfast.sources.batches import Batch, BatchFormat, JsonLines, CsvFormat
from holdfast.sources.exports import DEFAULT_EXPORT_FORMATS, ExportFolder

SAVED_SEARCHES = {
    "head": {"top_only": True},
    "risky": {"deciles": (1, 2, 3), "text": " 7 "},
    "lower": {"text": "e"},
    "literal": {"text": "."},
}

QUARTER_START = date(2026, 1, 5)

# Two recent Mondays, and one that predates the journal and produces an empty batch.
CATALOG_DATES = (date(2026, 3, 23), SCORING_DATE, date(2020, 1, 6))


def _score_accounts(
    spark: SparkSession, folder: str, days: Sequence[date] | None = None
) -> ScoredAccounts:
    return Tables(spark, folder).call_list_job().score(days)


def _export_folder(
    spark: SparkSession, root: str | None = None, copies: Sequence[BatchFormat] = ()
) -> ExportFolder:
    return ExportFolder(
        spark, root or create_scratch_folder(spark, "exports"), BUSINESS, copies
    )


def _export_call_list(spark: SparkSession, folder: str) -> Batch:
    return Tables(spark, folder).call_list_job().export(_export_folder(spark))


def _round_trip_export(
    spark: SparkSession, folder: str, export_format: CsvFormat | JsonLines
) -> DataFrame:
    exports = _export_folder(spark, copies=[export_format])
    batch = Tables(spark, folder).call_list_job().export(exports)
    return export_format.read(spark, exports.folder_of(batch.identity.scoring_date))


def weekly_call_list(
    spark: SparkSession,
    folder: str,
    scoring_date: date | None = None,
    model_version: str | None = None,
    export_root: str | None = None,
) -> DataFrame:
    """Run the weekly job and return the exported list: every eligible account ranked, with up to three reasons."""
    job = Tables(spark, folder).call_list_job(model_version)
    return job.export(
        _export_folder(spark, export_root, DEFAULT_EXPORT_FORMATS), scoring_date
    ).rows


def priority_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the full scoring population by point-in-time revenue and assign deciles."""
    accounts_df = Tables(spark, folder).panel.scoring_set(needed=["mrr"])
    materialized_df = materialize(
        accounts_df.select("account_id", "mrr", utc_date("t0").alias("scoring_date"))
    )
    ranked_df = with_priority(materialized_df.withColumn("score", F.col("mrr")))
    return ranked_df.select(
        "account_id", "mrr", "priority_rank", "risk_decile", "is_top_k"
    )


def call_list_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of accounts scored, the number to call, and the share of those calls without a reason."""
    return call_list.summarise_call_list(_score_accounts(spark, folder).rows)


def suggested_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reason shown for an account with its suggested action."""
    return _score_accounts(spark, folder).suggested_actions()


def factor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count accounts by number of reasons (zero to three), overall and among the week's calls."""
    return call_list.factor_coverage(_score_accounts(spark, folder).rows)


def account_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every account's full contribution breakdown, read from the written export."""
    batch = _export_call_list(spark, folder)
    return call_list.account_contributions(batch.rows, batch.contributions)


def call_list_search(
    spark: SparkSession,
    folder: str,
    searches: Mapping[str, Mapping[str, Any]] = SAVED_SEARCHES,
) -> DataFrame:
    """Run the named searches against the written export and return the matching rows."""
    batch = _export_call_list(spark, folder)
    output_cols = ["account_id", "priority_rank", "risk_decile", "mrr", *FACTOR_COLUMNS]
    match_dfs = [
        call_list.search_call_list(batch.rows, **search).select(
            F.lit(name).alias("search_name"), *output_cols
        )
        for name, search in searches.items()
    ]
    return reduce(DataFrame.union, match_dfs)


def export_spreadsheet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the call list as CSV with decimal commas and read it back line by line."""
    return _round_trip_export(spark, folder, CsvFormat())


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the call list as JSON with its batch identity and read it back."""
    return _round_trip_export(spark, folder, JsonLines())


def export_catalog(
    spark: SparkSession, folder: str, days: Sequence[date] = CATALOG_DATES
) -> DataFrame:
    """Export ``days`` to one folder, re-export the first date, and return the folder's catalog."""
    exports = _export_folder(spark)
    scored = _score_accounts(spark, folder, days)
    scored.export(exports)
    [rerun_batch] = [
        batch for batch in scored.batches if batch.identity.scoring_date == days[0]
    ]
    exports.write(rerun_batch)
    return exports.catalog()


def call_list_backfill(
    spark: SparkSession,
    folder: str,
    start_date: date = QUARTER_START,
    end_date: date = SCORING_DATE,
    export_root: str | None = None,
) -> DataFrame:
    """Backfill and return the call lists for every Monday in a date range, by default a full quarter."""
    return (
        Tables(spark, folder)
        .call_list_job()
        .backfill(_export_folder(spark, export_root), start_date, end_date)
    )


def call_list_outcomes(
    spark: SparkSession, folder: str, export_root: str | None = None
) -> DataFrame:
    """Count churned accounts and hits per risk decile for the call lists under ``export_root``.

    If ``export_root`` is omitted, backfill a quarter and evaluate those lists.
    """
    tables = Tables(spark, folder)
    exports = _export_folder(spark, export_root)
    if export_root is None:
        tables.call_list_job().backfill(exports, QUARTER_START, SCORING_DATE)
    return evaluate_exports(tables.business, exports)
