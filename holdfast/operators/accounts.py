"""Build the account table from member and billing data, and diff two snapshots of it."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import zero_if_null
from holdfast.functions.time import parse_compact_date, utc_midnight
from holdfast.layouts import ACCOUNTS, CHANNELS, SEGMENTS
from holdfast.operators.billing import latest_plan
from holdfast.operators.joins import join_dimension
from holdfast.operators.journal_index import prune_buckets
from holdfast.operators.renewals import build_churn_labels, derive_termination_dates
from holdfast.operators.screening import FilterStage
from holdfast.settings import BillingRules

logger = logging.getLogger(__name__)

# A selection of accounts: a collection of ids or a DataFrame with an ``account_id`` column.
AccountIds = Collection[str] | DataFrame

# Member columns excluded from the account table: ages are mostly 0 and gender is mostly missing.
REJECTED_MEMBER_COLUMNS = ("bd", "gender")

_IDS_PER_LIST = 10
_MAX_PUSHDOWN_IDS = 1000


def _code_to_category(code_column: str, categories: Sequence[str]) -> Column:
    """Map an opaque code to a category, using its non-negative modulo as the index."""
    index = F.pmod(zero_if_null(code_column), F.lit(len(categories))).cast("int")
    return F.get(F.lit(list(categories)), index)


def validate_members(
    members: DataFrame, transactions: DataFrame, rules: BillingRules = BillingRules()
) -> FilterStage:
    """Return a filter stage with a candidate account for each member and the rules that reject invalid ones."""
    logger.info("member columns rejected: %s", ", ".join(REJECTED_MEMBER_COLUMNS))
    registrations = members.select(
        F.col("msno").alias("account_id"),
        utc_midnight(parse_compact_date("registration_init_time")).alias("started_at"),
        _code_to_category("city", SEGMENTS).alias("segment"),
        _code_to_category("registered_via", CHANNELS).alias("channel"),
    )
    plans = latest_plan(transactions, rules)
    termination_dates = derive_termination_dates(
        build_churn_labels(transactions, rules)
    )
    candidates = registrations.join(plans, "account_id", "left").join(
        termination_dates, "account_id", "left"
    )
    rejection_rules = {
        "not_billed": "contract_type IS NULL",
        "bad_start": "started_at IS NULL",
        "ends_before_start": "ended_at <= started_at",
    }
    return FilterStage("members", candidates, rejection_rules, ACCOUNTS.core_columns)


def build_accounts(
    members: DataFrame, transactions: DataFrame, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Build and materialise one account per valid billed member, with its plan, categories and termination date."""
    return validate_members(members, transactions, rules).store_kept()


def _build_id_predicate(ids: Sequence[str]) -> Column:
    """Build an id filter, preferring short IN lists: Parquet skips pages by value for those, but by range for long ones."""
    if not _IDS_PER_LIST < len(ids) <= _MAX_PUSHDOWN_IDS:
        return F.col("account_id").isin(ids)
    return _build_id_predicate(ids[: len(ids) // 2]) | _build_id_predicate(
        ids[len(ids) // 2 :]
    )


def filter_by_accounts(df: DataFrame, account_ids: AccountIds | None) -> DataFrame:
    """Filter to the given accounts, or keep all for None. An id list is pushed down and a DataFrame is semi-joined."""
    if account_ids is None:
        return df
    if isinstance(account_ids, DataFrame):
        return join_dimension(
            df, account_ids.select("account_id").distinct(), "account_id", "left_semi"
        ).select(*df.columns)
    return prune_buckets(df, account_ids).filter(
        _build_id_predicate(sorted(set(account_ids)))
    )


def contract_spans(accounts: DataFrame) -> DataFrame:
    """Return the earliest start and latest end for each non-null account id."""
    return (
        accounts.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
        )
    )


def with_snapshot_revenue(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``snapshot_mrr``, the revenue recorded at extraction time. Use it for audits, not as a feature."""
    snapshots = accounts.groupBy("account_id").agg(F.max("mrr").alias("snapshot_mrr"))
    return df.join(snapshots, "account_id", "left").fillna(0.0, ["snapshot_mrr"])


def diff_accounts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every account in either snapshot with its ``change_type`` and ``previous_ended_at``.

    The account columns hold the new values, or the old ones for a deleted account.
    """
    values = F.struct(*ACCOUNTS.core_columns[1:])
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        before.select("account_id", values.alias("old"))
        .join(after.select("account_id", values.alias("new")), "account_id", "full")
        .withColumn("latest", F.coalesce(new, old))
        .select(
            "account_id",
            "latest.*",
            old["ended_at"].alias("previous_ended_at"),
            change_type.alias("change_type"),
        )
    )
