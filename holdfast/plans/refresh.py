"""Incrementally update a stored account table as billing extracts arrive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from holdfast.functions.time import parse_compact_date
from holdfast.operators.accounts import diff_accounts, validate_members
from holdfast.operators.billing import merge_transactions, union_extracts
from holdfast.operators.fingerprint import digest
from holdfast.operators.joins import join_dimension
from holdfast.scratch import materialize, store_table
from holdfast.settings import BillingRules
from holdfast.sources.editions import get_current_version, publish


def _build_label_metadata(rules: BillingRules) -> dict[str, str]:
    """Build an account table's label metadata: the last label month and a hash of the other billing rules."""
    other_rules = {
        name: value
        for name, value in asdict(rules).items()
        if name != "last_label_month"
    }
    return {
        "labelled_through": rules.last_label_month.isoformat(),
        "rules": digest(other_rules),
    }


def store_accounts(
    folder: str, members: DataFrame, billing: Sequence[DataFrame], rules: BillingRules
) -> None:
    """Build an account table from scratch and publish it in ``folder``."""

    def write_accounts(path: str) -> None:
        filter_stage = validate_members(
            members, merge_transactions(billing, rules), rules
        )
        filter_stage.store_kept(partial(store_table, path=path))

    publish(
        members.sparkSession, folder, write_accounts, **_build_label_metadata(rules)
    )


def refresh_accounts(
    folder: str,
    members: DataFrame,
    processed_billing: Sequence[DataFrame],
    new_billing: DataFrame,
    rules: BillingRules,
) -> DataFrame:
    """Merge a new billing extract into the stored account table and return the diff.

    Members are relabelled only if they appear in the new extract or paid in the month before a
    newly added label month. The previous version stays readable until the new one is fully
    written. Corrections to the member table itself require a full rebuild with
    :func:`store_accounts`.

    Args:
        processed_billing: the extracts already merged into the stored table.
        rules: the stored table's rules, optionally with a later last label month.
    """
    spark = members.sparkSession
    current_version = get_current_version(spark, folder)
    if current_version is None:
        raise FileNotFoundError(f"no account table is stored in {folder}")
    labelled_through = date.fromisoformat(current_version.note["labelled_through"])
    if (
        current_version.note["rules"] != _build_label_metadata(rules)["rules"]
        or labelled_through > rules.last_label_month
    ):
        raise ValueError(
            "a refresh may only add label months; rebuild the table for other rules"
        )

    processed_df = union_extracts(processed_billing)
    transaction_date = parse_compact_date("transaction_date")
    newly_due_df = processed_df.filter(
        (transaction_date >= labelled_through)
        & (transaction_date < rules.last_label_month)
    )
    affected_ids_df = materialize(
        new_billing.select("msno").union(newly_due_df.select("msno")).distinct()
    )

    affected_billing_df = merge_transactions(
        [
            join_dimension(processed_df, affected_ids_df, "msno", "left_semi"),
            new_billing,
        ],
        rules,
    )
    rebuilt_df = validate_members(
        members.join(affected_ids_df, "msno", "left_semi"), affected_billing_df, rules
    ).kept()
    read_accounts = spark.read.schema(rebuilt_df.schema).parquet
    current_df = read_accounts(current_version.path)
    unaffected_df = current_df.join(
        affected_ids_df.toDF("account_id"), "account_id", "left_anti"
    )
    new_version = publish(
        spark,
        folder,
        unaffected_df.unionByName(rebuilt_df).write.parquet,
        **_build_label_metadata(rules),
    )
    return diff_accounts(current_df, read_accounts(new_version.path))
