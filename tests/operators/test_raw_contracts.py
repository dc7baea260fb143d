"""Tests that raw rows are joined to account contract dates before being exploded into events."""

import re

from holdfast.layouts import USAGE
from holdfast.operators import journal
from holdfast.operators.screening import FilterStage
from tests.support import (
    make_account,
    accounts,
    billing,
    get_physical_plan,
    session_setting,
    make_df,
    make_transaction,
    collect_sorted_tuples,
)


def test_journal_is_filtered_without_shuffling_exploded_events(spark, monkeypatch):
    accounts_df = accounts(
        spark,
        make_account("a", "2016-01-01", "2016-03-01"),
        make_account("a", "2016-01-05"),
        make_account(None),
    )
    days = (20151231, 20160101, 20160301, 20160302, 20160601, 20160230)
    transactions_df = billing(
        spark,
        *[
            make_transaction(account_id, day, None, is_cancel=1)
            for account_id in "ab"
            for day in days
        ]
    )
    usage_df = make_df(
        spark,
        USAGE.ddl,
        [
            (account_id, day, 1, None, 0, 0, 3, 4, 90.0)
            for account_id in "aab"
            for day in days
        ],
    )
    expected = collect_sorted_tuples(
        journal.validate_events(
            journal.raw_events(transactions_df, [usage_df, usage_df]), accounts_df
        ).kept()
    )

    monkeypatch.setattr(FilterStage, "store_kept", FilterStage.kept)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        journal_df = journal.build_journal(
            transactions_df, [usage_df, usage_df], accounts_df
        )
        assert (
            re.findall("Generate inline|Join", get_physical_plan(journal_df))
            == ["Generate inline", "Join"] * 2
        )
        assert collect_sorted_tuples(journal_df) == expected and len(expected) == 2 * (
            3 + 4 * 3
        )
