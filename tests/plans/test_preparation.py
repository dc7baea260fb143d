"""Tests that preparation and refresh never publish invalid data and skip completed work on restart."""

import logging
from datetime import date

import pytest

from holdfast.functions.time import add_days
from holdfast.layouts import MEMBERS
from holdfast.operators import joins, journal
from holdfast.operators.quality import ContractBreach
from holdfast.plans import refresh
from holdfast.settings import BillingRules
from tests.support import billing, make_df, make_transaction, collect_sorted_tuples, utc


def count_write_attempts(tmp_path, table_name):
    return len(list((tmp_path / "out" / "shop" / table_name).iterdir()))


def test_refresh_revises_terminations_and_is_idempotent(spark, tmp_path):
    account_ids = ["revived", "lapses", "joins", "steady", "ends before start"]
    start_dates = dict.fromkeys(account_ids, 20150101) | {"ends before start": 20170320}
    members_df = make_df(
        spark,
        MEMBERS.ddl,
        [
            (account_id, 1, 0, None, 1, start)
            for account_id, start in start_dates.items()
        ],
    )
    history_df = billing(
        spark,
        make_transaction("revived", 20170105, 20170205),
        make_transaction("lapses", 20170210, 20170310),
        make_transaction("steady", 20160101, 20171201),
        make_transaction("ends before start", 20170210, 20170310),
    )
    late_df = billing(
        spark,
        make_transaction("revived", 20170206, 20171206),
        make_transaction("joins", 20170301, 20170401),
    )
    folder, rules = str(tmp_path), BillingRules()
    refresh.store_accounts(
        folder,
        members_df,
        [history_df],
        BillingRules(last_label_month=date(2017, 2, 1)),
    )

    changes_df = refresh.refresh_accounts(
        folder, members_df, [history_df], late_df, rules
    )
    assert collect_sorted_tuples(
        changes_df.select("account_id", "change_type", "previous_ended_at", "ended_at")
    ) == [
        ("ends before start", "deleted", None, None),
        ("joins", "inserted", None, None),
        ("lapses", "updated", None, utc("2017-03-10")),
        ("revived", "updated", utc("2017-02-05"), None),
        ("steady", "unchanged", None, None),
    ]
    rerun_df = refresh.refresh_accounts(
        folder, members_df, [history_df, late_df], late_df, rules
    )
    assert collect_sorted_tuples(rerun_df.groupBy("change_type").count()) == [
        ("unchanged", 4)
    ]
    with pytest.raises(ValueError, match="only add label months"):
        refresh.refresh_accounts(
            folder, members_df, [history_df], late_df, BillingRules(renewal_days=10)
        )
