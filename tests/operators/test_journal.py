"""Tests for building the accounts table and event journal from member, billing and usage data."""

import logging

from holdfast.layouts import MEMBERS, USAGE
from holdfast.operators import accounts as account_table
from holdfast.operators import journal as operators
from holdfast.settings import BillingRules
from tests.support import (
    make_account,
    accounts,
    billing,
    journal,
    make_df,
    make_transaction,
    collect_sorted_tuples,
    utc,
)


def test_only_billed_members_with_valid_dates_become_accounts(spark, caplog):
    members = [
        ("kept", 6, 0, None, -1, 20150101),
        ("no codes", None, 900, "x", None, 20150101),
        ("never billed", 1, 0, None, 1, 20150101),
        ("bad start", 1, 0, None, 1, 20150230),
        ("ends at start", 1, 0, None, 1, 20160210),
    ]
    billed_ids = ["kept", "no codes", "bad start", "ends at start", "no member"]
    transactions_df = billing(
        spark,
        *[make_transaction(member_id, 20160110, 20160210) for member_id in billed_ids]
    )
    with caplog.at_level(logging.INFO, "holdfast"):
        accounts_df = account_table.build_accounts(
            make_df(spark, MEMBERS.ddl, members), transactions_df
        )
    assert collect_sorted_tuples(accounts_df) == [
        (
            "kept",
            utc("2015-01-01"),
            utc("2016-02-10"),
            "monthly",
            149.0,
            "mid",
            "marketplace",
        ),
        (
            "no codes",
            utc("2015-01-01"),
            utc("2016-02-10"),
            "monthly",
            149.0,
            "micro",
            "direct",
        ),
    ]
    assert "bd, gender" in caplog.text
    assert (
        "'not_billed': 1, 'bad_start': 1, 'ends_before_start': 1, 'kept': 2"
        in caplog.text
    )


def test_logs_drop_counts_when_all_rows_are_dropped(spark, caplog):
    members_df = make_df(
        spark, MEMBERS.ddl, [("never billed", 1, 0, None, 1, 20150101)]
    )
    with caplog.at_level(logging.INFO, "holdfast"):
        assert account_table.build_accounts(members_df, billing(spark)).isEmpty()
    assert "'not_billed': 1" in caplog.text


def test_transaction_produces_two_to_five_events(spark):
    transactions_df = billing(
        spark,
        make_transaction(
            "all", 20170101, None, actual_amount_paid=100, is_cancel=1, is_auto_renew=0
        ),
        make_transaction("least", 201701, None, plan_list_price=None),
    )
    assert collect_sorted_tuples(operators.billing_events(transactions_df)) == [
        ("all", utc("2017-01-01"), "auto_renew_off", 1),
        ("all", utc("2017-01-01"), "cancellation", 1),
        ("all", utc("2017-01-01"), "invoice_issued", 149),
        ("all", utc("2017-01-01"), "monthly_revenue", 149),
        ("all", utc("2017-01-01"), "payment_shortfall", 49),
        ("least", None, "invoice_issued", None),
        ("least", None, "monthly_revenue", 0),
    ]


def test_usage_row_always_produces_three_events(spark):
    rows = [
        ("busy", 20170101, 1, None, 0, 0, 3, 4, 90.0),
        ("idle", 20170101, 0, 0, 0, 0, 0, None, None),
    ]
    assert collect_sorted_tuples(
        operators.usage_events(make_df(spark, USAGE.ddl, rows)).drop("event_ts")
    ) == [
        ("busy", "completion_rate", 0.75),
        ("busy", "login", 4),
        ("busy", "usage_minutes", 1.5),
        ("idle", "completion_rate", None),
        ("idle", "login", None),
        ("idle", "usage_minutes", None),
    ]


def test_event_validation_includes_contract_boundaries_and_grace_period(spark):
    days = [None, "2016-12-31", "2017-01-01", "2017-02-01", "2017-02-02", "2017-03-03"]
    events_df = journal(
        spark,
        [
            *[("a", day, "login", None) for day in days],
            ("A", "2017-01-05", "login", 1.0),
        ],
    )
    accounts_df = accounts(spark, make_account("a", "2017-01-01", "2017-02-01"))
    assert dict(
        collect_sorted_tuples(
            operators.validate_events(events_df, accounts_df).report().drop("stage")
        )
    ) == {
        "bad_date": 1,
        "unknown_account": 1,
        "before_start": 1,
        "unconfirmed_end": 1,
        "after_end": 1,
        "kept": 2,
    }
    assert (
        operators.validate_events(events_df, accounts_df, BillingRules(grace_days=30))
        .kept()
        .count()
        == 4
    )


def test_duplicate_rows_are_perturbed_independently_and_deterministically(spark):
    events_df = journal(
        spark,
        [("a", "2025-01-01", "login", 1.0)] * 2000 + [(None, None, None, 2.0)] * 2000,
    )
    perturbed_rows = collect_sorted_tuples(operators.perturb_journal(events_df))
    assert perturbed_rows == collect_sorted_tuples(
        operators.perturb_journal(events_df.repartition(3))
    )
    assert 4100 < len(perturbed_rows) < 4260
    assert 160 < sum(value is None for *_, value in perturbed_rows) < 260


def test_diff_accounts_uses_null_safe_equality(spark):
    before_df = accounts(
        spark,
        make_account("same"),
        make_account("revived", ended="2021-01-01"),
        make_account("gone"),
    )
    after_df = accounts(
        spark, make_account("same"), make_account("revived"), make_account("new")
    )
    changes_df = account_table.diff_accounts(before_df, after_df)
    assert collect_sorted_tuples(
        changes_df.select("account_id", "change_type", "ended_at", "previous_ended_at")
    ) == [
        ("gone", "deleted", None, None),
        ("new", "inserted", None, None),
        ("revived", "updated", None, utc("2021-01-01")),
        ("same", "unchanged", None, None),
    ]
