"""Tests for transaction ordering, plans and churn labels against hand-computed results."""

from datetime import date

import pytest

from holdfast.operators import billing as operators
from holdfast.operators import renewals
from tests.support import (
    billing,
    records,
    make_df,
    make_transaction,
    collect_sorted_tuples,
    utc,
)

MARCH = date(2017, 3, 1)

# Per member: (date, expiry, is_cancel) of each transaction, then the expected (renewal_gap, is_churn) for March.
CASES = {
    "renews in time": ([(20170210, 20170312, 0), (20170315, 20170415, 0)], (3, False)),
    "renews on the last day": (
        [(20170210, 20170312, 0), (20170410, 20170510, 0)],
        (29, False),
    ),
    "renews a day late": (
        [(20170210, 20170312, 0), (20170411, 20170511, 0)],
        (30, True),
    ),
    "never renews": ([(20170210, 20170312, 0)], (None, True)),
    "renews early": ([(20170210, 20170312, 0), (20170305, 20170411, 0)], (-7, False)),
    "cancels first": (
        [(20170210, 20170330, 0), (20170301, 20170305, 1), (20170425, 20170525, 0)],
        (51, True),
    ),
    "cancels to later": (
        [(20170210, 20170310, 0), (20170301, 20170520, 1), (20170320, 20170420, 0)],
        (10, False),
    ),
    "cancels to no date": (
        [(20170210, 20170310, 0), (20170301, 0, 1), (20170320, None, 0)],
        (10, False),
    ),
    "cancels after renewing": (
        [(20170210, 20170310, 0), (20170311, 20170411, 0), (20170312, 20170101, 1)],
        (1, False),
    ),
    "cancels on the day": (
        [(20170220, 20170415, 0), (20170220, 20170310, 1)],
        (None, True),
    ),
    "renews on no date": (
        [(20170210, 20170312, 0), (20170332, 20170415, 0)],
        (None, True),
    ),
    "expires later": ([(20170210, 20170615, 0)], None),
    "paid too long ago": ([(20170110, 20170312, 0)], None),
}


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        make_transaction(member, transaction_date, expiry_date, is_cancel=is_cancel)
        for member, (history, _) in CASES.items()
        for transaction_date, expiry_date, is_cancel in history
    ]
    return renewals.build_churn_labels(billing(spark, *rows))


def test_renewal_gaps_and_churn_labels_match_expected_values(labels):
    actual = {
        row["account_id"]: (row["renewal_gap"], row["is_churn"])
        for row in records(labels)
    }
    assert actual == {
        member: expected for member, (_, expected) in CASES.items() if expected
    }


def test_termination_date_is_unadjusted_expiry(labels):
    end_dates = {
        row["account_id"]: row["ended_at"]
        for row in records(renewals.derive_termination_dates(labels))
    }
    assert end_dates["cancels first"] == utc("2017-03-30")
    assert "renews in time" not in end_dates


def test_reactivation_preserves_first_termination(spark):
    billing_df = billing(
        spark,
        make_transaction("a", 20160110, 20160210),
        make_transaction("a", 20160610, 20160710),
    )
    terminations_df = renewals.derive_termination_dates(
        renewals.build_churn_labels(billing_df)
    )
    assert collect_sorted_tuples(terminations_df) == [
        ("a", date(2016, 2, 1), utc("2016-02-10"))
    ]


def test_label_is_censored_while_renewal_window_is_open(spark):
    billing_df = billing(
        spark,
        make_transaction("closed", 20170202, 20170302),
        make_transaction("open", 20170203, 20170303),
    )
    censoring_df = renewals.compute_renewal_gaps(billing_df).select(
        "account_id", "is_censored"
    )
    assert collect_sorted_tuples(censoring_df) == [("closed", False), ("open", True)]


def test_label_agreement_counts_both_mismatch_types_separately(spark, labels):
    label_rows = [
        ("renews in time", 1),
        ("renews early", 1),
        ("never renews", 1),
        ("cancels first", 0),
        ("stranger", 0),
    ]
    supplied_df = make_df(spark, "msno string, is_churn bigint", label_rows)
    assert collect_sorted_tuples(
        renewals.compute_label_agreement(labels, supplied_df, MARCH)
    ) == [(4, 7, 1, 1, 1, 2, 0.25, -2.0)]


def test_same_day_transactions_sort_by_signature_string_descending(spark):
    expected = [
        make_transaction(
            "a", 20170101, 20170301, plan_list_price=99, payment_method_id=41
        ),
        make_transaction(
            "a", 20170101, 20170301, plan_list_price=99, payment_method_id=4
        ),
        make_transaction("a", 20170101, 20170201),
        make_transaction("a", 20170101, 20170301),
        make_transaction("a", 20170101, None),
        make_transaction("a", 20170101, 20170301, is_cancel=1),
        make_transaction("a", 20170101, 20170201, is_cancel=1),
        make_transaction("a", 20170101, None, is_cancel=1),
        make_transaction("a", 20170101, 20170301, plan_list_price=-89),
        make_transaction("a", 20170101, 20170301, plan_list_price=None),
    ]
    sequenced_df = operators.order_transactions(billing(spark, *reversed(expected)))
    assert records(sequenced_df.orderBy("seq").drop("seq")) == expected


def test_merge_drops_only_duplicates_and_out_of_range_expiries(spark):
    expected = [
        make_transaction("a", 20170101, None),
        make_transaction("A", 20170101, None),
        make_transaction("a", 0, 20171299),
    ]
    history_df = billing(spark, *expected, expected[0])
    recent_df = billing(spark, expected[0], make_transaction("a", 20170101, 20180101))
    merged_df = operators.merge_transactions(
        [history_df, recent_df.select(*reversed(recent_df.columns))]
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        billing(spark, *expected)
    )


def test_latest_plan_uses_last_non_null_value_per_column(spark):
    def make_plan(member, price, days, transaction_date=20170101):
        return make_transaction(
            member,
            transaction_date,
            None,
            plan_list_price=price,
            payment_plan_days=days,
        )

    rows = [
        make_plan("annual", 1788, 410),
        make_plan("half to even", 905, 240),
        make_plan("mixed", 300, 30),
        make_plan("mixed", None, 90, transaction_date=20170201),
        make_plan("refund", -89, 30),
        make_plan("unknown", None, None),
        make_plan("zero days", 2, 0),
    ]
    assert collect_sorted_tuples(operators.latest_plan(billing(spark, *rows))) == [
        ("annual", 410, 1788, 130.83, "annual"),
        ("half to even", 240, 905, 113.12, "annual"),
        ("mixed", 90, 300, 100.0, "multi_year"),
        ("refund", 30, -89, 0.0, "monthly"),
        ("unknown", None, None, 0.0, "monthly"),
        ("zero days", 0, 2, 60.0, "monthly"),
    ]


def test_sample_depends_only_on_account_ids_and_seed(spark):
    rows = [make_transaction(f"m{i}", 20170101, None) for i in range(100)]
    unique_dfs = [billing(spark, *rows)]
    duplicated_dfs = [billing(spark, *rows[:40:-1]), billing(spark, *rows[:50] * 5)]
    sample = collect_sorted_tuples(operators.sample_accounts(unique_dfs, 10, seed=1))
    assert sample == collect_sorted_tuples(
        operators.sample_accounts(duplicated_dfs, 10, seed=1)
    )
    assert sample != collect_sorted_tuples(
        operators.sample_accounts(unique_dfs, 10, seed=2)
    )
    assert (len(sample), operators.sample_accounts(duplicated_dfs, 500).count()) == (
        10,
        100,
    )
