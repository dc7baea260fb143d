"""Tests for risk factor selection, call list queries, and account profiles, history and activity."""

from datetime import date

import pytest

from holdfast.layouts import FACTOR_COLUMNS, FACTOR_MAPPING
from holdfast.operators import activity, call_list, factors, profiles
from tests.support import (
    make_account,
    accounts,
    journal,
    make_df,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def mapping(spark):
    actions = {
        "a": " \t\N{NO-BREAK SPACE}",
        "b": "call",
        "c": "write",
        "d": "visit",
        "e": "refund",
    }
    return make_df(
        spark,
        FACTOR_MAPPING.ddl,
        [(origin, origin.upper(), "F", action) for origin, action in actions.items()],
    )


def explained(spark, contributions):
    return make_df(
        spark,
        "model_version string, contributions array<double>",
        [("v1", row) for row in contributions],
    )


@pytest.mark.parametrize(
    ("contributions", "threshold", "actionable_only", "shown"),
    [
        ([0.9, 0.5, 0.1, 0.7, 0.3], 0.2, False, ("[F] A", "[F] D", "[F] B")),
        ([0.9, 0.5, 0.1, 0.7, 0.3], 0.2, True, ("[F] D", "[F] B", "[F] E")),
        ([0.0, 0.2, 0.5, 0.5, -0.9], 0.2, True, ("[F] C", "[F] D", "")),
        ([0.0, 0.0, -0.1, 0.0, 0.0], -1.0, False, ("", "", "")),
        ([0.0, 2e-7, 0.0, 0.0, 0.0], 1e-7, True, ("[F] B", "", "")),
    ],
)
def test_selects_top_three_significant_factors(
    spark, mapping, contributions, threshold, actionable_only, shown
):
    reasons = factors.load_reasons(mapping, list("abcde"))
    factors_df = factors.with_factors(
        explained(spark, [contributions]), reasons, threshold, actionable_only
    )
    assert collect_sorted_tuples(factors_df.select(*FACTOR_COLUMNS)) == [shown]


def test_load_reasons_error_lists_all_unmapped_origins(mapping):
    with pytest.raises(ValueError, match="A, x"):
        factors.load_reasons(mapping, ["A", "b", "x"])


def test_significance_threshold_is_quantile_of_absolute_contributions(spark):
    assert collect_sorted_tuples(
        factors.significance_threshold(explained(spark, [[-4.0, 1.0], [2.0, 3.0]]), 0.5)
    ) == [("v1", 4, 2.5)]
    with pytest.raises(ValueError, match="at least one"):
        factors.significance_threshold(explained(spark, []), 0.5)


def test_call_list_search_is_literal_and_case_sensitive(spark):
    rows = [("a.b", 1, True), ("axb", 1, False), ("A.B", 2, False)]
    call_list_df = make_df(
        spark, "account_id string, risk_decile bigint, is_top_k boolean", rows
    )

    def search_account_ids(**filters):
        return sorted(
            row.account_id
            for row in call_list.search_call_list(call_list_df, **filters).collect()
        )

    assert (
        search_account_ids(text=" a. ") == search_account_ids(top_only=True) == ["a.b"]
    )
    assert search_account_ids(deciles=[2], text=".") == ["A.B"]
    assert len(search_account_ids(text="  ")) == 3


def test_empty_call_list_produces_summary_and_all_coverage_rows(spark):
    empty_df = make_df(
        spark, "is_top_k boolean, factor_1 string, factor_2 string, factor_3 string", []
    )
    assert collect_sorted_tuples(call_list.summarise_call_list(empty_df)) == [
        (0, 0, 0.0)
    ]
    expected = [
        (scope, factor_count, 0, None, None, 0)
        for scope in ("all", "top_k")
        for factor_count in range(4)
    ]
    assert collect_sorted_tuples(call_list.factor_coverage(empty_df)) == expected


def test_profiles_exclude_events_at_or_after_cutoff(spark):
    logins = [
        "2025-01-02",
        "2025-01-18",
        "2025-02-05",
        "2025-02-05 23:00",
        "2025-02-10",
        "2025-02-20",
    ]
    invoices = [("2025-01-20", 149.0), ("2025-01-20", None), ("2025-02-17", 180.0)]
    events = [("a", ts, "login", 1.0) for ts in logins] + [
        ("a", ts, "invoice_issued", amount) for ts, amount in invoices
    ]
    accounts_df = accounts(
        spark, make_account("a", "2025-01-01 23:00"), make_account("silent", None)
    )
    assert collect_sorted_tuples(
        profiles.build_account_profiles(
            accounts_df, journal(spark, events), date(2025, 2, 17)
        )
    ) == [
        (
            "a",
            date(2025, 1, 1),
            47,
            date(2025, 2, 10),
            7,
            3,
            date(2025, 1, 20),
            149.0,
            0,
            0,
        ),
        ("silent", None, None, None, None, 0, None, None, 0, 0),
    ]


def test_history_numbers_duplicates_consecutively_and_filters_by_account(spark):
    ordered_events = [
        ("login", 2.0),
        ("login", 1.0),
        ("login", 1.0),
        ("login", None),
        (None, 5.0),
    ]
    events_df = journal(
        spark,
        [
            (account_id, "2025-01-01", *event)
            for account_id in "ab"
            for event in reversed(ordered_events)
        ],
    )
    history_df = profiles.account_history(
        events_df,
        date(2025, 2, 1),
        only=make_df(spark, "account_id string", [("a",)] * 2),
    )
    assert collect_sorted_tuples(
        history_df.select("seq", "event_type", "event_value")
    ) == [(seq, *event) for seq, event in enumerate(ordered_events, 1)]


def test_weekly_activity_starts_on_monday_and_counts_null_values(spark):
    logins = [("2025-01-06", 3.0), ("2025-01-12 23:59", 4.0), ("2025-01-13", None)]
    weekly_df = activity.weekly_activity(
        journal(spark, [("a", ts, "login", value) for ts, value in logins])
    )
    assert collect_sorted_tuples(weekly_df.drop("account_id", "event_type")) == [
        (date(2025, 1, 6), 2, 7.0),
        (date(2025, 1, 13), 1, 0.0),
    ]
