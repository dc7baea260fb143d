"""Tests that quality checks on a stored journal find every violation without shuffling valid events."""

from holdfast.operators import quality
from holdfast.scratch import materialize
from tests.support import (
    make_account,
    accounts,
    journal,
    get_physical_plan,
    session_setting,
    collect_sorted_tuples,
)


def test_uses_broadcast_join_when_few_accounts_have_violations(spark):
    accounts_df = accounts(spark, make_account("a", "2025-01-01", "2025-06-01")).drop(
        "account_id"
    )
    accounts_df = (
        spark.range(20_000)
        .selectExpr("string(id) AS account_id")
        .crossJoin(accounts_df)
    )
    event_times = {
        "1": "2024-12-31",
        "2": "2025-06-04",
        "3": "2025-06-03",
        "orphan": "2025-02-01",
        None: "2025-02-01",
    }
    events_df = journal(
        spark,
        [
            (account_id, day, "login", 1.0)
            for account_id, ts in event_times.items()
            for day in (ts, "2025-01-01")
        ],
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "50k"):
        violations_df = quality.check_events(
            events_df, accounts_df, grace_days=2, is_stored=True
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            violations_df
        ) and "ShuffledHashJoin" not in get_physical_plan(violations_df)
        assert collect_sorted_tuples(violations_df) == [
            ("account_exists", "orphan", 2),
            ("account_id_not_null", None, 2),
            ("event_after_start", "1", 1),
            ("event_before_end", "2", 1),
        ]


def test_finds_accounts_with_violations_without_join_or_sort(spark, monkeypatch):
    duplicate_accounts = [
        make_account("a", "2025-01-01", "2025-02-01"),
        make_account("a", "2025-03-01", "2025-06-01"),
    ]
    accounts_df = accounts(
        spark,
        *duplicate_accounts,
        make_account("open", "2025-02-01"),
        make_account("silent"),
        make_account(None),
    )
    days = ("2024-12-31", "2025-02-15", "2025-06-02", "2025-06-02", None)
    rows = [
        (account_id, day, "login", 1.0)
        for account_id in ("a", "open", "orphan", None)
        for day in days
    ]
    events_df = journal(spark, [*rows, ("timeless orphan", None, "login", 1.0)])
    plans = []
    monkeypatch.setattr(
        "holdfast.operators.journal.materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )

    violations = collect_sorted_tuples(
        quality.check_events(events_df, accounts_df, is_stored=True)
    )
    assert violations == collect_sorted_tuples(
        quality.check_events(events_df, accounts_df)
    )
    assert {
        ("event_before_end", "a", 2),
        ("account_exists", "timeless orphan", 1),
    } <= set(violations)
    assert plans and not [plan for plan in plans if "Join" in plan or "Sort" in plan]
