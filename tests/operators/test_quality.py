"""Tests that data quality checks detect injected violations and report none for valid data."""

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast.layouts import ACCOUNTS, CALL_LIST, ACCOUNT_EVENTS
from holdfast.operators import quality
from tests.support import (
    make_account,
    accounts,
    journal,
    get_physical_plan,
    records,
    session_setting,
    make_df,
    collect_sorted_tuples,
    utc,
)

NOW = utc("2026-01-01")


@pytest.fixture
def sound_events(spark):
    return journal(spark, [("a", "2020-01-01", "login", None)])


def test_valid_tables_produce_empty_report(spark, sound_events):
    without_seats_df = accounts(spark, make_account("a")).drop("seats")
    assert quality.validate_dataset(
        without_seats_df, sound_events, NOW, blocking=True
    ).isEmpty()


def test_event_checks_avoid_sort_when_accounts_are_too_large_to_broadcast(spark):
    events_df = journal(
        spark,
        [
            (account_id, "2019-01-01", "login", None)
            for account_id in ("a", "a", "orphan", None)
        ],
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        violations_df = quality.check_events(
            events_df, accounts(spark, make_account("a"), make_account("a"))
        )
        assert "Sort" not in get_physical_plan(violations_df)
        assert collect_sorted_tuples(violations_df) == [
            ("account_exists", "orphan", 1),
            ("account_id_not_null", None, 1),
            ("event_after_start", "a", 2),
        ]


def test_detects_violations_of_each_account_invariant(spark):
    accounts_df = accounts(
        spark,
        make_account("twice"),
        make_account("twice", mrr=-1.0),
        make_account(None),
        make_account(None),
        make_account("backwards", "2020-01-01", "2020-01-01"),
        make_account("future", "2026-01-02", "2026-01-03"),
        make_account("just now", "2026-01-01", seats=-5),
        make_account("odd", None, segment="Small", seats=None),
    )
    assert collect_sorted_tuples(quality.check_accounts(accounts_df, NOW)) == [
        ("account_id_not_null", None, 2),
        ("account_id_unique", None, 2),
        ("account_id_unique", "twice", 2),
        ("ended_after_start", "backwards", 1),
        ("ended_at_not_in_future", "future", 1),
        ("mrr_non_negative", "twice", 1),
        ("seats_not_null", "odd", 1),
        ("segment_in_nomenclature", "odd", 1),
        ("started_at_not_in_future", "future", 1),
        ("started_at_not_null", "odd", 1),
    ]


def test_events_are_validated_once_against_widest_date_range_of_duplicate_accounts(
    spark,
):
    duplicates_df = accounts(
        spark,
        make_account("a", "2020-01-01", "2020-06-01"),
        make_account("a", "2020-03-01", "2021-01-01"),
    )
    days = ["2019-12-31", "2020-01-01", "2021-01-01", "2021-01-02"]
    invalid_events = [("a ", "2020-05-01", "Login", 1.0), (None, None, None, None)]
    assert collect_sorted_tuples(
        quality.check_events(
            journal(spark, [("a", day, "login", 1.0) for day in days] + invalid_events),
            duplicates_df,
        )
    ) == [
        ("account_exists", "a ", 1),
        ("account_id_not_null", None, 1),
        ("event_after_start", "a", 1),
        ("event_before_end", "a", 1),
        ("event_ts_not_null", None, 1),
        ("event_type_in_nomenclature", "a ", 1),
        ("event_type_not_null", None, 1),
    ]


def test_column_checks_detect_schema_mismatches(spark, sound_events):
    missing_columns_df = accounts(spark, make_account("a")).drop(
        "seats", "mrr", "segment"
    )
    assert collect_sorted_tuples(
        quality.check_columns(missing_columns_df, ACCOUNTS)
    ) == [("core_columns_present", 2)]
    invalid_schema_df = sound_events.withColumns(
        {"event_ts": F.expr("timestamp_ntz '2020-01-01'"), "page": F.lit(1)}
    )
    violations = collect_sorted_tuples(
        quality.check_columns(invalid_schema_df, ACCOUNT_EVENTS)
    )
    assert violations == [("event_ts_timezone_aware", 1), ("no_undeclared_column", 1)]


def test_blocking_validation_reports_all_violations_in_one_error(spark):
    orphans_df = journal(
        spark,
        [
            (account_id, "2020-05-01", "login", 1.0)
            for account_id in [*"gfedcbb", "Z", None]
        ],
    )
    ntz_events_df = orphans_df.withColumn(
        "event_ts", F.col("event_ts").cast("timestamp_ntz")
    )
    with pytest.raises(quality.ContractBreach, match="account_exists") as exc_info:
        quality.validate_dataset(
            accounts(spark, make_account("a")).drop("channel"),
            ntz_events_df,
            NOW,
            blocking=True,
        )
    assert {
        row.invariant: (row.violations, row.sample_ids)
        for row in exc_info.value.breaches
    } == {
        "core_columns_present": (1, []),
        "event_ts_timezone_aware": (9, []),
        "account_id_not_null": (1, []),
        "account_exists": (8, ["Z", "b", "c", "d", "e"]),
    }


@pytest.fixture
def call_list(spark):
    batch_id = str(uuid.uuid4())
    rows = [
        (
            batch_id,
            date(2025, 1, day),
            f"a{rank}",
            rank,
            1,
            True,
            0.0,
            "x" * 255,
            "",
            "",
            0.5,
            "v1",
        )
        for day in (6, 13)
        for rank in (1, 2, 3)
    ]
    return make_df(spark, CALL_LIST.ddl, rows)


def test_valid_call_list_passes_with_ranks_restarting_per_date(call_list):
    assert [
        row["violations"]
        for row in records(quality.check_call_list(call_list, blocking=True))
    ] == [0] * 8


@pytest.mark.parametrize(
    ("column", "fault", "invariant", "violations"),
    [
        ("priority_rank", "priority_rank * 2", "rank_sequence", 4),
        ("priority_rank", "1L", "rank_sequence", 4),
        ("batch_run_id", "batch_run_id || '\\n'", "batch_id", 6),
        ("account_id", "nullif(account_id, 'a1')", "account_id", 2),
        ("model_version", "''", "model_version", 6),
        ("risk_decile", "priority_rank - 1", "decile", 2),
        ("mrr", "double(NULL)", "mrr", 6),
        ("factor_3", "factor_1 || 'x'", "label_length", 6),
        ("extra", "1", "columns", 1),
    ],
)
def test_invalid_call_list_reports_violated_invariant(
    call_list, column, fault, invariant, violations
):
    with pytest.raises(quality.ContractBreach) as exc_info:
        quality.check_call_list(
            call_list.withColumn(column, F.expr(fault)), blocking=True
        )
    assert [tuple(row) for row in exc_info.value.breaches] == [(invariant, violations)]
