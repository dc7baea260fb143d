"""Boundary and brute-force reference tests for eligibility, labels and point-in-time features."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from holdfast.functions.time import timestamp_literal
from holdfast.layouts import ACCOUNT_EVENTS
from holdfast.operators import features
from holdfast.operators.panel import Panel, flow_types_present
from holdfast.settings import Settings
from tests.brute_force import compute_window_measures
from tests.support import (
    make_account,
    accounts,
    assert_same_rows,
    journal,
    records,
    make_df,
    collect_sorted_tuples,
    utc,
)

TYPES = ("invoice_paid", "login")
SETTINGS = Settings(flow_types=TYPES)
MONDAY = utc("2025-06-02")

# Two events with a null account ID that extend a journal's date range to cover all of 2025.
YEAR_BOUNDARY_EVENTS = [
    (None, "2025-01-01", None, None),
    (None, "2025-12-31", None, None),
]


def make_monday_pairs(spark, *account_ids):
    return make_df(
        spark,
        "account_id string, t0 timestamp",
        [(account_id, MONDAY) for account_id in account_ids],
    )


@pytest.fixture(scope="module")
def dirty_events():
    """Generate events with duplicates, nulls, signed values and timestamps within a microsecond of midnight."""
    rng = random.Random(7)
    offsets = [
        timedelta(microseconds=micros) for micros in (0, 0, 1, -1, 45_000_000_000)
    ]
    events = [
        (
            rng.choice(["hot", "hot", "a", "A", None]),
            utc("2025-01-02")
            + timedelta(days=rng.randrange(250))
            + rng.choice(offsets),
            rng.choice([*TYPES, "Login", None]),
            rng.choice([None, -1.0, 0.1, 0.2, -0.3, 1e6 + 0.07, 1 / 3, -1 / 7]),
        )
        for _ in range(500)
    ]
    return [
        ("a", utc("2025-01-01"), "login", 1.0),
        ("a", None, "login", 1.0),
        *events,
        *events[:50],
    ]


@pytest.fixture(scope="module")
def dirty_panel(spark, dirty_events):
    accounts_df = accounts(
        spark, make_account("hot"), make_account("a"), make_account("A")
    )
    return Panel(
        accounts_df, make_df(spark, ACCOUNT_EVENTS.ddl, dirty_events), SETTINGS
    )


def test_rolling_features_match_brute_force(dirty_panel, dirty_events):
    rows = records(dirty_panel.training_set())
    assert len(rows) == 3 * len(dirty_panel.labelled_calendar) > 30
    for row in rows:
        for event_type in TYPES:
            for days in SETTINGS.windows_days:
                expected = compute_window_measures(
                    dirty_events, row["account_id"], event_type, row["t0"], days
                )
                for measure, value in expected.items():
                    actual = row[f"{measure}_{event_type}_{days}d"]
                    assert (
                        actual is None
                        if value is None
                        else actual == pytest.approx(value, rel=1e-12)
                    )


def test_scoring_and_training_features_are_bit_identical(dirty_panel):
    training_df = (
        dirty_panel.training_set()
        .filter(F.col("t0") == timestamp_literal(MONDAY))
        .drop("y")
    )
    repartitioned_panel = Panel(
        dirty_panel.accounts, dirty_panel.events.repartition(5), SETTINGS
    )
    assert_same_rows(
        repartitioned_panel.scoring_set([MONDAY]), training_df, tolerance=0
    )


def test_training_sample_matches_filtered_training_set(dirty_panel):
    sample_df = dirty_panel.training_sample(12)
    assert 4 < sample_df.count() < 24
    assert_same_rows(
        sample_df,
        dirty_panel.training_set().filter(dirty_panel.is_drawn(12)),
        tolerance=0,
    )


def test_window_includes_start_and_excludes_t0(spark):
    times = [
        "2025-05-25 23:59:59.999999",
        "2025-05-26",
        "2025-06-01 23:59:59.999999",
        "2025-06-02",
    ]
    events_df = journal(
        spark,
        [
            ("a", ts, "login", value)
            for ts, value in zip(times, (-1.0, 10.0, 100.0, 1000.0))
        ],
    )
    settings = Settings(flow_types=("login",), windows_days=(7,))
    features_df = features.window_features(
        make_monday_pairs(spark, "a", "silent"), events_df, [MONDAY], settings
    )
    assert collect_sorted_tuples(features_df.drop("t0", "event_type")) == [
        ("a", 2, 1.5, 110.0, None),
        ("silent", 0, 1.0, 0.0, 1.0),
    ]


def test_lifetime_sums_preserve_precision(spark):
    cases = {
        "tiny": [4e-10] * 3,
        "thirds": [1 / 3] * 3,
        "cancelled": [0.1, 0.2, -0.3],
        "huge": [1e15 + 0.5, 1e290],
    }
    events_df = journal(
        spark,
        [
            (account_id, "2025-06-01", "login", value)
            for account_id, values in cases.items()
            for value in values
        ],
    )
    totals_df = features.with_lifetime_totals(
        make_monday_pairs(spark, *cases), events_df, [MONDAY], settings=SETTINGS
    )
    assert dict(collect_sorted_tuples(totals_df.select("account_id", "sum_login"))) == {
        "tiny": pytest.approx(1.2e-9, rel=1e-8, abs=0),
        "thirds": pytest.approx(1, abs=2e-16),
        "cancelled": 0,
        "huge": pytest.approx(1e290),
    }


def test_lifetime_totals_exactly_match_full_history_window(dirty_panel):
    pairs_df = dirty_panel.eligible_pairs().drop("ended_at")
    events_df = dirty_panel.events
    calendar = dirty_panel.calendar
    totals_df = features.with_lifetime_totals(
        pairs_df.drop("started_at"), events_df, calendar, settings=SETTINGS
    )
    features_df = features.with_features(
        pairs_df, events_df, calendar, Settings(flow_types=TYPES, windows_days=(400,))
    )
    expected_df = features_df.selectExpr(
        "account_id",
        "t0",
        *[f"{name}_400d AS {name}" for name in totals_df.columns[2:]],
    )
    assert_same_rows(totals_df, expected_df, tolerance=0)


def test_lifetime_totals_exclude_events_at_or_after_offset_cutoff(spark):
    times = ["1999-01-01", "2025-05-02 23:59:59", "2025-05-03", "2025-06-01"]
    events_df = journal(spark, [("a", ts, "login", 2.5) for ts in times])
    totals_df = features.with_lifetime_totals(
        make_monday_pairs(spark, "a"), events_df, [MONDAY], 30, SETTINGS
    )
    assert collect_sorted_tuples(totals_df.drop("account_id", "t0")) == [
        (0, 0.0, 2, 5.0)
    ]
    with pytest.raises(ValueError, match="future"):
        features.with_lifetime_totals(
            make_monday_pairs(spark, "a"), events_df, [MONDAY], -1
        )


def test_revenue_is_max_value_at_latest_timestamp_before_t0(spark):
    revenue_rows = [
        ("tied", "2025-05-01", 300.0),
        ("tied", "2025-05-01", 100.0),
        ("tied", "2025-05-20", None),
        ("tied", "2025-06-02", 999.0),
        ("free", "2025-04-01", 50.0),
        ("free", "2025-04-01 00:00:01", 0.0),
    ]
    events_df = journal(
        spark,
        [
            (account_id, ts, "monthly_revenue", value)
            for account_id, ts, value in revenue_rows
        ],
    )
    revenue_df = features.with_revenue(
        make_monday_pairs(spark, "tied", "free", "unknown"), events_df, [MONDAY]
    )
    assert collect_sorted_tuples(revenue_df.drop("t0")) == [
        ("free", 0.0, utc("2025-04-01 00:00:01")),
        ("tied", 300.0, utc("2025-05-01")),
        ("unknown", None, None),
    ]


def test_eligibility_and_label_boundaries(spark):
    rows = [
        make_account("just old enough", "2025-04-03"),
        make_account("too young", "2025-04-03 00:00:01"),
        make_account("no start", None),
        make_account("just confirmed gone", ended="2025-05-03"),
        make_account("unconfirmed", ended="2025-05-03 00:00:01"),
        make_account("ends at t0", ended="2025-06-02"),
        make_account("ends at the horizon", ended="2025-07-02"),
        make_account("ends after the horizon", ended="2025-07-02 00:00:01"),
        make_account("repeated", "2025-05-01", "2025-06-10"),
        make_account("repeated", ended="2025-02-01"),
    ]
    prior_events = [(row["account_id"], "2025-02-01", "anything", None) for row in rows]
    events_df = journal(
        spark,
        [
            *YEAR_BOUNDARY_EVENTS,
            *prior_events,
            ("first seen at t0", "2025-06-02", "login", 1.0),
        ],
    )
    panel = Panel(
        accounts(
            spark, *rows, make_account("first seen at t0"), make_account("never seen")
        ),
        events_df,
    )
    assert dict(
        collect_sorted_tuples(panel.labelled_pairs([MONDAY]).select("account_id", "y"))
    ) == {
        "just old enough": 0,
        "unconfirmed": 0,
        "ends at t0": 0,
        "ends at the horizon": 1,
        "ends after the horizon": 0,
        "repeated": 1,
    }


def test_dates_with_unresolved_outcomes_are_observed_but_not_labelled(spark):
    panel = Panel(accounts(spark), journal(spark, YEAR_BOUNDARY_EVENTS))
    assert (panel.calendar[0], panel.calendar[-1]) == (
        utc("2025-04-07"),
        utc("2025-12-29"),
    )
    assert panel.labelled_calendar[-1] == utc("2025-10-27")


def test_calendar_uses_first_event_time_of_day_unless_observing_at_midnight(spark):
    events_df = journal(
        spark,
        [
            ("a", "2025-01-07 08:30", "login", 1.0),
            ("a", "2025-04-21 08:00", "login", 1.0),
        ],
    )
    assert Panel(accounts(spark), events_df).calendar == [
        utc("2025-04-07 08:30"),
        utc("2025-04-14 08:30"),
    ]
    midnight_panel = Panel(
        accounts(spark), events_df, Settings(observe_at_midnight=True)
    )
    assert midnight_panel.calendar == [utc("2025-04-14"), utc("2025-04-21")]


def test_empty_journal_produces_no_rows_and_no_default_scoring_date(spark):
    panel = Panel(accounts(spark, make_account("a")), journal(spark, []), SETTINGS)
    assert panel.training_set().isEmpty() and panel.scoring_set().isEmpty()
    with pytest.raises(ValueError, match="too short"):
        panel.scoring_set([panel.scoring_instant])


def test_scaling_uses_training_rows_only(spark):
    ddl = "account_id string, varied double, constant double"
    training_df = make_df(spark, ddl, [("a", None, 5.0), ("b", 9.0, 5.0)])
    scoring_df = make_df(spark, ddl, [("c", 99.0, 5.0)])
    prepared_df = features.prepare_features(
        scoring_df, training_df, ["varied", "constant"]
    )
    assert dict(
        collect_sorted_tuples(prepared_df.select("feature", "scaled"))
    ) == pytest.approx({"varied": 3.0, "constant": 0.0})
    assert collect_sorted_tuples(
        features.prepare_features(scoring_df, training_df.limit(0), ["varied"]).select(
            "scaled"
        )
    ) == [(None,)]


def test_flow_types_present_excludes_absent_types(dirty_panel):
    assert flow_types_present(dirty_panel.events) == TYPES
