"""Tests that temporal splits prevent leakage: training labels must resolve before the test period."""

from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.operators.folds import DateCount, DateRange, inner_split, temporal_folds
from holdfast.settings import Settings
from tests.support import utc


def make_weekly_date_range(positives: list[int]) -> DateRange:
    start = utc("2024-01-01")
    return DateRange(
        tuple(
            DateCount(start + timedelta(weeks=week), 5, count)
            for week, count in enumerate(positives)
        )
    )


def test_larger_blocks_come_first():
    assert [len(block.dates) for block in make_weekly_date_range([1] * 97).cut(5)] == [
        20,
        20,
        19,
        19,
        19,
    ]


@given(
    weeks=st.integers(7, 120),
    folds=st.integers(1, 6),
    horizon=st.integers(1, 70),
    slack=st.integers(0, 20),
)
def test_training_labels_resolve_before_test_period(weeks, folds, horizon, slack):
    settings = Settings(
        horizon_days=horizon, embargo_days=horizon + 30 + slack, test_folds=folds
    )
    actual_folds = temporal_folds(make_weekly_date_range([1] * weeks), settings)
    assert [fold.number for fold in actual_folds] == list(range(len(actual_folds)))
    assert all(
        fold.train.end + timedelta(days=settings.resolution_days) < fold.test.start
        for fold in actual_folds
    )
    assert all(
        earlier.test.end < later.test.start
        for earlier, later in zip(actual_folds, actual_folds[1:])
    )


def test_skips_folds_with_no_training_rows_after_embargo():
    assert [
        len(fold.train.dates)
        for fold in temporal_folds(make_weekly_date_range([1] * 20))
    ] == [4, 8]


def test_rejects_too_few_dates():
    with pytest.raises(ValueError, match="need 5 dates"):
        temporal_folds(make_weekly_date_range([1] * 4))


@pytest.mark.parametrize(
    ("positives", "reason"),
    [
        ([1], "fewer than two"),
        ([1] * 16, "no inner training rows"),
        ([0] * 15 + [1] * 15, "one class"),
        ([1] * 15 + [0] * 15, "no positive"),
    ],
)
def test_unusable_inner_split_reports_fallback_reason(positives, reason):
    split = inner_split(make_weekly_date_range(positives))
    assert split.fold is None and reason in split.fallback_reason


def test_inner_split_assigns_extra_date_to_first_half():
    fold = inner_split(make_weekly_date_range([1] * 31)).fold
    assert (len(fold.train.dates), len(fold.test.dates)) == (8, 15)
