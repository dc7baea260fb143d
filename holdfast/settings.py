"""Job configuration, with defaults for a weekly retention campaign."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from holdfast.layouts import FLOW_TYPES

DEFAULT_SEED = 20260907
FREQUENCIES = ("daily", "weekly", "monthly")


@dataclass(frozen=True)
class Source:
    """Dataset provenance, recorded on every model, report and export."""

    label: str
    is_synthetic: bool = False


@dataclass(frozen=True)
class BillingRules:
    """Rules for deriving labels, accounts and the event journal from raw billing rows.

    Attributes:
        first_label_month, last_label_month: start dates of the first and last expiry months to label.
        renewal_days: a member who has not renewed this many days after expiry has churned.
        implausible_expiry: rows that expire on or after this ``yyyyMMdd`` value are dropped.
        contract_buckets: maximum plan length, in days, for each contract type; longer plans are annual.
        grace_days: events up to this many days after an account's termination are retained.
    """

    first_label_month: date = date(2015, 2, 1)
    last_label_month: date = date(2017, 3, 1)
    renewal_days: int = 30
    implausible_expiry: int = 20180101
    contract_buckets: tuple[tuple[int, str], ...] = (
        (45, "monthly"),
        (180, "multi_year"),
    )
    grace_days: int = 0

    def __post_init__(self) -> None:
        if self.first_label_month.day != 1 or self.last_label_month.day != 1:
            raise ValueError("label months are named by their first day")
        if self.first_label_month > self.last_label_month:
            raise ValueError("the first label month comes after the last")


@dataclass(frozen=True)
class Settings:
    """Settings for the observation grid, backtesting and call list generation.

    Attributes:
        horizon_days: an observation is labelled positive if the account churns within this many days.
        confirmation_delay_days: days between a termination date and its confirmation.
        embargo_days: gap between the last training date and the first test date.
        min_age_days: minimum account age to be eligible for observation.
        min_history_days: minimum event history required before the first observation date.
        frequency: observation frequency: daily, weekly (Mondays) or monthly (first of the month).
        observe_at_midnight: observe at midnight UTC instead of the first event's time of day.
        windows_days: lengths of the rolling feature windows.
        flow_types: event types to compute rolling features for.
        capacity: number of calls the team can make per scoring period.
        scoring_period: period covered by one call list; weekly periods run Tuesday through Monday.
        test_folds: number of test periods in a backtest.
        significance_quantile: quantile of absolute contributions that a reason must exceed to be shown.
        threshold_sample_rows: approximate number of training rows sampled for a stored threshold; 0 for all.
        max_label_length: maximum length of a factor label in an export.
        seed: random seed for reproducible sampling.
    """

    horizon_days: int = 30
    confirmation_delay_days: int = 30
    embargo_days: int = 60
    min_age_days: int = 60
    min_history_days: int = 90
    frequency: str = "weekly"
    observe_at_midnight: bool = False
    windows_days: tuple[int, ...] = (7, 30, 90)
    flow_types: tuple[str, ...] = FLOW_TYPES
    capacity: int = 50
    scoring_period: str = "weekly"
    test_folds: int = 4
    significance_quantile: float = 0.75
    threshold_sample_rows: int = 50_000
    max_label_length: int = 255
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not {self.frequency, self.scoring_period} <= set(FREQUENCIES):
            raise ValueError(
                f"frequency and scoring_period must be one of {FREQUENCIES}"
            )
        if (
            min(self.horizon_days, self.capacity, self.test_folds, *self.windows_days)
            < 1
        ):
            raise ValueError("horizon, capacity, folds and windows must be positive")
        if (
            min(
                self.confirmation_delay_days,
                self.min_age_days,
                self.min_history_days,
                self.threshold_sample_rows,
            )
            < 0
        ):
            raise ValueError(
                "delay, minimum age, minimum history and sample size cannot be negative"
            )
        if not 0 <= self.significance_quantile <= 1:
            raise ValueError("the significance quantile must lie between 0 and 1")
        if self.embargo_days < self.resolution_days:
            raise ValueError(
                f"an embargo of {self.embargo_days} days is shorter than the "
                f"{self.resolution_days} days that a label needs to resolve"
            )
        if not all(
            re.fullmatch("[a-z_]+", event_type) for event_type in self.flow_types
        ):
            raise ValueError(
                "flow types name features, so they must be lower-case letters and underscores"
            )

    @property
    def resolution_days(self) -> int:
        """Number of days from an observation date until its label is known."""
        return self.horizon_days + self.confirmation_delay_days
