"""Time-series splits with an embargo, so that no training label resolves during a test period.

Splits depend only on dates. They are computed from counts per observation date and applied to
the data as range filters on ``t0``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.arrays import constant_array
from holdfast.functions.time import add_days, from_micros, timestamp_literal
from holdfast.session import create_small_dataframe
from holdfast.settings import Settings

FOLD_TABLE_SCHEMA = (
    "fold int, train_end timestamp, test_start timestamp, test_end timestamp, "
    "train_rows bigint, train_positives bigint, test_rows bigint, test_positives bigint"
)


class DateCount(NamedTuple):
    """Row and positive-label counts for one observation date."""

    t0: datetime
    rows: int
    positives: int


@dataclass(frozen=True)
class DateRange:
    """Consecutive observation dates of the labelled dataset, in ascending order."""

    dates: tuple[DateCount, ...]

    @property
    def start(self) -> datetime:
        return self.dates[0].t0

    @property
    def end(self) -> datetime:
        return self.dates[-1].t0

    @property
    def instants(self) -> list[datetime]:
        return [day.t0 for day in self.dates]

    @property
    def rows(self) -> int:
        return sum(day.rows for day in self.dates)

    @property
    def positives(self) -> int:
        return sum(day.positives for day in self.dates)

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.rows

    def holds(self) -> Column:
        """Return a predicate matching rows whose ``t0`` is within this range, inclusive."""
        return F.col("t0").between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )

    def before(self, cutoff: datetime) -> DateRange:
        """Return the dates strictly before ``cutoff``."""
        return DateRange(tuple(day for day in self.dates if day.t0 < cutoff))

    def cut(self, num_blocks: int) -> list[DateRange]:
        """Split into consecutive blocks whose sizes differ by at most one date, larger blocks first."""
        block_size, remainder = divmod(len(self.dates), num_blocks)
        boundaries = accumulate(
            (block_size + (index < remainder) for index in range(num_blocks)), initial=0
        )
        return [
            DateRange(self.dates[start:stop]) for start, stop in pairwise(boundaries)
        ]


@dataclass(frozen=True)
class Fold:
    """A test period and the preceding dates that are eligible for training."""

    number: int
    train: DateRange
    test: DateRange

    def figures(self) -> dict[str, Any]:
        """Return the fold's boundaries and counts as a row matching ``FOLD_TABLE_SCHEMA``."""
        return {
            "fold": self.number,
            "train_end": self.train.end,
            "test_start": self.test.start,
            "test_end": self.test.end,
            "train_rows": self.train.rows,
            "train_positives": self.train.positives,
            "test_rows": self.test.rows,
            "test_positives": self.test.positives,
        }


class InnerSplit(NamedTuple):
    """The validation split for model selection, or the reason none is available."""

    fold: Fold | None
    fallback_reason: str | None = None


def count_by_date(labelled_df: DataFrame) -> DateRange:
    """Count rows and positive labels per ``t0``."""
    date_rows = (
        labelled_df.groupBy(F.unix_micros("t0")).agg(F.count("*"), F.sum("y")).collect()
    )
    return DateRange(
        tuple(DateCount(from_micros(t0), *counts) for t0, *counts in sorted(date_rows))
    )


def _build_embargoed_folds(
    history: DateRange, num_folds: int, settings: Settings
) -> list[Fold]:
    if len(history.dates) <= num_folds:
        raise ValueError(
            f"{num_folds} test periods need {num_folds + 1} dates, not {len(history.dates)}"
        )
    embargo = timedelta(days=settings.embargo_days)
    splits = [
        (history.before(test.start - embargo), test)
        for test in history.cut(num_folds + 1)[1:]
    ]
    valid_splits = [(train, test) for train, test in splits if train.dates]
    return [
        Fold(fold_number, train, test)
        for fold_number, (train, test) in enumerate(valid_splits)
    ]


def temporal_folds(history: DateRange, settings: Settings = Settings()) -> list[Fold]:
    """Build an expanding-window fold per date block after the first, skipping folds with no training dates."""
    return _build_embargoed_folds(history, settings.test_folds, settings)


def inner_split(train: DateRange, settings: Settings = Settings()) -> InnerSplit:
    """Hold out the second half of the training dates for validation, using the same embargo as the outer folds."""
    if len(train.dates) < 2:
        return InnerSplit(None, "fewer than two training dates")
    folds = _build_embargoed_folds(train, 1, settings)
    if not folds:
        return InnerSplit(None, "the embargo leaves no inner training rows")
    if not folds[0].train.has_both_classes:
        return InnerSplit(None, "the inner training rows hold one class")
    if not folds[0].test.positives:
        return InnerSplit(None, "the validation rows hold no positive")
    return InnerSplit(folds[0])


def fold_table(spark: SparkSession, folds: Sequence[Fold]) -> DataFrame:
    """Return one row per fold with its date boundaries and counts."""
    return create_small_dataframe(
        spark, [fold.figures() for fold in folds], FOLD_TABLE_SCHEMA
    )


def in_any_date_range(ranges: Sequence[DateRange]) -> Column:
    """Return a predicate matching rows whose ``t0`` is within any of the ranges."""
    return reduce(
        or_, [date_range.holds() for date_range in dict.fromkeys(ranges)], F.lit(False)
    )


def assign_test_fold(folds: Sequence[Fold]) -> Column:
    """Return the number of the fold whose test period contains the row, or null if there is none."""
    fold_cases = [F.when(fold.test.holds(), fold.number) for fold in folds]
    return F.coalesce(*fold_cases, F.lit(None).cast("int"))


def fold_overlaps(
    labelled_df: DataFrame,
    folds: Sequence[Fold],
    candidate_embargo_days: Sequence[int],
    settings: Settings = Settings(),
) -> DataFrame:
    """Count training rows whose label is unresolved at the test start, per fold and candidate embargo."""
    trials = [
        {
            "fold": fold.number,
            "embargo_days": days,
            "test_start": fold.test.start,
            "cutoff": fold.test.start - timedelta(days=days),
        }
        for fold in folds
        for days in candidate_embargo_days
    ]
    trial_schema = (
        "struct<fold: int, embargo_days: int, test_start: timestamp, cutoff: timestamp>"
    )
    label_timestamps = {
        "resolved_at": add_days("t0", settings.resolution_days),
        "confirmed_at": add_days("ended_at", settings.confirmation_delay_days),
    }
    return (
        labelled_df.withColumns(label_timestamps)
        .select("*", F.inline(constant_array(trials, trial_schema)))
        .groupBy("fold", "embargo_days")
        .agg(
            F.expr("count_if(t0 < cutoff) AS train_rows"),
            F.expr(
                "count_if(t0 < cutoff AND resolved_at >= test_start) AS overlapping_rows"
            ),
            F.expr(
                "count_if(t0 < cutoff AND y = 1 AND confirmed_at >= test_start) AS late_positives"
            ),
        )
    )
