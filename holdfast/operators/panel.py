"""The observation panel: the eligible accounts on each observation date, and their labels.

A *pair* is an account and an observation timestamp ``t0``. Features use data strictly before
``t0``, and the label ``y`` uses data strictly after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.feature_names import event_type_of, feature_names
from holdfast.functions.numeric import uniform_draw
from holdfast.functions.time import (
    add_days,
    as_instant,
    datetime_range,
    explode_timestamps_near_range,
)
from holdfast.operators.features import (
    with_features,
    with_packed_features,
    with_revenue,
)
from holdfast.operators.folds import DateRange, Fold, count_by_date, temporal_folds
from holdfast.operators.joins import join_dimension
from holdfast.operators.journal_index import JournalIndex, Span, journal_span
from holdfast.scratch import materialize
from holdfast.settings import Settings

# Packed rows are unique, so skip dictionary encoding. Keep row groups small: each read or write task buffers one.
_PACKED_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.block.size": str(2**24),
}


def lifespans(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each account's earliest start, latest end and first event time in a single shuffle."""
    return (
        accounts.select("account_id", "started_at", "ended_at")
        .unionByName(events.select("account_id", "event_ts"), allowMissingColumns=True)
        .filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min("event_ts").alias("first_seen"),
        )
    )


class Panel:
    """An account table and its event journal, observed at regular intervals.

    Only start and end dates are read from the account table. Its other columns are a snapshot
    at extraction time and would leak future data into past observations.

    Given the ``index`` of a stored journal, only the months within the feature lookback are read.
    Set ``in_batches`` for jobs that read most features across many dates; see ``with_features``.
    """

    def __init__(
        self,
        accounts: DataFrame,
        events: DataFrame,
        settings: Settings = Settings(),
        index: JournalIndex | None = None,
        in_batches: bool = False,
    ) -> None:
        self.accounts = accounts
        self.events = events
        self.settings = settings
        self.features = feature_names(settings.flow_types, settings.windows_days)
        self._index = index
        self._in_batches = in_batches
        self._prunable_events = index.partitioned if index else events

    def with_accounts(self, accounts: DataFrame) -> Panel:
        """Return a panel with the same journal and calendar but a different account table."""
        new_panel = Panel(
            accounts, self.events, self.settings, self._index, self._in_batches
        )
        new_panel.journal_span = self.journal_span
        return new_panel

    @cached_property
    def journal_span(self) -> Span | None:
        """The journal's first and last timestamps, or ``None`` if it has none."""
        return self._index.span if self._index else journal_span(self.events)

    @cached_property
    def calendar(self) -> list[datetime]:
        """The observation timestamps, from the end of the minimum history period through the last event."""
        if self.journal_span is None:
            return []
        first_ts, last_ts = self.journal_span
        start = first_ts + timedelta(days=self.settings.min_history_days)
        anchor = start.date() if self.settings.observe_at_midnight else start
        return [
            t0
            for t0 in datetime_range(anchor, last_ts, self.settings.frequency)
            if t0 >= start
        ]

    @cached_property
    def labelled_calendar(self) -> list[datetime]:
        """The observation timestamps whose outcomes are all confirmed by the end of the journal."""
        resolution_delay = timedelta(days=self.settings.resolution_days)
        return [
            t0 for t0 in self.calendar if t0 <= self.journal_span[1] - resolution_delay
        ]

    @property
    def scoring_instant(self) -> datetime:
        """The default scoring timestamp: the latest one in the calendar."""
        if not self.calendar:
            raise ValueError("the journal is too short for any observation date")
        return self.calendar[-1]

    @cached_property
    def _lifespans(self) -> DataFrame:
        return lifespans(
            self.accounts, self._index.first_events if self._index else self.events
        )

    def eligible_pairs(self, calendar: Sequence[datetime] | None = None) -> DataFrame:
        """Return, per ``t0``, the accounts that meet the minimum age and have a prior event and no confirmed churn."""
        eligibility_cols = {
            "old_enough_at": add_days("started_at", self.settings.min_age_days),
            "confirmed_gone_at": add_days(
                "ended_at", self.settings.confirmation_delay_days
            ),
        }
        eligible_range = F.greatest("old_enough_at", "first_seen"), F.col(
            "confirmed_gone_at"
        )
        return (
            self._lifespans.withColumns(eligibility_cols)
            .withColumn(
                "t0",
                explode_timestamps_near_range(
                    self.calendar if calendar is None else calendar, *eligible_range
                ),
            )
            .filter(
                "t0 >= old_enough_at AND t0 > first_seen AND (ended_at IS NULL OR t0 < confirmed_gone_at)"
            )
            .select("account_id", "t0", "started_at", "ended_at")
        )

    def _with_known_outcome(
        self, calendar: Sequence[datetime] | None
    ) -> list[datetime]:
        labelled_dates = self.labelled_calendar
        return (
            labelled_dates
            if calendar is None
            else sorted(set(labelled_dates) & set(calendar))
        )

    def labelled_pairs(self, calendar: Sequence[datetime] | None = None) -> DataFrame:
        """Return eligible pairs with the label ``y``. Pairs with unresolved outcomes are excluded, not labelled 0."""
        return (
            self.eligible_pairs(self._with_known_outcome(calendar))
            .withColumn("horizon", add_days("t0", self.settings.horizon_days))
            .selectExpr(
                "* EXCEPT (horizon)",
                "if(ended_at > t0 AND ended_at <= horizon, 1L, 0L) AS y",
            )
        )

    def labelled_grid(self) -> DataFrame:
        """Return ``account_id``, ``t0``, ``y`` and ``mrr`` (point-in-time revenue, or 0 if unknown)."""
        revenue_df = with_revenue(
            self.labelled_pairs(), self._prunable_events, self.labelled_calendar
        )
        return revenue_df.selectExpr(
            "account_id", "t0", "y", "coalesce(revenue, 0D) AS mrr"
        )

    def _with_features(
        self,
        pairs: DataFrame,
        calendar: Sequence[datetime],
        needed: Sequence[str] | None,
    ) -> DataFrame:
        required_types = {event_type_of(name) for name in needed or self.features}
        flow_types = tuple(
            event_type
            for event_type in self.settings.flow_types
            if event_type in required_types
        )
        settings = replace(self.settings, flow_types=flow_types)
        return with_features(
            pairs.drop("ended_at"),
            self._prunable_events,
            calendar,
            settings,
            self._in_batches,
        )

    def training_set(
        self,
        calendar: Sequence[datetime] | None = None,
        needed: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return ``account_id``, ``t0``, ``y`` and the features of every labelled pair.

        Args:
            calendar: the dates to compute. Defaults to all dates with known outcomes.
            needed: the features that the model requires. Event types that these features do not
                use are not read.
        """
        labelled_dates = self._with_known_outcome(calendar)
        return self._with_features(
            self.labelled_pairs(labelled_dates), labelled_dates, needed
        )

    @cached_property
    def stored_training_set(self) -> DataFrame:
        """The full training set, materialized once for jobs that read it repeatedly."""
        # Dictionary-encoding every feature takes longer than writing the bytes it would save.
        return materialize(
            self.training_set(), options={"parquet.enable.dictionary": "false"}
        )

    @property
    def _packs(self) -> bool:
        return self._in_batches and bool(self.settings.flow_types)

    def model_rows(self, calendar: Sequence[datetime] | None = None) -> DataFrame:
        """Return the training set for jobs that read features as a matrix. It is packed when built in batches."""
        if not self._packs:
            return (
                self.training_set() if calendar is None else self.training_set(calendar)
            )
        labelled_dates = self._with_known_outcome(calendar)
        pairs = self.labelled_pairs(labelled_dates).drop("ended_at")
        return with_packed_features(
            pairs, self._prunable_events, labelled_dates, self.settings
        )

    @cached_property
    def stored_model_rows(self) -> DataFrame:
        """All :meth:`model_rows`, materialized once for jobs that read them repeatedly."""
        if not self._packs:
            return self.stored_training_set
        return materialize(self.model_rows(), options=_PACKED_WRITE_OPTIONS)

    def training_sample(self, sample_size: int) -> DataFrame:
        """Return a seeded uniform sample of approximately ``sample_size`` training rows.

        Pairs are sampled first, so only the events of sampled accounts are shuffled.
        """
        if self.history.rows <= sample_size:
            return self.training_set()
        pairs = materialize(
            self.labelled_pairs().filter(self.is_drawn(sample_size)).drop("ended_at")
        )
        events = join_dimension(
            self.events,
            pairs.select("account_id").distinct(),
            "account_id",
            "left_semi",
        )
        return with_features(pairs, events, self.labelled_calendar, self.settings)

    def is_drawn(self, sample_size: int) -> Column:
        """Return a predicate that selects the labelled pairs in the :meth:`training_sample` of the given size."""
        return uniform_draw(self.settings.seed, "account_id", "t0") < sample_size / max(
            self.history.rows, 1
        )

    def scoring_set(
        self,
        moments: Sequence[date | datetime] | None = None,
        needed: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return ``account_id``, ``t0`` and the features of the accounts eligible at the given timestamps.

        Args:
            moments: defaults to the latest observation timestamp, if any. Dates are interpreted as midnight UTC.
            needed: see :meth:`training_set`.
        """
        scoring_times = self.calendar[-1:] if moments is None else moments
        calendar = sorted({as_instant(t0) for t0 in scoring_times})
        return self._with_features(self.eligible_pairs(calendar), calendar, needed)

    @cached_property
    def history(self) -> DateRange:
        """The dates of the labelled grid, with their row and positive counts."""
        # Callers build the grid after counting it, so materialize the lifespans for reuse in both steps.
        self._lifespans = materialize(self._lifespans)
        return count_by_date(self.labelled_pairs())

    @cached_property
    def folds(self) -> list[Fold]:
        """The embargoed backtest folds of the labelled grid."""
        return temporal_folds(self.history, self.settings)


def flow_types_present(
    events: DataFrame, settings: Settings = Settings()
) -> tuple[str, ...]:
    """Return the configured flow types that occur in a journal; few sources contain all of them."""
    flow_events = events.select("event_type").filter(
        F.col("event_type").isin(*settings.flow_types)
    )
    return tuple(sorted(row.event_type for row in flow_events.distinct().collect()))
