"""The weekly job: score every eligible account, explain it, rank it and export the call list."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.time import as_instant, datetime_range, utc_date
from holdfast.layouts import CALL_LIST
from holdfast.models.inference import explain_by_origin
from holdfast.models.registry import SavedModel
from holdfast.operators import factors
from holdfast.operators.call_list import summarise_call_list
from holdfast.operators.fingerprint import ROW_HASH, digest, hash_totals, with_row_hash
from holdfast.operators.quality import check_call_list
from holdfast.operators.ranking import lookup_by_scoring_date, with_priority
from holdfast.scratch import materialize, releases_scratch
from holdfast.session import run_concurrently
from holdfast.settings import Settings
from holdfast.sources.batches import Batch, BatchIdentity
from holdfast.sources.datasets import Dataset
from holdfast.sources.exports import ExportFolder

logger = logging.getLogger(__name__)

_BATCH_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_OID, "holdfast.call_list")


def _materialize_by_date(df: DataFrame, num_dates: int) -> DataFrame:
    """Materialize a DataFrame, partitioning by scoring date if there are several so that reads can skip other dates."""
    return materialize(df, "scoring_date" if num_dates > 1 else None)


@dataclass(frozen=True)
class ScoredAccounts:
    """Account scores and explanations for one or more scoring dates.

    Attributes:
        explained: a materialized table with each account's score and contributions, per date.
        identities: the batch identity of each date.
        reasons: the display text for each of the model's origins.
    """

    explained: DataFrame
    identities: Sequence[BatchIdentity]
    model: SavedModel
    reasons: Sequence[factors.Reason]
    settings: Settings

    @cached_property
    def _ranked(self) -> DataFrame:
        threshold = self.model.significance_threshold
        factors_df = factors.with_factors(
            self.explained, self.reasons, threshold, actionable_only=True
        )
        row_counts = {
            identity.scoring_date: identity.row_count for identity in self.identities
        }
        batch_ids = {
            identity.scoring_date: identity.batch_run_id for identity in self.identities
        }
        return with_priority(factors_df, self.settings, row_counts).withColumns(
            {
                "batch_run_id": lookup_by_scoring_date(batch_ids),
                "model_version": F.lit(self.model.version),
            }
        )

    @property
    def rows(self) -> DataFrame:
        """The call list rows for all scoring dates."""
        return self._ranked.selectExpr(*CALL_LIST.columns)

    def suggested_actions(self) -> DataFrame:
        """Return each reason in the call lists with its suggested action."""
        return factors.suggested_actions(self._ranked, self.reasons)

    def _log_summaries(self, call_list_df: DataFrame) -> None:
        summaries = summarise_call_list(call_list_df, ["scoring_date"]).collect()
        stats_by_date = {day: stats for day, *stats in summaries}
        for identity in self.identities:
            logger.info(
                "%s: %d accounts scored, %d to call, share of those without a factor %.2f",
                identity.scoring_date,
                *stats_by_date.get(identity.scoring_date, (0, 0, 0.0)),
            )

    @cached_property
    def batches(self) -> list[Batch]:
        """Each date's call list and contributions. The lists are first validated against the export contract."""
        call_list_df = _materialize_by_date(self.rows, len(self.identities)).selectExpr(
            *CALL_LIST.columns
        )
        validate = partial(check_call_list, call_list_df, self.settings, blocking=True)
        run_concurrently(
            call_list_df.sparkSession,
            [validate, partial(self._log_summaries, call_list_df)],
        )

        contributions_df = factors.contribution_rows(
            self.explained, self.reasons, ["scoring_date"]
        )
        date_filters = [
            F.col("scoring_date") == identity.scoring_date
            for identity in self.identities
        ]
        return [
            Batch(
                identity,
                call_list_df.filter(date_filter),
                contributions_df.filter(date_filter).drop("scoring_date"),
            )
            for identity, date_filter in zip(self.identities, date_filters)
        ]

    def export(self, exports: ExportFolder) -> list[Batch]:
        """Publish each date's batch and return the stored batches."""
        return run_concurrently(
            exports.spark, [partial(exports.write, batch) for batch in self.batches]
        )


def _build_batch_identities(
    explained_df: DataFrame, days: Sequence[date], model: SavedModel
) -> list[BatchIdentity]:
    """Build a deterministic batch identity per date from the model version, date and scored rows' fingerprint."""
    totals = explained_df.groupBy("scoring_date").agg(*hash_totals()).collect()
    fingerprints = dict.fromkeys(days, (0, None)) | {
        day: (row_count, checksum) for day, row_count, checksum in totals
    }
    return [
        BatchIdentity(
            batch_run_id=str(
                uuid.uuid5(
                    _BATCH_NAMESPACE, digest(model.version, day, row_count, checksum)
                )
            ),
            scoring_date=day,
            model_version=model.version,
            significance_threshold=model.significance_threshold,
            source_label=model.source.label,
            is_synthetic=model.source.is_synthetic,
            row_count=row_count,
        )
        for day, (row_count, checksum) in fingerprints.items()
    ]


@dataclass(frozen=True)
class CallListJob:
    """Builds call lists from a dataset, using a model trained on the same source.

    Attributes:
        mapping: the label and action of each origin; it must cover all of the model's origins.
    """

    dataset: Dataset
    model: SavedModel
    mapping: DataFrame
    settings: Settings = Settings()

    def __post_init__(self) -> None:
        self.model.require_source(self.dataset.source)

    def score(self, moments: Sequence[date | datetime] | None = None) -> ScoredAccounts:
        """Score and explain the accounts eligible at each time in ``moments``, in a single pass.

        Dates are interpreted as midnight UTC. Defaults to the journal's last observation time.
        """
        model = self.model
        reasons = factors.load_reasons(self.mapping, model.origins)
        panel = self.dataset.panel(self.settings)
        scoring_times = sorted(
            {as_instant(ts) for ts in moments or [panel.scoring_instant]}
        )

        features_df = with_row_hash(panel.scoring_set(scoring_times, model.features))
        explained_df = explain_by_origin(
            features_df, model.ensemble, ["account_id", "t0", "mrr", ROW_HASH]
        )
        materialized_df = _materialize_by_date(
            explained_df.withColumn("scoring_date", utc_date("t0")), len(scoring_times)
        )
        identities = _build_batch_identities(
            materialized_df, [ts.date() for ts in scoring_times], model
        )
        return ScoredAccounts(
            materialized_df, identities, model, reasons, self.settings
        )

    @releases_scratch
    def export(
        self, exports: ExportFolder, scoring_date: date | datetime | None = None
    ) -> Batch:
        """Export one date's call list and return the stored batch.

        Rerunning overwrites that date's export without affecting other dates.

        Args:
            scoring_date: defaults to the journal's last observation time.

        Raises:
            ContractBreach: if the list violates the export contract. Nothing is written.
            ValueError: if no date is given and the journal is too short to provide a default. Nothing is written.
        """
        [batch] = self.score(None if scoring_date is None else [scoring_date]).export(
            exports
        )
        return batch

    @releases_scratch
    def backfill(
        self, exports: ExportFolder, start_date: date, end_date: date
    ) -> DataFrame:
        """Export and return the call lists for every observation date from ``start_date`` through ``end_date``.

        Dates already exported with this model version are skipped, and partially written ones are rerun.
        The journal is read once for all pending dates.
        """
        days = [
            ts.date()
            for ts in datetime_range(start_date, end_date, self.settings.frequency)
        ]
        pending = [
            day for day in days if exports.model_version(day) != self.model.version
        ]
        logger.info("backfilling %d of %d dates", len(pending), len(days))
        if pending:
            self.score(pending).export(exports)
        return exports.load_rows(days)
