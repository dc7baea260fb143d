"""Monitoring checks to run before using a weekly call list."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from holdfast.operators.drift import feature_drift
from holdfast.scratch import materialize, releases_scratch
from holdfast.session import run_concurrently
from holdfast.settings import Settings
from holdfast.sources.datasets import Dataset


@releases_scratch
def measure_drift(
    dataset: Dataset,
    scoring_date: date | datetime | None = None,
    settings: Settings = Settings(),
    training: DataFrame | None = None,
) -> DataFrame:
    """Measure each feature's drift between the training data and the scoring set; see ``feature_drift``.

    Args:
        scoring_date: defaults to the journal's last observation time.
        training: a stored training table to use as the baseline. Built from the dataset by default.

    Raises:
        ValueError: if no date is given and the journal is too short to provide a default.
    """
    panel = dataset.panel(settings)
    scoring_time = scoring_date or panel.scoring_instant
    tasks = [
        lambda: panel.stored_model_rows if training is None else training,
        lambda: materialize(panel.scoring_set([scoring_time])),
    ]
    return materialize(
        feature_drift(
            *run_concurrently(dataset.events.sparkSession, tasks), panel.features
        )
    )
