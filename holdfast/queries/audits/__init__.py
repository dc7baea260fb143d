"""Training set diagnostics and data leakage audits. Queries use the business source unless noted otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.inference import predict
from holdfast.operators import diagnostics, journal, leakage, reconciliation
from holdfast.operators.packed import unpack_features
from holdfast.operators.panel import Panel
from holdfast.plans.monitoring import measure_drift
from holdfast.queries.tables import Tables
from holdfast.scratch import materialize


def target_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the churn rate of the labelled grid by month."""
    return diagnostics.target_rate_by_month(
        Tables(spark, folder).panel.labelled_pairs()
    )


def feature_drift(
    spark: SparkSession, folder: str, scoring_date: date | None = None
) -> DataFrame:
    """Measure each feature's drift between the training data and the scoring set."""
    return measure_drift(Tables(spark, folder).business, scoring_date)


def feature_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve features that best separate churned from retained accounts."""
    panel = Tables(spark, folder).batched_panel
    return diagnostics.feature_separation(panel.model_rows(), panel.features)


def class_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact box-plot statistics per class for the twelve features from :func:`feature_separation`."""
    panel = Tables(spark, folder).batched_panel
    training_df = panel.stored_model_rows
    top_features = [
        row.feature
        for row in diagnostics.feature_separation(training_df, panel.features).collect()
    ]
    return diagnostics.class_distributions(
        materialize(unpack_features(training_df, ["y"], top_features)), top_features
    )


def class_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles per class for all features."""
    panel = Tables(spark, folder).batched_panel
    return diagnostics.class_quartiles_approx(panel.training_set(), panel.features)


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's correlation with the label and flag suspected target leakage."""
    panel = Tables(spark, folder).batched_panel
    return diagnostics.target_correlation(panel.model_rows(), panel.features)


def leakage_sentinel(
    spark: SparkSession, folder: str, moments: Sequence[datetime] | None = None
) -> DataFrame:
    """Report differences when features are rebuilt from a truncated journal, by default at each fold's test start."""
    panel = Tables(spark, folder).batched_panel
    return leakage.leakage_sentinel(
        panel, moments or [fold.test.start for fold in panel.folds]
    )


def snapshot_independence(spark: SparkSession, folder: str) -> DataFrame:
    """Report differences in the training set when extraction-time account columns are rewritten."""
    return leakage.snapshot_independence(Tables(spark, folder).batched_panel)


def window_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile every window count, sum and revenue value against an independent recomputation."""
    return reconciliation.reconcile_window_features(Tables(spark, folder).panel)


def revenue_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often the revenue recorded at extraction differs from point-in-time revenue."""
    return leakage.revenue_drift(Tables(spark, folder).panel)


def journal_trim_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count the consumer source's pairs per week that lack events because the journal is truncated at account end."""
    tables = Tables(spark, folder)
    accounts_df = tables.consumer_accounts
    filter_stage = journal.validate_events(
        journal.raw_events(tables.stored_transactions, tables.usage), accounts_df
    )
    panel = Panel(accounts_df, filter_stage.kept())
    return leakage.journal_trim_exposure(
        panel, filter_stage.dropped_for("unconfirmed_end", "after_end")
    )


def confirmation_delay_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count the accounts with unconfirmed churn per week, and how many of them the model selects for calls."""
    tables = Tables(spark, folder)
    training_df = tables.panel.training_set(needed=tables.model.features)
    scored_df = predict(training_df, tables.model.ensemble, ["account_id", "t0", "mrr"])
    return leakage.confirmation_delay_exposure(tables.panel, scored_df)
