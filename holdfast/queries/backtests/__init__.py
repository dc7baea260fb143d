"""Backtest folds, weekly call lists and metrics for the revenue ranking and the saved business models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.arrays import lookup_by_index
from holdfast.functions.time import period_start
from holdfast.models.inference import explode_model_scores, with_margins
from holdfast.models.scorers import (
    TrainableScorer,
    Scorer,
    revenue_scorer,
    saved_scorer,
)
from holdfast.operators import folds, metrics, ranking
from holdfast.operators.accounts import with_snapshot_revenue
from holdfast.queries.tables import BUSINESS, Tables
from holdfast.scratch import materialize, create_scratch_folder
from holdfast.session import create_small_dataframe


def temporal_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the embargoed expanding-window folds of the labelled grid, with their sizes."""
    return folds.fold_table(spark, Tables(spark, folder).panel.folds)


def fold_overlaps(
    spark: SparkSession, folder: str, embargoes_days: Sequence[int] = (0, 30, 60)
) -> DataFrame:
    """Count the training labels that would resolve inside each test period, for each embargo length."""
    panel = Tables(spark, folder).panel
    return folds.fold_overlaps(panel.labelled_pairs(), panel.folds, embargoes_days)


def top_k_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's top 50 accounts by revenue, with their outcomes."""
    scored_df = (
        Tables(spark, folder).panel.labelled_grid().withColumn("score", F.col("mrr"))
    )
    top_k_df = ranking.select_top_k_per_period(scored_df)
    return top_k_df.select("period_start", "priority_rank", *metrics.RANKING_COLUMNS)


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and ROC AUC for ranking by point-in-time revenue and by snapshot revenue."""
    panel = Tables(spark, folder).panel
    grid_df = materialize(with_snapshot_revenue(panel.labelled_grid(), panel.accounts))
    score_cols = {"revenue": F.col("mrr"), "snapshot_revenue": F.col("snapshot_mrr")}
    scored_df = grid_df.withColumns(score_cols).unpivot(
        metrics.RANKING_COLUMNS, list(score_cols), "scorer", "score"
    )
    precision_df = metrics.precision_per_period(scored_df, ["scorer"])
    scorers_df = create_small_dataframe(
        spark, [{"scorer": name} for name in score_cols], "scorer string"
    )
    metrics_df = metrics.ranking_metrics(
        precision_df, metrics.roc_auc(scored_df, ["scorer"]), ["scorer"]
    )
    return scorers_df.join(metrics_df, "scorer", "left").fillna(0, ["weeks"])


def _load_saved_scorers(tables: Tables) -> list[Scorer]:
    return [revenue_scorer(), *map(saved_scorer, tables.registry.models(BUSINESS))]


def roc_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each saved model's ROC AUC per grid month, to within 0.005."""
    tables = Tables(spark, folder)
    models = tables.registry.models(BUSINESS)
    training_df = tables.batched_panel.model_rows().withColumn(
        "grid_month", period_start("t0", "monthly")
    )
    margins_df = with_margins(
        training_df, [model.ensemble for model in models], ["grid_month", "y"]
    )
    version = lookup_by_index([model.version for model in models])
    scored_df = explode_model_scores(materialize(margins_df)).withColumn(
        "model_version", version
    )
    return metrics.roc_auc_approx(scored_df, ["model_version", "grid_month"])
