"""Ranking metrics: precision and recall at k (the call capacity), and ROC AUC.

A ranking has ``account_id``, ``t0``, ``mrr``, ``y`` and ``score``, plus the key columns that
identify it when a table holds several rankings. Undefined metrics are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.ordering import SLICE, with_slices
from holdfast.operators.ranking import select_top_k_per_period
from holdfast.settings import Settings

RANKING_COLUMNS = ("account_id", "t0", "mrr", "y")
TIE_TOLERANCE = 1e-12


def precision_per_period(
    ranking: DataFrame, keys: Sequence[str], settings: Settings = Settings()
) -> DataFrame:
    """Compute ``calls``, ``hits`` and ``week_precision`` for each scoring period."""
    return (
        select_top_k_per_period(ranking, keys, settings)
        .groupBy(*keys, "period_start")
        .agg(F.count("*").alias("calls"), F.sum("y").alias("hits"))
        .withColumn("week_precision", F.col("hits") / F.col("calls"))
    )


def _class_counts() -> list[Column]:
    return [
        F.expr("count_if(y = 1) AS positives"),
        F.expr("count_if(y = 0) AS negatives"),
    ]


def _with_tie_wins(counts: DataFrame) -> DataFrame:
    """Add ``wins``, counting each positive-negative pair within a row of ``counts`` as a tie worth 0.5."""
    return counts.withColumn("wins", F.expr("positives / 2 * negatives"))


def _merge_levels(
    level_counts: DataFrame, keys: Sequence[str], level_col: str
) -> DataFrame:
    """Aggregate ascending score levels, adding a win for each pair of a positive and a lower-level negative."""
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*keys).orderBy(level_col)
    )
    return (
        level_counts.withColumn("negatives_so_far", cumulative_negatives)
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.expr(
                "sum(wins + double(positives) * (negatives_so_far - negatives)) AS wins"
            ),
        )
    )


def _compute_roc_auc(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "* EXCEPT (wins)", "try_divide(wins, double(positives) * negatives) AS roc_auc"
    )


def roc_auc(
    ranking: DataFrame, keys: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``roc_auc``; tied scores count as 0.5.

    Distinct scores are aggregated within each slice and then across slices, so no ranking is
    sorted in a single task. ``ranking`` is scanned several times and should be materialized;
    passing its row count as ``rows`` saves one scan.
    """
    sliced = with_slices(ranking.select(*keys, "score", "y"), "score", rows)
    score_counts = _with_tie_wins(
        sliced.groupBy(*keys, SLICE, "score").agg(*_class_counts())
    )
    return _compute_roc_auc(
        _merge_levels(_merge_levels(score_counts, [*keys, SLICE], "score"), keys, SLICE)
    )


def roc_auc_approx(
    ranking: DataFrame, keys: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Approximate :func:`roc_auc` to within ``max_error`` using a histogram of scores between 0 and 1.

    Only pairs in the same bin with different scores can be miscounted, which bounds the error.
    Rankings whose error bound exceeds ``max_error`` fall back to the exact computation.
    """
    log_odds = F.log(F.col("score") + 1e-12) - F.log(1 + 1e-12 - F.col("score"))
    has_mixed_scores = (F.min("score") < F.max("score")).alias("mixed")
    bins = _with_tie_wins(
        ranking.groupBy(*keys, F.floor(log_odds / max_error).alias("bin")).agg(
            *_class_counts(), has_mixed_scores
        )
    )
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    exceeds_max_error = (
        F.sum(F.when(F.col("mixed"), F.col("wins"))) > max_error * pair_count
    )
    fallback_keys = (
        bins.groupBy(*keys)
        .agg(exceeds_max_error.alias("doubtful"))
        .filter("doubtful")
        .select(*keys)
    )
    approx_auc = _compute_roc_auc(_merge_levels(bins, keys, "bin"))
    if fallback_keys.isEmpty():
        return approx_auc
    # Safe to broadcast: at most one row per ranking.
    exact_auc = roc_auc(
        ranking.join(F.broadcast(fallback_keys), list(keys), "left_semi"), keys
    )
    return approx_auc.join(fallback_keys, list(keys), "left_anti").unionByName(
        exact_auc
    )


def ranking_metrics(
    precision_df: DataFrame, auc_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``weeks``, mean ``precision_at_k``, pooled ``recall_at_k`` and ``roc_auc`` for each ranking.

    Args:
        precision_df: the output of :func:`precision_per_period` for the rankings.
        auc_df: the output of :func:`roc_auc` for the same rankings.
    """
    return (
        precision_df.unionByName(auc_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("week_precision").alias("weeks"),
            F.avg("week_precision").alias("precision_at_k"),
            F.try_divide(F.sum("hits"), F.max("positives")).alias("recall_at_k"),
            F.max("roc_auc").alias("roc_auc"),
        )
    )
