"""Convert feature contributions into user-facing reason codes.

An *explained* DataFrame has a ``contributions`` array with one element per feature origin in its
model, sorted by origin. Reasons are selected within each row, so selection needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arrays import constant_array, lookup_by_index
from holdfast.functions.feature_names import origin_column
from holdfast.layouts import FACTOR_COLUMNS
from holdfast.operators.ordering import exact_quantiles
from holdfast.scratch import materialize

TOP_ORIGINS = 10


class Reason(NamedTuple):
    """The business-facing label and suggested action for a feature origin."""

    origin: str
    label: str
    action: str
    actionable: bool


def to_reason_columns(mapping_df: DataFrame) -> DataFrame:
    """Project the factor mapping onto the fields of :class:`Reason`."""
    return mapping_df.selectExpr(
        "origin",
        "concat('[', family, '] ', label) AS label",
        "action",
        r"action RLIKE r'(?U)\S' AS actionable",
    )


def load_reasons(mapping_df: DataFrame, origins: Sequence[str]) -> list[Reason]:
    """Return the reason for each origin, in order. Raise ``ValueError`` listing any unlabelled origins."""
    is_requested = F.array_contains(constant_array(origins, "string"), F.col("origin"))
    reasons_by_origin = {
        row.origin: Reason(*row)
        for row in to_reason_columns(mapping_df)
        .filter(is_requested)
        .dropna(subset="label")
        .collect()
    }
    unlabelled = [origin for origin in origins if origin not in reasons_by_origin]
    if unlabelled:
        raise ValueError(f"origins without a label: {', '.join(unlabelled)}")
    return [reasons_by_origin[origin] for origin in origins]


def mapping_coverage(models_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Report whether each origin of each saved model has a label and an action."""
    return (
        models_df.select("model_version", F.explode("feature_names").alias("feature"))
        .groupBy("model_version", origin_column("feature").alias("origin"))
        .agg(F.count("*").alias("features"))
        .join(
            to_reason_columns(mapping_df).withColumn("mapped", F.lit(True)),
            "origin",
            "left",
        )
        .select("model_version", "origin", "features", "mapped", "label", "actionable")
        .fillna(False)
    )


def _cells(explained_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return explained_df.select(
        *keys, F.posexplode("contributions").alias("index", "contribution")
    )


def contribution_rows(
    explained_df: DataFrame, reasons: Sequence[Reason], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode contributions into one labelled row per account and origin, with ``keep`` columns first."""
    actionable_flags = constant_array(
        [reason.actionable for reason in reasons], "boolean"
    )
    return _cells(explained_df, [*keep, "account_id"]).select(
        *keep,
        "account_id",
        lookup_by_index([reason.origin for reason in reasons]).alias("origin"),
        lookup_by_index([reason.label for reason in reasons]).alias("label"),
        "contribution",
        F.get(actionable_flags, "index").alias("actionable"),
    )


def with_factors(
    explained_df: DataFrame,
    reasons: Sequence[Reason],
    threshold: float,
    actionable_only: bool,
) -> DataFrame:
    """Add the labels of each row's top three reasons, padding with empty strings.

    A contribution must exceed both 0 and the threshold. Ties are broken by ascending origin.
    The selected reasons are retained in the ``strongest`` column for :func:`suggested_actions`.
    """
    candidate_indices = [
        index
        for index, reason in enumerate(reasons)
        if reason.actionable or not actionable_only
    ]
    significant_sql = (
        f"filter(competing, at -> contributions[at] > {max(threshold, 0.0)}D)"
    )
    ranked_sql = f"sort_array(transform({significant_sql}, at -> struct(-contributions[at] AS negated, at AS index)))"
    labels = constant_array([reason.label for reason in reasons], "string")
    factor_columns = {
        name: F.coalesce(
            F.get(labels, F.expr(f"get(strongest, {slot}).index")), F.lit("")
        )
        for slot, name in enumerate(FACTOR_COLUMNS)
    }
    return (
        explained_df.withColumn("competing", constant_array(candidate_indices, "int"))
        .selectExpr(
            *explained_df.columns,
            f"slice({ranked_sql}, 1, {len(FACTOR_COLUMNS)}) AS strongest",
        )
        .withColumns(factor_columns)
    )


def suggested_actions(ranked_df: DataFrame, reasons: Sequence[Reason]) -> DataFrame:
    """Return one row per account and selected reason, with its suggested action."""
    return (
        ranked_df.selectExpr(
            "account_id", "priority_rank", "posexplode(strongest) AS (slot, pick)"
        )
        .selectExpr("*", "pick.index")
        .select(
            "account_id",
            F.expr("slot + 1 AS slot"),
            "priority_rank",
            lookup_by_index([reason.origin for reason in reasons]).alias("origin"),
            lookup_by_index([reason.label for reason in reasons]).alias("factor"),
            F.expr("-pick.negated AS contribution"),
            lookup_by_index([reason.action for reason in reasons]).alias(
                "suggested_action"
            ),
        )
    )


def significance_threshold(explained_df: DataFrame, quantile: float) -> DataFrame:
    """Compute the count (``cells``) and exact quantile of absolute contributions per ``model_version``."""
    materialized_df = materialize(explained_df.select("model_version", "contributions"))
    contribution_count = materialized_df.selectExpr("sum(size(contributions))").first()[
        0
    ]
    if not contribution_count:
        raise ValueError("a significance threshold needs at least one training row")
    magnitudes_df = _cells(materialized_df, ["model_version"]).withColumn(
        "size", F.abs("contribution")
    )
    thresholds_df = exact_quantiles(
        magnitudes_df,
        ["model_version"],
        "size",
        {"threshold": quantile},
        contribution_count,
    )
    return thresholds_df.withColumnRenamed("n", "cells")


def origin_importance(
    explained_df: DataFrame, origins: Sequence[str], limit: int = TOP_ORIGINS
) -> DataFrame:
    """Return the top origins by mean contribution to risk, clipping negative contributions to 0."""
    sort_order = [F.desc("importance"), "origin"]
    return (
        _cells(explained_df, [])
        .groupBy("index")
        .agg(F.expr("avg(greatest(contribution, 0D)) AS importance"))
        .withColumn("origin", lookup_by_index(origins))
        .orderBy(*sort_order)
        .limit(limit)
        .withColumn("importance_rank", F.row_number().over(Window.orderBy(*sort_order)))
        .select("importance_rank", "origin", "importance")
    )
