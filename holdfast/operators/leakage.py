"""Audits that detect future data leaking into features, run against real tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arrays import feature_array
from holdfast.functions.feature_names import STRUCTURAL_FEATURES
from holdfast.functions.numeric import differs
from holdfast.functions.time import add_days, timestamp_literal
from holdfast.operators.accounts import contract_spans, with_snapshot_revenue
from holdfast.operators.features import (
    with_features,
    with_lifetime_totals,
    with_revenue,
)
from holdfast.operators.fingerprint import ROW_HASH, with_row_hash
from holdfast.operators.packed import unpack_features
from holdfast.operators.panel import Panel
from holdfast.operators.ranking import select_top_k
from holdfast.scratch import materialize
from holdfast.session import run_concurrently, create_small_dataframe

_PAIR_KEYS = ["account_id", "t0"]
_REWRITE_REPORT_SCHEMA = (
    "variant string, rows_before bigint, rows_after bigint, lost_rows bigint, added_rows bigint, "
    "changed_rows bigint"
)


def _count_changed_cells(before: str, after: str) -> Column:
    """Count the positions at which two array columns differ."""
    mismatches = F.filter(
        F.zip_with(before, after, lambda old, new: differs(old, new)), lambda flag: flag
    )
    return F.when(F.col(before) == F.col(after), 0).otherwise(F.array_size(mismatches))


def leakage_sentinel(
    panel: Panel, moments: Sequence[datetime], cuts_days: Sequence[int] = (0, 7)
) -> DataFrame:
    """Recompute features for the given dates from a truncated journal and count the differences.

    Truncating at ``t0`` must not change any feature. An earlier cutoff removes valid history and
    serves as a positive control, showing that the audit can fail.
    """
    feature_values = feature_array(panel.features)
    pairs = materialize(panel.labelled_pairs(moments))

    def build_baseline() -> DataFrame:
        audited = panel.model_rows().filter(
            F.col("t0").isin([timestamp_literal(t0) for t0 in moments])
        )
        return materialize(
            unpack_features(audited, _PAIR_KEYS, panel.features).select(
                *_PAIR_KEYS, feature_values.alias("before")
            )
        )

    def rebuild_with_cutoff(t0: datetime, days: int) -> DataFrame:
        truncated_events = panel.events.filter(
            F.col("event_ts") < timestamp_literal(t0 - timedelta(days=days))
        )
        rebuilt_df = with_features(
            pairs.filter(F.col("t0") == timestamp_literal(t0)),
            truncated_events,
            [t0],
            panel.settings,
        )
        return materialize(
            rebuilt_df.select(*_PAIR_KEYS, feature_values.alias("after"))
        ).withColumn("cut_days", F.lit(days))

    rebuild_jobs = [
        partial(rebuild_with_cutoff, *cutoff)
        for cutoff in product(set(moments), set(cuts_days))
    ]
    baseline_df, *rebuilt_dfs = run_concurrently(
        pairs.sparkSession, [build_baseline, *rebuild_jobs]
    )
    empty_df = baseline_df.selectExpr(
        *_PAIR_KEYS, "before AS after", "0 AS cut_days"
    ).limit(0)
    # Force a sort-merge join: feature arrays compress so well that their file size would wrongly trigger a broadcast.
    return (
        reduce(DataFrame.union, rebuilt_dfs, empty_df)
        .join(baseline_df.hint("merge"), _PAIR_KEYS)
        .withColumn("changed", _count_changed_cells("before", "after"))
        .groupBy("t0", "cut_days")
        .agg(
            F.count("*").alias("pairs"),
            F.expr("count_if(changed > 0) AS changed_pairs"),
            F.sum("changed").alias("changed_cells"),
        )
    )


def snapshot_rewrites() -> dict[str, dict[str, Column]]:
    """Return overrides for every snapshot column, plus a positive control that shifts ``started_at``."""
    return {
        "snapshot": {
            "mrr": F.expr("7 * mrr + 13"),
            "contract_type": F.lit("multi_year"),
            "segment": F.lit("micro"),
            "channel": F.lit("marketplace"),
            "seats": F.expr("1L"),
        },
        "start_moved": {"started_at": add_days("started_at", 7)},
    }


def _build_row_digests(training_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reduce each training row to its keys, the values of ``columns`` and a hash of the full row."""
    digest = F.struct(feature_array(columns).alias("values"), ROW_HASH)
    return with_row_hash(training_df).select(*_PAIR_KEYS, digest.alias("content"))


def _count_row_changes(before: DataFrame, after: DataFrame) -> dict[str, int]:
    """Diff two tables of row digests. ``doubtful`` counts rows whose hashes differ but whose selected values match."""
    return (
        before.withColumnRenamed("content", "before")
        .join(after.withColumnRenamed("content", "after"), _PAIR_KEYS, "full")
        .withColumn(
            "changed", _count_changed_cells("before.values", "after.values") > 0
        )
        .selectExpr(
            "count(before) AS rows_before",
            "count(after) AS rows_after",
            "count_if(after IS NULL) AS lost_rows",
            "count_if(before IS NULL) AS added_rows",
            "count_if(changed) AS changed_rows",
            f"count_if(NOT changed AND before.{ROW_HASH} != after.{ROW_HASH}) AS doubtful",
        )
        .first()
        .asDict()
    )


def snapshot_independence(
    panel: Panel, rewrites: Mapping[str, Mapping[str, Column]] | None = None
) -> DataFrame:
    """Rebuild the training set from rewritten account columns, and count the rows that change.

    Rows are first compared by label, structural features and hash to keep the shuffle small.
    All features are shuffled only if a row's hash differs while those values match.
    """
    narrow_cols = ["y", *STRUCTURAL_FEATURES]
    wide_cols = ["y", *panel.features]
    baseline_df = materialize(_build_row_digests(panel.model_rows(), narrow_cols))

    def compare_variant(
        variant: str, overrides: Mapping[str, Column]
    ) -> dict[str, Any]:
        rewritten = panel.with_accounts(panel.accounts.withColumns(dict(overrides)))
        changes = _count_row_changes(
            baseline_df, _build_row_digests(rewritten.model_rows(), narrow_cols)
        )
        if changes["doubtful"]:
            changes = _count_row_changes(
                _build_row_digests(panel.training_set(), wide_cols),
                _build_row_digests(rewritten.training_set(), wide_cols),
            )
        return {"variant": variant} | changes

    spark = panel.events.sparkSession
    comparison_jobs = [
        partial(compare_variant, *rewrite)
        for rewrite in (rewrites or snapshot_rewrites()).items()
    ]
    return create_small_dataframe(
        spark, run_concurrently(spark, comparison_jobs), _REWRITE_REPORT_SCHEMA
    )


def revenue_drift(panel: Panel) -> DataFrame:
    """Measure how often snapshot revenue differs from point-in-time revenue, overall and by class."""
    scope_filters = {"all": "true", "kept": "y = 0", "lost": "y = 1"}
    count_exprs = [
        f"""struct(
            '{scope}' AS scope,
            count_if({predicate}) AS pairs,
            count_if({predicate} AND coalesce(revenue, 0D) != snapshot_mrr) AS differing,
            count_if({predicate} AND revenue IS NULL) AS unknown_pairs)"""
        for scope, predicate in scope_filters.items()
    ]
    revenue_df = with_revenue(
        panel.labelled_pairs(), panel.events, panel.labelled_calendar
    )
    return (
        with_snapshot_revenue(revenue_df, panel.accounts)
        .selectExpr(f"inline(array({', '.join(count_exprs)}))")
        .selectExpr(
            "scope",
            "pairs",
            "differing",
            "try_divide(differing, pairs) AS differing_share",
            "unknown_pairs",
            "try_divide(unknown_pairs, pairs) AS unknown_share",
        )
    )


def journal_trim_exposure(panel: Panel, trimmed_events: DataFrame) -> DataFrame:
    """Count, per date, the eligible pairs whose features are missing past events due to trimming.

    Data preparation drops events after an account's end date, including those before the churn was
    confirmed. This function measures the resulting minor leakage, which ``BillingRules.grace_days`` prevents.

    Args:
        trimmed_events: the events dropped from the panel's journal because they occurred after the account ended.
    """
    totals = with_lifetime_totals(
        panel.eligible_pairs(), trimmed_events, panel.calendar, settings=panel.settings
    )
    missing_count_expr = " + ".join(
        f"count_{event_type}" for event_type in panel.settings.flow_types
    )
    return (
        totals.selectExpr("t0", f"{missing_count_expr} AS lacking")
        .groupBy("t0")
        .agg(
            F.count("*").alias("pairs"),
            F.expr("count_if(lacking > 0) AS affected_pairs"),
            F.sum("lacking").alias("missing_events"),
        )
        .withColumn("affected_share", F.expr("affected_pairs / pairs"))
    )


def confirmation_delay_exposure(panel: Panel, scored: DataFrame) -> DataFrame:
    """Count, per date, the scored pairs with unconfirmed churn and how many of them are selected for a call."""
    ended_contracts = contract_spans(panel.accounts).filter("ended_at IS NOT NULL")
    flagged = materialize(
        scored.join(ended_contracts, "account_id", "left").selectExpr(
            *_PAIR_KEYS, "mrr", "score", "ended_at <= t0 AS has_ended"
        )
    )
    call_counts = (
        select_top_k(flagged, ["t0"], panel.settings.capacity)
        .groupBy("t0")
        .agg(F.count_if("has_ended").alias("unconfirmed_calls"))
    )
    return (
        flagged.groupBy("t0")
        .agg(F.count("*").alias("pairs"), F.count_if("has_ended").alias("unconfirmed"))
        .withColumn("unconfirmed_share", F.expr("unconfirmed / pairs"))
        .join(call_counts, "t0")
    )
