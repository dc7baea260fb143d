"""Tests for ranking and evaluation metrics against hand-computed and brute-force results."""

import random
from datetime import date

import pytest

from holdfast.operators import metrics, ranking
from holdfast.settings import Settings
from tests.brute_force import pairwise_auc
from tests.support import (
    get_physical_plan,
    session_setting,
    make_df,
    collect_sorted_tuples,
    utc,
)

TOP_2_SETTINGS = Settings(capacity=2)


def make_scored_df(spark, rows):
    """Build a DataFrame of scored accounts from ``(scorer, day, score, y)`` tuples."""
    scored_rows = [
        (scorer, f"a{i:04d}", utc(day), 0.0, y, score)
        for i, (scorer, day, score, y) in enumerate(rows)
    ]
    return make_df(
        spark,
        "scorer string, account_id string, t0 timestamp, mrr double, y bigint, score double",
        scored_rows,
    )


def collect_ranking_metrics(scored_df):
    precision_df = metrics.precision_per_period(scored_df, ["scorer"], TOP_2_SETTINGS)
    return collect_sorted_tuples(
        metrics.ranking_metrics(
            precision_df, metrics.roc_auc(scored_df, ["scorer"]), ["scorer"]
        )
    )


def test_precision_is_averaged_over_weeks_and_recall_is_pooled(spark):
    first_week = [
        ("s", "2025-03-03", score, y)
        for score, y in [(0.9, 1), (0.8, 0), (0.3, 1), (0.1, 0)]
    ]
    second_week = [
        ("s", "2025-03-10", score, y) for score, y in [(0.7, 1), (0.6, 1), (0.2, 0)]
    ]
    assert collect_ranking_metrics(make_scored_df(spark, first_week + second_week)) == [
        ("s", 2, 0.75, 0.75, 0.75)
    ]


def test_precision_uses_row_count_below_capacity_and_undefined_metrics_are_null(spark):
    scored_df = make_scored_df(
        spark, [("all lost", "2025-03-03", 0.5, 1), ("none lost", "2025-03-03", 0.5, 0)]
    )
    assert collect_ranking_metrics(scored_df) == [
        ("all lost", 1, 1.0, 1.0, None),
        ("none lost", 1, 0.0, None, None),
    ]


@pytest.fixture(scope="module")
def awkward_scores():
    """Generate scores that are heavily tied, well spread, or clustered in a single histogram bin."""
    rng = random.Random(3)
    transforms = {
        "tied": lambda x: round(x, 1),
        "spread": lambda x: x,
        "crowded": lambda x: 0.5 + x * 1e-9,
    }
    risks = [rng.random() for _ in range(600)]
    return [
        (name, "2025-03-03", transform(x), int(rng.random() < x))
        for name, transform in transforms.items()
        for x in risks
    ]


@pytest.mark.parametrize(
    ("measure", "error"), [(metrics.roc_auc, 1e-12), (metrics.roc_auc_approx, 0.005)]
)
def test_roc_auc_matches_pairwise_reference(spark, awkward_scores, measure, error):
    auc_by_scorer = dict(
        collect_sorted_tuples(
            measure(make_scored_df(spark, awkward_scores), ["scorer"]).select(
                "scorer", "roc_auc"
            )
        )
    )
    for name in ("tied", "spread", "crowded"):
        scores, labels = zip(
            *[(score, y) for scorer, _, score, y in awkward_scores if scorer == name]
        )
        assert auc_by_scorer[name] == pytest.approx(
            pairwise_auc(scores, labels), abs=error
        )


def test_top_k_breaks_ties_by_revenue_then_id_and_limits_before_shuffle(spark):
    rows = [
        (account_id, utc("2025-03-03"), mrr, 0.5)
        for account_id, mrr in [("B", 50.0), ("A", 50.0), ("C", 90.0)]
    ]
    scored_df = make_df(
        spark, "account_id string, t0 timestamp, mrr double, score double", rows
    )
    top_k_df = ranking.select_top_k(scored_df, ["t0"], 2)
    assert collect_sorted_tuples(top_k_df.select("priority_rank", "account_id")) == [
        (1, "C"),
        (2, "A"),
    ]
    assert "Partial" in get_physical_plan(top_k_df)
    with session_setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", 1):
        assert collect_sorted_tuples(
            ranking.select_top_k(scored_df, ["t0"], 2)
        ) == collect_sorted_tuples(top_k_df)


def test_deciles_round_up(spark):
    rows = [(date(2025, 3, 3), f"a{i:02d}", 0.0, 0.5) for i in range(13)]
    ranked_df = ranking.with_priority(
        make_df(
            spark,
            "scoring_date date, account_id string, mrr double, score double",
            rows,
        )
    )
    deciles = [row.risk_decile for row in ranked_df.orderBy("account_id").collect()]
    assert deciles == [1, 2, 3, 4, 4, 5, 6, 7, 7, 8, 9, 10, 10]
