"""Rows that cannot rank in the top k are filtered out before the call lists are sorted."""

import pytest

from holdfast.operators.ranking import (
    select_top_k_per_period,
    prefilter_top_k_candidates,
)
from holdfast.settings import Settings
from tests.support import collect_sorted_tuples

SETTINGS = Settings(capacity=5)


def make_scored_df(spark, score_expr):
    """Build scores for two scorers over three weeks of 3,000 accounts, plus a fourth week below capacity."""
    week_expr = "if(id < 18000, id % 3, 3)"
    columns = (
        f"timestamp_seconds({week_expr} * 604800) AS t0",
        "id % 2 AS scorer",
        "double(id % 11) AS mrr",
    )
    return spark.range(18_006).selectExpr(
        "string(id div 6) AS account_id", *columns, f"double({score_expr}) AS score"
    )


def calls(scored_df):
    return collect_sorted_tuples(
        select_top_k_per_period(scored_df, ["scorer"], SETTINGS).drop("score")
    )


@pytest.mark.parametrize(
    "score",
    [
        "sin(id)",
        "id % 7",
        "1",
        "if(id % 1001 = 0, NULL, id)",
        "if(id % 1001 = 0, id, double('nan'))",
    ],
)
def test_prefilter_preserves_top_k_with_ties_nulls_and_weeks_below_capacity(
    spark, score
):
    scored_df = make_scored_df(spark, score)
    assert calls(
        prefilter_top_k_candidates(scored_df, ["scorer"], 3000, SETTINGS)
    ) == calls(scored_df)


def test_prefilter_drops_most_rows(spark):
    assert (
        prefilter_top_k_candidates(
            make_scored_df(spark, "sin(id)"), ["scorer"], 3000, SETTINGS
        ).count()
        < 1800
    )
