"""Drift is measured on each batch's distinct training values, weighted by frequency."""

from holdfast.operators import drift
from tests.support import make_df, collect_sorted_tuples


def test_aggregates_duplicates_and_drops_null_and_non_finite_values(spark):
    values = [2.0, None, 2.0, float("inf"), -1.0, float("nan"), 2.0]
    df = make_df(
        spark, "odd double, constant bigint", [(value, 2) for value in values]
    ).coalesce(1)
    assert collect_sorted_tuples(drift._count_finite_values(df, df.columns)) == [
        (0, -1.0, 1),
        (0, 2.0, 3),
        (1, 2.0, 7),
    ]
