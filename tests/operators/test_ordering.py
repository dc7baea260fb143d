"""Tests that sliced windows match native Spark windows while distributing hot keys across tasks."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.operators import ordering
from holdfast.operators.joins import find_hot_keys, join_dimension
from holdfast.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    session_setting,
    make_df,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a 3,000-row DataFrame where a third of the rows share one key and a tenth have a null key."""
    rng = random.Random(1)
    keys = ["hot"] * 1000 + [None] * 300 + [f"k{i % 400}" for i in range(1700)]
    values = [None, 0.0, -0.0, 1.0, *[rng.uniform(-9, 9) for _ in range(200)]]
    rows = [
        (key, rng.choice(values[: rng.choice([4, 204])]), i)
        for i, key in enumerate(keys)
    ]
    return materialize(make_df(spark, "key string, value double, id bigint", rows))


def test_row_numbers_match_native_window(skewed):
    native_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("value", "id")
    )
    assert_same_rows(
        ordering.with_row_numbers(skewed, ["key"], ["value", "id"], "n"),
        skewed.withColumn("n", native_row_number),
    )


def test_duplicate_rows_get_consecutive_row_numbers(skewed):
    duplicates_df = skewed.drop("id")
    expected_df = duplicates_df.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(
        ordering.with_row_numbers(
            duplicates_df, ["key"], ["value"], "n", has_copies=True
        ),
        expected_df,
    )


def test_hot_key_sort_is_distributed_across_tasks(spark, skewed):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df = ordering.with_row_numbers(skewed, ["key"], ["id"], "n")
        tasks_pdf = numbered_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert tasks_pdf.task[tasks_pdf.key == "hot"].value_counts().max() < 500


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: ordering.with_row_numbers(df, ["key"], ["id"], "n"),
        lambda df: ordering.running_totals(df, ["key"], "id", {"n": F.lit(1)}),
    ],
    ids=["row numbers", "running totals"],
)
def test_hot_key_rows_per_task_stay_below_twice_the_average(spark, operator):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    tasks_pdf = (
        operator(df).withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert tasks_pdf.task[tasks_pdf.key == -1].value_counts().max() < 2 * 20_000 / 8


def test_slices_are_balanced_and_isolate_frequent_values(spark):
    df = spark.range(3000).selectExpr(
        "timestamp_micros(if(id % 3 = 0, 1500, id)) AS moment"
    )
    sizes_df = ordering.with_slices(df, "moment").groupBy(ordering.SLICE).count()
    (tied_slice_id, tied_count), (_, next_largest_count), *_ = sizes_df.orderBy(
        F.desc("count")
    ).collect()
    assert (tied_slice_id % 2, tied_count) == (1, 1000) and next_largest_count < 250


def test_plan_stays_small_and_results_exact_with_thousands_of_slices(spark):
    df = spark.range(40_000).selectExpr("id % 2 AS key", "id")
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", 1000),
        session_setting(spark, ordering.MIN_SLICE_ROWS_SETTING, 1),
    ):
        numbered_df = ordering.with_row_numbers(df, ["key"], ["id"], "n")
    assert len(get_physical_plan(numbered_df)) < 2_000_000
    assert numbered_df.where("n != id div 2 + 1").isEmpty()


def test_running_totals_aggregate_tied_sort_keys(skewed):
    totals_df = ordering.running_totals(
        skewed, ["key"], "value", {"total": F.col("id")}
    )
    expected_df = skewed.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(totals_df, expected_df.drop("id").distinct())


def test_quantiles_interpolate_like_numpy(skewed):
    df = skewed.selectExpr("id % 3 AS third", "value")
    probabilities = {"lowest": 0.0, "lower": 0.25, "odd": 0.731, "highest": 1.0}
    values_pdf = df.dropna().toPandas()
    quantile_rows = records(
        ordering.exact_quantiles(df, ["third"], "value", probabilities)
    )
    assert len(quantile_rows) == 3
    for row in quantile_rows:
        group_values = values_pdf.value[values_pdf.third == row["third"]]
        assert row["n"] == len(group_values)
        assert [row[name] for name in probabilities] == pytest.approx(
            np.quantile(group_values, list(probabilities.values()))
        )


def test_explode_copies_distributes_large_counts_across_tasks(spark):
    counts_df = make_df(
        spark, "key string, copies bigint", [("many", 1234), ("one", 1)]
    )
    exploded_pdf = (
        ordering.explode_copies(counts_df, "copies", "n")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    hot_key_pdf = exploded_pdf[exploded_pdf.key == "many"]
    assert sorted(hot_key_pdf.n) == list(range(1, 1235)) and len(exploded_pdf) == 1235
    assert hot_key_pdf.task.nunique() > 1


def test_values_within_tolerance_are_ranked_by_tiebreaker(spark):
    df = make_df(
        spark,
        "g int, name string, v double",
        [(0, "b", 1 + 1e-13), (0, "a", 1.0), (0, "c", 2.0)],
    )
    ranked_df = ordering.rank_with_tolerance(df, ["g"], "v", "name", 1e-12, "rank")
    assert [row.name for row in ranked_df.orderBy("rank").collect()] == ["c", "a", "b"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, how):
    dimension_df = make_df(
        spark,
        "key string, extra int",
        [("hot", 1), ("k1", 2), ("unused", 3), (None, 4)],
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert_same_rows(
            join_dimension(skewed, dimension_df, "key", how),
            skewed.join(dimension_df, "key", how),
        )


def test_hot_keys_are_detected_by_relative_frequency(spark):
    assert find_hot_keys(
        spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key"), "key"
    ) == [-1]


def test_hot_key_is_distributed_when_dimension_is_too_large_to_broadcast(spark, skewed):
    assert "hot" in find_hot_keys(skewed, "key")
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        joined_df = join_dimension(
            skewed, skewed.select("key").distinct(), "key", "inner"
        )
        tasks_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert tasks_pdf.task[tasks_pdf.key == "hot"].nunique() >= 4
