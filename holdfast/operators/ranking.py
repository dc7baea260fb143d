"""Rank accounts by call priority: highest risk first, then highest revenue, then account id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import uniform_draw
from holdfast.functions.time import period_start
from holdfast.operators.ordering import SortKeys, with_row_numbers
from holdfast.settings import Settings

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SAMPLING_THRESHOLD_ROWS_PER_CALL = 200


def priority_sort_keys() -> SortKeys:
    """Return ascending sort keys that order by highest ``score``, then highest ``mrr``, then ``account_id``."""
    return [F.negative("score"), F.negative("mrr"), "account_id"]


def select_top_k(
    scored: DataFrame, group_keys: Sequence[str], capacity: int
) -> DataFrame:
    """Return the top ``capacity`` rows of each group with their ``priority_rank``.

    Up to the window group limit threshold, Spark keeps only ``capacity`` rows per group in every map task.
    Above it, rows are numbered slice by slice, so no single task sorts an entire group.
    """
    sort_keys = [*priority_sort_keys(), "t0"]
    if capacity <= int(scored.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*sort_keys)
        )
        ranked = scored.withColumn("priority_rank", row_number)
    else:
        ranked = with_row_numbers(scored, group_keys, sort_keys, "priority_rank")
    top_k = ranked.filter(f"priority_rank <= {capacity}")
    return top_k.withColumn("priority_rank", F.expr("bigint(priority_rank)"))


def select_top_k_per_period(
    scored: DataFrame, group_keys: Sequence[str] = (), settings: Settings = Settings()
) -> DataFrame:
    """Return the top ``settings.capacity`` rows per scoring period and group, with ``period_start`` and their rank."""
    with_period = scored.withColumn(
        "period_start", period_start("t0", settings.scoring_period)
    )
    return select_top_k(with_period, ["period_start", *group_keys], settings.capacity)


def prefilter_top_k_candidates(
    scored: DataFrame,
    group_keys: Sequence[str],
    rows_per_group: float,
    settings: Settings = Settings(),
) -> DataFrame:
    """Drop most rows outside the top k without changing the result of :func:`select_top_k_per_period`.

    The k-th highest score in a sample of accounts is a safe threshold: any row below it has at least k rows ahead of it.

    Args:
        scored: a materialized table, because it is scanned twice.
        rows_per_group: the approximate number of candidate rows for each top-k list.
    """
    if rows_per_group < _SAMPLING_THRESHOLD_ROWS_PER_CALL * settings.capacity:
        return scored
    # This sampling fraction makes the sample about the same size as the filtered output.
    sample = scored.filter(
        uniform_draw(settings.seed, "account_id")
        < (settings.capacity / rows_per_group) ** 0.5
    )
    kth_rows = select_top_k_per_period(sample, group_keys, settings).filter(
        F.col("priority_rank") == settings.capacity
    )
    # Small enough to broadcast: one row per top-k list.
    thresholds = F.broadcast(
        kth_rows.select("period_start", *group_keys, F.col("score").alias("_bar"))
    )
    return (
        scored.withColumn("period_start", period_start("t0", settings.scoring_period))
        .join(thresholds, ["period_start", *group_keys], "left")
        .filter("(-score > -_bar) IS NOT TRUE")
        .select(*scored.columns)
    )


def lookup_by_scoring_date(values_by_date: Mapping[date, int | str]) -> Column:
    """Look up each row's ``scoring_date`` in ``values_by_date``."""
    if not values_by_date:
        return F.lit(None)
    return F.create_map(
        *[F.lit(part) for entry in values_by_date.items() for part in entry]
    )[F.col("scoring_date")]


def with_priority(
    scored: DataFrame,
    settings: Settings = Settings(),
    row_counts: Mapping[date, int] | None = None,
) -> DataFrame:
    """Rank all accounts within each ``scoring_date``, adding ``priority_rank``, ``risk_decile`` and ``is_top_k``.

    Args:
        scored: a materialized table, because it is scanned several times.
        row_counts: the number of rows per scoring date, if already known.
    """
    if row_counts is None:
        row_counts = dict(scored.groupBy("scoring_date").count().collect())
    ranked = with_row_numbers(
        scored,
        ["scoring_date"],
        priority_sort_keys(),
        "priority_rank",
        sum(row_counts.values()),
    )
    return ranked.withColumn(
        "population", lookup_by_scoring_date(row_counts)
    ).selectExpr(
        *ranked.columns,
        "(10 * priority_rank + population - 1) div population AS risk_decile",
        f"priority_rank <= {settings.capacity} AS is_top_k",
    )
