"""Row numbers, running totals and exact quantiles for groups too large for one task.

A plain window sorts each group in a single task. Here the rows are first cut into *slices*:
ranges of the sort order of about equal size, whose limits come from a small sample. A window runs
inside each slice, and the few groups that span several slices add what their earlier slices held.
A sort key that very many rows share turns up among the limits. Its rows get an odd-numbered slice
of their own, which is counted instead of sorted. The sample only balances the work; results are
exact.

Every sort key is ascending. Inputs are scanned several times, so pass a stored table rather than
a costly plan, and pass its number of ``rows`` where that is already known.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.arrays import constant_array
from holdfast.functions.numeric import zero_if_null
from holdfast.functions.time import LOSSLESS_TIMESTAMPS
from holdfast.scratch import materialize
from holdfast.session import get_shuffle_partitions

SLICE = "_slice"

# Session config key for the minimum number of rows a slice needs to justify its own task.
MIN_SLICE_ROWS_SETTING = "spark.holdfast.minSliceRows"

_TASK = "_task"
_ALL_TIED = f"(_is_cut AND {SLICE} % 2 = 1)"
_DEFAULT_MIN_SLICE_ROWS = 10_000
_SLICES_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SLICE = 16

SortKeys = Sequence[Column | str]


def sort_key(order_by: SortKeys) -> Column:
    """Combine ascending sort keys into a single comparable struct."""
    fields = [
        part for i, key in enumerate(order_by) for part in (F.lit(f"key_{i}"), key)
    ]
    return F.named_struct(*fields)


def _min_slice_rows(frame: DataFrame) -> int:
    return int(
        frame.sparkSession.conf.get(
            MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)
        )
    )


def _sample_slice_bounds(frame: DataFrame, key: Column, row_count: int | None) -> list:
    """Return evenly spaced keys from a sample as JSON values, or an empty list if one slice is enough."""
    row_count = frame.count() if row_count is None else row_count
    num_slices = min(
        get_shuffle_partitions(frame.sparkSession) * _SLICES_PER_PARTITION,
        row_count // _min_slice_rows(frame),
    )
    if num_slices <= 1:
        return []
    sample = frame.sample(
        min(1.0, num_slices * _SAMPLED_ROWS_PER_SLICE / row_count), seed=0
    )
    bounds = F.filter(
        F.sort_array(F.collect_list(key)),
        lambda _, i: (i + 1) % _SAMPLED_ROWS_PER_SLICE == 0,
    )
    return json.loads(sample.agg(F.to_json(bounds, LOSSLESS_TIMESTAMPS)).first()[0])


def _assign_slices(frame: DataFrame, key: Column, bounds: list) -> DataFrame:
    """Add ``SLICE``: twice the number of boundaries at or below the key, minus one if the key equals a boundary."""
    if not bounds:
        return frame.withColumn(SLICE, F.lit(0))
    # Cast the key to the boundaries' nullable type once to avoid an implicit cast in every comparison.
    key_type = frame.select(key).schema[0].dataType.simpleString()
    sorted_bounds = F.sort_array(constant_array(bounds, key_type))
    search_df = frame.withColumns(
        {"_key": key.cast(key_type), "_limits": sorted_bounds, "_passed": F.lit(0)}
    )

    # Binary search, with one projection per step so that it stays in generated code.
    for power in reversed(range(len(bounds).bit_length())):
        probe_expr = f"_passed + {2**power}"
        search_df = search_df.withColumn(
            "_passed",
            F.expr(
                f"if(_key >= get(_limits, {probe_expr} - 1), {probe_expr}, _passed)"
            ),
        )
    # explode() stops the optimizer from inlining the steps, which would triple the expression size at each step.
    slice_expr = "2 * _passed - if(_key <= get(_limits, _passed - 1), 1, 0)"
    return search_df.select(
        *frame.columns, F.expr(f"explode(array({slice_expr})) AS {SLICE}")
    )


def with_slices(
    frame: DataFrame, column: str, row_count: int | None = None
) -> DataFrame:
    """Add ``SLICE``, an ID that is non-decreasing in ``column`` and identical for equal values."""
    return _assign_slices(
        frame, F.col(column), _sample_slice_bounds(frame, F.col(column), row_count)
    )


def _with_slice_offsets(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: SortKeys,
    amounts: Mapping[str, Column],
    row_count: int | None = None,
) -> DataFrame:
    """Add ``SLICE`` and ``_before_<name>``, each amount's total over the group's preceding slices.

    Only groups with several boundaries are large enough to split; ``_is_cut`` flags them. If any group is
    split, ``_TASK`` assigns its slices to tasks round-robin, since hash partitioning would cause collisions.
    """
    # The order of groups does not matter, and a hash is cheaper to compare than the keys.
    group_hash = F.xxhash64(*keys)
    key = sort_key([group_hash, *order_by])
    sampled_bounds = _sample_slice_bounds(frame, key, row_count)
    bounds_per_group = Counter(bound["key_0"] for bound in sampled_bounds)
    bounds = [bound for bound in sampled_bounds if bounds_per_group[bound["key_0"]] > 1]
    flagged = frame.withColumn(
        "_is_cut", group_hash.isin({bound["key_0"] for bound in bounds})
    )
    sliced = _assign_slices(flagged, F.when(F.col("_is_cut"), key), bounds)

    offset_cols = {name: f"_before_{name}" for name in amounts}
    if not bounds:
        return sliced.withColumns(dict.fromkeys(offset_cols.values(), F.lit(0)))
    grouped = sliced.withColumn("_group", F.when(F.col("_is_cut"), F.struct(*keys)))
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: at most three rows per boundary, regardless of the number of groups.
    offsets = (
        grouped.filter("_is_cut")
        .groupBy("_group", SLICE)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            "_group",
            SLICE,
            *[
                F.sum(name).over(preceding_window).alias(offset_cols[name])
                for name in amounts
            ],
        )
    )
    partition_key = F.when(F.col("_is_cut"), F.expr(f"{SLICE} div 2")).otherwise(
        group_hash
    )
    partition_id = F.pmod(
        partition_key, F.lit(get_shuffle_partitions(frame.sparkSession))
    ).cast("int")
    return grouped.join(F.broadcast(offsets), ["_group", SLICE], "left").select(
        *sliced.columns,
        *[zero_if_null(name).alias(name) for name in offset_cols.values()],
        partition_id.alias(_TASK),
    )


def _repartition_by_slice(
    sliced: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return the rows, repartitioned by ``_TASK`` if present, and a per-slice window that reuses that partitioning."""
    if _TASK not in sliced.columns:
        return sliced, Window.partitionBy(*keys, SLICE)
    repartitioned = sliced.repartitionById(
        get_shuffle_partitions(sliced.sparkSession), F.col(_TASK)
    )
    return repartitioned, Window.partitionBy(*keys, SLICE, _TASK)


def with_row_numbers(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: SortKeys,
    output_col: str,
    row_count: int | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``.

    The sort keys must be unique within a group, except for exact duplicate rows when ``has_copies`` is set.
    """
    sliced = _with_slice_offsets(frame, keys, order_by, {"rows": F.lit(1)}, row_count)
    to_sort, slice_window = _repartition_by_slice(
        sliced.filter(f"NOT {_ALL_TIED}") if has_copies else sliced, keys
    )
    numbered = to_sort.withColumn(
        output_col, F.row_number().over(slice_window.orderBy(*order_by))
    )
    if has_copies:
        duplicates = explode_copies(
            sliced.filter(_ALL_TIED).groupBy(*sliced.columns).count(),
            "count",
            output_col,
        )
        numbered = numbered.union(duplicates.drop("count"))
    return numbered.select(
        *frame.columns, F.expr(f"bigint(_before_rows) + {output_col} AS {output_col}")
    )


def with_stored_position(source_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number in file order. The input must be read directly from a single directory."""
    file_name = F.col("_metadata.file_name")
    position_cols = {
        "_part": F.regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("bigint"),
        "_file": file_name,
        "_split": F.col("_metadata.file_block_start"),
        "_row": F.monotonically_increasing_id(),
    }
    position_df = materialize(
        source_df.withColumns(position_cols | {"_table": F.lit(0)})
    )
    return with_row_numbers(
        position_df, ["_table"], list(position_cols), output_col
    ).drop("_table", *position_cols)


def running_totals(
    frame: DataFrame, keys: Sequence[str], step: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """Compute the cumulative sum of each amount, with one row per group and distinct value of the ``step`` column."""
    sliced = _with_slice_offsets(frame, keys, [step], amounts)
    to_sort, slice_window = _repartition_by_slice(
        sliced.filter(f"NOT {_ALL_TIED}"), keys
    )
    ordered_window = slice_window.orderBy(step)

    def build_totals(sum_in_slice: Callable[[Column], Column]) -> list[Column]:
        return [
            (F.col(f"_before_{name}") + sum_in_slice(amount)).alias(name)
            for name, amount in amounts.items()
        ]

    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_last_in_step = (
        ~F.lead(F.struct(step)).over(ordered_window).eqNullSafe(F.struct(step))
    )
    total_cols = build_totals(lambda amount: F.sum(amount).over(cumulative_window))
    sorted_steps = to_sort.select(
        *keys, step, *total_cols, is_last_in_step.alias("_ends_step")
    ).filter("_ends_step")
    offset_cols = [f"_before_{name}" for name in amounts]
    tied_steps = (
        sliced.filter(_ALL_TIED)
        .groupBy(*keys, step, *offset_cols)
        .agg(*build_totals(F.sum))
    )
    return sorted_steps.drop("_ends_step").union(tied_steps.drop(*offset_cols))


def explode_copies(counts: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1.

    Rows with very large counts are distributed across tasks in chunks. The chunk size grows with the
    square root of the count, which limits both the number of chunks and the size of each one.
    """
    threshold = _min_slice_rows(counts)
    chunk_size = f"greatest({threshold}L, bigint(sqrt({count_col})))"
    unchunked = counts.filter(f"{count_col} <= {threshold}").withColumn(
        "_first", F.expr("1L")
    )
    chunked = (
        counts.filter(f"{count_col} > {threshold}")
        .withColumn(
            "_first", F.expr(f"explode(sequence(1L, {count_col}, {chunk_size}))")
        )
        .repartition(
            get_shuffle_partitions(counts.sparkSession), "_first", *counts.columns
        )
    )
    copy_numbers = F.expr(
        f"explode(sequence(_first, least({count_col}, _first + {chunk_size} - 1)))"
    )
    return unchunked.union(chunked).withColumn(output_col, copy_numbers).drop("_first")


def exact_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    row_count: int | None = None,
) -> DataFrame:
    """Compute each group's non-null count ``n`` and linearly interpolated quantiles.

    Per-slice counts identify the slices that contain the quantile positions, and only those are sorted.
    Intended for a fixed number of large groups, such as one per feature.
    """
    sliced = with_slices(
        frame.select(*keys, value_col).dropna(subset=value_col), value_col, row_count
    )
    positions = {
        name: F.expr(f"{probability}D * (n - 1)")
        for name, probability in probabilities.items()
    }

    group_window = Window.partitionBy(*keys)
    slice_counts = (
        sliced.groupBy(*keys, SLICE)
        .count()
        .withColumns(
            {
                "n": F.sum("count").over(group_window),
                "_through": F.sum("count").over(group_window.orderBy(SLICE)),
            }
        )
        .withColumn("_before", F.expr("_through - count"))
    )
    contains_position = [
        (F.ceil(position) >= F.col("_before")) & (F.floor(position) < F.col("_through"))
        for position in positions.values()
    ]
    # Safe to broadcast: at most two slices per group and probability.
    target_slices = slice_counts.filter(reduce(or_, contains_position)).select(
        *keys, SLICE, "n", "_before"
    )

    slice_window = Window.partitionBy(*keys, SLICE).orderBy(value_col)
    ranked = (
        sliced.join(F.broadcast(target_slices), [*keys, SLICE])
        .groupBy(*keys, SLICE, "n", "_before", value_col)
        .count()
        .withColumn("_through", F.col("_before") + F.sum("count").over(slice_window))
    )

    def interpolate(position: Column) -> Column:
        low = F.min(F.when(F.col("_through") > F.floor(position), F.col(value_col)))
        high = F.min(F.when(F.col("_through") > F.ceil(position), F.col(value_col)))
        return low + (high - low) * (position - F.floor(position))

    quantiles = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return ranked.groupBy(*keys, "n").agg(*quantiles)


def rank_with_tolerance(
    frame: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tie_break_col: str,
    tolerance: float,
    output_col: str,
) -> DataFrame:
    """Rank rows in small groups by ``value_col`` descending, treating adjacent values within ``tolerance`` as ties."""
    descending_window = Window.partitionBy(*keys).orderBy(
        F.desc(value_col), tie_break_col
    )
    is_new_tier = (
        F.lag(value_col).over(descending_window) - F.col(value_col) > tolerance
    )
    tier_window = Window.partitionBy(*keys).orderBy("_tier", tie_break_col)
    return (
        frame.withColumn("_opens_tier", is_new_tier)
        .withColumn("_tier", F.count_if("_opens_tier").over(descending_window))
        .withColumn(output_col, F.row_number().over(tier_window))
        .drop("_opens_tier", "_tier")
    )
