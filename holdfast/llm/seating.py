"""Assign shingle sets to comparison tiles when their candidate group spans several task-sized *parts*.

Comparing all pairs of parts would shuffle each set once per part. Instead, only bitmaps are shuffled, to
prefilter partitions (``screen``) that hold many parts at once. A set is assigned to the tile for two parts
only if its bitmap allows a match there to which it is not yet connected. Pairs within the group's largest
component are skipped, so the cost of a large near-duplicate cluster depends on the members outside it, and
texts that merely share a template are not assigned to any tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import map_groups
from holdfast.llm.shingles import BitmapFilter
from holdfast.llm.sieve import approximate_semi_join
from holdfast.llm.steps import materialize_step
from holdfast.operators.joins import join_dimension

# A prefilter partition holds the bitmaps of two slices, which use as much memory as the sets of two or three tiles.
_TILES_PER_SLICE = 16


def _prefilter_members(batches: Iterator[pa.RecordBatch], percent: int) -> list[dict]:
    rows = pa.concat_batches(list(batches)).sort_by("is_main")
    components = rows["component"].to_numpy()
    bitmap_filter = BitmapFilter(rows, percent)
    parts, part_indices = np.unique(rows["part"].to_numpy(), return_inverse=True)
    candidates_by_part = {}
    for row_index in range(rows["is_main"].false_count):
        candidates = bitmap_filter.later_partners(row_index)
        candidates = candidates[
            (components[candidates] != components[row_index])
            & (part_indices[candidates] != part_indices[row_index])
        ]
        candidates_by_part.setdefault(part_indices[row_index], set()).update(
            candidates.tolist()
        )
        for part_index in np.unique(part_indices[candidates]):
            candidates_by_part.setdefault(part_index, set()).add(row_index)
    assigned_rows = rows.take(
        pa.array(
            [index for indices in candidates_by_part.values() for index in indices],
            pa.int64(),
        )
    )
    target_parts = np.repeat(
        parts[list(candidates_by_part)],
        [len(indices) for indices in candidates_by_part.values()],
    )
    return [
        {name: assigned_rows[name] for name in ("node", "component", "part")}
        | {"visited": target_parts}
    ]


def _assign_prefilter_partitions(
    members: DataFrame, slice_shingles: int, estimated_rows: int
) -> DataFrame:
    """Co-locate each pair of group members in some ``screen``, unless both are in the group's largest component."""
    layouts = (
        members.groupBy("group", "component")
        .agg(
            F.sum("weight").alias("weight"),
            F.min("part").alias("first"),
            F.max("part").alias("last"),
        )
        .groupBy("group")
        .agg(
            F.max(F.struct("weight", "component")).component.alias("main"),
            F.ceil(F.max("weight") / slice_shingles).alias("inner"),
            F.ceil((F.sum("weight") - F.max("weight")) / slice_shingles).alias("outer"),
            (F.min("first") < F.max("last")).alias("is_spread"),
        )
        .filter(F.col("is_spread") & (F.col("outer") > 0))
    )
    # Members outside the largest component are hashed into the group's first `outer` slices.
    is_main = F.col("component") == F.col("main")
    node_hash = F.xxhash64("node")
    slice_id = F.when(is_main, F.col("outer") + F.pmod(node_hash, "inner")).otherwise(
        F.pmod(node_hash, "outer")
    )
    num_paired_slices = F.when(is_main, F.col("outer")).otherwise(
        F.col("outer") + F.col("inner")
    )
    partition_key = F.xxhash64(
        "group", F.least("slice", "partner"), F.greatest("slice", "partner")
    )
    return (
        join_dimension(
            members, materialize_step(layouts, estimated_rows), "group", "inner"
        )
        .withColumns({"slice": slice_id, "is_main": is_main})
        .withColumn(
            "partner",
            F.explode(F.sequence(F.lit(0).cast("long"), num_paired_slices - 1)),
        )
        .filter("slice <> partner")
        .select(partition_key.alias("screen"), "node", "component", "part", "is_main")
    )


def assign_candidate_tiles(
    members: DataFrame,
    sets: DataFrame,
    percent: int,
    tile_shingles: int,
    estimated_rows: int,
) -> DataFrame | None:
    """Assign each potentially similar pair of group members to a tile, unless they share a part or a component.

    Args:
        members: A materialized table with one row per ``group`` and ``node``, giving the node's ``weight``,
            ``part`` and known ``component``.
        sets: A materialized table with the ``size`` and ``bitmap`` of each ``node``.
        estimated_rows: Approximate number of nodes.

    Returns:
        The rows of ``sets``, once per assigned ``tile``, with their ``component`` and ``side`` (which of the
        two parts they come from). Node pairs are never materialized as rows. None if no set is assigned.
    """
    partitioned = _assign_prefilter_partitions(
        members, _TILES_PER_SLICE * tile_shingles, estimated_rows
    )
    grouped_bitmaps = partitioned.join(
        sets.select("node", "size", "bitmap"), "node"
    ).groupBy("screen")
    schema = "node long, component long, part long, visited long"
    assignments = map_groups(
        grouped_bitmaps, partial(_prefilter_members, percent=percent), schema
    )
    tile_expr = "xxhash64(least(part, visited), greatest(part, visited)) AS tile"
    assignments = materialize_step(
        assignments.selectExpr(
            tile_expr, "node", "component", "int(part < visited) AS side"
        ).distinct(),
        estimated_rows,
    )
    return (
        None
        if assignments.isEmpty()
        else approximate_semi_join(sets, assignments, "node").join(assignments, "node")
    )
