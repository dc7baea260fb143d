"""Shuffle rows as *blocks*: compressed Arrow tables that each contain many rows of one group.

Spark shuffles and sorts individual rows, using at least eight bytes per value. When rows are only processed
per group, batching them in a columnar format takes a fraction of the space and time.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.arrays import constant_array
from holdfast.functions.numeric import uniform_draw
from holdfast.functions.time import to_micros

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP = "_group"

# Bytes of rows that a task buffers before splitting them by group.
_BUFFER_BYTES = 2**26
_OUTPUT_BATCH_BYTES = 2**24

# The blocks of one group as (source index, table) pairs, ordered by source index.
ShuffleBlocks = Iterator[tuple[int, pa.Table]]


def account_shard(num_shards: int) -> Column:
    """Return a row's account shard. Shards are equal hash ranges, so each overlaps few shards of a different size."""
    return F.floor(uniform_draw(0, "account_id") * num_shards)


def plan_date_shards(
    spark: SparkSession, dates: Sequence[datetime], accounts: int, rows_per_task: int
) -> tuple[Column, int]:
    """Return a group id by date and account shard, and the task count that gives about ``rows_per_task`` rows each.

    Args:
        dates: all distinct ``t0`` values.
        accounts: the maximum number of rows per date.
    """
    num_shards = max(1, ceil(accounts / rows_per_task))
    date_position = F.array_position(
        constant_array(map(to_micros, dates), "bigint"), F.unix_micros("t0")
    )
    num_tasks = ceil(
        len(dates) * num_shards / max(1, rows_per_task // max(accounts, 1))
    )
    min_tasks = min(spark.sparkContext.defaultParallelism, len(dates) * num_shards)
    return (date_position - 1) * num_shards + account_shard(num_shards), max(
        1, num_tasks, min_tasks
    )


def coalesce_tables(
    tables: Iterable[pa.Table], target_bytes: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive tables into tables of about ``target_bytes`` each."""
    buffered, remaining_bytes = [], target_bytes
    for table in filter(len, tables):
        buffered.append(table)
        remaining_bytes -= table.nbytes
        if remaining_bytes <= 0:
            yield pa.concat_tables(buffered)
            buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_tables(buffered)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream, pa.ipc.new_stream(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(block: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(pa.input_stream(block.as_buffer(), "zstd")).read_all()


def _serialize_groups(
    combine: Callable[[pa.Table], pa.Table] | None,
    held_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for buffered in coalesce_tables(map(pa.table, batches), held_bytes):
        table = combine(buffered) if combine else buffered
        sort_indices = np.argsort(table[GROUP].to_numpy(), kind="stable")
        group_ids, table = table[GROUP].to_numpy().take(
            sort_indices
        ), table.drop_columns(GROUP).take(sort_indices)
        group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        blocks = [
            _serialize_table(table[start:end])
            for start, end in pairwise([*group_starts, len(table)])
        ]
        yield pa.record_batch([group_ids.take(group_starts), blocks], [GROUP, "parcel"])


def to_shuffle_blocks(
    df: DataFrame,
    group_id: Column,
    combine: Callable[[pa.Table], pa.Table] | None = None,
    held_bytes: int = _BUFFER_BYTES,
) -> DataFrame:
    """Serialize the rows of a DataFrame into shuffle blocks, keyed by a zero-based ``group_id``.

    Args:
        combine: a map-side combiner applied to a task's buffered rows, including ``GROUP``, before they are split.
    """
    keyed_df = df.withColumn(GROUP, group_id.cast("bigint"))
    return keyed_df.mapInArrow(
        partial(_serialize_groups, combine, held_bytes),
        f"{GROUP} bigint, parcel binary",
    )


def _read_groups(
    read: Callable[[ShuffleBlocks], Iterable[pa.RecordBatch]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(
            batch[GROUP].to_pylist(), batch["source"].to_pylist(), batch["parcel"]
        )
    )
    for _, group_rows in groupby(rows, itemgetter(0)):
        yield from read(
            (source_index, _deserialize_table(block))
            for _, source_index, block in group_rows
        )


def map_groups(
    sources: Sequence[DataFrame],
    num_tasks: int,
    read: Callable[[ShuffleBlocks], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Assign the groups from :func:`to_shuffle_blocks` to tasks round-robin and apply ``read`` to each group's blocks."""
    blocks = reduce(
        DataFrame.union,
        [source.withColumn("source", F.lit(i)) for i, source in enumerate(sources)],
    )
    partitioned = blocks.repartitionById(
        num_tasks, (F.col(GROUP) % num_tasks).cast("int")
    )
    return partitioned.sortWithinPartitions(GROUP, "source").mapInArrow(
        partial(_read_groups, read), schema
    )


def _anti_join_group(parcels: ShuffleBlocks) -> Iterator[pa.RecordBatch]:
    keys = None
    for source_index, source_blocks in groupby(parcels, itemgetter(0)):
        tables = map(itemgetter(1), source_blocks)
        if source_index == 0:
            keys = pa.concat_tables(tables)
            continue
        for table in coalesce_tables(tables, _OUTPUT_BATCH_BYTES):
            unmatched = (
                table.join(
                    keys, keys.column_names, join_type="left anti", use_threads=False
                )
                if keys
                else table
            )
            yield from unmatched.combine_chunks().to_batches()


def anti_join_by_group(
    df: DataFrame, keys_df: DataFrame, group_id: Column, num_tasks: int
) -> DataFrame:
    """Anti join on all columns of ``keys_df``, keeping each group of keys in one of ``num_tasks`` partitions."""
    return map_groups(
        [to_shuffle_blocks(keys_df, group_id), to_shuffle_blocks(df, group_id)],
        num_tasks,
        _anti_join_group,
        df.schema.toNullable(),
    )
