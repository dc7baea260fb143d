"""Spark session setup and shared session-level helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Performance and housekeeping settings only. Job results do not depend on them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, microseconds allow Parquet row group pruning on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A scoring run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # These two features add a fixed overhead per expression or generated class.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_LOCAL_CONF = {
    # Model fitting runs many short Python tasks, which loopback TCP slows down. On a cluster, Unix domain
    # sockets need a folder with a short path, so enabling them is left to the administrator.
    "spark.python.unix.domain.socket.enabled": "true",
    # Local files are cheap to open, so even small tables benefit from parallel reads.
    "spark.sql.files.openCostInBytes": "1m",
}

_MAX_CONCURRENT_ACTIONS = 8
_INPUT_BYTES_PER_TASK = 4 * 2**20


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended configuration, overridden by ``conf``."""
    builder = SparkSession.builder.appName("holdfast").config(map=RECOMMENDED_CONF)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_CONF if master.startswith("local") else {}
        )
    return builder.config(map=dict(conf or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job.

    If the size is unknown, the estimate defaults to a very large value.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables. Unlike ``estimate_size_bytes``, this is not inflated by joins."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def estimate_expansion_tasks(source_df: DataFrame) -> int:
    """Estimate the task count for a stage that expands narrow rows of ``source_df`` into much larger output.

    Adaptive query execution sizes tasks by their input, which would give such a stage too little parallelism.
    """
    spark = source_df.sparkSession
    tasks_by_size = min(
        get_shuffle_partitions(spark),
        estimate_size_bytes(source_df) // _INPUT_BYTES_PER_TASK,
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as folds or model metadata, without running a job."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
