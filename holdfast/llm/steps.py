"""Materialization of intermediate results in multi-step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.scratch import materialize
from holdfast.session import session_settings

_NARROW_ROWS_PER_FILE = 2**18

# Without this, shuffle files stay on executor disks until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_step(df: DataFrame, narrow_row_count: int | None = None) -> DataFrame:
    """Write a DataFrame to the shared directory, clean up its shuffle files, and read it back.

    Args:
        narrow_row_count: Approximate row count of a DataFrame with no text column. The session's partitions
            are sized for text, so such rows would otherwise produce too many small files.
    """
    spark = df.sparkSession
    if narrow_row_count is not None:
        df = df.coalesce(
            max(
                spark.sparkContext.defaultParallelism,
                narrow_row_count // _NARROW_ROWS_PER_FILE,
            )
        )
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
