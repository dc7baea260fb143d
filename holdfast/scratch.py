"""Scratch storage for intermediate tables, kept in a shared folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Mapping, Sequence
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from holdfast.files import ManagedFolder

P = ParamSpec("P")
T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_JOB_FOLDERS: ContextVar[list[ManagedFolder]] = ContextVar(
    "scratch folders of the running job"
)


@cache
def _local_session_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="holdfast-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Local sessions fall back to a temporary folder that is deleted on exit. Clusters must configure one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by the whole cluster"
            )
        folder = _local_session_folder().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an application-scoped scratch folder under the shared folder."""
    return ManagedFolder.temporary(spark, get_shared_folder(spark), purpose).path


def create_job_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder for intermediate data and register it for cleanup when the current job ends."""
    folder = ManagedFolder.temporary(spark, get_shared_folder(spark), purpose)
    _JOB_FOLDERS.get([]).append(folder)
    return folder.path


def _get_input_files(result: object) -> list[str]:
    """Return the input files of a DataFrame, or of the DataFrames in a tuple or an object's attributes."""
    if isinstance(result, DataFrame):
        return result.inputFiles()
    values = (
        result
        if isinstance(result, tuple)
        else getattr(result, "__dict__", {}).values()
    )
    return [
        path
        for value in values
        if isinstance(value, DataFrame)
        for path in value.inputFiles()
    ]


def releases_scratch(job: Callable[P, T]) -> Callable[P, T]:
    """Decorate a job to clean up its intermediate tables when it returns or fails.

    Folders that the result still reads are retained, and their ownership passes to the calling job.
    """

    @wraps(job)
    def wrapper(*args: P.args, **options: P.kwargs) -> T:
        job_folders: list[ManagedFolder] = []
        result = None
        token = _JOB_FOLDERS.set(job_folders)
        try:
            result = job(*args, **options)
            return result
        finally:
            _JOB_FOLDERS.reset(token)
            in_use = (
                {name for path in _get_input_files(result) for name in path.split("/")}
                if job_folders
                else set()
            )
            for folder in job_folders:
                if folder.name in in_use:
                    _JOB_FOLDERS.get([]).append(folder)
                else:
                    folder.remove()

    return wrapper


def store_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a new Parquet table with the given writer ``options`` and read it back."""
    frame.write.options(**options or {}).parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(
    frame: DataFrame,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize a DataFrame to a scratch table to avoid recomputing it on repeated reads."""
    return store_table(
        frame,
        f"{create_job_folder(frame.sparkSession, 'table')}/rows",
        partition_by,
        options,
    )
