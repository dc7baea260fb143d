"""Hadoop FileSystem helpers for directory listings and small text files on HDFS, S3, GCS or local disk."""

from __future__ import annotations

import uuid
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using the cluster's default file system if no scheme is given."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """Return a directory's entries sorted by name, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    entries = [
        (status.getPath().getName(), status.isDirectory()) for status in statuses
    ]
    return sorted(
        FileEntry(name, f"{path}/{name}", is_folder) for name, is_folder in entries
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from a Parquet file's footer without triggering a Spark job."""
    _, hadoop_path = _get_fs_and_path(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        return [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields().toArray()
        ]
    finally:
        reader.close()


class ManagedFolder(NamedTuple):
    """A directory created by the current run. A run only ever deletes directories that it created."""

    spark: SparkSession
    path: str

    @classmethod
    def make(cls, spark: SparkSession, path: str) -> ManagedFolder | None:
        """Create a directory. Return None if it already exists, since this run does not own it."""
        fs, hadoop_path = _get_fs_and_path(spark, path)
        return (
            cls(spark, path)
            if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path)
            else None
        )

    @classmethod
    def temporary(cls, spark: SparkSession, parent: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named directory under ``parent``, deleted on application exit if not removed earlier."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return cls(spark, path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def escape_folder_name(text: str) -> str:
    """Escape a label or version for use as a single, non-hidden directory name."""
    escaped = quote(text, safe="")
    return escaped if escaped[:1].isalnum() else f"~{escaped}"
