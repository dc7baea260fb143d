"""Helpers for adding computed columns to a DataFrame with an arbitrary schema."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import starmap
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.texts import BATCH_BYTES, TextBatch, iter_text_batches


def unique_column_name() -> str:
    """Return a random column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def make_text_udf(
    func: Callable[..., Mapping[str, Any]],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Wrap the batch function ``func(texts, *other_columns)`` in an Arrow UDF that returns a struct.

    Only the UDF's arguments are sent to Python, and column pruning still applies to the other columns.
    """
    spark_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(spark_type)

    def process_batches(*columns: pa.Array) -> pa.Array:
        text, *other_columns = columns
        results = [
            func(texts, *[column[rows] for column in other_columns])
            for rows, texts in iter_text_batches(text, batch_bytes)
        ]
        return pa.concat_arrays(
            [
                pa.record_batch(result, schema=schema).to_struct_array()
                for result in results
            ]
        )

    # Mark as nondeterministic so Spark does not push filters below the projection and evaluate the UDF twice.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping[str, Any]]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields mappings of column name to values."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(result, schema=schema) for result in func(batches)
        ),
        schema_ddl,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[TextBatch, pa.RecordBatch], Mapping[str, Any]],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func(texts, rows)`` to each batch, producing any number of output rows."""
    return map_batches(
        df, lambda batches: starmap(func, row_batches(batches, batch_bytes)), schema_ddl
    )


def map_groups(
    groups: GroupedData,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping[str, Any]]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each group through ``func``, which yields mappings of column name to values."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.record_batch(result, schema=schema)

    return groups.applyInArrow(process_group, schema_ddl)


def row_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[TextBatch, pa.RecordBatch]]:
    """Split Arrow batches by the byte size of their ``text`` column and yield ``(texts, rows)`` pairs."""
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"], batch_bytes):
            yield texts, batch[rows]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    struct_col = unique_column_name()
    struct_df = df.withColumn(struct_col, struct)
    field_names = struct_df.schema[struct_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{struct_col}.*").drop(struct_col)


def filter_documents(
    documents: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents on the columns added by ``annotate``, returning the original columns unchanged."""
    original_col = unique_column_name()
    return (
        annotate(documents.select("doc_id", "text", F.struct("*").alias(original_col)))
        .where(condition)
        .select(f"{original_col}.*")
    )
