"""Handle exact duplicate rows, including the id. Shuffling on their values would skew them all into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.arrays import quoted
from holdfast.functions.time import LOSSLESS_TIMESTAMPS
from holdfast.llm.columns import unique_column_name, utf8_bytes
from holdfast.llm.steps import materialize_step
from holdfast.operators.joins import join_dimension
from holdfast.operators.ordering import explode_copies


def _find_duplicate_ids(documents: DataFrame) -> DataFrame:
    return (
        documents.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .select("doc_id")
    )


def count_text_copies(documents: DataFrame) -> DataFrame:
    """Return each distinct pair of ``doc_id`` and binary ``text``, with its row count as ``copies``.

    The first pass scans only the ids, so texts are compared only for null and duplicate ids.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), utf8_bytes().alias("text"), F.expr("1L AS copies")
    )
    duplicate_ids = _find_duplicate_ids(texts)
    if duplicate_ids.isEmpty():
        return texts
    duplicate_ids = materialize_step(duplicate_ids)
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    candidates = join_dimension(
        texts_with_id, duplicate_ids, "doc_id", "left_semi"
    ).unionByName(texts.filter("doc_id IS NULL"))
    copy_counts = materialize_step(
        candidates.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    )
    return join_dimension(
        texts_with_id, duplicate_ids, "doc_id", "left_anti"
    ).unionByName(copy_counts)


def distinct_texts(documents: DataFrame) -> DataFrame:
    """Return distinct (``doc_id``, ``text``) pairs, for operators that treat duplicate rows as one document."""
    return count_text_copies(documents).drop("copies")


def number_text_copies(documents: DataFrame) -> DataFrame:
    """Return every row's ``doc_id`` and ``text``, with a 1-based ``copy`` number to distinguish duplicates."""
    return explode_copies(count_text_copies(documents), "copies", "copy").select(
        "doc_id", "text", "copy"
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the first row per ``doc_id``, ordered by ``text`` and then all columns. Rows with null ids are all kept.

    Only rows with duplicate ids are sorted, and each task emits at most one row per id.
    """
    duplicate_ids = _find_duplicate_ids(documents).dropna()
    if duplicate_ids.isEmpty():
        return documents
    duplicate_ids = materialize_step(duplicate_ids)
    row_json_col = unique_column_name()
    row_number_col = unique_column_name()
    first_rows = (
        join_dimension(documents, duplicate_ids, "doc_id", "left_semi")
        .withColumn(row_json_col, F.to_json(F.struct("*"), LOSSLESS_TIMESTAMPS))
        .withColumn(
            row_number_col,
            F.row_number().over(
                Window.partitionBy("doc_id").orderBy("text", row_json_col)
            ),
        )
        .filter(F.col(row_number_col) == 1)
    )
    deduplicated_df = join_dimension(
        documents, duplicate_ids, "doc_id", "left_anti"
    ).union(first_rows.drop(row_json_col, row_number_col))
    return deduplicated_df.select(*map(quoted, documents.columns))
