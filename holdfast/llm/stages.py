"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output documents, and the table directory.
All stages process texts of any length without truncation, return empty output for empty input, and
pass other columns through unchanged regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.columns import filter_documents
from holdfast.llm.decontamination import find_contamination
from holdfast.llm.jaccard import drop_near_duplicates
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality import judge_quality
from holdfast.llm.queries import WORD_TOKENIZER
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.tokens import resolve_tokenizer_path


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Ids are ignored."""
    return filter_documents(docs, judge_quality, F.col("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group and one copy of any repeated row.

    Rows with a null id, or a null or empty text, are never treated as duplicates of another document.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove all but the first occurrence of each long repeated passage and update ``n_chars``.

    All rows are kept, even if their text becomes empty. Null texts and rows with a null id are unchanged,
    and duplicate rows are trimmed identically.
    """
    trimmed = remove_repeats(docs)
    return (
        trimmed.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else trimmed
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept; ids are ignored."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return filter_documents(
        docs, lambda texts: find_contamination(texts, benchmark), ~F.col("contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and its position in a sequence.

    Every row is packed regardless of its id. A null or empty text produces only the end token.
    """
    pieces = pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )
