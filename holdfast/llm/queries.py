"""Queries that run each corpus operator with production settings on tables at ``<folder>/<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, and any other columns.
- ``labels``: ``doc_id`` with the flags ``quality`` and ``toxic``, for a subset of documents.
- ``pages``: ``page_id``, ``url`` and ``html``.
- ``benchmark``: ``item_id`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import find_contamination
from holdfast.llm.fill_in_middle import fill_in_middle, restore_text
from holdfast.llm.html_text import extract_main_text
from holdfast.llm.jaccard import near_duplicate_components
from holdfast.llm.language import identify_languages, train_language_model
from holdfast.llm.length_histogram import length_histogram
from holdfast.llm.minhash import minhash_components
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality import judge_quality
from holdfast.llm.repeats import find_repeats
from holdfast.llm.reputation import UrlRule, judge_urls
from holdfast.llm.token_shards import TokenShards
from holdfast.llm.tokens import resolve_tokenizer_path
from holdfast.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def _table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, compression ratio and quality filter result."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = judge_quality(_table(spark, folder))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "compression_ratio", "band"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed by ``URL_RULES``, falling back to its host's reputation.

    A page whose path ends in the id of a labelled document inherits that label: it is bad when the
    document is toxic or of low quality. Other pages are unlabelled.
    """
    pages_df = _table(spark, folder, "pages")
    url_doc_id = F.regexp_extract(
        "url", r"://[^?#]*/(\d+)(?:\.html?|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    labels_df = _table(spark, folder, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS is_bad"
    )
    verdicts_df = judge_urls(
        pages_df,
        pages_df.select("url", url_doc_id.alias("doc_id")).join(labels_df, "doc_id"),
        URL_RULES,
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the token length histogram, with each length's quantile and the tokens retained at that context limit."""
    return length_histogram(
        _table(spark, folder), resolve_tokenizer_path(BYTE_TOKENIZER)
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages, and a digest of the matched item ids."""
    return find_contamination(
        _table(spark, folder), _table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and its cluster's first document at Jaccard threshold 0.8."""
    return near_duplicate_components(_table(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document duplicates earlier 100-byte substrings, and a digest of the remaining text."""
    return find_repeats(_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    return pack_documents(
        _table(spark, folder), resolve_tokenizer_path(WORD_TOKENIZER), with_ids=False
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = _table(spark, folder).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as wavelet shards, then read back each document's offset and a checksum of its token ids."""
    output_path = f"{create_scratch_folder(spark, 'tokens')}/shards"
    shards = TokenShards.write(
        _table(spark, folder), resolve_tokenizer_path(BYTE_TOKENIZER), output_path
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster (0.85 similarity, three-word shingles) and whether it is kept."""
    return minhash_components(_table(spark, folder))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return fill_in_middle(_table(spark, folder)).select(
        "doc_id",
        F.col("n_code_points").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("transformed", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"),
    )
