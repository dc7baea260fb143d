"""Token count statistics from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length; a corpus of ``t`` tokens has at
most about ``sqrt(2 t)`` distinct lengths. Totals, quantiles and truncation statistics are then computed
from suffix sums over those rows, without rereading the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import make_text_udf, utf8_bytes, with_struct_fields
from holdfast.llm.tokens import ENCODING_BATCH_BYTES, broadcast_encoder
from holdfast.operators.ordering import running_totals
from holdfast.scratch import materialize


def with_token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text`` excluding special tokens, or 0 for null text."""
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    count_udf = make_text_udf(
        lambda texts: {"n_tokens": get_encoder().count(texts)},
        "n_tokens long",
        ENCODING_BATCH_BYTES,
    )
    return with_struct_fields(documents, count_udf(utf8_bytes()))


def length_histogram(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with:

    - ``n_documents``: the number of rows of that length, including duplicates. Null and empty texts have length 0.
    - ``documents_at_least`` and ``tokens_at_least``: the suffix sums over that length and all greater ones.
    - ``truncated_tokens``: the tokens remaining if every document is truncated to that length.
    - ``quantile``: the fraction of documents of that length or shorter.
    - ``total_documents`` and ``total_tokens``.

    Texts are tokenized in full regardless of length. Ids and other columns are ignored. Empty input returns no rows.
    """
    lengths_df = with_token_counts(documents.select("text"), tokenizer_path)
    counts_df = materialize(
        lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
    )
    measures = {
        "documents_at_least": F.col("n_documents"),
        "tokens_at_least": F.expr("n_documents * n_tokens"),
    }
    totals = counts_df.agg(*map(F.sum, measures.values())).first()
    total_documents, total_tokens = (F.lit(total).cast("long") for total in totals)

    keyed_df = counts_df.withColumns({"corpus": F.lit(0), "step": -F.col("n_tokens")})
    suffix_sums_df = keyed_df.join(
        running_totals(keyed_df, ["corpus"], "step", measures), "step"
    )
    tokens_lost = F.expr("tokens_at_least - n_tokens * documents_at_least")
    longer_documents = F.expr("documents_at_least - n_documents")
    return suffix_sums_df.select(
        "n_tokens",
        "n_documents",
        *measures,
        (total_tokens - tokens_lost).alias("truncated_tokens"),
        ((total_documents - longer_documents) / total_documents).alias("quantile"),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``probability``, return the smallest ``n_tokens`` that covers at least that fraction of documents."""
    probability_array = F.array(
        *[F.lit(Decimal(str(probability))) for probability in set(probabilities)]
    )
    return (
        histogram.withColumn("share", F.explode(probability_array))
        .filter(
            "total_documents - documents_at_least + n_documents >= share * total_documents"
        )
        .groupBy(F.col("share").cast("double").alias("probability"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_lost`` and the remaining ``truncated_tokens`` for each ``context_limit``."""
    limits_df = histogram.withColumn(
        "context_limit",
        F.explode(F.lit(sorted(set(context_limits))).cast("array<long>")),
    )
    tokens_lost = F.expr(
        "max(if(n_tokens > context_limit, tokens_at_least - context_limit * documents_at_least, 0))"
    )
    return limits_df.groupBy("context_limit").agg(
        F.expr(
            "max(if(n_tokens > context_limit, documents_at_least, 0)) AS documents_cut"
        ),
        tokens_lost.alias("tokens_lost"),
        (F.max("total_tokens") - tokens_lost).alias("truncated_tokens"),
    )
