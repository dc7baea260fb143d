"""Bloom filter joins of wide rows, such as texts, against a small key set without shuffling unmatched rows.

A Bloom filter of the keys is broadcast, and only rows that pass it take part in the exact join. The filter's
size is capped. Beyond a few tens of millions of keys most rows would pass anyway, so it is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import unique_column_name
from holdfast.operators.joins import join_dimension

# The filter uses one 64-bit word per eight keys. At its maximum size, the broadcast table is about 40 MB.
_KEYS_PER_WORD = 8
_MAX_WORDS = 2**20
_MAX_KEYS = 2**25


def _build_bloom_filter(
    key_table: DataFrame, key: str
) -> tuple[DataFrame, Column] | None:
    """Return the filter's broadcast words and the join condition that probes them, or None for too many keys."""
    num_keys = key_table.count()
    if num_keys > _MAX_KEYS:
        return None
    word_index = F.pmod(
        F.xxhash64(F.col(key).cast("long")),
        F.lit(min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)),
    )
    key_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, hash(bigint({key}), {seed}) & 63)" for seed in range(3)
        )
    )
    index_col = unique_column_name()
    bits_col = unique_column_name()
    words = key_table.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    return F.broadcast(words), (word_index == F.col(index_col)) & (
        F.col(bits_col).bitwiseAND(key_mask) == key_mask
    )


def approximate_semi_join(rows: DataFrame, key_table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` is in the materialized ``key_table``, plus possible false positives."""
    bloom_filter = _build_bloom_filter(key_table, key)
    return rows.join(*bloom_filter, "left_semi") if bloom_filter else rows


def exact_anti_join(rows: DataFrame, key_table: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose integer ``key`` is null or absent from a materialized table of distinct keys."""
    bloom_filter = _build_bloom_filter(key_table, key)
    unmatched = rows.join(*bloom_filter, "left_anti") if bloom_filter else rows.limit(0)
    candidates = rows.join(*bloom_filter, "left_semi") if bloom_filter else rows
    return unmatched.unionByName(
        join_dimension(candidates, key_table, key, "left_anti")
    )
