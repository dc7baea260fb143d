"""Bringing together the many small records that share a 64-bit key, without a row for each of them.

Records travel packed in binary values, to buckets whose number grows with the corpus. Keys so common
that they would swell a bucket are found beforehand, so that operators can take them another way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    binary_array,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    run_starts_and_lengths,
)
from holdfast.llm.columns import map_batches, map_groups, map_texts
from holdfast.llm.texts import TextBatch

# The field that tells the keys of one bucket apart. Two keys seldom share it, and their records then meet.
TAG_FIELD = ("tag", "<u4")

MAX_COMMON_KEYS = 500_000

_BUCKET_RECORDS = 2**18
_PACKED_RECORDS = 2**19
_SAMPLE_FRACTION = 0.02
_MAX_SAMPLED_TEXTS = 200_000

Postings = Iterable[tuple[np.ndarray, np.ndarray]]


def sample_common_keys(
    texts: DataFrame,
    keys_of: Callable[[TextBatch], tuple[np.ndarray, np.ndarray]],
    rows: int,
    occurrences: int,
) -> dict[str, np.ndarray]:
    """The keys that a sample of the ``rows`` texts shows to occur that often; the ``MAX_COMMON_KEYS`` commonest.

    The list only steers how work is spread, and no result depends on it.

    Args:
        keys_of: Gives the keys of a batch, and for each the number of its text.

    Returns:
        Each ``key`` in ascending order, its ``count`` in the sample, and as ``source`` the hash of a text with it.
    """

    def sampled(batch: TextBatch, sources: pa.RecordBatch) -> dict:
        keys, owners = keys_of(batch)
        return {"key": keys.view(np.int64), "source": sources["source"].take(owners)}

    share = min(
        max(_SAMPLE_FRACTION, 2 / occurrences), _MAX_SAMPLED_TEXTS / max(rows, 1), 1.0
    )
    sample = (
        texts.select("text")
        .sample(share, seed=0)
        .withColumn("source", F.xxhash64("text"))
    )
    found = (
        map_texts(sample, sampled, "key long, source long")
        .groupBy("key")
        .agg(F.count("*").alias("count"), F.min("source").alias("source"))
        .filter(F.col("count") >= max(2, share * occurrences))
        .orderBy(F.desc("count"), "key")
        .limit(MAX_COMMON_KEYS)
        .toArrow()
    )
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return {
        "key": keys[order],
        "count": found["count"].to_numpy()[order],
        "source": found["source"].to_numpy()[order],
    }


def _coalesce_postings(postings: Postings) -> Postings:
    held, count = [], 0
    for keys, records in postings:
        held.append((keys, records))
        count += len(keys)
        if count >= _PACKED_RECORDS:
            yield map(np.concatenate, zip(*held))
            held, count = [], 0
    if count:
        yield map(np.concatenate, zip(*held))


def _pack_postings(
    batches: Iterator[pa.RecordBatch],
    emit: Callable[[Iterator[pa.RecordBatch]], Postings],
    buckets: int,
) -> Iterator[dict]:
    for keys, records in _coalesce_postings(emit(batches)):
        spread = mix64(keys)
        records["tag"] = spread >> np.uint64(32)
        bucket = (spread.astype(np.uint32) % buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket, kind="stable")
        firsts, counts = run_starts_and_lengths(run_start_mask(bucket[order]))
        values = binary_array(
            records.take(order).view(np.uint8),
            records.itemsize * lengths_to_offsets(counts),
        )
        yield {"bucket": bucket[order[firsts]].astype(np.int64), "records": values}


def shuffle_by_key(
    source: DataFrame,
    emit: Callable[[Iterator[pa.RecordBatch]], Postings],
    record: np.dtype,
    expected_records: int,
    resolve: Callable[[np.ndarray], dict],
    fields: str,
) -> DataFrame:
    """Shuffle records by key, and turn each bucket of them into rows.

    Args:
        emit: Turns a partition of ``source`` into arrays of keys with arrays of ``record``, which holds ``TAG``.
        resolve: Gets all records of one bucket in no order, and returns the columns of ``fields``.
    """
    buckets = max(
        source.sparkSession.sparkContext.defaultParallelism,
        ceil(expected_records / _BUCKET_RECORDS),
    )
    packed = map_batches(
        source,
        partial(_pack_postings, emit=emit, buckets=buckets),
        "bucket long, records binary",
    )

    def over_bucket(batches: Iterator[pa.RecordBatch]) -> list[dict]:
        return [
            resolve(
                np.frombuffer(
                    b"".join(TextBatch.of(batch["records"]).data for batch in batches),
                    record,
                )
            )
        ]

    return map_groups(packed.groupBy("bucket"), over_bucket, fields)
