"""The journal's storage layout, and precomputed metadata that saves each job a full scan.

The weekly job reads all accounts over a few months, while point lookups read a few accounts over all months.
To serve both, the journal is partitioned by month and account hash bucket, and each file is sorted by account.
A lookup prunes to the matching buckets and reads only the Parquet pages that contain the requested IDs.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import nulls_last, zero_if_null
from holdfast.functions.time import as_instant, from_micros, timestamp_literal, utc_date
from holdfast.layouts import REVENUE_STATE
from holdfast.operators.ordering import sort_key
from holdfast.session import get_shuffle_partitions, estimate_source_bytes

# Any as-of date needs the full revenue history, so revenue events are partitioned separately.
MONTH = "event_month"
IS_REVENUE = "is_revenue"
BUCKET = "account_bucket"
PARTITION_COLUMNS = (MONTH, IS_REVENUE, BUCKET)
FILE_SORT_COLUMNS = ("account_id", "event_ts", "event_type")

# With n buckets, bucket IDs range from n to 2n - 1, so readers do not need to know the bucket count.
BUCKET_COUNTS = tuple(2**power for power in range(11))
_BUCKET_BYTES = 2**32

# Write options for a table sorted by account. Parquet only writes a row group's Bloom filter when its IDs
# exceed the dictionary size limit, since a complete dictionary already supports membership checks.
POINT_LOOKUP_WRITE_OPTIONS = {
    "parquet.block.size": str(2**25),
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": str(2**17),
    "parquet.bloom.filter.enabled#account_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

Span = tuple[datetime, datetime]


@dataclass(frozen=True)
class JournalIndex:
    """A journal and the metadata stored with it.

    Attributes:
        events: the indexed journal.
        partitioned: the same rows, including ``PARTITION_COLUMNS``.
        span: the first and last event timestamps, or ``None`` if there are none.
        first_events: the ``account_id`` and ``event_ts`` of each account's first event; may include later events.
    """

    events: DataFrame
    partitioned: DataFrame
    span: Span | None
    first_events: DataFrame


def journal_span(events: DataFrame) -> Span | None:
    """Return the journal's first and last event timestamps, or ``None`` if there are none."""
    first, last = events.selectExpr(
        "unix_micros(min(event_ts))", "unix_micros(max(event_ts))"
    ).first()
    return None if first is None else (from_micros(first), from_micros(last))


def _choose_bucket_count(events: DataFrame) -> int:
    target_count = min(
        get_shuffle_partitions(events.sparkSession),
        estimate_source_bytes(events) // _BUCKET_BYTES,
    )
    return max(count for count in BUCKET_COUNTS if count <= max(target_count, 1))


def with_partition_columns(events: DataFrame, buckets: int) -> DataFrame:
    """Add ``PARTITION_COLUMNS`` without repartitioning. ``buckets`` must be one of ``BUCKET_COUNTS``."""
    if buckets not in BUCKET_COUNTS:
        raise ValueError(
            f"the number of buckets must be a power of two up to {BUCKET_COUNTS[-1]}"
        )
    event_date = (
        utc_date("event_ts")
        if dict(events.dtypes)["event_ts"] == "timestamp"
        else F.lit(None).cast("date")
    )
    partition_exprs = {
        MONTH: 100 * F.year(event_date) + F.month(event_date),
        IS_REVENUE: F.expr(f"int(event_type <=> '{REVENUE_STATE}')"),
        BUCKET: F.expr(
            f"int({buckets} + crc32(coalesce(string(account_id), '')) % {buckets})"
        ),
    }
    # Use a generator to hide constant columns from the optimizer, which would otherwise drop the sort on write.
    generator_expr = F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in partition_exprs.items()]))
    )
    return events.drop(*PARTITION_COLUMNS).select("*", generator_expr)


def partition_for_write(events: DataFrame, buckets: int | None = None) -> DataFrame:
    """Add ``PARTITION_COLUMNS``, then rebalance and sort for writing. Events without a timestamp get a null month.

    Spark splits partitions that are too large for one task, so a high-volume account can span multiple files.

    Args:
        buckets: one of ``BUCKET_COUNTS``; defaults to one bucket for every few gigabytes of input.
    """
    rebalanced_df = with_partition_columns(
        events, buckets or _choose_bucket_count(events)
    ).hint("rebalance", *PARTITION_COLUMNS)
    return rebalanced_df.sortWithinPartitions(
        *PARTITION_COLUMNS, *map(F.asc_nulls_last, FILE_SORT_COLUMNS)
    )


def _prune_partitions(
    df: DataFrame, partition_column: str, predicate: Column
) -> DataFrame:
    return df.filter(predicate) if partition_column in df.columns else df


def _to_month_key(timestamp: datetime) -> int:
    return 100 * as_instant(timestamp).year + as_instant(timestamp).month


def events_from(events: DataFrame, start: datetime) -> DataFrame:
    """Return events at or after ``start``, pruning earlier months if the journal is partitioned."""
    return _prune_partitions(
        events, MONTH, F.col(MONTH) >= _to_month_key(start)
    ).filter(F.col("event_ts") >= timestamp_literal(start))


def events_before(events: DataFrame, end: datetime) -> DataFrame:
    """Return events strictly before ``end``, pruning later months if the journal is partitioned."""
    return _prune_partitions(events, MONTH, F.col(MONTH) <= _to_month_key(end)).filter(
        F.col("event_ts") < timestamp_literal(end)
    )


def events_of_types(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types, pruning revenue or non-revenue partitions where possible."""
    revenue_flags = {int(event_type == REVENUE_STATE) for event_type in event_types}
    return _prune_partitions(
        events, IS_REVENUE, F.col(IS_REVENUE).isin(*revenue_flags)
    ).filter(F.col("event_type").isin(*event_types))


def prune_buckets(df: DataFrame, account_ids: Collection[str]) -> DataFrame:
    """Filter to the buckets that may contain ``account_ids``. Tables without a bucket column are returned unchanged."""
    id_hashes = {zlib.crc32(account_id.encode()) for account_id in account_ids}
    buckets = sorted(
        {count + id_hash % count for id_hash in id_hashes for count in BUCKET_COUNTS}
    )
    return _prune_partitions(
        df, BUCKET, F.expr(f"{BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})")
    )


def audit_stored_months(journal_df: DataFrame) -> DataFrame:
    """Compute control totals per account and ``event_month`` for a journal read directly from its files.

    ``misordered`` counts the rows that sort before the previous row in the same file.
    """
    current_key = sort_key(
        [part for name in FILE_SORT_COLUMNS for part in nulls_last(name)]
    )
    previous_key = F.lag(current_key).over(Window.partitionBy("_file").orderBy("_row"))
    metadata_exprs = [
        "xxhash64(_metadata.file_path) AS _file",
        "_metadata.row_index AS _row",
    ]
    return (
        journal_df.selectExpr(*FILE_SORT_COLUMNS, "event_value", *metadata_exprs)
        .withColumn("is_misordered", current_key < previous_key)
        .groupBy(
            "account_id", F.trunc(utc_date("event_ts"), "month").alias("event_month")
        )
        .agg(
            F.count("*").alias("events"),
            F.min("event_ts").alias("first_event"),
            F.max("event_ts").alias("last_event"),
            zero_if_null(F.sum("event_value")).alias("value_total"),
            F.count_if("is_misordered").alias("misordered"),
        )
    )
