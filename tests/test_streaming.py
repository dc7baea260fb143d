"""Streams handle late, duplicate and out-of-order rows, and restart without data loss or double counting."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.layouts import USAGE, TableSchema
from holdfast.streaming import jobs, tables
from tests.support import (
    make_account,
    accounts,
    billing,
    journal,
    make_df,
    make_transaction,
    collect_sorted_tuples,
    utc,
)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tables.ParquetStreamSource(f"{tmp_path}/feed", files_per_batch=1)


@pytest.fixture
def arrive(feed):
    batch_ids = count()
    return lambda df: df.coalesce(1).write.parquet(f"{feed.folder}/{next(batch_ids)}")


def stop_after_writing_a_batch(streaming_table, monkeypatch):
    """Fail the stream after a batch is written but before its checkpoint commit, forcing a replay."""
    original_publish = tables.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "publish", publish_then_fail)
        streaming_table.catch_up()


def test_deduplicates_across_batches_and_restarts(spark, tmp_path, feed, arrive):
    first_txn = make_transaction("a", 20170301, None)
    backdated_txn = make_transaction("a", 20150101, 20150201)
    arrive(
        billing(spark, first_txn, first_txn, make_transaction("a", 20170301, 20180101))
    )
    assert (
        jobs.stream_deduplicated_transactions(spark, feed, f"{tmp_path}/out")
        .catch_up()
        .count()
        == 1
    )
    arrive(billing(spark, first_txn, backdated_txn))
    deduplicated_df = jobs.stream_deduplicated_transactions(
        spark, feed, f"{tmp_path}/out"
    ).catch_up()
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        billing(spark, first_txn, backdated_txn)
    )


def test_batch_replay_is_idempotent_and_preserves_source_duplicates(
    spark, tmp_path, feed, arrive, monkeypatch
):
    visits = [("a", 20210101), ("a", 20210101), ("a", 20190101), ("b", 20210101)]
    arrive(
        make_df(
            spark,
            USAGE.ddl,
            [(account_id, day, 0, 0, 0, 0, 1, 1, 60.0) for account_id, day in visits],
        )
    )
    streaming_table = jobs.stream_usage_events(
        accounts(spark, make_account("a")), feed, f"{tmp_path}/out"
    )
    stop_after_writing_a_batch(streaming_table, monkeypatch)
    assert streaming_table.catch_up().count() == 6


def test_violation_counts_accumulate_across_replay_and_compaction(
    spark, tmp_path, feed, arrive, monkeypatch
):
    streaming_table = jobs.stream_daily_violations(
        accounts(spark, make_account("a")), feed, f"{tmp_path}/out"
    )
    assert streaming_table.read().isEmpty()
    events_df = journal(
        spark,
        [("stranger", "2025-01-01 23:00", "login", 1.0), ("a", None, "login", 1.0)],
    )
    arrive(events_df)
    stop_after_writing_a_batch(streaming_table, monkeypatch)
    streaming_table.compact()
    arrive(events_df)
    assert collect_sorted_tuples(streaming_table.catch_up()) == [
        ("account_exists", date(2025, 1, 1), 2),
        ("event_ts_not_null", None, 2),
    ]


def test_compaction_recovers_from_failure_and_limits_part_count(
    spark, tmp_path, feed, monkeypatch
):
    spark.range(0, 50, numPartitions=50).write.parquet(f"{feed.folder}/numbers")
    original_publish = tables.publish

    def fail_before_compaction_commit(session, folder, write):
        def write_then_fail(path):
            write(path)
            raise OSError("stopped")

        return original_publish(
            session, folder, write_then_fail if folder.endswith("/0-15") else write
        )

    def make_streaming_table():
        return tables.StreamingTable(
            feed.read(spark, TableSchema("numbers", {"id": "bigint"})),
            f"{tmp_path}/out",
            fan_in=4,
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "publish", fail_before_compaction_commit)
        make_streaming_table().catch_up()
    assert make_streaming_table().read().count() == 16

    result_df = make_streaming_table().catch_up()
    assert collect_sorted_tuples(result_df) == [(number,) for number in range(50)]
    assert {Path(file).parts[-3] for file in result_df.inputFiles()} == {
        "0-15",
        "16-31",
        "32-47",
        "48",
        "49",
    }
    # Seven superseded parts are left over from the failed run, and seven await cleanup at the next compaction.
    assert (
        len(make_streaming_table().superseded_parts())
        == len(list((tmp_path / "out" / "batches").iterdir())) - 5
        == 14
    )


def test_late_event_updates_its_event_time_week(
    spark, tmp_path, feed, arrive, monkeypatch
):
    streaming_table = jobs.stream_weekly_activity(spark, feed, f"{tmp_path}/out")
    arrive(
        journal(
            spark,
            [("a", "2020-01-06", "login", 1.0), ("a", "2025-01-06", "login", None)],
        )
    )
    stop_after_writing_a_batch(streaming_table, monkeypatch)
    arrive(journal(spark, [("a", "2020-01-12", "login", 2.0)]))
    weekly_df = streaming_table.catch_up().select("week_start", "events", "total")
    assert collect_sorted_tuples(weekly_df) == [
        (date(2020, 1, 6), 2, 3.0),
        (date(2025, 1, 6), 1, 0.0),
    ]


def test_current_revenue_keeps_latest_non_null_value_and_breaks_ties_by_max(
    spark, tmp_path, feed, arrive
):
    batches = [
        [("2025-02-01", 5.0)],
        [("2025-01-01", 99.0), ("2025-03-01", None), ("2025-02-01", 7.0)],
    ]
    for batch in batches:
        arrive(
            journal(
                spark,
                [
                    ("a", timestamp, "monthly_revenue", value)
                    for timestamp, value in batch
                ],
            )
        )
    assert collect_sorted_tuples(
        jobs.stream_current_revenue(spark, feed, f"{tmp_path}/out").catch_up()
    ) == [("a", 7.0, utc("2025-02-01"))]
