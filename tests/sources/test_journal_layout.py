"""A stored journal is sorted by account, so reads can prune partitions and skip Parquet pages."""

from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.layouts import FACTOR_MAPPING
from holdfast.operators import sheets
from holdfast.operators.accounts import filter_by_accounts
from holdfast.operators.journal_index import (
    events_before,
    events_from,
    audit_stored_months,
)
from holdfast.operators.profiles import account_history, filter_known_events
from holdfast.plans.follow_up import look_up_accounts
from holdfast.scratch import materialize
from holdfast.session import session_settings
from holdfast.sources.datasets import Dataset, DatasetFolder, store_journal
from holdfast.sources.exports import ExportFolder
from tests.plans.test_follow_up import DAY, MAPPING, make_batch
from tests.samples import SHOP
from tests.support import (
    make_account,
    accounts,
    assert_same_rows,
    journal,
    collect_scan_metrics,
    make_df,
    collect_sorted_tuples,
    utc,
)

ACCOUNTS, EVENTS = 20_000, 600_000
LATE = date(2026, 1, 1)
EDGE_CASE_EVENTS = [
    ("b", "2025-01-31 23:59:59.999999", "login", 1.0),
    ("b", "2025-02-01", "login", None),
    ("b", "2025-02-01", None, 2.0),
    ("b", "2025-02-01", "Login", 2.0),
    ("b", "2025-02-01", "Login", 2.0),
    ("b", "2025-02-02", "monthly_revenue", 9.0),
    ("b", None, "login", 3.0),
    (None, "2025-02-01", "login", 4.0),
    *[
        (account_id, "2025-02-03", "login", None)
        for account_id in ("B", "b ", "", "￿", "🙂")
    ],
]


def make_login_events(spark, num_rows=EVENTS, account_expr=f"id % {ACCOUNTS}"):
    """Generate login events for the first quarter of 2025, in timestamp order to mimic arrival order."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        f"concat('account ', {account_expr}) AS account_id",
        f"timestamp_seconds(1735689600 + id * 90 * 86400 div {num_rows}) AS event_ts",
        "'login' AS event_type",
        "double(id) AS event_value",
    )


def list_part_files(path):
    return sorted(Path(path).rglob("part-*.parquet"))


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    ids_df = spark.range(ACCOUNTS, numPartitions=1).selectExpr(
        "concat('account ', id) AS account_id"
    )
    accounts_df = ids_df.withColumns(
        {name: F.lit(utc("2024-01-01")) for name in ("started_at", "ended_at")}
    )
    folder = DatasetFolder(spark, str(tmp_path_factory.mktemp("datasets")), SHOP)
    folder.write(Dataset(SHOP, accounts_df, make_login_events(spark)), buckets=4)
    return folder.read()


def test_account_lookup_prunes_buckets_and_skips_pages(spark, dataset):
    history_df = account_history(dataset.prunable_events, LATE, ["account 7"])
    assert_same_rows(
        history_df, account_history(make_login_events(spark), LATE, ["account 7"])
    )
    metrics = collect_scan_metrics(
        filter_known_events(dataset.prunable_events, LATE, ["account 7"])
    )
    assert (metrics["numFiles"], len(dataset.events.inputFiles())) == (
        3,
        12,
    ) and metrics["numOutputRows"] <= EVENTS / 100
    assert (
        collect_scan_metrics(filter_by_accounts(dataset.accounts, ["account 7"]))[
            "numOutputRows"
        ]
        <= ACCOUNTS / 10
    )


def test_account_lookup_scans_most_rows_of_time_ordered_journal(spark):
    assert (
        collect_scan_metrics(
            filter_known_events(
                materialize(make_login_events(spark)), LATE, ["account 7"]
            )
        )["numOutputRows"]
        > EVENTS / 2
    )


def test_multi_account_lookup_skips_nonmatching_pages(dataset):
    # Each file has about 50 pages, and each of these 13 IDs can match one of them.
    account_ids = [f"account {number}" for number in range(0, ACCOUNTS, 1600)]
    matched_df = filter_known_events(dataset.prunable_events, LATE, account_ids)
    assert (
        matched_df.count() == len(account_ids) * EVENTS // ACCOUNTS
        and collect_scan_metrics(matched_df)["numOutputRows"] < EVENTS / 3
    )
    assert filter_known_events(dataset.prunable_events, LATE, []).isEmpty()


def test_account_sheets_scan_small_fraction_of_stored_journal(
    spark, dataset, tmp_path, monkeypatch
):
    exports = ExportFolder(spark, str(tmp_path), SHOP, copies=())
    scan_metrics = []
    exports.write(make_batch(spark))
    monkeypatch.setattr(
        sheets,
        "materialize",
        lambda events_df: scan_metrics.append(collect_scan_metrics(events_df))
        or materialize(events_df),
    )
    account_ids = ["account 1", "account 12345", "stranger"]
    mapping_df = make_df(spark, FACTOR_MAPPING.ddl, MAPPING)
    sheets_df = look_up_accounts(dataset, exports, mapping_df, DAY, account_ids)
    assert collect_sorted_tuples(
        sheets_df.select("account_id", "history_events")
    ) == list(zip(account_ids, (30, 30, 0)))
    assert 0 < sum(metrics["numOutputRows"] for metrics in scan_metrics) <= EVENTS / 50


def test_time_range_filter_prunes_month_partitions(dataset):
    february_df = events_before(
        events_from(dataset.prunable_events, utc("2025-02-10")), utc("2025-02-11")
    )
    assert collect_scan_metrics(february_df)[
        "numFiles"
    ] == 4 and february_df.count() == pytest.approx(EVENTS / 90, abs=1)


def test_audit_counts_out_of_order_rows(spark):
    unsorted_events = [
        (account_id, "2025-01-01", event_type, 1.0)
        for account_id, event_type in [("b", None), ("b", "x"), (None, "x"), ("a", "x")]
    ]
    audit_df = audit_stored_months(
        materialize(journal(spark, unsorted_events).coalesce(1))
    )
    assert dict(collect_sorted_tuples(audit_df.select("account_id", "misordered"))) == {
        "b": 1,
        None: 0,
        "a": 1,
    }


def test_skewed_account_is_split_across_write_tasks(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        stored_df = store_journal(
            make_login_events(spark, 90_000, "if(id % 3 = 0, 0, id % 50)"),
            f"{tmp_path}/journal",
        )
    rows_per_file_df = (
        stored_df.filter("account_id = 'account 0'")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert (
        rows_per_file_df.count() > 6
        and rows_per_file_df.agg(F.max("count")).first()[0] <= 30_000 / 6
    )


def test_bloom_filter_is_written_when_ids_exceed_dictionary_size(spark, tmp_path):
    stored_df = store_journal(
        make_login_events(spark, 90_000, "2 * id"), f"{tmp_path}/journal"
    )
    for file in list_part_files(tmp_path):
        bloom_filter_sql = f"SELECT bloom_filter_length FROM parquet_metadata('{file}') WHERE path_in_schema = 'account_id'"
        assert all(length for length, in duckdb.sql(bloom_filter_sql).fetchall())
    assert (
        collect_scan_metrics(filter_by_accounts(stored_df, ["account 12345"]))[
            "numOutputRows"
        ]
        == 0
    )
