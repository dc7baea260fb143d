"""Tests for the weekly scoring job, using a model simple enough to verify by hand."""

import re
from dataclasses import replace
from datetime import date

import pytest

from holdfast.operators.quality import ContractBreach
from holdfast.plans.scoring import CallListJob
from holdfast.settings import Settings, Source
from holdfast.sources.datasets import Dataset, DatasetFolder
from holdfast.sources.exports import ExportFolder
from tests.samples import SHOP, factor_mapping, make_stump_model
from tests.support import (
    make_account,
    accounts,
    journal,
    get_scan_lines,
    list_scratch_folders,
    collect_sorted_tuples,
)

MONDAY = date(2025, 6, 2)
EVENTS = [
    ("active", "2025-01-01", "monthly_revenue", 900.0),
    ("active", "2025-05-30", "login", 1.0),
    ("quiet", "2025-06-02", "login", 1.0),
    ("quiet", "2025-01-01", "login", 1.0),
    ("quiet and large", "2025-01-01", "monthly_revenue", 50.0),
]


@pytest.fixture
def job(spark):
    accounts_df = accounts(
        spark,
        make_account("active"),
        make_account("quiet"),
        make_account("quiet and large"),
    )
    return CallListJob(
        Dataset(SHOP, accounts_df, journal(spark, EVENTS)),
        make_stump_model(),
        factor_mapping(spark),
    )


@pytest.fixture
def exports(spark, tmp_path):
    return ExportFolder(spark, str(tmp_path), SHOP, copies=())


def test_ranks_accounts_by_score_then_revenue_with_risk_factors(job, exports):
    batch = replace(job, settings=Settings(capacity=2)).export(exports)
    assert (
        batch.identity.scoring_date,
        batch.identity.row_count,
        batch.contributions.count(),
    ) == (MONDAY, 3, 6)
    assert collect_sorted_tuples(
        batch.rows.select(
            "priority_rank", "account_id", "risk_decile", "is_top_k", "factor_1"
        )
    ) == [
        (1, "quiet and large", 4, True, '[ANY] é; "login"'),
        (2, "quiet", 7, True, '[ANY] é; "login"'),
        (3, "active", 10, False, ""),
    ]


def test_batch_id_depends_on_input_content_not_row_order(spark, job):
    def get_batch_id(events):
        dataset = replace(job.dataset, events=journal(spark, events))
        return replace(job, dataset=dataset).score([MONDAY]).identities[0].batch_run_id

    assert get_batch_id(EVENTS) == get_batch_id(
        [("quiet", "2025-07-01", "login", 1.0), *reversed(EVENTS)]
    )
    assert get_batch_id(EVENTS) != get_batch_id([*EVENTS, EVENTS[1]])


@pytest.mark.parametrize(
    "source", [Source("other"), Source("shop", is_synthetic=True)], ids=str
)
def test_rejects_model_from_different_source(job, source):
    with pytest.raises(ValueError, match="belongs to"):
        replace(job, model=make_stump_model(source=source))


def test_call_list_failing_validation_is_not_written(job, exports):
    with pytest.raises(ContractBreach, match="label_length"):
        replace(job, settings=Settings(max_label_length=5)).export(exports)
    assert exports.dates() == []


def test_date_without_eligible_accounts_exports_empty_batch(job, exports):
    assert job.export(exports, date(2020, 1, 6)).rows.isEmpty()
    assert exports.load(date(2020, 1, 6)).identity.row_count == 0


def test_short_journal_requires_explicit_scoring_date(spark, job, exports):
    short_history_job = replace(
        job, dataset=replace(job.dataset, events=journal(spark, EVENTS[1:3]))
    )
    with pytest.raises(ValueError, match="too short"):
        short_history_job.export(exports)
    assert exports.dates() == []
    assert short_history_job.export(exports, MONDAY).identity.row_count == 1


def test_scoring_stored_dataset_prunes_old_month_partitions(
    spark, job, exports, tmp_path
):
    null_ts_dataset = replace(
        job.dataset, events=journal(spark, [*EVENTS, ("quiet", None, "login", 1.0)])
    )
    folder = DatasetFolder(spark, f"{tmp_path}/datasets", SHOP)
    folder.write(null_ts_dataset)
    stored_dataset = folder.read()
    initial_scratch_folders = list_scratch_folders(spark)
    assert collect_sorted_tuples(stored_dataset.events) == collect_sorted_tuples(
        null_ts_dataset.events
    )
    assert (
        replace(job, dataset=stored_dataset).export(exports).identity
        == job.export(exports).identity
    )
    assert list_scratch_folders(spark) == initial_scratch_folders

    scans = [
        re.sub(r"#\d+", "", scan)
        for scan in get_scan_lines(
            stored_dataset.panel().scoring_set(), "account_events"
        )
    ]
    revenue_filters, flow_filters = (
        re.search(r"PartitionFilters: \[(.*?)\]", scan)[1] for scan in scans
    )
    assert "is_revenue = 1" in revenue_filters
    assert all(
        predicate in flow_filters
        for predicate in (
            "is_revenue = 0",
            "event_month >= 202412",
            "event_month <= 202506",
        )
    )
    assert replace(stored_dataset, events=journal(spark, [])).panel().calendar == []


def test_resumed_backfill_skips_completed_dates_and_retries_partial_writes(
    job, exports, tmp_path
):
    single_date_batch = job.export(exports, MONDAY)
    (tmp_path / "shop" / "2025-05-26" / "edition-00001-0" / "call_list.parquet").mkdir(
        parents=True
    )
    backfill_df = job.backfill(exports, date(2025, 5, 19), MONDAY)

    assert [
        len(list(date_dir.iterdir()))
        for date_dir in sorted((tmp_path / "shop").iterdir())
    ] == [1, 2, 1]
    assert backfill_df.count() == 9
    assert collect_sorted_tuples(
        backfill_df.filter(backfill_df.scoring_date == MONDAY)
    ) == collect_sorted_tuples(single_date_batch.rows)
