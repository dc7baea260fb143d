"""Tests for account lookups, outcome evaluation and sort order checks on small exported call lists."""

from dataclasses import replace
from datetime import date

import pytest

from holdfast.layouts import CALL_LIST, CONTRIBUTIONS, FACTOR_MAPPING
from holdfast.operators import activity, call_list, profiles
from holdfast.operators.quality import ContractBreach, check_call_list_order
from holdfast.plans.follow_up import evaluate_exports, look_up_accounts
from holdfast.scratch import materialize
from holdfast.sources.batches import Batch, BatchIdentity
from holdfast.sources.datasets import Dataset, DatasetFolder, read_raw_dataset
from holdfast.sources.exports import ExportFolder
from tests.samples import SHOP
from tests.support import (
    make_account,
    accounts,
    journal,
    records,
    get_scan_lines,
    make_df,
    collect_sorted_tuples,
    utc,
)

DAY = date(2025, 6, 2)
CONTRIBUTION_ROWS = [
    ("a", "mrr", "[F] size", 0.9, False),
    ("a", "login", "[F] use", 0.2, True),
    ("a", "trend", "[F] use", 0.5, True),
]
MAPPING = [
    ("mrr", "size", "F", " "),
    ("login", "use", "F", "train"),
    ("trend", "use", "F", "ask why"),
]
EVENTS = [
    ("a", "2025-05-27", "login", 2.0),
    ("a", "2025-05-20", "login", None),
    ("a", "2025-05-01", "invoice_issued", 30.0),
    ("a", "2025-05-03", "cancellation", 1.0),
    ("a", "2025-06-02", "login", 1.0),
    ("unlisted", "2025-08-01", "login", 1.0),
]


def listed(spark, ranks_and_scores, scoring_date=DAY):
    rows = [
        (
            "id",
            scoring_date,
            account_id,
            rank,
            1 + (rank > 2),
            rank == 1,
            5.0,
            *["[F] use" * (account_id == "a")] * 2,
            "",
            score,
            "v",
        )
        for account_id, (rank, score) in zip("abcd", ranks_and_scores)
    ]
    return make_df(spark, CALL_LIST.ddl, rows)


def make_batch(spark, scoring_date=DAY):
    call_list_df = listed(spark, [(1, 0.9), (2, 0.5), (3, 0.5), (4, 0.1)], scoring_date)
    identity = BatchIdentity("id", scoring_date, "v", 0.1, SHOP.label, False, 4)
    return Batch(
        identity, call_list_df, make_df(spark, CONTRIBUTIONS.ddl, CONTRIBUTION_ROWS)
    )


@pytest.fixture(scope="module")
def dataset(spark):
    end_dates = [
        ("a", "2025-07-02"),
        ("a", "2025-01-01"),
        ("b", "2025-06-02"),
        ("c", "2025-06-10"),
        ("unlisted", None),
    ]
    accounts_df = accounts(
        spark,
        *[
            make_account(account_id, ended=end_date)
            for account_id, end_date in end_dates
        ]
    )
    return Dataset(SHOP, materialize(accounts_df), materialize(journal(spark, EVENTS)))


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = ExportFolder(
        spark, str(tmp_path_factory.mktemp("exports")), SHOP, copies=()
    )
    next_batch = make_batch(spark, date(2025, 6, 3))
    for batch in (
        make_batch(spark),
        replace(next_batch, contributions=next_batch.contributions.limit(0)),
    ):
        folder.write(batch)
    return folder


def collect_account_details(dataset, exports, scoring_date, account_ids):
    mapping_df = make_df(exports.spark, FACTOR_MAPPING.ddl, MAPPING)
    return records(
        look_up_accounts(
            dataset, exports, mapping_df, scoring_date, account_ids
        ).orderBy("account_id")
    )


def test_account_lookup_returns_complete_ordered_details(dataset, exports):
    unknown, details, unlisted = collect_account_details(
        dataset, exports, DAY, ["a", "unlisted", "a", "A"]
    )
    assert (
        details["priority_rank"],
        details["days_since_login"],
        details["history_events"],
    ) == (1, 6, 4)
    assert [action["suggested_action"] for action in details["actions"]] == [
        "ask why",
        "train",
    ]
    assert [
        (entry["origin"], entry["status"]) for entry in details["contributions"]
    ] == [
        ("mrr", "structural"),
        ("trend", "shown"),
        ("login", "shown"),
    ]
    assert [
        (week["week_start"].day, week["total"]) for week in details["activity"]
    ] == [(19, 0.0), (26, 2.0)]
    assert [event["event_ts"] for event in details["finance_events"]] == [
        utc("2025-05-03"),
        utc("2025-05-01"),
    ]
    assert (
        unlisted["priority_rank"],
        unlisted["registered"],
        unlisted["activity"],
    ) == (None, date(2020, 1, 1), [])
    assert [value for value in unknown.values() if value is not None] == [
        "A",
        0,
        0,
        0,
        0,
        [],
        [],
        [],
        [],
    ]


def test_account_lookup_handles_missing_tables_and_contributions(
    spark, exports, tmp_path
):
    empty_dataset = read_raw_dataset(spark, str(tmp_path), SHOP, missing_ok=True)
    [details] = collect_account_details(empty_dataset, exports, date(2025, 6, 3), ["a"])
    assert (
        details["priority_rank"],
        details["history_events"],
        details["contributions"],
    ) == (1, 0, [])
    assert len(details["actions"]) == 2
    assert (
        DatasetFolder(spark, str(tmp_path), SHOP).read(missing_ok=True).events.isEmpty()
    )


def test_account_id_filter_is_pushed_down_to_every_scan(dataset, exports):
    batch, account_ids = exports.load(DAY), ["a", "b"]
    for result_df in (
        profiles.account_history(dataset.events, DAY, account_ids),
        profiles.build_account_profiles(
            dataset.accounts, dataset.events, DAY, account_ids
        ),
        profiles.get_recent_finance_events(dataset.events, DAY, only=account_ids),
        activity.weekly_activity(dataset.events, only=account_ids),
        call_list.account_contributions(batch.rows, batch.contributions, account_ids),
    ):
        assert {
            "In(account_id, [a,b])" in scan.partition("PushedFilters")[2]
            for scan in get_scan_lines(result_df, "")
        } == {True}
        assert {"a"} <= {row["account_id"] for row in records(result_df)} <= {"a", "b"}


def test_outcomes_count_churn_within_horizon_once_confirmed(dataset, exports):
    assert collect_sorted_tuples(evaluate_exports(dataset, exports)) == [
        (DAY, 1, 2, 1, True, 1, 1, 0.5, 0.5),
        (DAY, 2, 2, 0, True, 1, 0, 0.5, 1.0),
        (date(2025, 6, 3), 1, 2, 1, False, None, None, None, None),
        (date(2025, 6, 3), 2, 2, 0, False, None, None, None, None),
    ]


def test_export_is_stored_in_rank_order(exports):
    assert collect_sorted_tuples(
        check_call_list_order(exports.load(DAY).rows, blocking=True)
    ) == [(4, 0, None, 0, True)]


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ([], (0, 0, None, 0, True)),
        ([(1, 0.9), (3, 0.1), (2, 0.5)], (3, 2, 2, 0, False)),
        ([(3, 0.9), (2, 0.5), (1, 0.5)], (3, 2, 1, 2, False)),
        ([(1, 0.5), (2, 0.9), (3, 0.1)], (3, 0, None, 1, False)),
    ],
    ids=["empty", "swapped rows", "reversed ranks", "against the scores"],
)
def test_ranks_must_match_file_order_and_score_order(spark, stored, expected):
    call_list_df = materialize(listed(spark, stored))
    assert collect_sorted_tuples(check_call_list_order(call_list_df)) == [expected]
    if expected[3]:
        with pytest.raises(ContractBreach, match="inversions"):
            check_call_list_order(call_list_df, blocking=True)
