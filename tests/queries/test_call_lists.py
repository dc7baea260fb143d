"""Tests for queries that return full call lists. The reference SQL covers everything except the batch ID."""

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast.layouts import CALL_LIST
from holdfast.queries import delivery
from tests.support import assert_same_rows, records, collect_sorted_tuples


@pytest.fixture(scope="module")
def weekly(spark, folder):
    return delivery.weekly_call_list(spark, folder)


@pytest.fixture(scope="module")
def backfill(spark, folder):
    return delivery.call_list_backfill(spark, folder)


def test_backfill_matches_single_date_run(backfill, weekly):
    scoring_date = weekly.first().scoring_date
    assert_same_rows(
        backfill.filter(F.col("scoring_date") == scoring_date), weekly, tolerance=0
    )


def test_spreadsheet_round_trips_exactly_in_rank_order(spark, folder, weekly):
    spreadsheet_df = delivery.export_spreadsheet(spark, folder)
    assert_same_rows(spreadsheet_df.select(*CALL_LIST.columns), weekly, tolerance=0)
    for row in records(spreadsheet_df):
        assert row["line_number"] == row["priority_rank"]
        assert "." not in row["mrr_cell"] + row["score_cell"]
        assert float(row["score_cell"].replace(",", ".")) == row["score"]


def test_catalog_summarizes_stored_exports_latest_first(spark, folder, backfill):
    latest, earlier, empty = records(
        delivery.export_catalog(spark, folder).orderBy("recency")
    )
    for entry, scoring_date in (
        (latest, date(2026, 3, 30)),
        (earlier, date(2026, 3, 23)),
    ):
        rows = records(backfill.filter(F.col("scoring_date") == scoring_date))
        top_k_missing_factor = [
            row["factor_1"] == "" for row in rows if row["is_top_k"]
        ]
        assert (entry["scoring_date"], entry["batch_run_id"]) == (
            scoring_date,
            rows[0]["batch_run_id"],
        )
        assert entry["row_count"] == entry["loaded_rows"] == len(rows)
        assert entry["contribution_rows"] == 26 * len(rows)
        assert (entry["head_rows"], entry["head_without_factor"]) == (
            len(top_k_missing_factor),
            sum(top_k_missing_factor) / len(top_k_missing_factor),
        )
    metric_columns = (
        "row_count",
        "loaded_rows",
        "contribution_rows",
        "head_rows",
        "head_without_factor",
    )
    assert [empty[name] for name in metric_columns] == [0] * 5
