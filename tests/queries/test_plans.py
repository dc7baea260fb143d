"""Tests for the physical plan properties that let queries scale to very large journals."""

import re

from holdfast.layouts import FLOW_TYPES, ACCOUNT_EVENTS
from holdfast.queries import features, ingestion, labels, profiles
from tests.support import get_physical_plan, get_scan_lines, session_setting


def test_training_features_share_one_sort_without_python_udfs_or_joins(spark, folder):
    plan = get_physical_plan(features.training_set(spark, folder))
    post_shuffle_plan = plan[: plan.index("Exchange")]
    assert post_shuffle_plan.count("Window [") == plan.count("Window [") == 2
    assert post_shuffle_plan.count("Sort [") == 1
    assert not re.search("Python|Arrow|Join|SinglePartition", plan)


def test_filters_to_one_row_per_day_before_computing_lagged_totals(spark, folder):
    plan = get_physical_plan(features.training_set(spark, folder))
    lookback_window, _ = re.findall(r"Window \[.*", plan)
    assert lookback_window.count("windowspecdefinition") == len(
        {7, 14, 30, 60, 90, 180}
    )
    assert "Filter" in plan[plan.index("Window [") : plan.rindex("Window [")]


def test_single_date_features_use_no_windows_or_joins(spark, folder):
    assert not re.search(
        "Window|Python|Arrow|Join|SinglePartition",
        get_physical_plan(features.scoring_set(spark, folder)),
    )


def test_asof_totals_use_one_window_expression_per_total(spark, folder):
    with session_setting(spark, "spark.sql.debug.maxToStringFields", 1000):
        outer_window, inner_window = re.findall(
            r"Window \[.*", get_physical_plan(features.asof_totals(spark, folder))
        )
    assert (
        outer_window.count("windowspecdefinition"),
        inner_window.count("windowspecdefinition"),
    ) == (2 * len(FLOW_TYPES), 4)


def test_asof_totals_accumulate_before_union_without_reshuffling(spark, folder):
    plan = get_physical_plan(features.asof_totals(spark, folder))
    assert (
        plan.index("Window [")
        < plan.index("Union")
        < plan.index("Exchange")
        < plan.rindex("Window [")
    )


def test_scoring_reads_only_recent_flows(spark, folder):
    [flow_scan] = [
        scan
        for scan in get_scan_lines(
            features.scoring_set(spark, folder), ACCOUNT_EVENTS.name
        )
        if "In(event_type" in scan
    ]
    assert (
        "GreaterThanOrEqual(event_ts" in flow_scan and "LessThan(event_ts" in flow_scan
    )


def test_eligibility_prunes_event_type_and_value_columns(spark, folder):
    [scan] = get_scan_lines(features.eligible_pairs(spark, folder), ACCOUNT_EVENTS.name)
    assert scan.endswith("ReadSchema: struct<account_id:string,event_ts:timestamp>")


def test_billing_is_aggregated_before_per_member_windows(spark, folder):
    plan = get_physical_plan(labels.churn_labels(spark, folder))
    assert "partial_min(position" in plan[plan.rindex("Window [") :]


def test_recent_finance_events_apply_group_limit_before_shuffle(spark, folder):
    plan = get_physical_plan(profiles.recent_finance_events(spark, folder))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_usage_events_require_no_shuffle(spark, folder):
    assert "Exchange" not in get_physical_plan(ingestion.usage_events(spark, folder))
