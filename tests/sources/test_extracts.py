"""Tests for discovering raw CSV extracts and reading them with explicit schemas."""

from datetime import date

import pytest

from holdfast.layouts import FACTOR_MAPPING, MEMBERS, SUPPLIED_LABELS, USAGE
from holdfast.sources import extracts
from tests.samples import write_csv, write_extracts
from tests.support import make_df, collect_sorted_tuples


def test_discovery_uses_first_sorted_path_and_treats_usage_as_optional(
    spark, tmp_path, caplog
):
    write_extracts(tmp_path / "b", size=4)
    member_rows = [
        {"msno": "m1+/=", "registration_init_time": day, "extra": "x"}
        for day in (20160229, 20150229)
    ]
    write_csv(
        tmp_path / "a" / "deep" / "members.csv",
        ["extra", *reversed(MEMBERS.core_columns)],
        member_rows,
    )

    raw_extracts = extracts.read_extracts(
        spark, extracts.find_extracts(spark, str(tmp_path))
    )
    assert "usage_recent" in caplog.text
    control_totals_df = raw_extracts.control_figures().filter(
        "extract_name = 'members'"
    )
    assert collect_sorted_tuples(control_totals_df) == [
        ("members", 2, 1, 4, date(2016, 2, 29), date(2016, 2, 29), 1)
    ]

    [usage_df] = raw_extracts.only(
        make_df(spark, "account_id string", [("m1+/=",)] * 2)
    ).usage
    assert collect_sorted_tuples(usage_df.groupBy("msno").count()) == [("m1+/=", 15)]


def test_error_lists_all_missing_required_extracts(spark, tmp_path):
    write_csv(tmp_path / "people.csv", MEMBERS.columns, [])
    with pytest.raises(
        FileNotFoundError, match=": billing_history.csv, billing_recent.csv"
    ):
        extracts.find_extracts(spark, str(tmp_path), {"members": "people.csv"})


def test_accepts_date_header_as_alias_for_usage_date(spark, tmp_path):
    headers = [name.removeprefix("usage_") for name in USAGE.columns]
    write_csv(tmp_path / "usage.csv", headers, [{"msno": "a", "date": 20170101}])
    assert (
        extracts.read_extract(spark, f"{tmp_path}/usage.csv", USAGE).first().usage_date
        == 20170101
    )


def test_factor_mapping_allows_blank_actions(spark, tmp_path):
    write_csv(
        tmp_path / "mapping.csv",
        FACTOR_MAPPING.columns,
        [{"origin": "mrr", "label": 'é, "x"', "family": "F"}],
    )
    assert collect_sorted_tuples(
        extracts.read_factor_mapping(spark, f"{tmp_path}/mapping.csv")
    ) == [("mrr", 'é, "x"', "F", "")]


def test_read_fails_on_missing_column_or_type_mismatch(spark, tmp_path):
    path = tmp_path / "labels.csv"
    write_csv(path, ["msno", "is_churn"], [{"msno": "a", "is_churn": "perhaps"}])
    with pytest.raises(ValueError, match="city"):
        extracts.read_extract(spark, str(path), MEMBERS)
    with pytest.raises(Exception, match="MALFORMED"):
        extracts.read_extract(spark, str(path), SUPPLIED_LABELS).collect()
