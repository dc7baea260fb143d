"""Tests for date arithmetic, numeric helpers, feature names and settings."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from holdfast.functions import feature_names as names
from holdfast.functions import numeric, time
from holdfast.layouts import FLOW_TYPES
from holdfast.settings import BillingRules, Settings
from tests.support import records, make_df, utc


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row["result"] for row in records(df.select(expression.alias("result")))]


def test_parse_compact_date_accepts_only_valid_yyyymmdd(spark):
    valid = {
        20160229: date(2016, 2, 29),
        10000101: date(1000, 1, 1),
        99991231: date(9999, 12, 31),
    }
    invalid = [
        None,
        0,
        -20160101,
        201603,
        2014051,
        20150229,
        20151301,
        20150100,
        20150431,
        120160101,
        2**62,
    ]
    parsed = evaluate(spark, "bigint", [*valid, *invalid], time.parse_compact_date("x"))
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_date_arithmetic_uses_utc_across_dst_transition(spark):
    timestamps = [utc("2025-03-09 00:00"), utc("1969-12-31 23:59:59.999999")]
    assert evaluate(spark, "timestamp", timestamps, time.utc_date("x")) == [
        date(2025, 3, 9),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, "timestamp", timestamps[:1], time.add_days("x", 1)) == [
        utc("2025-03-10 00:00")
    ]


def test_truncation_never_rounds_up(spark):
    timestamps = [utc("2025-01-01 00:00:00.999999"), utc("1969-12-31 23:59:59.5")]
    truncated = evaluate(
        spark, "timestamp", timestamps, time.truncate_timestamp("x", "s")
    )
    assert truncated == [utc("2025-01-01 00:00:00"), utc("1969-12-31 23:59:59")]


def test_scoring_weeks_end_and_calendar_weeks_start_on_monday(spark):
    monday_and_tuesday = [utc("2015-08-24 23:59"), utc("2015-08-25 00:00")]
    scoring_week_starts = evaluate(
        spark, "timestamp", monday_and_tuesday, time.period_start("x", "weekly")
    )
    assert scoring_week_starts == [date(2015, 8, 18), date(2015, 8, 25)]
    assert (
        evaluate(spark, "timestamp", monday_and_tuesday, time.calendar_week("x"))
        == [date(2015, 8, 24)] * 2
    )


def test_datetime_range_includes_both_endpoints():
    start, end = date(2024, 1, 1), date(2024, 4, 1)
    sizes = [
        len(time.datetime_range(start, end, frequency))
        for frequency in ("daily", "weekly", "monthly")
    ]
    assert sizes == [92, 14, 4]
    assert time.datetime_range(end, start) == []


def test_naive_datetime_is_rejected():
    with pytest.raises(ValueError, match="no time zone"):
        time.as_instant(datetime(2025, 1, 6))


def test_non_finite_values_become_zero_and_signed_log1p_compresses_tails(spark):
    edge_cases = [None, math.nan, math.inf, -math.inf, -2.5]
    assert evaluate(spark, "double", edge_cases, numeric.finite_or_zero("x")) == [
        0,
        0,
        0,
        0,
        -2.5,
    ]
    log_scaled = evaluate(spark, "double", [-9.0, 0.0, 9.0], numeric.signed_log1p("x"))
    assert log_scaled == pytest.approx([-math.log(10), 0, math.log(10)])


def test_seeded_draws_are_uniform_and_uncorrelated_across_seeds(spark):
    draw_a, draw_b = (numeric.uniform_draw(seed, "id") for seed in (1, 2))
    stats_df = spark.range(20_000).agg(
        F.min(draw_a), F.max(draw_a), F.avg(draw_a), F.corr(draw_a, draw_b)
    )
    minimum, maximum, mean, correlation = stats_df.first()
    assert (
        0 <= minimum
        and maximum < 1
        and abs(mean - 0.5) < 0.01
        and abs(correlation) < 0.03
    )


def test_feature_origins_match_in_python_and_spark(spark):
    origins = {
        "count_login_7d": "login",
        "sum_ticket_opened_90d": "ticket_opened",
        "trend_sum_login_30d": "trend_login",
        "contract_type=annual": "contract_type",
        "count_Login_7d": "count_Login_7d",
        "count_login_7d\n": "count_login_7d\n",
        "mrr": "mrr",
    }
    assert [names.origin_of(name) for name in origins] == list(origins.values())
    assert evaluate(spark, "string", origins, names.origin_column("x")) == list(
        origins.values()
    )


def test_feature_names_follow_model_order_and_filter_by_family():
    features = names.feature_names(FLOW_TYPES, (7, 30, 90))
    assert features[:4] == [
        f"{measure}_auto_renew_off_7d"
        for measure in ("count", "trend_count", "sum", "trend_sum")
    ]
    assert (
        len(features),
        len(names.filter_by_families(features, names.FINANCE_FAMILIES)),
    ) == (146, 62)


@pytest.mark.parametrize(
    "unsound",
    [
        {"embargo_days": 59},
        {"capacity": 0},
        {"windows_days": (7, 0)},
        {"frequency": "hourly"},
        {"significance_quantile": 1.5},
        {"flow_types": ("page view",)},
    ],
    ids=str,
)
def test_invalid_settings_are_rejected(unsound):
    with pytest.raises(ValueError):
        Settings(**unsound)


def test_label_months_must_be_month_starts_in_chronological_order():
    with pytest.raises(ValueError, match="first day"):
        BillingRules(first_label_month=date(2015, 2, 2))
    with pytest.raises(ValueError, match="after the last"):
        BillingRules(first_label_month=date(2018, 1, 1))
