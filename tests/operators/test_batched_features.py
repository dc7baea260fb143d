"""Batched features, packed or unpacked, are bit-identical to those computed with window functions."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from holdfast.layouts import ACCOUNT_EVENTS
from holdfast.models.inference import predict
from holdfast.operators.fingerprint import table_fingerprint
from holdfast.operators.packed import PACKED, unpack_features
from holdfast.operators.panel import Panel
from holdfast.settings import Settings
from tests.samples import make_stump_model
from tests.support import (
    make_account,
    accounts,
    assert_same_rows,
    get_physical_plan,
    session_setting,
    make_df,
    utc,
)

KEYS = ["account_id", "t0", "y"]


def make_edge_case_panel(spark, in_batches):
    """Build a synthetic panel with duplicates, nulls, sums of -1, an extreme value and events on window boundaries."""
    rng = random.Random(3)
    events = [
        (
            rng.choice(["busy", "busy", "gone", "early", "huge", None]),
            utc("2025-01-01")
            + timedelta(days=rng.randrange(360), microseconds=rng.choice([0, 0, 1])),
            rng.choice(["login", "invoice_paid", "monthly_revenue", None]),
            rng.choice([None, -1.0, 0.1, 1 / 3, 1e6 + 0.07]),
        )
        for _ in range(500)
    ]
    events += [
        ("huge", utc("2024-12-31"), "login", 1.0),
        ("huge", utc("2025-03-01"), "login", 1e100),
        *events[:50],
    ]
    end_dates = {
        "busy": None,
        "gone": "2025-10-01",
        "early": "2025-04-20",
        "huge": None,
        "silent": None,
    }
    accounts_df = accounts(
        spark,
        *[make_account(name, ended=end_date) for name, end_date in end_dates.items()],
    )
    events_df = make_df(
        spark,
        ACCOUNT_EVENTS.ddl,
        [*events, ("silent", utc("2025-01-01"), "other", None)],
    )
    settings = Settings(
        flow_types=("login", "invoice_paid", "cancellation"),
        windows_days=(30, 7),
        test_folds=1,
    )
    return Panel(accounts_df, events_df, settings, in_batches=in_batches)


@pytest.fixture(scope="module")
def expected(spark):
    return make_edge_case_panel(spark, in_batches=False).stored_training_set


@pytest.fixture(scope="module")
def panel(spark):
    return make_edge_case_panel(spark, in_batches=True)


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_any_batch_size_yields_same_table_without_window_operator(
    spark, panel, expected, batch_rows
):
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
    ):
        assert table_fingerprint(panel.training_set()) == table_fingerprint(expected)
    assert panel.training_set().dtypes == expected.dtypes
    assert not re.search(
        "Window|Join|SinglePartition", get_physical_plan(panel.training_set())
    )


def test_packing_preserves_values_nulls_and_scores(panel, expected):
    packed_df = panel.stored_model_rows
    model = make_stump_model().ensemble
    assert packed_df.columns == [*KEYS, "tenure_days", "mrr", PACKED]
    assert not expected.filter(F.isnull("trend_sum_login_7d")).isEmpty()
    assert_same_rows(
        unpack_features(packed_df, KEYS, panel.features), expected, tolerance=0
    )
    assert_same_rows(
        predict(packed_df, model, KEYS), predict(expected, model, KEYS), tolerance=0
    )
    with pytest.raises(ValueError, match="count_other_7d"):
        unpack_features(packed_df, KEYS, ["count_other_7d"])
