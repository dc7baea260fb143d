"""Tests that feature statistics are computed per batch and merged without loss of precision."""

import numpy as np
import pytest

from holdfast.operators import diagnostics, features
from tests.support import (
    get_physical_plan,
    session_setting,
    make_df,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def rows():
    noise = np.random.default_rng(0).normal(size=200).tolist()
    return [
        ("a", i % 2, None if i < 30 else 1e6 + value + i % 2, 0.1)
        for i, value in enumerate(noise)
    ]


@pytest.fixture
def training(spark, rows):
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        yield make_df(
            spark, "account_id string, y bigint, far double, constant double", rows
        )


def test_target_correlation_does_not_explode_rows(training, rows):
    correlations_df = diagnostics.target_correlation(training, ["far", "constant"])
    expected = pytest.approx(
        np.corrcoef([row[1:3] for row in rows[30:]], rowvar=False)[0, 1], rel=1e-8
    )
    assert "Generate" not in get_physical_plan(correlations_df)
    assert collect_sorted_tuples(correlations_df) == [
        ("constant", 200, None, False),
        ("far", 170, expected, False),
    ]


def test_scaling_does_not_explode_training_rows(training, rows):
    prepared_df = features.prepare_features(
        training.filter("far IS NULL"), training, ["far", "constant"]
    )
    log_values = np.log1p([row[2] or 0 for row in rows])
    assert get_physical_plan(prepared_df).count("Generate") == 1
    scaled = dict(collect_sorted_tuples(prepared_df.select("feature", "scaled")))
    assert scaled == {
        "constant": 0.0,
        "far": pytest.approx(-log_values.mean() / log_values.std(), rel=1e-12),
    }
