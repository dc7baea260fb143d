"""Validate feature drift against a brute-force comparison of the two empirical CDFs at every value."""

import numpy as np
import pytest

from holdfast.operators import drift
from holdfast.operators.drift import feature_drift
from holdfast.plans.monitoring import measure_drift
from holdfast.sources.datasets import Dataset
from tests.samples import SHOP
from tests.support import (
    make_account,
    accounts,
    journal,
    records,
    make_df,
    collect_sorted_tuples,
)


def reference_drift(training, scoring):
    cdf_diffs = [
        abs(np.mean(training <= value) - np.mean(scoring <= value))
        for value in np.union1d(training, scoring)
    ]
    n_out_of_range = np.sum((scoring < training.min()) | (scoring > training.max()))
    return (
        len(training),
        len(scoring),
        training.mean(),
        scoring.mean(),
        max(cdf_diffs),
        n_out_of_range,
    )


def collect_drift_metrics(spark, training: dict, scoring: dict) -> dict:
    ddl = ", ".join(f"{name} double" for name in training)
    dfs = [
        make_df(spark, ddl, zip(*columns.values())) for columns in (training, scoring)
    ]
    return {
        name: metrics
        for name, *metrics in collect_sorted_tuples(feature_drift(*dfs, list(training)))
    }


def test_ks_distances_are_exact_while_sorting_few_values(spark, monkeypatch):
    rng = np.random.default_rng(0)
    sorted_row_counts = []
    original_running_totals = drift.running_totals

    def sample_features(size, shift):
        return {
            "steady": rng.normal(size=size),
            "shifted": rng.normal(shift, size=size),
            "counts": rng.poisson(1 + shift, size).astype(float),
            "heavy_tails": rng.standard_cauchy(size) * 10.0 ** (30 * rng.random(size)),
            "in_one_bin": 1000 + rng.integers(0, 9000 + 2000 * shift, size) / 1e5,
        }

    def running_totals_spy(df, *args):
        sorted_row_counts.append(df.filter("NOT value BETWEEN 999 AND 1001").count())
        return original_running_totals(df, *args)

    monkeypatch.setattr(drift, "running_totals", running_totals_spy)
    training = sample_features(4000, 0.0)
    scoring = sample_features(500, 0.5)
    for name, metrics in collect_drift_metrics(spark, training, scoring).items():
        assert metrics == pytest.approx(
            reference_drift(training[name], scoring[name]), rel=1e-9
        ), name
    assert sum(sorted_row_counts) < 4 * 4500 / 20


def test_ties_nulls_and_constant_features(spark):
    training = {
        "constant": [2.0, 2.0, 2.0],
        "almost_equal": [0.0, 0.3, 1e6],
        "just_apart": [0.0, 0.0, None],
        "no_training": [None, float("nan"), float("inf")],
        "no_scoring": [1.0, 2.0, 3.0],
        "nothing": [None] * 3,
    }
    scoring = dict.fromkeys(training, [None] * 3) | {
        "constant": [2.0, 2.0, None],
        "almost_equal": [-5e-10, 0.1 + 0.2, 1e6 + 1e-4],
        "just_apart": [3e-9] * 3,
        "no_training": [1.0] * 3,
    }
    actual = collect_drift_metrics(spark, training, scoring)
    assert {name: (*metrics[:2], *metrics[4:]) for name, metrics in actual.items()} == {
        "constant": (3, 2, 0.0, 0),
        "almost_equal": (3, 3, 0.0, 0),
        "just_apart": (2, 3, 1.0, 3),
        "no_training": (0, 3, None, None),
        "no_scoring": (3, 0, None, None),
        "nothing": (0, 0, None, None),
    }
    assert (actual["no_training"][2:4], actual["no_scoring"][2:4]) == (
        [None, 1.0],
        [2.0, None],
    )


def test_rejects_event_log_with_no_observation_dates(spark):
    dataset = Dataset(
        SHOP,
        accounts(spark, make_account("a")),
        journal(spark, [("a", "2025-01-01", "login", 1.0)]),
    )
    with pytest.raises(ValueError, match="too short"):
        records(measure_drift(dataset))
