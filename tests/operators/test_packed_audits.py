"""Tests that leakage audits run on packed training rows and match the results for unpacked rows."""

from functools import partial

import pytest

from holdfast.operators import leakage
from holdfast.operators.panel import Panel
from tests.operators.test_batched_features import make_edge_case_panel
from tests.support import collect_sorted_tuples, utc

AUDITS = {
    "snapshot": leakage.snapshot_independence,
    "sentinel": partial(leakage.leakage_sentinel, moments=[utc("2025-06-02")]),
}


@pytest.mark.parametrize("name", AUDITS)
def test_audit_does_not_require_wide_table(spark, name, monkeypatch):
    expected = collect_sorted_tuples(
        AUDITS[name](make_edge_case_panel(spark, in_batches=False))
    )
    monkeypatch.delattr(Panel, "training_set")
    assert (
        collect_sorted_tuples(
            AUDITS[name](make_edge_case_panel(spark, in_batches=True))
        )
        == expected
    )
