"""Tests that features are independent of how events are partitioned and batched."""

import pyarrow as pa

from holdfast.operators import asof
from holdfast.operators.fingerprint import table_fingerprint
from holdfast.operators.parcels import GROUP
from holdfast.operators.timelines import partial_cells
from tests.operators.test_batched_features import make_edge_case_panel
from tests.support import session_setting


def test_features_match_window_functions_with_small_partitions_and_batches(
    spark, monkeypatch
):
    expected = table_fingerprint(
        make_edge_case_panel(spark, in_batches=False).training_set()
    )
    monkeypatch.setattr(asof, "_EVENTS_PER_SHARE", 10)
    monkeypatch.setattr(asof, "_SENT_BYTES", 500)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 9):
        assert (
            table_fingerprint(
                make_edge_case_panel(spark, in_batches=True).training_set()
            )
            == expected
        )


def test_hot_account_is_preaggregated_to_one_row_per_bound_and_type():
    events = [
        {GROUP: 0, "account_id": "busy", "_day": -(i % 2), "_type": 1, "value": 1.25}
        for i in range(1000)
    ]
    aggregates = partial_cells(pa.Table.from_pylist(events)).select(
        ["_day", "events", "units", "billionths"]
    )
    assert [tuple(row.values()) for row in aggregates.to_pylist()] == [
        (day, 500, 500, 125 * 10**9) for day in (-1, 0)
    ]
