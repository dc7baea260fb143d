"""Tests for queries with free text, seeded sampling or estimates, which reference SQL only partly covers or bounds."""

import math

from holdfast.functions.arrays import lookup_by_index
from holdfast.operators.features import feature_cells
from holdfast.queries import features, ingestion


def to_long_format(wide_df, key_columns):
    feature_columns = [name for name in wide_df.columns if name not in key_columns]
    assert len(feature_columns) == 146
    return feature_cells(wide_df, key_columns, feature_columns).select(
        *key_columns, lookup_by_index(feature_columns).alias("feature"), "value"
    )


def test_sample_returns_requested_number_of_distinct_billed_ids(spark, folder, sql):
    billed_ids = set(sql["billing_rows"]["msno"].to_pylist())
    sampled_ids = [
        row.account_id for row in ingestion.sample_accounts(spark, folder).collect()
    ]
    assert len(set(sampled_ids)) == len(sampled_ids) == min(200, len(billed_ids))
    assert set(sampled_ids) <= billed_ids


def test_perturbed_journal_has_expected_size_and_only_input_rows(spark, folder, sql):
    [counts] = sql.query(
        """
        SELECT
            (SELECT count(*) FROM account_events) AS rows_in,
            (SELECT count(event_value) FROM account_events) AS values_in,
            count(*) AS rows_out,
            count(event_value) AS values_out,
            (SELECT count(*) FROM (
                FROM perturbed WHERE event_value IS NOT NULL
                EXCEPT ALL (FROM account_events UNION ALL FROM account_events)
            )) AS invented
        FROM perturbed
        """,
        perturbed=ingestion.perturb_journal(spark, folder),
    ).to_pylist()
    assert counts["invented"] == 0
    assert abs(counts["rows_out"] - 1.045 * counts["rows_in"]) <= 2.5 * math.sqrt(
        counts["rows_in"]
    )
    assert abs(counts["values_out"] - 0.99275 * counts["values_in"]) <= 2.5 * math.sqrt(
        counts["values_in"]
    )
