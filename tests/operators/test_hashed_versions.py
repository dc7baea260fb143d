"""Tests that hashing table versions in one pass produces the same fingerprints as hashing each separately."""

from holdfast.operators.fingerprint import (
    ROW_HASH,
    hash_table_versions,
    table_fingerprint,
)
from tests.support import make_df


def test_single_pass_hashing_matches_individual_fingerprints(spark):
    rows = [("a", 0, 1.5), ("a", 0, 1.5), (None, 1, None), ("b", 1, 0.0)]
    df = make_df(spark, "id string, y bigint, mrr double", rows)
    base_projection = {name: name for name in df.columns}
    rows_read = spark.sparkContext.accumulator(0)
    versions = [
        base_projection,
        base_projection | {"mrr": "coalesce(mrr, 0D)"},
        {"id": "id", "y": "y", "revenue": "mrr"},
    ]

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    hashed_versions = hash_table_versions(
        df.mapInArrow(track_rows_read, df.schema), versions, ["id"]
    )
    fingerprints = list(map(table_fingerprint, hashed_versions))
    assert fingerprints == list(
        map(
            table_fingerprint,
            [df, df.fillna(0.0), df.withColumnRenamed("mrr", "revenue")],
        )
    )
    assert len(set(fingerprints)) == 3 and rows_read.value == 4
    assert all(version.rows.columns == ["id", ROW_HASH] for version in hashed_versions)
