"""Byte-level and round-trip tests for exported call lists."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from holdfast.layouts import CALL_LIST, CONTRIBUTIONS
from holdfast.sources.batches import Batch, BatchIdentity, JsonLines, CsvFormat
from holdfast.sources.editions import publish
from holdfast.sources.exports import ExportFolder
from tests.samples import SHOP
from tests.support import make_df, collect_sorted_tuples

DAY = date(2025, 1, 6)
HEADER = "\N{BYTE ORDER MARK}" + ";".join(CALL_LIST.columns) + "\r\n"

# Synthetic IDs that exercise CSV quoting, escaping and encoding edge cases.
SPECIAL_CHARACTER_IDS = ['a;"b"', " padded.é ", "back\\slash", "two\nlines", '"', "#東"]


def make_batch(spark, account_ids, scoring_date=DAY):
    rows = [
        (
            "id",
            scoring_date,
            account_id,
            rank,
            1,
            True,
            12.5,
            "x.y",
            "",
            "",
            1 / 3**rank,
            "0.1",
        )
        for rank, account_id in enumerate(account_ids, 1)
    ]
    identity = BatchIdentity(
        "id", scoring_date, "0.1", 0.25, SHOP.label, False, len(rows)
    )
    contributions_df = make_df(
        spark,
        CONTRIBUTIONS.ddl,
        [(account_id, "mrr", "x.y", 0.5, True) for account_id in account_ids],
    )
    return Batch(
        identity, make_df(spark, CALL_LIST.ddl, reversed(rows)), contributions_df
    )


def read_text_files(root: Path, pattern: str) -> list[str]:
    return [path.read_bytes().decode() for path in sorted(root.rglob(pattern))]


def test_csv_export_matches_expected_dialect(spark, tmp_path):
    ExportFolder(spark, str(tmp_path), SHOP).write(
        make_batch(spark, SPECIAL_CHARACTER_IDS[:2])
    )
    assert read_text_files(tmp_path, "part-*.csv") == [
        HEADER
        + 'id;2025-01-06;"a;""b""";1;1;true;12,5;x.y;;;0,3333333333333333;0.1\r\n'
        + "id;2025-01-06; padded.é ;2;1;true;12,5;x.y;;;0,1111111111111111;0.1\r\n"
    ]


def test_multi_file_export_round_trips_in_rank_order(spark, tmp_path):
    formats = [CsvFormat(rows_per_file=4), JsonLines(rows_per_file=4)]
    batch = make_batch(spark, SPECIAL_CHARACTER_IDS)
    exports = ExportFolder(spark, str(tmp_path), SHOP, formats)
    exports.write(batch)
    json_rows = [
        json.loads(line)
        for text in read_text_files(tmp_path, "part-*.json")
        for line in text.splitlines()
    ]
    assert [
        row["account_id"] for row in json_rows
    ] == SPECIAL_CHARACTER_IDS and json_rows[0]["factor_2"] == ""
    assert len(read_text_files(tmp_path, "part-*.csv")) == 2

    csv_df, json_df = (
        file_format.read(spark, exports.folder_of(DAY)) for file_format in formats
    )
    assert csv_df.filter("line_number != priority_rank").isEmpty()
    for df in (csv_df, json_df, exports.load(DAY).rows):
        assert collect_sorted_tuples(
            df.select(*CALL_LIST.columns)
        ) == collect_sorted_tuples(batch.rows)


@pytest.mark.parametrize("rows_per_file", [1, 4])
def test_csv_parts_concatenate_to_single_file_with_continuous_line_numbers(
    spark, tmp_path, rows_per_file
):
    batch = make_batch(spark, SPECIAL_CHARACTER_IDS)
    CsvFormat().write(batch, f"{tmp_path}/whole")
    CsvFormat(rows_per_file=rows_per_file).write(batch, f"{tmp_path}/parts")
    parts = read_text_files(tmp_path / "parts", "part-*.csv")
    assert len(parts) > 1 and ["".join(parts)] == read_text_files(
        tmp_path / "whole", "part-*.csv"
    )
    csv_df = (
        CsvFormat().read(spark, f"{tmp_path}/parts").select("line_number", "account_id")
    )
    assert collect_sorted_tuples(csv_df) == list(enumerate(SPECIAL_CHARACTER_IDS, 1))


def test_header_per_file_writes_header_to_every_part(spark, tmp_path):
    csv_format = CsvFormat(rows_per_file=4, header_per_file=True)
    csv_format.write(make_batch(spark, SPECIAL_CHARACTER_IDS), str(tmp_path))
    assert [
        part.startswith(HEADER) for part in read_text_files(tmp_path, "part-*.csv")
    ] == [True, True]
    assert collect_sorted_tuples(
        csv_format.read(spark, str(tmp_path)).select("line_number", "account_id")
    ) == [*enumerate(SPECIAL_CHARACTER_IDS, 1)]


def test_empty_batch_writes_header_and_identity(spark, tmp_path):
    batch = make_batch(spark, [])
    exports = ExportFolder(spark, str(tmp_path), SHOP)
    exports.write(batch)
    assert read_text_files(tmp_path, "part-*.csv") == [HEADER]
    assert json.loads(read_text_files(tmp_path, "identity.json")[0])["row_count"] == 0
    assert exports.load(DAY).identity == batch.identity
    assert [
        file_format.read(spark, exports.folder_of(DAY)).count()
        for file_format in exports.copies
    ] == [0, 0]


def test_reexport_overwrites_only_matching_date(spark, tmp_path):
    exports = ExportFolder(spark, str(tmp_path), SHOP, copies=())
    assert exports.catalog().isEmpty()
    for account_ids, scoring_date in [
        ("abc", DAY),
        ("d", date(2025, 1, 13)),
        ("ef", DAY),
    ]:
        exports.write(make_batch(spark, account_ids, scoring_date))
    catalog_df = exports.catalog().select(
        "recency", "scoring_date", "row_count", "loaded_rows", "contribution_rows"
    )
    assert collect_sorted_tuples(catalog_df) == [
        (1, date(2025, 1, 13), 1, 1, 1),
        (2, DAY, 2, 2, 2),
    ]


def test_load_requires_identity_and_schema_columns_but_not_contributions(
    spark, tmp_path
):
    batch = make_batch(spark, "a")
    exports = ExportFolder(spark, str(tmp_path), SHOP, copies=())
    exports.write(replace(batch, rows=batch.rows.drop("score")))
    exports.write(make_batch(spark, "b", date(2025, 1, 13)))
    for read in (
        lambda: exports.load(DAY),
        lambda: exports.load_rows(exports.dates()),
        exports.catalog,
    ):
        with pytest.raises(ValueError, match="has the columns"):
            read()

    [identity_path] = tmp_path.rglob(f"{DAY}/*/identity.parquet")
    partial_export = publish(
        spark,
        f"{exports.path}/{DAY}",
        lambda path: batch.rows.write.parquet(f"{path}/call_list.parquet"),
    )
    with pytest.raises(FileNotFoundError, match="has no identity"):
        exports.load(DAY)
    spark.read.parquet(str(identity_path)).write.parquet(
        f"{partial_export.path}/identity.parquet"
    )
    assert exports.load(DAY).contributions.isEmpty()


def test_decimal_mark_must_differ_from_separator():
    with pytest.raises(ValueError, match="decimal mark"):
        CsvFormat(separator=",")
