"""Editions, datasets, models and reports round-trip through storage, and partial writes are never visible."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from holdfast.files import escape_folder_name
from holdfast.layouts import ACCOUNTS
from holdfast.operators.fingerprint import table_fingerprint
from holdfast.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    releases_scratch,
    get_shared_folder,
)
from holdfast.session import run_concurrently
from holdfast.sources import editions
from holdfast.sources.datasets import (
    Dataset,
    DatasetFolder,
    read_raw_dataset,
    read_table,
)
from tests.samples import SHOP
from tests.support import (
    make_account,
    accounts,
    journal,
    list_scratch_folders,
    make_df,
    collect_sorted_tuples,
    utc,
)


def test_scratch_tables_are_written_to_shared_folder(spark):
    [file, *_] = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in file


def test_job_retains_only_scratch_tables_referenced_by_result(spark):
    @releases_scratch
    def inner_job():
        [intermediate_df] = run_concurrently(
            spark, [lambda: materialize(spark.range(3))]
        )
        return materialize(intermediate_df.union(existing_df))

    @releases_scratch
    def failing_job():
        inner_job()
        raise OSError("stopped")

    existing_df = materialize(spark.range(2))
    initial_folders = list_scratch_folders(spark)
    with pytest.raises(OSError):
        failing_job()
    assert list_scratch_folders(spark) == initial_folders
    assert (
        inner_job().count() == 5
        and len(list_scratch_folders(spark) - initial_folders) == 1
    )


def test_cluster_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_escaped_folder_names_are_unique_visible_and_path_safe():
    names = [
        escape_folder_name(label)
        for label in ("a", "a/b", "a%2Fb", "..", "_a", "~_a", "", "a*")
    ]
    assert len(set(names)) == 8
    assert not [name for name in names if name[0] in "._" or set(name) & set("/*")]


def test_failed_write_keeps_previous_edition_current(spark, tmp_path):
    def fail_mid_write(path):
        Path(path).mkdir()
        raise OSError("stopped")

    folder = str(tmp_path)
    first_edition = editions.publish_if_changed(
        spark, folder, "old", lambda _: {"rows": 1}
    )
    with pytest.raises(OSError):
        editions.publish_if_changed(spark, folder, "new", fail_mid_write)
    assert editions.get_current_version(spark, folder) == first_edition
    assert (
        editions.publish_if_changed(spark, folder, "old", fail_mid_write)
        == first_edition
    )

    assert editions.publish_if_changed(spark, folder, "new", lambda _: None).note == {
        "recipe": "new"
    }
    assert len(editions.superseded_editions(spark, folder)) == 2


def test_rewritten_dataset_loads_with_declared_schema_and_no_duplicates(
    spark, tmp_path
):
    raw_accounts_df = (
        accounts(spark, make_account("a"))
        .drop("seats")
        .withColumn("note", F.lit("undeclared"))
    )
    raw_accounts_df = raw_accounts_df.withColumn(
        "ended_at", F.expr("timestamp_ntz '2021-01-01 00:00:00.5'")
    )
    events_df = journal(spark, [("a", "2025-01-01 00:00:00.9999", "x", None)])
    dataset = Dataset(
        SHOP, raw_accounts_df.select(raw_accounts_df.columns[::-1]), events_df
    )
    folder = DatasetFolder(spark, str(tmp_path), SHOP)
    folder.write(dataset)
    folder.write(dataset)

    loaded = folder.read("ms")
    assert collect_sorted_tuples(loaded.events) == [
        ("a", utc("2025-01-01 00:00:00.999"), "x", None)
    ]
    assert loaded.accounts.dtypes == raw_accounts_df.drop("note").dtypes

    editions.publish(spark, folder.accounts, lambda _: {"released": False})
    assert [Path(path).name[:13] for path in folder.superseded_editions()] == [
        "edition-00001"
    ] * 3


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no dataset"):
        DatasetFolder(spark, str(tmp_path), SHOP).read()
    with pytest.raises(FileNotFoundError, match="accounts"):
        read_raw_dataset(spark, str(tmp_path), SHOP)


@pytest.mark.parametrize(
    "events", [[], [("a", None, None, None)]], ids=["empty", "undated"]
)
def test_empty_or_undated_journal_round_trips(spark, tmp_path, events):
    folder = DatasetFolder(spark, str(tmp_path), SHOP)
    folder.write(Dataset(SHOP, accounts(spark), journal(spark, events)))
    assert (
        collect_sorted_tuples(folder.read().events) == events
        and folder.read().panel().calendar == []
    )


def test_missing_required_column_raises_instead_of_reading_nulls(spark, tmp_path):
    for missing_column in ("seats", "ended_at"):
        accounts(spark, make_account("a")).drop(missing_column).write.parquet(
            f"{tmp_path}/{missing_column}.parquet"
        )
    assert read_table(spark, str(tmp_path), "seats", ACCOUNTS).first().seats is None
    with pytest.raises(ValueError, match="missing.*ended_at"):
        read_table(spark, str(tmp_path), "ended_at", ACCOUNTS)


def test_fingerprint_detects_changes_and_ignores_row_order(spark):
    def compute_digest(rows, ddl="a double, b double"):
        return table_fingerprint(make_df(spark, ddl, rows)).digest

    rows = [(1.0, None), (2.0, 3.0)]
    assert compute_digest(rows) == compute_digest(rows[::-1])
    variants = [
        [(1.0, 0.0), rows[1]],
        [(None, 1.0), rows[1]],
        [(1.0, 3.0), (2.0, None)],
        rows + rows[:1] * 2,
        [],
    ]
    assert (
        len(
            {
                compute_digest(rows),
                compute_digest(rows, "a double, c double"),
                *map(compute_digest, variants),
            }
        )
        == 7
    )
    assert compute_digest([(None, 1)], "a int, b int") != compute_digest(
        [(1, None)], "a int, b int"
    )
