"""Datasets: an account table and its event log, stored as Parquet in one directory per source.

The two tables are written separately and committed atomically by a *release*, which references one
version of each. Both are sorted by account; see ``journal_index`` for the event log's layout. The
release also stores the event log's time range and each account's first event::

    <root>/<source>/accounts/<version>
    <root>/<source>/account_events/<version>/event_month=<yyyyMM>/is_revenue=<0 or 1>/account_bucket=<number>
    <root>/<source>/releases/<version>/first_events
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.files import exists, escape_folder_name, parquet_columns
from holdfast.functions.time import RESOLUTION_MICROS, from_micros, truncate_timestamp
from holdfast.layouts import ACCOUNTS, ACCOUNT_EVENTS, TableSchema
from holdfast.operators.journal import event_spans
from holdfast.operators.journal_index import (
    POINT_LOOKUP_WRITE_OPTIONS,
    PARTITION_COLUMNS,
    JournalIndex,
    partition_for_write,
)
from holdfast.operators.panel import Panel
from holdfast.scratch import store_table
from holdfast.session import run_concurrently, create_small_dataframe
from holdfast.settings import Settings, Source
from holdfast.sources.editions import (
    PublishedVersion,
    get_current_version,
    publish,
    superseded_editions,
)

_FIRST_EVENTS = "first_events"


@dataclass(frozen=True)
class Dataset:
    """The account table and event log of one source."""

    source: Source
    accounts: DataFrame
    events: DataFrame
    index: JournalIndex | None = None

    @property
    def _own_index(self) -> JournalIndex | None:
        """The index if it was built for this exact ``events`` DataFrame, otherwise None."""
        return self.index if self.index and self.index.events is self.events else None

    @property
    def prunable_events(self) -> DataFrame:
        """The events with their partition columns, if any, for partition pruning by month or account."""
        return self._own_index.partitioned if self._own_index else self.events

    def panel(self, settings: Settings = Settings()) -> Panel:
        """Build a calendar-based panel from the dataset."""
        return Panel(
            self.accounts, self.events, settings, self._own_index, in_batches=True
        )

    def conformed(self, resolution: str = "us") -> Dataset:
        """Select the declared columns in schema order and truncate timestamps to ``s``, ``ms`` or ``us``.

        Timezone-naive timestamps are left unchanged for validation to report; a time zone is never inferred.
        """
        if resolution not in RESOLUTION_MICROS:
            raise ValueError(
                f"resolution must be one of {', '.join(RESOLUTION_MICROS)}"
            )

        def conform_to_schema(df: DataFrame, table_schema: TableSchema) -> DataFrame:
            selected_df = df.select(
                *[name for name in table_schema.columns if name in df.columns]
            )
            timestamp_columns = [
                name
                for name, dtype in selected_df.dtypes
                if dtype == "timestamp" and resolution != "us"
            ]
            return selected_df.withColumns(
                {
                    name: truncate_timestamp(name, resolution)
                    for name in timestamp_columns
                }
            )

        return Dataset(
            self.source,
            conform_to_schema(self.accounts, ACCOUNTS),
            conform_to_schema(self.events, ACCOUNT_EVENTS),
        )


def _open(
    spark: SparkSession,
    path: str,
    fallback_schema: TableSchema | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read a Parquet table. If it is missing, return an empty DataFrame with ``fallback_schema``, or raise if none is given."""
    if exists(spark, path):
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if fallback_schema is None:
        raise FileNotFoundError(f"table {path} is missing")
    return create_small_dataframe(spark, [], fallback_schema.ddl)


def read_with_schema(
    spark: SparkSession, path: str, table_schema: TableSchema
) -> DataFrame:
    """Read a Parquet table with an explicit schema.

    Raises:
        ValueError: if a required column is missing, since it would otherwise be read as nulls.
    """
    df = _open(spark, path, schema=table_schema.ddl)
    for file in df.inputFiles()[:1]:
        missing = set(table_schema.core_columns) - set(parquet_columns(spark, file))
        # A column missing from the data file may still be a partition column.
        if missing and (missing := missing - set(_open(spark, path).columns)):
            raise ValueError(
                f"columns missing from {path}: {', '.join(sorted(missing))}"
            )
    return df


def read_table(
    spark: SparkSession, folder: str, name: str, table_schema: TableSchema | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with ``table_schema`` if given, otherwise with its stored schema."""
    path = f"{folder}/{name}.parquet"
    return (
        read_with_schema(spark, path, table_schema)
        if table_schema
        else _open(spark, path)
    )


def read_raw_dataset(
    spark: SparkSession, folder: str, source: Source, missing_ok: bool = False
) -> Dataset:
    """``accounts.parquet`` and ``account_events.parquet`` of a folder, exactly as delivered.

    With ``missing_ok``, an absent table reads as empty.
    """
    tables = [
        _open(spark, f"{folder}/{schema.name}.parquet", schema if missing_ok else None)
        for schema in (ACCOUNTS, ACCOUNT_EVENTS)
    ]
    return Dataset(source, *tables)


def store_account_table(accounts: DataFrame, path: str) -> DataFrame:
    """Write an account table sorted for data skipping on point lookups, and read it back."""
    return store_table(
        accounts.sortWithinPartitions("account_id"),
        path,
        options=POINT_LOOKUP_WRITE_OPTIONS,
    )


def store_journal(
    events: DataFrame, path: str, buckets: int | None = None
) -> DataFrame:
    """Write a partitioned event log and read it back, including the partition columns."""
    stored_df = store_table(
        partition_for_write(events, buckets),
        path,
        PARTITION_COLUMNS,
        POINT_LOOKUP_WRITE_OPTIONS,
    )
    if not stored_df.inputFiles():
        # An empty partitioned write produces no data files, so write one empty file to preserve the schema.
        stored_df.write.parquet(path, mode="append")
    return stored_df


class DatasetFolder:
    """Versioned storage for one source's dataset."""

    def __init__(self, spark: SparkSession, root: str, source: Source) -> None:
        self.spark = spark
        self.source = source
        self.path = f"{root}/{escape_folder_name(source.label)}"
        self.accounts = f"{self.path}/{ACCOUNTS.name}"
        self.events = f"{self.path}/{ACCOUNT_EVENTS.name}"
        self.releases = f"{self.path}/releases"

    def describe_release(
        self, path: str, accounts: PublishedVersion, events: PublishedVersion
    ) -> dict[str, Any]:
        """Write each account's event time range to the release at ``path`` and return the release metadata.

        Table paths are relative, so the dataset directory can be copied elsewhere.
        """
        metadata = {
            "tables": [
                version.path.removeprefix(f"{self.path}/")
                for version in (accounts, events)
            ]
        }
        events_df = self.spark.read.parquet(events.path)
        if dict(events_df.dtypes)["event_ts"] != "timestamp":
            return metadata
        spans_df = store_table(event_spans(events_df), f"{path}/{_FIRST_EVENTS}")
        return metadata | {
            "span_micros": spans_df.selectExpr(
                "unix_micros(min(first))", "unix_micros(max(last))"
            ).first()
        }

    def stored_spans(self, path: str) -> DataFrame:
        """Read each account's first and last event times, written to the release at ``path`` by :meth:`describe_release`."""
        return _open(
            self.spark,
            f"{path}/{_FIRST_EVENTS}",
            schema="account_id string, first timestamp, last timestamp",
        )

    def _publish_journal(
        self, events: DataFrame, buckets: int | None
    ) -> PublishedVersion:
        def write_events(path: str) -> None:
            store_journal(events, path, buckets)

        return publish(self.spark, self.events, write_events)

    def write(self, dataset: Dataset, buckets: int | None = None) -> None:
        """Write both tables unchanged and publish them as the current release."""

        def write_accounts(path: str) -> None:
            store_account_table(dataset.accounts, path)

        write_tasks = [
            lambda: publish(self.spark, self.accounts, write_accounts),
            lambda: self._publish_journal(dataset.events, buckets),
        ]
        table_versions = run_concurrently(self.spark, write_tasks)
        publish(
            self.spark,
            self.releases,
            lambda path: self.describe_release(path, *table_versions),
        )

    def write_journal(self, events: DataFrame, buckets: int | None = None) -> DataFrame:
        """Write an event log unchanged, publish it in a new release, and read it back.

        The current account table is reused. If there is none yet, the dataset can only be read with ``missing_ok``.
        Passing this dataset's own event log as ``events`` rewrites its storage layout.
        """
        events_version = self._publish_journal(events, buckets)
        release = get_current_version(self.spark, self.releases)
        accounts_version = PublishedVersion(
            self._table_paths(release)[0] if release else f"{self.accounts}/none", {}
        )
        publish(
            self.spark,
            self.releases,
            lambda path: self.describe_release(path, accounts_version, events_version),
        )
        return self.spark.read.parquet(events_version.path)

    def release(self) -> PublishedVersion:
        """Return the current release."""
        release = get_current_version(self.spark, self.releases)
        if release is None:
            raise FileNotFoundError(f"no dataset has been released in {self.path}")
        return release

    def _table_paths(self, release: PublishedVersion) -> list[str]:
        return [
            f"{self.path}/{relative_path}" for relative_path in release.note["tables"]
        ]

    def read(self, resolution: str = "us", missing_ok: bool = False) -> Dataset:
        """Read the current release, conformed to the declared schemas. With ``missing_ok``, missing tables are empty."""
        if missing_ok and get_current_version(self.spark, self.releases) is None:
            return Dataset(
                self.source,
                *[
                    create_small_dataframe(self.spark, [], schema.ddl)
                    for schema in (ACCOUNTS, ACCOUNT_EVENTS)
                ],
            )
        release = self.release()
        accounts, events = (
            _open(self.spark, path, schema if missing_ok else None)
            for path, schema in zip(
                self._table_paths(release), (ACCOUNTS, ACCOUNT_EVENTS)
            )
        )
        dataset = Dataset(self.source, accounts, events).conformed(resolution)
        first_micros, last_micros = release.note.get("span_micros", (None, None))
        if first_micros is None or resolution != "us":
            return dataset
        first_times_df = _open(
            self.spark,
            f"{release.path}/{_FIRST_EVENTS}",
            schema="account_id string, first timestamp",
        )
        span = (from_micros(first_micros), from_micros(last_micros))
        first_events = first_times_df.toDF("account_id", "event_ts")
        return replace(
            dataset, index=JournalIndex(dataset.events, events, span, first_events)
        )

    def superseded_editions(self) -> list[str]:
        """List versions that can be deleted. The current release's tables are excluded, even if newer versions exist."""
        folders = (self.accounts, self.events, self.releases)
        active_paths = self._table_paths(self.release())
        return [
            path
            for folder in folders
            for path in superseded_editions(self.spark, folder)
            if path not in active_paths
        ]
