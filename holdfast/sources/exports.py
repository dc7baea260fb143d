"""Exported call lists, stored in one directory per source and scoring date."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.files import exists, escape_folder_name, list_folder
from holdfast.layouts import BATCH_IDENTITY, CALL_LIST, CONTRIBUTIONS, TableSchema
from holdfast.operators.call_list import summarise_call_list
from holdfast.operators.ranking import lookup_by_scoring_date
from holdfast.session import run_concurrently, create_small_dataframe
from holdfast.settings import Source
from holdfast.sources.batches import (
    Batch,
    BatchFormat,
    BatchIdentity,
    JsonLines,
    CsvFormat,
    partition_batch_by_rank,
)
from holdfast.sources.editions import get_current_version, publish

DEFAULT_EXPORT_FORMATS = (CsvFormat(), JsonLines())

_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"


def _table_path(version_path: str, schema: TableSchema) -> str:
    return f"{version_path}/{schema.name}.parquet"


class ExportFolder:
    """Storage for one source's exports, under ``<root>/<source>/<scoring date>``.

    The call list, contributions and batch identity are always written as Parquet. ``copies`` lists
    additional formats to publish in the same version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: Source,
        copies: Sequence[BatchFormat] = DEFAULT_EXPORT_FORMATS,
    ) -> None:
        self.spark = spark
        self.path = f"{root}/{escape_folder_name(source.label)}"
        self.copies = copies

    def _read(self, schema: TableSchema, version_paths: Sequence[str]) -> DataFrame:
        if not version_paths:
            return create_small_dataframe(self.spark, [], schema.ddl)
        return self.spark.read.schema(schema.ddl).parquet(
            *[_table_path(path, schema) for path in version_paths]
        )

    def _load(self, schema: TableSchema, version_paths: Sequence[str]) -> DataFrame:
        """Read a table across several exports, validating that each has exactly the declared columns."""
        table_paths = [_table_path(path, schema) for path in version_paths]
        tables = run_concurrently(
            self.spark, [partial(self.spark.read.parquet, path) for path in table_paths]
        )
        for path, df in zip(table_paths, tables):
            if df.columns != list(schema.columns):
                raise ValueError(f"{path} has the columns {df.columns}")
        return self._read(schema, version_paths)

    def _load_contributions(self, version_paths: Sequence[str]) -> DataFrame:
        paths_with_contributions = [
            path
            for path in version_paths
            if exists(self.spark, _table_path(path, CONTRIBUTIONS))
        ]
        return self._load(CONTRIBUTIONS, paths_with_contributions)

    def write(self, batch: Batch) -> Batch:
        """Publish a batch, even if empty, superseding any earlier export for its scoring date.

        Returns the batch read back from storage.
        """
        identity_df = create_small_dataframe(
            self.spark, [asdict(batch.identity)], BATCH_IDENTITY.ddl
        )
        tables = [
            (CALL_LIST, partition_batch_by_rank(batch)),
            (CONTRIBUTIONS, batch.contributions),
            (BATCH_IDENTITY, identity_df),
        ]

        def write_export(version_path: str) -> None:
            write_tasks = [
                partial(df.write.parquet, _table_path(version_path, schema))
                for schema, df in tables
            ]
            run_concurrently(
                self.spark,
                write_tasks
                + [partial(fmt.write, batch, version_path) for fmt in self.copies],
            )

        folder = f"{self.path}/{batch.identity.scoring_date}"
        version_path = publish(
            self.spark, folder, write_export, model_version=batch.identity.model_version
        ).path
        return Batch(
            batch.identity,
            self._read(CALL_LIST, [version_path]),
            self._read(CONTRIBUTIONS, [version_path]),
        )

    def model_version(self, scoring_date: date) -> str | None:
        """Return the model version of a date's published export, or None if there is no such export."""
        export_version = get_current_version(self.spark, f"{self.path}/{scoring_date}")
        return export_version and export_version.note["model_version"]

    def dates(self) -> list[date]:
        """List the scoring dates that have a published export, latest first."""
        names = [entry.name for entry in list_folder(self.spark, self.path)]
        scoring_dates = [
            date.fromisoformat(name)
            for name in names
            if re.fullmatch(_ISO_DATE_PATTERN, name)
        ]
        return [
            day
            for day in reversed(scoring_dates)
            if self.model_version(day) is not None
        ]

    def folder_of(self, scoring_date: date) -> str:
        """Return the directory of the current export for a scoring date."""
        export_version = get_current_version(self.spark, f"{self.path}/{scoring_date}")
        if export_version is None:
            raise FileNotFoundError(f"{self.path} has no export for {scoring_date}")
        if not exists(self.spark, _table_path(export_version.path, BATCH_IDENTITY)):
            raise FileNotFoundError(
                f"the export in {export_version.path} has no identity"
            )
        return export_version.path

    def load(self, scoring_date: date) -> Batch:
        """Load a date's export. The batch identity and declared columns are required; contributions are optional."""
        version_paths = [self.folder_of(scoring_date)]
        identity = BatchIdentity(*self._load(BATCH_IDENTITY, version_paths).first())
        return Batch(
            identity,
            self._load(CALL_LIST, version_paths),
            self._load_contributions(version_paths),
        )

    def load_rows(self, days: Sequence[date]) -> DataFrame:
        """Load the call lists for several scoring dates into one DataFrame."""
        return self._load(CALL_LIST, [self.folder_of(day) for day in days])

    def catalog(self) -> DataFrame:
        """Return one row per exported date with its ``recency`` rank, batch identity and actual row counts."""
        scoring_dates = self.dates()
        version_paths = [self.folder_of(day) for day in scoring_dates]
        date_from_path = F.regexp_extract(
            "_metadata.file_path", rf"/({_ISO_DATE_PATTERN})(/[^/]+){{3}}$", 1
        )
        contributions = self._load_contributions(version_paths)
        scoring_date_col = date_from_path if contributions.inputFiles() else F.lit(None)
        contribution_counts = contributions.groupBy(
            scoring_date_col.cast("date").alias("scoring_date")
        ).count()
        summaries = summarise_call_list(
            self._load(CALL_LIST, version_paths), ["scoring_date"]
        )
        return (
            self._load(BATCH_IDENTITY, version_paths)
            .join(summaries, "scoring_date", "left")
            .join(contribution_counts, "scoring_date", "left")
            .select(
                "scoring_date",
                lookup_by_scoring_date(
                    {day: recency for recency, day in enumerate(scoring_dates, 1)}
                )
                .cast("int")
                .alias("recency"),
                *[name for name in BATCH_IDENTITY.columns if name != "scoring_date"],
                F.col("accounts").alias("loaded_rows"),
                F.col("count").alias("contribution_rows"),
                "head_rows",
                "head_without_factor",
            )
            .fillna(0)
        )
