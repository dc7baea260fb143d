"""Find raw CSV extracts, read them with explicit schemas, and compute their control totals."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.files import FileEntry, list_folder
from holdfast.functions.arrays import quoted
from holdfast.functions.time import parse_compact_date
from holdfast.layouts import (
    BILLING,
    FACTOR_MAPPING,
    MEMBERS,
    SUPPLIED_LABELS,
    USAGE,
    TableSchema,
)
from holdfast.operators.fingerprint import table_fingerprint
from holdfast.operators.joins import join_dimension
from holdfast.session import run_concurrently
from holdfast.sources.datasets import read_with_schema

logger = logging.getLogger(__name__)

BILLING_EXTRACTS = ("billing_history", "billing_recent")
USAGE_EXTRACTS = ("usage_history", "usage_recent")
REQUIRED_EXTRACTS = ("members", *BILLING_EXTRACTS)
EXTRACT_LAYOUTS = {
    "members": MEMBERS,
    **dict.fromkeys(BILLING_EXTRACTS, BILLING),
    **dict.fromkeys(USAGE_EXTRACTS, USAGE),
    "supplied_labels": SUPPLIED_LABELS,
}

_DATE_COLUMNS = ("registration_init_time", "transaction_date", "usage_date")

# Fail the read on a value that does not match its type or a part file with a different header.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def _walk(spark: SparkSession, folder: str, names: set[str]) -> Iterator[FileEntry]:
    for entry in list_folder(spark, folder):
        if entry.name in names:
            yield entry
        elif entry.is_folder:
            yield from _walk(spark, entry.path, names)


def find_extracts(
    spark: SparkSession, folder: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Search recursively for each extract's path, taking the first in sorted order if several match.

    An extract is a file or a directory of part files, named ``<extract>.csv`` unless
    overridden in ``file_names``.
    """
    expected_files = {name: f"{name}.csv" for name in EXTRACT_LAYOUTS} | dict(
        file_names or {}
    )
    entries = sorted(
        _walk(spark, folder, set(expected_files.values())), key=lambda entry: entry.path
    )
    first_paths = {entry.name: entry.path for entry in reversed(entries)}
    extract_paths = {
        name: first_paths[file]
        for name, file in expected_files.items()
        if file in first_paths
    }
    missing = [
        expected_files[name] for name in REQUIRED_EXTRACTS if name not in extract_paths
    ]
    if missing:
        raise FileNotFoundError(
            f"extracts missing under {folder}: {', '.join(missing)}"
        )
    return extract_paths


def read_extract(spark: SparkSession, path: str, layout: TableSchema) -> DataFrame:
    """Read the declared columns of a CSV extract, matched by header name. Empty fields are read as null."""
    headers = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    aliases = {
        alias: name
        for alias, name in layout.other_headers.items()
        if name not in headers
    }
    column_names = [aliases.get(header, header) for header in headers]
    missing = [name for name in layout.core_columns if name not in column_names]
    if missing:
        raise ValueError(f"columns missing from {path}: {', '.join(missing)}")
    schema = ", ".join(
        f"{quoted(header)} {layout.columns.get(name, 'string')}"
        for header, name in zip(headers, column_names)
    )
    df = spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path).toDF(*column_names)
    return df.selectExpr(*[name for name in layout.columns if name in column_names])


def read_factor_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read each origin's label, family and action from a manually maintained ``.csv`` file or a Parquet table."""
    if path.endswith(".csv"):
        return read_extract(spark, path, FACTOR_MAPPING).fillna("", ["action"])
    return read_with_schema(spark, path, FACTOR_MAPPING)


@dataclass(frozen=True)
class RawExtracts:
    """The extracts from one data delivery, keyed by name."""

    tables: Mapping[str, DataFrame]

    @property
    def members(self) -> DataFrame:
        return self.tables["members"]

    @property
    def billing(self) -> list[DataFrame]:
        return [self.tables[name] for name in BILLING_EXTRACTS]

    @property
    def usage(self) -> list[DataFrame]:
        return [self.tables[name] for name in USAGE_EXTRACTS if name in self.tables]

    def only(self, accounts: DataFrame) -> RawExtracts:
        """Filter every extract to the members whose ID matches an ``account_id`` in ``accounts``."""
        member_ids = accounts.select(F.col("account_id").alias("msno")).distinct()
        filtered_tables = {
            name: join_dimension(df, member_ids, "msno", "left_semi")
            for name, df in self.tables.items()
        }
        return replace(self, tables=filtered_tables)

    def control_figures(self) -> DataFrame:
        """Compute each extract's control totals for source reconciliation: row, ID and null counts, and date statistics."""
        return reduce(
            DataFrame.union, [_figures(*extract) for extract in self.tables.items()]
        )


def _figures(extract_name: str, df: DataFrame) -> DataFrame:
    date_columns = [column for column in _DATE_COLUMNS if column in df.columns]
    parsed_date = (
        parse_compact_date(date_columns[0])
        if date_columns
        else F.lit(None).cast("date")
    )
    null_count_expr = " + ".join(f"count_if({column} IS NULL)" for column in df.columns)
    return df.withColumn("day", parsed_date).selectExpr(
        f"'{extract_name}' AS extract_name",
        "count(*) AS row_count",
        "count(DISTINCT msno) AS accounts",
        f"{null_count_expr} AS null_cells",
        "min(day) AS first_date",
        "max(day) AS last_date",
        "count_if(day IS NULL) AS bad_dates" if date_columns else "0L AS bad_dates",
    )


def read_extracts(spark: SparkSession, paths: Mapping[str, str]) -> RawExtracts:
    """Read the extracts located by :func:`find_extracts`."""
    missing_usage = [name for name in USAGE_EXTRACTS if name not in paths]
    if missing_usage:
        logger.warning(
            "going on without the usage extracts %s", ", ".join(missing_usage)
        )
    read_tasks = [
        partial(read_extract, spark, path, EXTRACT_LAYOUTS[name])
        for name, path in paths.items()
    ]
    return RawExtracts(dict(zip(paths, run_concurrently(spark, read_tasks))))


def fingerprint_extracts(spark: SparkSession, paths: Mapping[str, str]) -> str:
    """Hash the paths, sizes and modification times of the extract files for change detection."""
    files_df = spark.read.format("binaryFile").load(list(paths.values()))
    return table_fingerprint(
        files_df.select("path", "length", "modificationTime")
    ).digest
