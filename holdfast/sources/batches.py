"""Call list batches, each covering one scoring date, and their text export formats.

Call lists are written in parallel as part files sorted by rank. In either format, concatenating the
part files in filename order produces a single valid file.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.files import write_text
from holdfast.layouts import BATCH_IDENTITY, CALL_LIST
from holdfast.operators.ordering import with_stored_position
from holdfast.session import create_small_dataframe

ROWS_PER_FILE = 1_000_000

_DECIMAL_COLUMNS = [
    name for name, dtype in CALL_LIST.columns.items() if dtype == "double"
]


@dataclass(frozen=True)
class BatchIdentity:
    """Lineage metadata linking a call list to the model and data that produced it."""

    batch_run_id: str
    scoring_date: date
    model_version: str
    significance_threshold: float
    source_label: str
    is_synthetic: bool
    row_count: int


@dataclass(frozen=True)
class Batch:
    """The call list for one scoring date, with each account's contributions by feature origin."""

    identity: BatchIdentity
    rows: DataFrame
    contributions: DataFrame


class BatchFormat(Protocol):
    """Interface for batch export formats. Any object that implements ``write`` can be added to an export."""

    def write(self, batch: Batch, folder: str) -> None: ...


def _partition_by_rank(
    df: DataFrame, rank_col: str, row_count: int, rows_per_file: int
) -> DataFrame:
    num_partitions = max(1, math.ceil(row_count / rows_per_file))
    partition_id = F.expr(f"int(greatest({rank_col} - 1, 0) div {rows_per_file})")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        rank_col
    )


def partition_batch_by_rank(
    batch: Batch, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Repartition the call list so that partition ``n`` holds the ``n``-th rank range, sorted by rank."""
    return _partition_by_rank(
        batch.rows, "priority_rank", batch.identity.row_count, rows_per_file
    )


@dataclass(frozen=True)
class CsvFormat:
    """UTF-8 CSV with CRLF line endings. The defaults target spreadsheets that expect decimal commas.

    Only the first part file has the byte order mark and header, unless ``header_per_file`` is set to make
    each part a standalone CSV file.
    """

    separator: str = ";"
    decimal_mark: str = ","
    byte_order_mark: bool = True
    rows_per_file: int = ROWS_PER_FILE
    header_per_file: bool = False

    def __post_init__(self) -> None:
        if self.separator == self.decimal_mark:
            raise ValueError("the decimal mark must differ from the separator")

    def write(self, batch: Batch, folder: str) -> None:
        """Write ``call_list.csv``. The header is written even if the batch is empty."""
        columns = batch.rows.columns
        headers = [
            "\N{BYTE ORDER MARK}" * self.byte_order_mark + columns[0],
            *columns[1:],
        ]
        df = batch.rows.select(
            F.col("priority_rank").alias("line"),
            *[F.col(name).cast("string") for name in columns],
        )
        df = df.withColumns(
            {
                name: F.translate(name, ".", self.decimal_mark)
                for name in _DECIMAL_COLUMNS
            }
        )
        if not self.header_per_file:
            header_row = dict(zip(df.columns, [0, *headers]))
            df = df.union(
                create_small_dataframe(df.sparkSession, [header_row], df.schema.toDDL())
            )
        _partition_by_rank(
            df, "line", batch.identity.row_count, self.rows_per_file
        ).drop("line").toDF(*headers).write.csv(
            f"{folder}/{CALL_LIST.name}.csv",
            header=self.header_per_file,
            sep=self.separator,
            lineSep="\r\n",
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the CSV and cast it to the call list schema, adding ``line_number`` and the raw decimal strings."""
        raw_df = spark.read.csv(
            f"{folder}/{CALL_LIST.name}.csv",
            schema=", ".join(f"{name} string" for name in CALL_LIST.columns),
            header=self.header_per_file,
            sep=self.separator,
            escape='"',
            multiLine=True,
            mode="FAILFAST",
        )
        header_lines = 0 if self.header_per_file else 1
        decimals = {
            name: F.translate(name, self.decimal_mark, ".") for name in _DECIMAL_COLUMNS
        }
        return (
            with_stored_position(raw_df, "line")
            .filter(F.col("line") > header_lines)
            .select(
                *[
                    decimals.get(name, F.col(name)).cast(dtype).alias(name)
                    for name, dtype in CALL_LIST.columns.items()
                ],
                (F.col("line") - header_lines).alias("line_number"),
                *[F.col(name).alias(f"{name}_cell") for name in _DECIMAL_COLUMNS],
            )
            .fillna("")
        )


@dataclass(frozen=True)
class JsonLines:
    """JSON Lines with one object per row, plus a sidecar file for the batch metadata."""

    rows_per_file: int = ROWS_PER_FILE

    def write(self, batch: Batch, folder: str) -> None:
        """Write ``call_list.json`` and ``identity.json``. An empty batch still gets its identity."""
        partition_batch_by_rank(batch, self.rows_per_file).write.json(
            f"{folder}/{CALL_LIST.name}.json"
        )
        metadata_json = json.dumps(
            asdict(batch.identity), default=date.isoformat, ensure_ascii=False
        )
        write_text(
            batch.rows.sparkSession,
            f"{folder}/{BATCH_IDENTITY.name}.json",
            metadata_json,
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the call list and add the remaining batch metadata fields as literal columns."""
        call_list_df, metadata_df = (
            spark.read.json(f"{folder}/{layout.name}.json", layout.ddl, mode="FAILFAST")
            for layout in (CALL_LIST, BATCH_IDENTITY)
        )
        metadata = metadata_df.drop(*call_list_df.columns).first().asDict()
        return call_list_df.withColumns(
            {
                name: F.lit(metadata[name]).cast(BATCH_IDENTITY.columns[name])
                for name in metadata
            }
        )
