"""Helpers for building small test DataFrames and comparing results with their SQL definitions."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.layouts import ACCOUNTS, BILLING, ACCOUNT_EVENTS
from holdfast.queries.definitions import load_sql_definition, build_standalone_sql
from holdfast.scratch import get_shared_folder
from holdfast.session import create_small_dataframe


def utc(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    column_names = StructType.fromDDL(ddl).names
    return create_small_dataframe(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], ddl
    )


def journal(spark: SparkSession, events: Iterable[tuple]) -> DataFrame:
    """Build an events DataFrame from ``(account_id, ISO timestamp, event_type, event_value)`` tuples."""
    return make_df(
        spark,
        ACCOUNT_EVENTS.ddl,
        [
            (account_id, utc(timestamp), *rest)
            for account_id, timestamp, *rest in events
        ],
    )


def make_account(
    account_id: str | None,
    started: str | None = "2020-01-01",
    ended: str | None = None,
    **overrides,
) -> dict:
    """Build an account row from valid defaults and any overrides."""
    defaults = {
        "contract_type": "monthly",
        "mrr": 10.0,
        "segment": "small",
        "channel": "direct",
        "seats": 1,
    }
    return (
        {"account_id": account_id, "started_at": utc(started), "ended_at": utc(ended)}
        | defaults
        | overrides
    )


def accounts(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_small_dataframe(spark, rows, ACCOUNTS.ddl)


def make_transaction(
    msno: str, paid_on: int, expires_on: int | None, **overrides
) -> dict:
    """Build a transaction row that defaults to a fully paid 30-day subscription."""
    plan = {
        "payment_method_id": 41,
        "payment_plan_days": 30,
        "plan_list_price": 149,
        "actual_amount_paid": 149,
    }
    dates = {"transaction_date": paid_on, "membership_expire_date": expires_on}
    return {"msno": msno, "is_cancel": 0, "is_auto_renew": 1} | plan | dates | overrides


def billing(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_small_dataframe(spark, rows, BILLING.ddl)


def records(frame: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return frame.toArrow().to_pylist()


def collect_sorted_tuples(frame: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = [tuple(row.values()) for row in records(frame)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def get_scan_lines(frame: DataFrame, folder_name: str) -> list[str]:
    """Return the physical plan's FileScan lines for a folder, with their filters untruncated."""
    with session_setting(
        frame.sparkSession, "spark.sql.maxMetadataStringLength", 10_000
    ):
        return [
            line
            for line in get_physical_plan(frame).splitlines()
            if "FileScan" in line and f"/{folder_name}" in line
        ]


def collect_scan_metrics(frame: DataFrame) -> Counter:
    """Execute a DataFrame and sum the ``numFiles`` and ``numOutputRows`` metrics of its file scans."""
    with session_setting(frame.sparkSession, "spark.sql.adaptive.enabled", "false"):
        replanned_df = frame.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    totals = Counter()
    for metrics in (leaves.apply(index).metrics() for index in range(leaves.size())):
        if metrics.contains("numFiles"):
            totals.update(
                {
                    name: metrics.apply(name).value()
                    for name in ("numFiles", "numOutputRows")
                }
            )
    return totals


@contextmanager
def finished_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the completed task count of each stage this thread ran in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = sorted(
        {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
    )
    task_counts += [
        info.numCompletedTasks
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]


def list_scratch_folders(spark: SparkSession) -> set[Path]:
    return set(Path(get_shared_folder(spark)).glob("table-*"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order; only floats may differ, within ``tolerance``."""
    actual = actual.toArrow()
    expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        field.name
        for field in actual.schema
        if field.name not in float_columns and not pa.types.is_nested(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_column, expected_column = actual[name], expected[name].cast(
            actual[name].type
        )
        if name in float_columns:
            assert actual_column.null_count == expected_column.null_count, name
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_column.equals(expected_column):
            mismatches = [
                pair
                for pair in zip(actual_column.to_pylist(), expected_column.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
            )


class SqlDefinitions:
    """Runs SQL definitions in DuckDB over a folder of Parquet tables."""

    # Expensive definitions that many others depend on. Each is materialized once, on first use.
    _KEPT = ("feature_cells", "saved_model_scores", "training_contributions")

    def __init__(self, folder: str) -> None:
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        self._stored: list[str] = []
        for path in Path(folder).glob("*.parquet"):
            self._database.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )

    def run(self, standalone_sql: str) -> pa.Table:
        return self._database.sql(standalone_sql).to_arrow_table()

    def query(self, statement: str, **frames: DataFrame) -> pa.Table:
        """Run a statement that may reference SQL definitions and DataFrames registered under their keyword names."""
        for name, frame in frames.items():
            self._database.register(name, frame.toArrow())
        for name in self._KEPT:
            if f"{name} AS (" in build_standalone_sql(statement, self._stored):
                self._database.execute(
                    f"CREATE TABLE {name} AS {load_sql_definition(name, self._stored)}"
                )
                self._stored.append(name)
        return self.run(build_standalone_sql(statement, self._stored))

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"-- uses: {name}\nSELECT * FROM {name}")
