"""Data quality checks that count every data contract violation without modifying the data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from holdfast.functions.time import timestamp_literal, utc_date
from holdfast.layouts import (
    ACCOUNTS,
    CALL_LIST,
    FACTOR_COLUMNS,
    ACCOUNT_EVENTS,
    TableSchema,
)
from holdfast.operators.journal import with_breached_contract, with_contract
from holdfast.operators.ordering import sort_key, with_stored_position
from holdfast.operators.ranking import priority_sort_keys
from holdfast.scratch import materialize
from holdfast.session import create_small_dataframe
from holdfast.settings import Settings

MAX_SAMPLE_IDS = 5

_UUID_PATTERN = r"(?i)\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


class ContractBreach(ValueError):
    """Raised when a blocking check fails. ``breaches`` holds the report rows that have violations."""

    def __init__(self, dataset_name: str, violations: Sequence[Row]) -> None:
        lines = [
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in violations
        ]
        super().__init__(
            "\n  ".join([f"{dataset_name} breaks its contract:", *sorted(lines)])
        )
        self.breaches = list(violations)


class QualityRule(NamedTuple):
    """A named rule with its failure message and the SQL predicate that matches violating rows."""

    name: str
    message: str
    broken: str


_ACCOUNT_RULES = (
    QualityRule(
        "ended_after_start",
        "the account ends at or before its start",
        "ended_at <= started_at",
    ),
    QualityRule(
        "started_at_not_in_future",
        "the start lies in the future",
        "started_at > checked_at",
    ),
    QualityRule(
        "ended_at_not_in_future", "the end lies in the future", "ended_at > checked_at"
    ),
    QualityRule("mrr_non_negative", "the revenue is negative", "mrr < 0"),
)
_EVENT_RULES = (
    QualityRule(
        "event_after_start",
        "the event precedes its account's start",
        "event_ts < started_at",
    ),
    QualityRule(
        "event_before_end",
        "the event follows its account's end",
        "event_ts > open_until",
    ),
)
# These two rules require the id column of the accounts table. The uniqueness rule counts every row
# per id, and only counts above one are reported as violations.
_UNIQUE_ID_RULE = QualityRule(
    "account_id_unique", "the id occurs more than once", "true"
)
_ACCOUNT_EXISTS_RULE = QualityRule(
    "account_exists",
    "the event belongs to no account",
    "account_id IS NOT NULL AND is_known IS NULL",
)


def _find_mistyped_timestamp_columns(df: DataFrame, schema: TableSchema) -> list[str]:
    """Return the columns that are declared as ``timestamp`` but have another type, such as ``timestamp_ntz``."""
    timestamp_columns = [
        name for name, dtype in schema.columns.items() if dtype == "timestamp"
    ]
    return [
        name
        for name, dtype in df.dtypes
        if name in timestamp_columns and dtype != "timestamp"
    ]


def _find_schema_violations(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Return ``invariant``, ``message`` and ``violations`` for each failed schema-level check."""
    missing = [name for name in schema.core_columns if name not in df.columns]
    extra = [name for name in df.columns if name not in schema.columns]
    mistyped = _find_mistyped_timestamp_columns(df, schema)
    row_count = df.count() if mistyped else 0
    findings = [
        (
            "core_columns_present",
            f"missing columns: {', '.join(missing)}",
            len(missing),
        ),
        ("no_undeclared_column", f"undeclared columns: {', '.join(extra)}", len(extra)),
        *[
            (f"{name}_timezone_aware", f"{name} has no time zone", row_count)
            for name in mistyped
        ],
    ]
    return create_small_dataframe(
        df.sparkSession,
        [
            {"invariant": name, "message": message, "violations": count}
            for name, message, count in findings
            if count
        ],
        "invariant string, message string, violations bigint",
    )


def _conform_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select the declared columns and add a ``<column>_is_null`` flag for each one present in the input.

    Missing columns and mistyped timestamps become null, so that no comparison relies on a guessed value or time zone.
    """
    present = [name for name in schema.columns if name in df.columns]
    usable = set(present) - set(_find_mistyped_timestamp_columns(df, schema))
    return df.selectExpr(
        *[
            name if name in usable else f"{dtype}(NULL) AS {name}"
            for name, dtype in schema.columns.items()
        ],
        *[f"{name} IS NULL AS {name}_is_null" for name in present],
    )


def _build_column_rules(df: DataFrame, schema: TableSchema) -> list[QualityRule]:
    """Build a schema's not-null and allowed-value rules, to be evaluated on the output of :func:`_conform_to_schema`."""
    required = [
        name
        for name in schema.columns
        if name in df.columns and name not in schema.may_be_null
    ]
    rules = [
        QualityRule(f"{name}_not_null", f"{name} is null", f"{name}_is_null")
        for name in required
    ]
    for name, allowed_values in schema.closed_sets.items():
        is_invalid = f"{name} NOT IN ({', '.join(map(repr, allowed_values))})"
        rules.append(
            QualityRule(
                f"{name}_in_nomenclature", f"{name} is not a known value", is_invalid
            )
        )
    return rules


def _build_account_rules(accounts: DataFrame) -> list[QualityRule]:
    id_rules = [_UNIQUE_ID_RULE] if "account_id" in accounts.columns else []
    return [*_build_column_rules(accounts, ACCOUNTS), *_ACCOUNT_RULES, *id_rules]


def _build_event_rules(events: DataFrame, accounts: DataFrame) -> list[QualityRule]:
    id_rules = [_ACCOUNT_EXISTS_RULE] if "account_id" in accounts.columns else []
    return [*_build_column_rules(events, ACCOUNT_EVENTS), *_EVENT_RULES, *id_rules]


def _count_violations(
    rows: DataFrame, rules: Sequence[QualityRule], group_keys: Sequence[str]
) -> DataFrame:
    """Count ``violations`` by ``invariant`` and ``group_keys``. Valid rows are filtered out before the shuffle."""
    any_violated = " OR ".join(f"({rule.broken})" for rule in rules)
    violated_names = ", ".join(
        f"if({rule.broken}, '{rule.name}', NULL)" for rule in rules
    )
    return (
        rows.filter(any_violated)
        .selectExpr(f"explode(array({violated_names})) AS invariant", *group_keys)
        .filter("invariant IS NOT NULL")
        .groupBy("invariant", *group_keys)
        .agg(F.count("*").alias("violations"))
    )


def _raise_on_violations(report: DataFrame, dataset_name: str) -> None:
    """Raise if the report, which has one row per rule, contains any violations."""
    violations = report.filter("violations > 0").collect()
    if violations:
        raise ContractBreach(dataset_name, violations)


def check_columns(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Check a table for missing, undeclared and timezone-naive columns, nulls and unknown categories."""
    value_violations = _count_violations(
        _conform_to_schema(df, schema), _build_column_rules(df, schema), []
    )
    return (
        _find_schema_violations(df, schema)
        .drop("message")
        .unionByName(value_violations)
    )


def check_accounts(accounts: DataFrame, now: datetime) -> DataFrame:
    """Count invalid rows per violated rule and account id."""
    conformed = _conform_to_schema(accounts, ACCOUNTS).withColumn(
        "checked_at", timestamp_literal(now)
    )
    counts = _count_violations(
        conformed, _build_account_rules(accounts), ["account_id"]
    )
    return counts.filter(f"invariant != '{_UNIQUE_ID_RULE.name}' OR violations > 1")


def check_events(
    events: DataFrame,
    accounts: DataFrame,
    grace_days: int = 0,
    per: str = "account_id",
    is_stored: bool = False,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Count invalid events per violated rule and ``account_id`` or UTC ``event_date``.

    With ``is_stored``, the journal is scanned twice so that events are only joined to contracts that have violations.
    Passing ``spans`` (see :func:`validate_dataset`) skips the first scan.
    """
    join_contracts = (
        partial(with_breached_contract, spans=spans) if is_stored else with_contract
    )
    joined = join_contracts(
        _conform_to_schema(events, ACCOUNT_EVENTS),
        _conform_to_schema(accounts, ACCOUNTS),
        grace_days,
    )
    joined = joined.withColumn("event_date", utc_date("event_ts"))
    return _count_violations(joined, _build_event_rules(events, accounts), [per])


def _summarize_by_rule(account_counts: DataFrame) -> DataFrame:
    """Sum the violations per rule and include the smallest offending account ids as samples."""
    keys = ["table_name", "invariant", "message"]
    # Spark applies this limit in every map task, so no single task receives all of a rule's ids.
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.asc_nulls_last("account_id"))
    )
    samples = (
        account_counts.withColumn("place", row_number)
        .filter(f"place <= {MAX_SAMPLE_IDS}")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("account_id")).alias("sample_ids"))
    )
    return (
        account_counts.groupBy(*keys)
        .agg(F.sum("violations").alias("violations"))
        .join(samples, keys)
    )


def _add_rule_messages(
    counts: DataFrame, schema: TableSchema, rules: Sequence[QualityRule]
) -> DataFrame:
    """Add ``table_name`` and each rule's ``message``."""
    messages = F.create_map(
        *[F.lit(text) for rule in rules for text in (rule.name, rule.message)]
    )
    return counts.withColumns(
        {"table_name": F.lit(schema.name), "message": messages[F.col("invariant")]}
    )


def validate_dataset(
    accounts: DataFrame,
    events: DataFrame,
    now: datetime,
    blocking: bool = False,
    grace_days: int = 0,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Return one row per table and violated rule, with the violation count and sample account ids.

    Args:
        now: the reference time for detecting account dates in the future.
        blocking: raise :class:`ContractBreach` with the full report if it is not empty.
        grace_days: the number of days after an account ends during which its events are still valid.
        spans: the ``journal.event_spans`` of the same events, if already materialized.
    """
    account_violations = _add_rule_messages(
        check_accounts(accounts, now), ACCOUNTS, _build_account_rules(accounts)
    )
    event_counts = check_events(
        events, accounts, grace_days, is_stored=True, spans=spans
    )
    event_violations = _add_rule_messages(
        event_counts, ACCOUNT_EVENTS, _build_event_rules(events, accounts)
    )
    schema_reports = [
        _find_schema_violations(df, schema).withColumns(
            {
                "table_name": F.lit(schema.name),
                "sample_ids": F.array().cast("array<string>"),
            }
        )
        for df, schema in ((accounts, ACCOUNTS), (events, ACCOUNT_EVENTS))
    ]
    value_report = _summarize_by_rule(
        materialize(account_violations.union(event_violations))
    )
    report = reduce(DataFrame.unionByName, schema_reports, value_report)
    if blocking:
        _raise_on_violations(report, "the dataset")
    return report


def _build_call_list_constraints(settings: Settings) -> dict[str, str]:
    """Return the SQL predicates that every call list row must satisfy. A null result also counts as a violation."""
    lengths = ", ".join(f"length({name})" for name in FACTOR_COLUMNS)
    return {
        "batch_id": f"batch_run_id RLIKE r'{_UUID_PATTERN}'",
        "account_id": "account_id != ''",
        "model_version": "model_version != ''",
        "decile": "risk_decile BETWEEN 1 AND 10",
        "mrr": "mrr >= 0",
        "label_length": f"greatest(0, {lengths}) <= {settings.max_label_length}",
    }


def check_call_list(
    rows: DataFrame, settings: Settings = Settings(), blocking: bool = False
) -> DataFrame:
    """Count the ``violations`` of each export ``invariant``, including zero counts.

    Ranks must run from 1 to the row count within each scoring date. With ``blocking``, any
    violation raises :class:`ContractBreach`.
    """
    batches = _conform_to_schema(rows, CALL_LIST).withColumn(
        "batch", F.struct("scoring_date")
    )
    # Small enough to broadcast: one row per scoring date.
    batch_sizes = F.broadcast(batches.groupBy("batch").agg(F.count("*").alias("size")))
    valid_rank_count = "count(DISTINCT batch, if(priority_rank BETWEEN 1 AND size, priority_rank, NULL))"
    counts = batches.join(batch_sizes, "batch").selectExpr(
        f"{int(rows.columns != list(CALL_LIST.columns))}L AS columns",
        f"count(*) - {valid_rank_count} AS rank_sequence",
        *[
            f"count_if(({predicate}) IS NOT TRUE) AS {name}"
            for name, predicate in _build_call_list_constraints(settings).items()
        ],
    )
    report = counts.unpivot([], None, "invariant", "violations")
    if blocking:
        _raise_on_violations(report, "the call list")
    return report


def check_call_list_order(call_list: DataFrame, blocking: bool = False) -> DataFrame:
    """Check that the ranks of a call list, read directly from its files, match both file order and score order.

    In the one-row report, ``misplaced`` counts rows whose rank differs from their position, and ``inversions`` counts
    ranks whose row sorts after the next rank's row. With ``blocking``, either raises :class:`ContractBreach`.
    """
    positioned = with_stored_position(call_list, "position").withColumn(
        "key", sort_key(priority_sort_keys())
    )
    # Emit each row under its own rank and the previous one, so that adjacent ranks can be compared.
    rank_stats = (
        positioned.selectExpr(
            "*",
            "stack(2, priority_rank, true, priority_rank - 1, false) AS (rank, is_own)",
        )
        .withColumn(
            "astray",
            F.expr("if(is_own AND NOT priority_rank <=> position, position, NULL)"),
        )
        .groupBy("rank")
        .agg(
            F.count_if("is_own").alias("rows"),
            F.count("astray").alias("misplaced"),
            F.min("astray").alias("first_misplaced"),
            F.expr(
                "max(key) FILTER (WHERE is_own) > min(key) FILTER (WHERE NOT is_own) AS is_inverted"
            ),
        )
    )
    report = rank_stats.selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        "coalesce(sum(misplaced), 0) AS misplaced",
        "min(first_misplaced) AS first_misplaced",
        "count_if(is_inverted AND rank IS NOT NULL) AS inversions",
    ).withColumn("passed", F.expr("misplaced + inversions = 0"))
    if blocking:
        _raise_on_violations(
            report.unpivot([], ["misplaced", "inversions"], "invariant", "violations"),
            "the call list",
        )
    return report
