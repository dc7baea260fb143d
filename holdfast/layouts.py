"""Event types and schemas for all input and output tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Allowed event types, grouped by business family.
EVENT_FAMILIES = {
    "PRODUCT": ("login", "usage_minutes", "completion_rate", "feature_disabled"),
    "SUPPORT": ("ticket_opened", "ticket_resolved"),
    "FINANCE": (
        "invoice_issued",
        "invoice_paid",
        "payment_shortfall",
        "cancellation",
        "auto_renew_off",
        "monthly_revenue",
    ),
    "COMMERCIAL": ("sales_contact",),
}
EVENT_TYPES = tuple(
    event_type for event_types in EVENT_FAMILIES.values() for event_type in event_types
)

# Revenue is a state, looked up as of a date. All other event types are flows, aggregated by count and sum.
REVENUE_STATE = "monthly_revenue"
FLOW_TYPES = tuple(sorted(set(EVENT_TYPES) - {REVENUE_STATE}))

# Allowed values for categorical account columns. Raw codes map to SEGMENTS and CHANNELS by position.
CONTRACT_TYPES = ("monthly", "annual", "multi_year")
SEGMENTS = ("micro", "small", "mid", "enterprise")
CHANNELS = ("direct", "partner", "inbound", "marketplace")

FACTOR_COLUMNS = ("factor_1", "factor_2", "factor_3")


@dataclass(frozen=True)
class TableSchema:
    """A table's columns, data types and validation constraints.

    Attributes:
        columns: Ordered mapping from column name to SQL type.
        may_be_absent: Optional columns.
        may_be_null: Columns that validation treats as nullable.
        closed_sets: Allowed values for categorical columns, enforced during validation.
        other_headers: Mapping from CSV header alias to column name.
    """

    name: str
    columns: Mapping[str, str]
    may_be_absent: tuple[str, ...] = ()
    may_be_null: tuple[str, ...] = ()
    closed_sets: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    other_headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def core_columns(self) -> list[str]:
        """The names of the required columns."""
        return [name for name in self.columns if name not in self.may_be_absent]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


ACCOUNTS = TableSchema(
    "accounts",
    {
        "account_id": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "contract_type": "string",
        "mrr": "double",
        "segment": "string",
        "channel": "string",
        "seats": "bigint",
    },
    may_be_absent=("seats",),
    may_be_null=("ended_at",),
    closed_sets={
        "contract_type": CONTRACT_TYPES,
        "segment": SEGMENTS,
        "channel": CHANNELS,
    },
)

ACCOUNT_EVENTS = TableSchema(
    "account_events",
    {
        "account_id": "string",
        "event_ts": "timestamp",
        "event_type": "string",
        "event_value": "double",
    },
    may_be_null=("event_value",),
    closed_sets={"event_type": EVENT_TYPES},
)

MEMBERS = TableSchema(
    "members",
    {
        "msno": "string",
        "city": "bigint",
        "bd": "bigint",
        "gender": "string",
        "registered_via": "bigint",
        "registration_init_time": "bigint",
    },
    may_be_absent=("bd", "gender"),
)

BILLING = TableSchema(
    "billing",
    {
        "msno": "string",
        "payment_method_id": "bigint",
        "payment_plan_days": "bigint",
        "plan_list_price": "bigint",
        "actual_amount_paid": "bigint",
        "transaction_date": "bigint",
        "membership_expire_date": "bigint",
        "is_cancel": "bigint",
        "is_auto_renew": "bigint",
    },
)

USAGE = TableSchema(
    "usage",
    {
        "msno": "string",
        "usage_date": "bigint",
        "num_25": "bigint",
        "num_50": "bigint",
        "num_75": "bigint",
        "num_985": "bigint",
        "num_100": "bigint",
        "num_unq": "bigint",
        "total_secs": "double",
    },
    other_headers={"date": "usage_date"},
)

SUPPLIED_LABELS = TableSchema(
    "supplied_labels", {"msno": "string", "is_churn": "bigint"}
)

FACTOR_MAPPING = TableSchema(
    "factor_mapping",
    {"origin": "string", "label": "string", "family": "string", "action": "string"},
)

CALL_LIST = TableSchema(
    "call_list",
    {
        "batch_run_id": "string",
        "scoring_date": "date",
        "account_id": "string",
        "priority_rank": "bigint",
        "risk_decile": "bigint",
        "is_top_k": "boolean",
        "mrr": "double",
        **dict.fromkeys(FACTOR_COLUMNS, "string"),
        "score": "double",
        "model_version": "string",
    },
)

CONTRIBUTIONS = TableSchema(
    "contributions",
    {
        "account_id": "string",
        "origin": "string",
        "label": "string",
        "contribution": "double",
        "actionable": "boolean",
    },
)

BATCH_IDENTITY = TableSchema(
    "identity",
    {
        "batch_run_id": "string",
        "scoring_date": "date",
        "model_version": "string",
        "significance_threshold": "double",
        "source_label": "string",
        "is_synthetic": "boolean",
        "row_count": "bigint",
    },
)

MODEL_REGISTRY = TableSchema(
    "model_registry",
    {
        "model_version": "string",
        "created_at": "timestamp",
        "source_label": "string",
        "is_synthetic": "boolean",
        "random_state": "bigint",
        "params": "struct<learning_rate: double, max_depth: bigint, n_estimators: bigint>",
        "feature_names": "array<string>",
        "families": "array<string>",
        "base_margin": "double",
        "significance_quantile": "double",
        "training_fingerprint": "string",
        "training_rows": "bigint",
        "training_positives": "bigint",
    },
)

MODEL_NODES = TableSchema(
    "model_nodes",
    {
        "model_version": "string",
        "tree_id": "bigint",
        "node_id": "bigint",
        "is_leaf": "boolean",
        "feature": "string",
        "threshold": "double",
        "left_id": "bigint",
        "right_id": "bigint",
        "missing_left": "boolean",
        "leaf_value": "double",
        "cover": "double",
    },
)
