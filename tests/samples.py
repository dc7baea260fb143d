"""Small synthetic inputs shared across test modules."""

import csv
import random
from collections.abc import Iterable
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.feature_names import feature_names, origins_of
from holdfast.layouts import BILLING, FACTOR_MAPPING, FLOW_TYPES, MEMBERS, USAGE
from holdfast.models.registry import SavedModel
from holdfast.models.trees import Node, TreeEnsemble
from holdfast.scratch import materialize
from holdfast.settings import Source
from tests.support import make_df, make_transaction, utc

SHOP = Source("shop")
LEARNABLE_FEATURES = [
    "mrr",
    "tenure_days",
    "count_login_7d",
    "sum_login_7d",
    "count_cancellation_7d",
]


def factor_mapping(spark: SparkSession) -> DataFrame:
    """Build a factor mapping with a label and an action for every feature origin."""
    origins = origins_of(feature_names(FLOW_TYPES, [7]))
    return make_df(
        spark,
        FACTOR_MAPPING.ddl,
        [(origin, f'é; "{origin}"', "ANY", "call") for origin in origins],
    )


def make_stump_model(version: str = "v1", **overrides) -> SavedModel:
    """Build a decision stump model that assigns higher risk to accounts with no login in the last 7 days."""
    stump = Node(
        cover=10.0, feature=0, threshold=1.0, left=Node(4.0, 1.0), right=Node(6.0, -1.0)
    )
    model = SavedModel(
        version=version,
        created_at=utc("2025-01-01"),
        source=SHOP,
        ensemble=TreeEnsemble(
            ("count_login_7d", "mrr"), -2.0, [stump, Node(10.0, 0.25)]
        ),
        params={"learning_rate": 1.0, "max_depth": 1, "n_estimators": 2},
        seed=1,
        significance_quantile=0.75,
        significance_threshold=0.1,
        training_fingerprint="0" * 64,
        training_rows=10,
        training_positives=4,
    )
    return replace(model, **overrides)


def make_learnable_rows(weeks: int = 40, accounts: int = 250) -> pd.DataFrame:
    """Generate training rows where churn risk increases with revenue, a tenure-login interaction and a missing value."""
    rng = np.random.default_rng(5)
    num_rows = weeks * accounts
    revenue, tenure, logins = rng.normal(size=(3, num_rows))
    is_missing = rng.random(num_rows) < 0.1
    margin = -2.5 + revenue + 2.0 * (tenure > 0) * (logins > 0) + 3.0 * is_missing
    return pd.DataFrame(
        {
            "account_id": [f"a{i % accounts}" for i in range(num_rows)],
            "t0": [
                utc("2024-01-01") + timedelta(weeks=i // accounts)
                for i in range(num_rows)
            ],
            "y": (rng.logistic(size=num_rows) < margin).astype("int64"),
            "mrr": revenue,
            "tenure_days": 1000 + 300 * tenure,
            "count_login_7d": logins,
            "sum_login_7d": np.where(
                is_missing, rng.choice([np.nan, np.inf], num_rows), 0.0
            ),
            "count_cancellation_7d": 0.1,
        }
    )


def stored(spark: SparkSession, pandas_df: pd.DataFrame, files: int = 3) -> DataFrame:
    return materialize(spark.createDataFrame(pandas_df).repartition(files))


def write_csv(path: Path, columns: Iterable[str], rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(columns))
        writer.writeheader()
        writer.writerows(rows)


def write_extracts(folder: Path, size: int = 40) -> None:
    """Write CSV extracts starting in 2016 for monthly subscribers, half of whom become inactive and then churn."""
    rng = random.Random(11)
    members, payments, usage = [], [], []

    def to_yyyymmdd(day: date) -> int:
        return int(day.strftime("%Y%m%d"))

    for i in range(size):
        member_id, will_churn = f"m{i}+/=", i % 2 == 0
        months = rng.randint(4, 10) if will_churn else 15
        members.append(
            {
                "msno": member_id,
                "city": i,
                "registered_via": 3,
                "registration_init_time": 20150101,
            }
        )
        for month in range(months):
            day = date(2016, 1, 1 + i % 27) + timedelta(days=30 * month)
            payments.append(
                make_transaction(
                    member_id, to_yyyymmdd(day), to_yyyymmdd(day + timedelta(days=30))
                )
            )
            if not will_churn or month < months - 2:
                usage.append(
                    {
                        "msno": member_id,
                        "usage_date": to_yyyymmdd(day),
                        "num_100": 2,
                        "num_unq": 2,
                        "total_secs": 60,
                    }
                )

    write_csv(folder / "members.csv", MEMBERS.columns, members)
    write_csv(folder / "billing_history.csv", BILLING.columns, payments[10:])
    write_csv(
        folder / "late" / "billing_recent.csv", reversed(BILLING.columns), payments[:20]
    )
    write_csv(folder / "usage_history.csv", USAGE.columns, usage)
