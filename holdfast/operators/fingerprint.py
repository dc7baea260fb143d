"""Table fingerprints that are independent of row order and partitioning.

Each row is hashed to 64 bits and the hashes are summed exactly. Unlike XOR, a sum does not cancel
out duplicate rows. The digest is intended for change detection and is not secure against
deliberate collisions.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.arrays import quoted
from holdfast.scratch import materialize

ROW_HASH = "row_hash"


class Fingerprint(NamedTuple):
    """A table's row count and a 64-character hex digest of its column names and values."""

    rows: int
    digest: str


class HashedTable(NamedTuple):
    """A table's original column names, and a DataFrame of its ``ROW_HASH`` values and any key columns."""

    columns: list[str]
    rows: DataFrame


def digest(*parts: object) -> str:
    """Return the SHA-256 hex digest of the JSON-encoded arguments."""
    return hashlib.sha256(
        json.dumps(parts, default=str, sort_keys=True).encode()
    ).hexdigest()


def _row_hash(exprs: Iterable[str]) -> str:
    # Spark's hash functions skip nulls, so prefix each value with a null indicator.
    return f"xxhash64({', '.join(f'isnull({expr}), {expr}' for expr in exprs)})"


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add a ``ROW_HASH`` column computed from all columns."""
    return df.selectExpr("*", f"{_row_hash(map(quoted, df.columns))} AS {ROW_HASH}")


def hash_table_versions(
    df: DataFrame, versions: Sequence[Mapping[str, str]], keep: Sequence[str]
) -> list[HashedTable]:
    """Hash multiple versions of a wide table in one pass, materializing row hashes instead of full rows.

    Args:
        versions: one ordered mapping per version, from column name to SQL expression over ``df``.
        keep: columns of ``df`` to retain alongside the hashes.
    """
    hash_exprs = [_row_hash(version.values()) for version in versions]
    aliases = {
        expr: f"{ROW_HASH}_{index}"
        for index, expr in enumerate(dict.fromkeys(hash_exprs))
    }
    hashes_df = materialize(
        df.selectExpr(
            *map(quoted, keep),
            *[f"{expr} AS {alias}" for expr, alias in aliases.items()],
        )
    )
    return [
        HashedTable(
            list(version),
            hashes_df.selectExpr(*map(quoted, keep), f"{aliases[expr]} AS {ROW_HASH}"),
        )
        for version, expr in zip(versions, hash_exprs)
    ]


def hash_totals() -> list[Column]:
    """Return aggregate expressions for the row count and the exact sum of ``ROW_HASH``."""
    return [F.count("*"), F.expr(f"sum(cast({ROW_HASH} AS decimal(28, 0)))")]


def table_fingerprint(table: DataFrame | HashedTable) -> Fingerprint:
    """Fingerprint a table in one pass. A DataFrame and its pre-hashed form produce the same digest."""
    hashed_df = table.rows if isinstance(table, HashedTable) else with_row_hash(table)
    row_count, hash_sum = hashed_df.agg(*hash_totals()).first()
    return Fingerprint(row_count, digest(table.columns, row_count, hash_sum))
