"""Array expressions for wide feature tables.

Each array is passed to the JVM in a single call, because one Py4J call per element would take
longer than many of the queries that use it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal of strings, numbers, timezone-aware datetimes, or dictionaries of those."""
    values_json = json.dumps(list(values), default=datetime.isoformat)
    return F.from_json(F.lit(values_json), f"array<{element_type}>")


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles."""
    elements_sql = ", ".join(f"double({quoted(name)})" for name in features)
    return F.expr(
        f"array({elements_sql})" if elements_sql else "cast(array() AS array<double>)"
    )


def lookup_by_index(values: Sequence[str]) -> Column:
    """Return the element of ``values`` at the position given by the ``index`` column.

    This lets long-format tables shuffle a small integer index and resolve the name at the end.
    """
    return F.get(constant_array(values, "string"), "index")
