"""Filter rows with named drop conditions and count the rows for each outcome."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from holdfast.scratch import materialize

logger = logging.getLogger(__name__)

KEPT = "kept"


@dataclass(frozen=True)
class FilterStage:
    """A data preparation stage, defined by its input rows and drop conditions.

    Attributes:
        stage: name of the stage in logs and reports.
        rows: all input rows, including the columns referenced by the drop conditions.
        reasons: SQL drop conditions keyed by reason; the first match determines a row's outcome.
        columns: the output columns.
        copies: optional column holding the number of identical input rows that each row represents.
            Duplicates after the first are counted under the ``repeat`` outcome.
    """

    stage: str
    rows: DataFrame
    reasons: Mapping[str, str]
    columns: Sequence[str]
    copies: str | None = None

    def _with_outcome(self) -> DataFrame:
        cases = " ".join(
            f"WHEN {condition} THEN '{reason}'"
            for reason, condition in self.reasons.items()
        )
        return self.rows.withColumn(
            "outcome", F.expr(f"CASE {cases} ELSE '{KEPT}' END")
        )

    def _counts(self) -> list[Column]:
        duplicate_counts = (
            [F.expr(f"coalesce(sum({self.copies} - 1), 0) AS repeat")]
            if self.copies
            else []
        )
        return duplicate_counts + [
            F.expr(f"count_if(outcome = '{name}') AS {name}")
            for name in (*self.reasons, KEPT)
        ]

    def _kept(self, df: DataFrame) -> DataFrame:
        return df.filter(f"outcome = '{KEPT}'").select(*self.columns)

    def kept(self) -> DataFrame:
        """Return the rows that match no drop condition."""
        return self._kept(self._with_outcome())

    def dropped_for(self, *reasons: str) -> DataFrame:
        """Return the rows dropped for any of the given reasons."""
        return (
            self._with_outcome()
            .filter(F.col("outcome").isin(*reasons))
            .select(*self.columns)
        )

    def store_kept(
        self, store: Callable[[DataFrame], DataFrame] = materialize
    ) -> DataFrame:
        """Store the kept rows and log the row count per outcome, collected in the same pass."""
        observation = Observation()
        stored_df = store(
            self._kept(self._with_outcome().observe(observation, *self._counts()))
        )
        # Spark may optimize away the observe node when it detects an empty result.
        if stored_df.isEmpty():
            counts = self._with_outcome().agg(*self._counts()).first().asDict()
        else:
            counts = observation.get
        logger.info("%s rows by outcome: %s", self.stage, counts)
        return stored_df

    def materialized(self) -> FilterStage:
        """Return a copy with materialized input, for callers that read both the kept rows and the counts."""
        return replace(self, rows=materialize(self.rows))

    def report(self) -> DataFrame:
        """Return ``stage``, ``outcome`` and ``row_count`` for every outcome, including those with zero rows."""
        counts_df = (
            self._with_outcome()
            .agg(*self._counts())
            .unpivot([], None, "outcome", "row_count")
        )
        return counts_df.select(
            F.lit(self.stage).alias("stage"), "outcome", "row_count"
        )
