"""Model registry: saved model metadata and the two tables that store the models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.feature_names import family_of, origins_of
from holdfast.functions.time import as_instant
from holdfast.layouts import MODEL_NODES, MODEL_REGISTRY
from holdfast.models.trees import TreeEnsemble, trees_from_rows, trees_to_rows
from holdfast.session import create_small_dataframe
from holdfast.settings import Source

# Loaded trees are sent to every task, so their total size is capped.
MAX_LOADED_NODES = 2_000_000


@dataclass(frozen=True)
class SavedModel:
    """A fitted ensemble and its lineage metadata."""

    version: str
    created_at: datetime
    source: Source
    ensemble: TreeEnsemble
    params: dict[str, Any]
    seed: int
    significance_quantile: float
    significance_threshold: float
    training_fingerprint: str
    training_rows: int
    training_positives: int

    @property
    def features(self) -> Sequence[str]:
        return self.ensemble.feature_names

    @property
    def origins(self) -> list[str]:
        return origins_of(self.features)

    def __str__(self) -> str:
        return self.version

    def require_source(self, source: Source) -> None:
        """Raise if the model was trained on another source, as its scores would be plausible but meaningless."""
        if self.source != source:
            raise ValueError(
                f"model {self.version} belongs to {self.source}, not to {source}"
            )


def _parse_saved_model(
    entry: dict[str, Any], nodes: list[dict[str, Any]]
) -> SavedModel:
    features = tuple(dict.fromkeys(entry["feature_names"]))
    return SavedModel(
        version=entry["model_version"],
        created_at=as_instant(entry["created_at"]),
        source=Source(entry["source_label"], entry["is_synthetic"]),
        ensemble=TreeEnsemble(
            features, entry["base_margin"], trees_from_rows(nodes, features)
        ),
        params=entry["params"],
        seed=entry["random_state"],
        significance_quantile=entry["significance_quantile"],
        significance_threshold=entry["significance_threshold"],
        training_fingerprint=entry["training_fingerprint"],
        training_rows=entry["training_rows"],
        training_positives=entry["training_positives"],
    )


def _latest_first_order() -> list[Column]:
    return [F.desc("created_at"), F.desc("model_version")]


class ModelRegistry(NamedTuple):
    """A set of saved models. ``entries`` has one row per model and ``nodes`` has one row per tree node."""

    entries: DataFrame
    nodes: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, model: SavedModel) -> ModelRegistry:
        """Create a registry containing a single model."""
        entry = {
            "model_version": model.version,
            "created_at": model.created_at,
            "source_label": model.source.label,
            "is_synthetic": model.source.is_synthetic,
            "random_state": model.seed,
            "params": model.params,
            "feature_names": list(model.features),
            "families": sorted({family_of(name) for name in model.features}),
            "base_margin": model.ensemble.base_margin,
            "significance_quantile": model.significance_quantile,
            "significance_threshold": model.significance_threshold,
            "training_fingerprint": model.training_fingerprint,
            "training_rows": model.training_rows,
            "training_positives": model.training_positives,
        }
        nodes = [
            row | {"model_version": model.version}
            for row in trees_to_rows(model.ensemble)
        ]
        return cls(
            create_small_dataframe(spark, [entry], MODEL_REGISTRY.ddl),
            create_small_dataframe(spark, nodes, MODEL_NODES.ddl),
        )

    def _load(self, entries_df: DataFrame) -> list[SavedModel]:
        entries = entries_df.toArrow().to_pylist()
        version_filter = F.col("model_version").isin(
            [entry["model_version"] for entry in entries]
        )
        node_table = (
            self.nodes.filter(version_filter).limit(MAX_LOADED_NODES + 1).toArrow()
        )
        if node_table.num_rows > MAX_LOADED_NODES:
            raise ValueError(
                f"the models hold over {MAX_LOADED_NODES} nodes; load fewer at a time"
            )
        nodes_by_version = defaultdict(list)
        for row in node_table.to_pylist():
            nodes_by_version[row["model_version"]].append(row)
        return [
            _parse_saved_model(entry, nodes_by_version[entry["model_version"]])
            for entry in entries
        ]

    def _of_source(self, source: Source) -> DataFrame:
        return self.entries.filter(F.col("source_label") == source.label)

    def models(self, source: Source | None = None) -> list[SavedModel]:
        """Load all models, oldest first, optionally filtered by source label."""
        loaded = self._load(self.entries if source is None else self._of_source(source))
        return sorted(loaded, key=lambda model: (model.created_at, model.version))

    def model(self, source: Source, version: str | None = None) -> SavedModel:
        """Load the given version, defaulting to the latest model with the source's label."""
        if version is None:
            candidates = self._of_source(source).orderBy(*_latest_first_order())
        else:
            matching_source_first = (F.col("source_label") == source.label).desc()
            candidates = self.entries.filter(F.col("model_version") == version).orderBy(
                matching_source_first
            )
        loaded = self._load(candidates.limit(1))
        if not loaded:
            raise LookupError(
                f"no saved model {version or 'at all'} for source {source.label!r}"
            )
        return loaded[0]

    def latest_per_source(self, scoring_source: Source) -> DataFrame:
        """Return each source's latest model, its size, and whether it is compatible with ``scoring_source``."""
        source_window = Window.partitionBy("source_label")
        model_sizes = self.nodes.groupBy("model_version").agg(
            F.count_distinct("tree_id").alias("trees"),
            F.count_if("is_leaf").alias("leaves"),
        )
        same_label = F.col("source_label") == scoring_source.label
        return (
            self.entries.withColumn("versions", F.count("*").over(source_window))
            .withColumn(
                "recency",
                F.row_number().over(source_window.orderBy(*_latest_first_order())),
            )
            .filter(F.col("recency") == 1)
            .join(model_sizes, "model_version")
            .select(
                "source_label",
                "model_version",
                "created_at",
                "significance_threshold",
                "params.max_depth",
                F.size("feature_names").cast("bigint").alias("features"),
                "trees",
                "leaves",
                "versions",
                (
                    same_label & (F.col("is_synthetic") == scoring_source.is_synthetic)
                ).alias("accepted"),
            )
        )
