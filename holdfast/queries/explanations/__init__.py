"""Queries for batch inference and prediction explanations using registered models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.inference import explain_by_feature, explain_by_origin, predict
from holdfast.operators import factors
from holdfast.queries.tables import BUSINESS, Tables
from holdfast.scratch import create_scratch_folder
from holdfast.session import run_concurrently


def mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each feature origin of each registered model has a business label."""
    tables = Tables(spark, folder)
    return factors.mapping_coverage(tables["model_registry"], tables.mapping)


def _build_scoring_set(tables: Tables) -> DataFrame:
    model, calendar = run_concurrently(
        tables.spark, [lambda: tables.model, lambda: tables.panel.calendar]
    )
    return tables.panel.scoring_set(calendar[-1:], model.features)


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the margin and score of each eligible account with the latest business model."""
    tables = Tables(spark, folder)
    predictions_df = predict(
        _build_scoring_set(tables), tables.model.ensemble, ["account_id", "t0"]
    )
    return predictions_df.withColumn("model_version", F.lit(tables.model.version))


def tree_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each account's margin into exact per-feature Shapley values."""
    tables = Tables(spark, folder)
    return explain_by_feature(
        _build_scoring_set(tables), tables.model.ensemble, ["account_id"]
    )


def contributions_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each account's contributions by feature origin and attach the business reason labels."""
    tables = Tables(spark, folder)
    reasons = factors.load_reasons(tables.mapping, tables.model.origins)
    contributions_df = explain_by_origin(
        _build_scoring_set(tables), tables.model.ensemble, ["account_id"]
    )
    return factors.contribution_rows(contributions_df, reasons)
