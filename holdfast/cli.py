"""Run the scheduled jobs of one source, in the order in which they are listed here."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from holdfast.config import Config, load_config
from holdfast.files import escape_folder_name
from holdfast.layouts import ACCOUNT_EVENTS
from holdfast.operators.comparison import summarise_folds
from holdfast.operators.panel import flow_types_present
from holdfast.operators.quality import ContractBreach, validate_dataset
from holdfast.plans import evaluation, follow_up, preparation, scoring, training
from holdfast.plans.monitoring import measure_drift
from holdfast.plans.training_refresh import refresh_training_table
from holdfast.session import build_session
from holdfast.settings import Settings
from holdfast.sources.batches import JsonLines
from holdfast.sources.datasets import (
    Dataset,
    DatasetFolder,
    read_raw_dataset,
    read_with_schema,
)
from holdfast.sources.exports import ExportFolder
from holdfast.sources.extracts import read_factor_mapping
from holdfast.sources.model_store import ModelStore
from holdfast.sources.training_tables import TrainingTable

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, Config, Namespace], None]


def _read_dataset(spark: SparkSession, config: Config) -> Dataset:
    return DatasetFolder(spark, config.paths.datasets, config.source).read()


def _training_table_path(config: Config) -> str:
    return f"{config.paths.training_tables}/{escape_folder_name(config.source.label)}"


def _training_settings(dataset: Dataset, config: Config) -> Settings:
    """The settings, without the flow types that this source never records."""
    return replace(
        config.settings, flow_types=flow_types_present(dataset.events, config.settings)
    )


def _build_call_list_job(
    spark: SparkSession, config: Config, options: Namespace
) -> scoring.CallListJob:
    model = ModelStore(spark, config.paths.models).load(config.source, options.model)
    mapping = read_factor_mapping(spark, config.paths.factor_mapping)
    return scoring.CallListJob(
        _read_dataset(spark, config), model, mapping, config.settings
    )


def _build_export_folder(spark: SparkSession, config: Config) -> ExportFolder:
    return ExportFolder(
        spark, config.paths.exports, config.source, [config.spreadsheet, JsonLines()]
    )


def prepare(spark: SparkSession, config: Config, options: Namespace) -> None:
    """Turn raw CSV extracts into the source's validated account table and journal."""
    sample = (
        None
        if options.sample is None
        else preparation.Sample(options.sample, config.settings.seed)
    )
    preparation.prepare_dataset(
        spark,
        options.folder,
        config.paths.datasets,
        config.source,
        config.billing,
        sample,
        config.extract_names,
    )


def accept(spark: SparkSession, config: Config, options: Namespace) -> None:
    """Validate a delivered account table and journal, and make them the source's dataset."""
    delivered = read_raw_dataset(spark, options.folder, config.source)
    now = datetime.now(timezone.utc)
    grace_days = config.billing.grace_days
    validate_dataset(
        delivered.accounts, delivered.events, now, blocking=True, grace_days=grace_days
    )
    DatasetFolder(spark, config.paths.datasets, config.source).write(delivered)


def cluster(spark: SparkSession, config: Config, options: Namespace) -> None:
    """Rewrite the source's journal in account order, or put another journal in its place."""
    events = (
        read_with_schema(spark, options.journal, ACCOUNT_EVENTS)
        if options.journal
        else _read_dataset(spark, config).events
    )
    months = preparation.cluster_journal(
        events, config.paths.datasets, config.source, options.buckets
    )
    months.selectExpr("sum(events) AS events", "sum(misordered) AS misordered").show()


def refresh(spark: SparkSession, config: Config, options: Namespace) -> None:
    """Bring the source's stored training table up to date with new events and the current account table."""
    delivered = read_raw_dataset(spark, options.folder, config.source)
    folder = _training_table_path(config)
    changes = refresh_training_table(
        folder, delivered.events, delivered.accounts, config.settings
    ).changes()
    changes.groupBy("change_type").count().orderBy("change_type").show()


def evaluate(spark: SparkSession, config: Config, options: Namespace) -> None:
    """Backtest the scorers on embargoed time folds and write the report."""
    dataset = _read_dataset(spark, config)
    settings = _training_settings(dataset, config)
    if options.baselines_only:
        backtest = evaluation.evaluate_baselines(
            dataset, config.paths.reports, settings
        )
    else:
        backtest = evaluation.compare_scorers(
            dataset, config.paths.reports, config.boosting, settings=settings
        )
    summarise_folds(backtest.fold_metrics).orderBy("scorer").show(truncate=False)


def train(spark: SparkSession, config: Config, options: Namespace) -> None:
    """Tune and fit the boosted model, store it as a new version and report what it has learnt."""
    dataset = _read_dataset(spark, config)
    paths = config.paths
    mapping = read_factor_mapping(spark, paths.factor_mapping)
    settings = _training_settings(dataset, config)
    training.train_and_explain(
        dataset,
        mapping,
        paths.models,
        paths.reports,
        config.boosting,
        compare_first=options.compare,
        settings=settings,
    )


def drift(spark: SparkSession, config: Config, options: Namespace) -> None:
    """Show how far each feature of the accounts to score has moved from the training data, farthest first."""
    stored = (
        TrainingTable.open(spark, _training_table_path(config), config.settings).rows()
        if options.stored
        else None
    )
    measured = measure_drift(
        _read_dataset(spark, config), options.date, config.settings, stored
    )
    measured.orderBy("distance", "feature", ascending=[False, True]).show(
        measured.count(), truncate=False
    )


def score(spark: SparkSession, config: Config, options: Namespace) -> None:
    """Score every eligible account on one date and export the call list."""
    _build_call_list_job(spark, config, options).export(
        _build_export_folder(spark, config), options.date
    )


def backfill(spark: SparkSession, config: Config, options: Namespace) -> None:
    """Export the call lists of a range of past dates, keeping those that are already there."""
    _build_call_list_job(spark, config, options).backfill(
        _build_export_folder(spark, config), options.first, options.last
    )


def sheet(spark: SparkSession, config: Config, options: Namespace) -> None:
    """Print what a caller needs about some accounts as of an exported list, one JSON object each."""
    dataset = DatasetFolder(spark, config.paths.datasets, config.source).read(
        missing_ok=True
    )
    mapping = read_factor_mapping(spark, config.paths.factor_mapping)
    sheets = follow_up.look_up_accounts(
        dataset, _build_export_folder(spark, config), mapping, options.date, options.ids
    )
    print(*sheets.orderBy("account_id").toJSON().collect(), sep="\n")


def outcomes(spark: SparkSession, config: Config, options: Namespace) -> None:
    """Show the departures that followed each exported list, by risk decile."""
    exports = _build_export_folder(spark, config)
    judged = follow_up.evaluate_exports(
        _read_dataset(spark, config), exports, config.settings
    )
    judged.orderBy("scoring_date", "risk_decile").show(10 * len(exports.dates()))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="holdfast", description=__doc__)
    parser.add_argument(
        "--config",
        default="holdfast.toml",
        help="the source's TOML file (default: %(default)s)",
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(job: Job) -> ArgumentParser:
        options = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        return options

    options = command(prepare)
    options.add_argument("folder", help="holds the extracts, at any depth")
    options.add_argument(
        "--sample",
        type=int,
        metavar="ACCOUNTS",
        help="prepare only a seeded draw of this size",
    )

    command(accept).add_argument(
        "folder", help="holds accounts.parquet and account_events.parquet"
    )

    options = command(cluster)
    options.add_argument(
        "--journal", metavar="PATH", help="a Parquet journal; default: the source's own"
    )
    options.add_argument(
        "--buckets",
        type=int,
        help="folders of accounts per month, a power of two; default: by size",
    )

    command(refresh).add_argument(
        "folder",
        help="holds accounts.parquet, and the new events as account_events.parquet",
    )
    command(evaluate).add_argument(
        "--baselines-only",
        action="store_true",
        help="random, revenue and logistic only",
    )
    command(train).add_argument(
        "--compare", action="store_true", help="backtest all scorers first"
    )

    options = command(drift)
    options.add_argument(
        "--date",
        type=date.fromisoformat,
        help="default: the journal's last observation date",
    )
    options.add_argument(
        "--stored",
        action="store_true",
        help="compare with the table that refresh keeps",
    )

    options = command(score)
    options.add_argument(
        "--date",
        type=date.fromisoformat,
        help="default: the journal's last observation date",
    )
    options.add_argument(
        "--model", metavar="VERSION", help="default: the source's latest model"
    )

    options = command(backfill)
    options.add_argument("first", type=date.fromisoformat)
    options.add_argument("last", type=date.fromisoformat)
    options.add_argument(
        "--model", metavar="VERSION", help="default: the source's latest model"
    )

    options = command(sheet)
    options.add_argument("date", type=date.fromisoformat)
    options.add_argument("ids", nargs="+", metavar="account_id")
    command(outcomes)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 1 when data breaks its contract."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    config = load_config(options.config)
    try:
        options.job(
            SparkSession.getActiveSession() or build_session(conf=config.spark),
            config,
            options,
        )
    except ContractBreach as breach:
        logger.error("%s", breach)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
