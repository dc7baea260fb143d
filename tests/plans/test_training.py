"""Tests for training, onboarding and the CLI on a small synthetic dataset."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from holdfast.cli import main
from holdfast.config import Config, load_config
from holdfast.models.boosting import BoostingParams
from holdfast.settings import Settings
from holdfast.sources.datasets import DatasetFolder
from tests.samples import SHOP, factor_mapping, write_extracts
from tests.support import make_account, accounts, journal

GRID = [BoostingParams(2, 3, 0.5)]
SETTINGS = Settings(windows_days=(30,))
CONFIG = """
source.label = "shop"
paths = {{ work = "{folder}/work", factor_mapping = "{folder}/mapping" }}
settings = {{ windows_days = [30], test_folds = 1 }}
boosting = {{ max_depth = [2], n_estimators = [3], learning_rate = [0.5] }}
"""


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    folder = tmp_path_factory.mktemp("onboarding")
    write_extracts(folder / "raw")
    return folder


@pytest.fixture
def run(spark, tmp_path):
    config_path = tmp_path / "holdfast.toml"
    config_path.write_text(CONFIG.format(folder=tmp_path))
    return lambda *args: main(["--config", str(config_path), *args])


def test_cli_runs_cluster_refresh_and_drift_commands(spark, tmp_path, run, capsys):
    events = [("a", f"2021-{month:02d}-01", "login", 1.0) for month in range(1, 9)]
    accounts(spark, make_account("a")).write.parquet(f"{tmp_path}/new/accounts.parquet")
    journal(spark, events).write.parquet(f"{tmp_path}/new/account_events.parquet")
    commands = [
        ("accept", f"{tmp_path}/new"),
        ("cluster", "--buckets", "2"),
        ("refresh", f"{tmp_path}/new"),
    ]
    assert [run(*command) for command in [*commands, ("drift", "--stored")]] == [0] * 4
    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(
        line in stdout for line in ("|8|0|", "|inserted|9|", "|tenure_days|9|1|")
    )


def test_accept_command_ingests_only_valid_datasets(spark, tmp_path, run):
    for name, account_id in (("unsound", "stranger"), ("sound", "a")):
        accounts(spark, make_account("a")).write.parquet(
            f"{tmp_path}/{name}/accounts.parquet"
        )
        journal(spark, [(account_id, "2021-01-01", "login", 1.0)]).write.parquet(
            f"{tmp_path}/{name}/account_events.parquet"
        )
    assert (
        run("accept", f"{tmp_path}/unsound") == 1 and not (tmp_path / "work").exists()
    )
    assert run("accept", f"{tmp_path}/sound") == 0
    assert (
        DatasetFolder(spark, f"{tmp_path}/work/datasets", SHOP).read().events.count()
        == 1
    )


def test_example_config_matches_defaults():
    example = load_config(Path(__file__).parents[2] / "holdfast.example.toml")
    assert example == Config(example.source, example.paths)


@pytest.mark.parametrize(
    "mistake",
    ["setings.capacity = 10", "billing.renewal = 10", "spreadsheet.separator = ','"],
)
def test_rejects_invalid_config(tmp_path, mistake):
    config_path = tmp_path / "holdfast.toml"
    config_path.write_text(CONFIG.format(folder=tmp_path) + mistake)
    with pytest.raises(ValueError):
        load_config(config_path)
