"""Shared fixtures: the Spark session and the input tables for the built-in queries."""

import os
from pathlib import Path

import pytest

from holdfast.operators.ordering import MIN_SLICE_ROWS_SETTING
from holdfast.scratch import CHECKPOINT_SETTING
from holdfast.session import build_session
from tests.support import SqlDefinitions

# Tests run many short queries, which do not benefit from the optimizing JIT compiler or a large young generation.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn600m "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a non-UTC time zone and a small slice size, so every test exercises both."""
    session = build_session(
        f"local[{os.environ.get('TEST_CORES', 8)}]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            # Prevent workers from importing the library from the working directory, to match a real cluster.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
            MIN_SLICE_ROWS_SETTING: "50",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder():
    """Return the test tables' directory under TEST_DATA_DIR: sf0.01, unless overridden by TEST_TABLES."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the tables' folder sf0.01",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_TABLES", "sf0.01")
    )


@pytest.fixture(scope="session")
def sql(folder):
    return SqlDefinitions(folder)
