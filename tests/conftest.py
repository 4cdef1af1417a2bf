from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from marketmill import Marketplace, build_session, cli
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def command(spark, monkeypatch):
    """Return a function that runs a CLI command in the test Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda command_line: cli.main(command_line.split())


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return made_up.write_feeds(
        tmp_path_factory.mktemp("messy"), made_up.generate_dirty_feeds()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return made_up.write_feeds(
        tmp_path_factory.mktemp("example"), made_up.worked_example()
    )


@pytest.fixture(scope="session")
def messy(spark, messy_dir):
    return Marketplace.from_folder(spark, messy_dir)
