"""Shared fixtures: a small local SparkSession and the test datasets."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_snapshot
from tests.builders import values, write_snapshot
from tests.traffic import recorded
from windvane.operators.ordered import HOT_KEY_ROWS_SETTING
from windvane.plans.catalogue import JOBS
from windvane.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # A low hot-key threshold lets small tables exercise both split and unsplit series.
        HOT_KEY_ROWS_SETTING: "20",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def traffic(spark, settings, tmp_path_factory):
    """Return a context manager that records task I/O metrics with auto-broadcast joins disabled."""

    @contextmanager
    def record_metrics(overrides: dict | None = None):
        with (
            settings(
                {"spark.sql.autoBroadcastJoinThreshold": "-1"} | (overrides or {})
            ),
            recorded(spark, tmp_path_factory.mktemp("events")) as metrics,
        ):
            yield metrics

    return record_metrics


@pytest.fixture
def job(spark, tmp_path_factory):
    """Return a function that runs a named job on tables of row dicts and collects sorted rows."""

    def run_job(name: str, **tables: list[dict]) -> list[tuple]:
        folder = write_snapshot(tmp_path_factory.mktemp(name), **tables)
        return values(JOBS[name](spark, str(folder)))

    return run_job


@pytest.fixture(scope="session")
def small() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def medium() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))
