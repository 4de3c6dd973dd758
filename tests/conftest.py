"""Shared fixtures for the Spark session and test input folders."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from shelfcast.operators import joins, sizing
from shelfcast.session import build_session, configured
from tests.inputs import edge_case_tables, stationary_tables
from tests.support import sample_data_path, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for a single test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Plan joins as if the tables were too large to broadcast."""
    monkeypatch.setattr(joins, "MIN_SALTED_BYTES", 0)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def steady(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("steady"), **stationary_tables())


@pytest.fixture(scope="session")
def no_sales(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("no_sales"),
        shops=[(2, None)],
        forecast_requests=[(7, 2, 10)],
    )
