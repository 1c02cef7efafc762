"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from riskloom.cli import jobs
from riskloom.operators.ordering import SLICE_ROWS_CONF
from riskloom.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("riskloom tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _create_stress_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, "16")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session with cross joins disabled, a DST time zone, and skew handling triggered by a few dozen rows."""
    return _create_stress_session(spark)


def _is_job_comparison_test(item: pytest.Item) -> bool:
    return "job_inputs" in item.fixturenames


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run the tests that check background jobs last."""
    items.sort(key=_is_job_comparison_test)
