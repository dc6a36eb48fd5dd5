"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scoreloom.operators.skew import HOT_KEY_ROWS_SETTING, MAX_BROADCAST_BYTES_SETTING
from scoreloom.session import get_session
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small inputs: most keys count as hot and broadcasting is disabled."""
    overrides = {
        HOT_KEY_ROWS_SETTING: "3",
        MAX_BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
