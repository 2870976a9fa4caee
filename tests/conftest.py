"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tests.helpers import write_tables
from tests.learnable_rows import LEARNABLE_TABLES
from tests.odd_rows import EDGE_CASE_TABLES
from textduet.session import get_session
from textduet.sources import filesystem


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark) -> Iterator:
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(set_conf) -> None:
    """Disable partition coalescing and broadcasting so small inputs exercise the large-input code paths."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.textduet.maxBroadcastBytes", "-1")


@pytest.fixture
def stop_before_publishing():
    """Return a context manager in which a job must fail after writing its data but before marking it complete."""

    @contextmanager
    def simulate_publish_failure() -> Iterator[None]:
        with patch.object(
            filesystem, "create_text", side_effect=OSError("simulated stop")
        ):
            with pytest.raises(Exception, match="simulated stop"):
                yield

    return simulate_publish_failure


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def learnable_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("learnable"), LEARNABLE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
