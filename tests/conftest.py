from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tallyhouse.operators.skew import MIN_SLICE_ROWS_CONF
from tallyhouse.session import build_session
from tests import odd_shop
from tests.stage import JobHarness

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session with an unusual UTC offset; results must not depend on the time zone."""
    session = build_session(
        "tests",
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def slicing(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that keys with only a few rows count as hot keys."""
    spark.conf.set(MIN_SLICE_ROWS_CONF, "2")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_CONF)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    return odd_shop.write_tables(
        tmp_path_factory.mktemp("odd-shop"), **odd_shop.make_all_tables()
    )


@pytest.fixture
def stage(spark: SparkSession, tmp_path) -> JobHarness:
    """Provide a streaming job harness with source, output and checkpoint directories."""
    return JobHarness(spark, tmp_path)
