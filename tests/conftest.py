"""Shared test fixtures: a Spark session and the sample tables with edge-case rows added."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from aislemap.session import build_session
from aislemap.sources.scratch import scratch_scope
from aislemap.sources.warehouse import Warehouse
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import connect, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that jobs are tested on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "1000",
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("aislemap tests", settings)
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def samples(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")


@pytest.fixture(scope="session")
def data_dir(spark, samples, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"), base=samples, **EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def database(data_dir):
    with connect(data_dir) as connection:
        yield connection


@pytest.fixture
def out(spark, tmp_path):
    return Warehouse(spark, tmp_path / "out")
