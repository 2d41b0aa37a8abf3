"""Shared fixtures for the Spark session and test input folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from settlebook.operators.ordered import MAX_GROUP_ROWS
from settlebook.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session with a large UTC offset to expose time zone dependencies."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.stage.maxConsecutiveAttempts": "50",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["ordinary groups", "hot groups"])
def any_group_size(request, spark):
    """Run a test a second time with a row limit low enough to treat small groups as skewed."""
    if request.param == "hot groups":
        spark.conf.set(MAX_GROUP_ROWS, "12")
    yield
    spark.conf.unset(MAX_GROUP_ROWS)


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the tables' folder {name}",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("empty"), treasury_calendar=[], ledger_accounts=[]
    )
