"""Shared pytest fixtures for the Spark session and input datasets."""

from __future__ import annotations

import os

import pytest

from marketframe.operators import partitioning
from marketframe.session import build_session
from marketframe.sources.tables import SCHEMAS
from tests.awkward_tables import make_edge_case_tables
from tests.building import write_table


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        4,
        {
            "spark.sql.warehouse.dir": warehouse_dir,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in make_edge_case_tables().items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a data directory where all tables are empty except listings, portfolios and scenarios."""
    data_dir = tmp_path_factory.mktemp("empty")
    populated_tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name in ("listings", "portfolios", "scenarios")
    }
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, populated_tables.get(name, []))
    return str(data_dir)


@pytest.fixture
def everything_hot(monkeypatch):
    """Treat every key as a hot key so that small tables exercise the skew-handling plans."""
    monkeypatch.setattr(partitioning, "HOT_PART_OF_TASK", 0)
    monkeypatch.setattr(partitioning, "NEGLIGIBLE_ROWS", 2)
