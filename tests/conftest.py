import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from sluiceway import build_session
from tests.awkward import write_edge_case_tables
from tests.support import Tables, write_tables


def sample_tables(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / name)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="the data for the queries: awkward[-SEED], empty, or a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables") or ["awkward"]
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    kind, _, seed = request.param.partition("-")
    if kind == "awkward":
        return write_edge_case_tables(tmp_path_factory.mktemp(kind), int(seed or 1))
    if kind == "empty":
        return write_tables(tmp_path_factory.mktemp(kind))
    return sample_tables(request.param)


@pytest.fixture(scope="session")
def realistic():
    """Return tables with realistic distributions, for queries that train on the data."""
    return sample_tables("sf0.01")


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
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
