"""Shared test fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from lotledger.session import build_session
from tests.support.compare import collect_normalized_rows
from tests.support.ledgers import make_edge_case_tables, make_small_tables, write_ledger
from tests.support.settings import CLUSTER_LIKE_SETTINGS, session_settings


def pytest_addoption(parser):
    parser.addoption(
        "--ledgers",
        default="messy,sf0.001",
        help="ledgers on which every job is compared with its SQL: messy, messy<seed>, empty or a TEST_DATA_DIR folder",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_option = f"-Dderby.system.home={tmp_path_factory.mktemp('database')}"
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Query planning dominates test time, so prefer fast JIT compilation over peak performance.
            "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m {derby_option}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_ledger(tmp_path_factory) -> str:
    return write_ledger(tmp_path_factory.mktemp("messy"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def small_ledger(tmp_path_factory) -> str:
    return write_ledger(tmp_path_factory.mktemp("small"), **make_small_tables())


@pytest.fixture
def make_ledger(tmp_path_factory):
    """Return a factory that writes the given tables to a new ledger directory, leaving the other tables empty."""
    return lambda **tables: write_ledger(tmp_path_factory.mktemp("ledger"), **tables)


@pytest.fixture
def worked(spark, make_ledger):
    """Return a function that runs a job on the given tables and collects its normalized rows.

    Auctions, client accounts, VAT rates and report routes default to those of the small ledger.
    """
    defaults = {
        name: make_small_tables()[name]
        for name in ("auctions", "client_accounts", "vat_rates", "report_routes")
    }
    return lambda job, **tables: collect_normalized_rows(
        job(spark, make_ledger(**defaults | tables))
    )


@pytest.fixture
def cluster_like(spark):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield
