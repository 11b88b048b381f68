"""Shared fixtures: one local Spark session, the test tables, a DuckDB runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerflow.session import build_session

TABLE_NAMES = ["payment_requests", "ledger_postings", "batch_commits", "raw_messages", "dogs",
               "account_holders", "balance_lookups", "balance_changelog"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerflow-tests-")
    session = build_session("local[4]", "ledgerflow-tests", shuffle_partitions=8)
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    elif session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.conf.set("spark.ledgerflow.workRoot", f"{scratch}/work")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"
