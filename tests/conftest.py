"""Shared fixtures: one local Spark session, the landed test tables, and a DuckDB view of them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from adtally.session import build_session

LANDED = ["report_responses", "stat_records", "impression_shards", "user_shards", "load_ledger", "app_registry"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="adtally-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="adtally-tests-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def folder_medium() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def folder_odd() -> str:
    """Small copies of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_root()}/odd"


def duck_for(folder: str):
    con = duckdb.connect()
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_small(folder_small):
    return duck_for(folder_small)


@pytest.fixture(scope="session")
def duck_medium(folder_medium):
    return duck_for(folder_medium)


@pytest.fixture(scope="session")
def duck_odd(folder_odd):
    return duck_for(folder_odd)
