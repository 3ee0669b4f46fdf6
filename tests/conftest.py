"""Shared fixtures: one local Spark session, DuckDB views of the landed tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from formcast.session import build_session
from formcast.sources.tables import SCHEMAS, table_location


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.* table sets")
    return root


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app_name="formcast-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        # Tests run on one machine, so a fresh local folder stands in for the
        # cluster's shared checkpoint folder.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="formcast-ckpt-"))
    yield session
    session.stop()


def duck_views(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_location(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_views(sf_dir)
    yield con
    con.close()
