"""Shared fixtures: one local Spark session and the landed test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
folders; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tablegraph.session import local_session
from tablegraph.tables import SCHEMAS, table_path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # a fresh private folder for written results of this test run
    s = local_session(cores=4, shuffle_partitions=8, app="tablegraph-tests",
                      checkpoint_dir=tempfile.mkdtemp(prefix="tablegraph-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def rows_of(df, columns=None):
    """Sorted list of tuples of a Spark DataFrame (optionally some columns)."""
    if columns is not None:
        df = df.select(*columns)
    return sorted((tuple(r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)
