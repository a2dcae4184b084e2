"""Shared fixtures: one local session and the test-table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from streamtally.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="streamtally-test-")


def duck(data_dir: str, tables=("sentence_feed", "follow_edges", "url_tweeters", "rpc_requests", "unfollow_edges")):
    """A DuckDB connection with each table as a view of the same name."""
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def same_rows(expected, got) -> bool:
    """Multiset equality of two row lists."""
    norm = lambda rows: sorted((tuple(r) for r in rows), key=repr)
    return norm(expected) == norm(got)
