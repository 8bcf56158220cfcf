"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from florum.session import local_session

TABLES = ["taxa", "specimens", "field_samples", "upload_lines", "saved_predictions"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app_name="florum-tests")
    scratch = tempfile.mkdtemp(prefix="florum-tests-")
    session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table registered as a view under its name."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v) if v is not None else "") for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9) -> None:
    """Equal as multisets of rows, floats compared with a relative/absolute tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        for va, ve in zip(ra, re):
            _close(va, ve, tol, ra, re)


def _close(va, ve, tol, ra, re):
    if isinstance(va, float) and isinstance(ve, (float, int)) and not isinstance(ve, bool):
        assert math.isclose(va, float(ve), rel_tol=tol, abs_tol=tol), f"{ra} != {re}"
    elif isinstance(va, tuple) and isinstance(ve, tuple):
        assert len(va) == len(ve), f"{ra} != {re}"
        for x, y in zip(va, ve):
            _close(x, y, tol, ra, re)
    else:
        assert va == ve, f"{ra} != {re}"
