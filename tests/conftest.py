"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from districtlens.session import build_session

TABLES = ("incidents", "districts", "assistance", "field_updates", "displacement", "resourcing_lines",
          "resourcing_extract", "opportunities", "contributions", "supply_routes", "partner_reports", "displacement_sites")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="districtlens-test-")
    session = build_session("local[4]", app="districtlens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": state, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(state, "rdd"))
    yield session


@pytest.fixture(scope="session")
def sample_root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sample_root):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sample_root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (2, str(v))
                 for v in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6):
    """Multiset equality of two row lists, with a tolerance on floating-point values."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            elif isinstance(ve, date) and not isinstance(ve, datetime) and isinstance(va, datetime):
                assert va.date() == ve, (ra, re_)
            else:
                assert va == ve, (ra, re_)
