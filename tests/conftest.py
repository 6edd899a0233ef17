"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the data sets (sf0.001, sf0.01, sf0.1 and the small
``odd`` copy with NULLs and repeated rows) comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("accounts", "subscriptions", "churn_events", "feature_usage", "support_tickets")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("churnlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.local.dir", str(scratch / "local"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session


def duckdb_rows(folder: str, sql: str):
    """Run ``sql`` in DuckDB with the five tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("n", float(v))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _key(row):
    out = []
    for v in row:
        kind, val = _norm(v)
        out.append((kind, round(val, 6) if kind == "n" else val))
    return tuple((k, str(x)) for k, x in out)


def _close(a, b) -> bool:
    ka, va = _norm(a)
    kb, vb = _norm(b)
    if ka != kb:
        return False
    if ka == "n":
        return math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9)
    return va == vb


def assert_same_rows(got_cols, got_rows, want_cols, want_rows):
    """Multiset equality of two row lists, floats compared closely."""
    assert list(got_cols) == list(want_cols)
    g = sorted((tuple(r) for r in got_rows), key=_key)
    w = sorted((tuple(r) for r in want_rows), key=_key)
    assert len(g) == len(w), f"{len(g)} rows against {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        assert all(_close(a, b) for a, b in zip(x, y)), f"row {i}: {x} != {y}"
