"""Shared fixtures: one local Spark session and the folder of stored test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable; it has no default.
"""

from __future__ import annotations

import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from ridelake.session import build_session

AUDIT_COLUMNS = {"dbt_loaded_at", "dbt_processed_at", "dbt_gold_at", "dbt_aggregated_at"}


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", "ridelake-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def duck(sql: str, folder: str, models: str | None = None):
    """Run reference SQL with DuckDB over the stored tables of ``folder`` and of ``models``.

    Returns (column names, rows) with Python values, keeping NULL and NaN apart.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for held in [folder] + ([models] if models else []):
        for name in sorted(f[:-8] for f in os.listdir(held) if f.endswith(".parquet")):
            files = f"{held}/{name}.parquet" + ("/*.parquet" if os.path.isdir(f"{held}/{name}.parquet") else "")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None) if v.tzinfo else v
    return v


def rows_of(rows, idx) -> list[tuple]:
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, expected, ignore=AUDIT_COLUMNS):
    """Spark result and reference rows agree as multisets, audit times aside."""
    want_cols, want_rows = expected
    cols = [c for c in spark_df.columns if c not in ignore]
    assert [c for c in want_cols if c not in ignore] == cols
    got = rows_of(spark_df.collect(), [spark_df.columns.index(c) for c in cols])
    want = rows_of(want_rows, [want_cols.index(c) for c in cols])
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
