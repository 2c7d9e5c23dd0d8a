"""Each query with a reference SQL file gives the same rows as that SQL run by DuckDB over
the same snapshot tables (as multisets; floats to a relative 1e-9)."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from registrylake.plans import documents, models, publish, registry
from registrylake.schemas import RAW_TABLES

SQL_DIR = Path(__file__).resolve().parent.parent / "registrylake" / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))
TABLES = RAW_TABLES + ["doc_hashes", "portal_pages"]


def job(name):
    for module in (models, documents, publish, registry):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, float)):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_reference_sql(spark, sql_file, sf):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    cols, expected = duck(sf_dir, sql_file.read_text())
    df = job(sql_file.stem)(spark, sf_dir)
    assert df.columns == cols
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(expected)
    got.sort(key=key)
    expected.sort(key=key)
    for g, e in zip(got, expected):
        assert all(same(x, y) for x, y in zip(g, e)), (g, e)
