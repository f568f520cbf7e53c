"""Every job that has a SQL statement of its result agrees with it.

The statements run in DuckDB over the same Parquet tables, registered as
views under their names; doubles are compared to 1e-6.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tallybayes.plans.catalog import job
from tallybayes.plans.statements import statements


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _connect(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_agree_with_statements(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    con = _connect(tables)
    failures = []
    for name, sql in statements().items():
        expected = con.execute(sql).fetchall()
        cols = [c[0] for c in con.description]
        got = job(name)(spark, tables).select(*cols).collect()
        if _rows(expected) != _rows(got):
            failures.append(f"{name}: {len(expected)} expected rows, {len(got)} rows")
    assert not failures, failures
