"""Helpers comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(tables: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows, cols):
    out = Counter()
    for r in rows:
        if hasattr(r, "asDict"):
            d = r.asDict()
            out[tuple(_norm(d[c]) for c in cols)] += 1
        else:
            out[tuple(_norm(x) for x in r)] += 1
    return out


def assert_same(df, tables: str, sql: str, cols=None):
    dcols, drows = duckdb_rows(tables, sql)
    cols = cols or df.columns
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    got = as_bag(df.collect(), cols)
    want = as_bag(drows, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())}: {list(missing)[:3]}; extra {sum(extra.values())}: {list(extra)[:3]}"
    )
    return sum(want.values())
