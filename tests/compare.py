"""Order-blind comparison of a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from partmart.sources.tables import SCHEMAS, table_path


def duck_query(root: str, sql: str):
    """Run ``sql`` in DuckDB with every input table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (repr(round(x, 6)) if isinstance(x, float) else repr(x)))
                 for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, duck_cols, duck_rows, rel: float = 1e-6, abs_tol: float = 1e-6):
    """Same columns, same number of rows and the same multiset of rows within a tolerance."""
    assert list(spark_df.columns) == list(duck_cols), (spark_df.columns, duck_cols)
    got = sorted(spark_rows(spark_df), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel, abs_tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
