"""Run DuckDB SQL over a folder of Parquet tables and compare results with Spark's, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, json_cols: bool = False):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, str) and json_cols:
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def normalized(rows, json_cols=()):
    out = []
    for r in rows:
        vals = list(r)
        out.append(tuple(_norm(v, i in json_cols) for i, v in enumerate(vals)))
    return Counter(out)


def assert_same(spark_df, sql: str, tables_dir: str, json_cols: tuple[str, ...] = ()):
    """Same columns, and the same multiset of rows (floats to 9 significant digits)."""
    cols, expected = duck_rows(sql, tables_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    idx = tuple(i for i, c in enumerate(cols) if c in json_cols)
    got = normalized(spark_df.collect(), idx)
    want = normalized(expected, idx)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
