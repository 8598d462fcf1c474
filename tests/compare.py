"""Order-insensitive comparison of a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from orderscope.sources.tables import TABLE_NAMES, table_path


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, data_dir: str, sql: str, limit: int = 5):
    """Return None when equal as multisets, else a short description of the difference."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(data_dir, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark={scols} duckdb={dcols}"
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"rows spark={len(srows)} duckdb={len(drows)}; only in spark: {only_s}; "
            f"only in duckdb: {only_d}")
