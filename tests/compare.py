"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from stratum.feeds import FEEDS


def register_raw(con: duckdb.DuckDBPyConnection, root: str) -> None:
    for name in FEEDS:
        con.execute(f"CREATE OR REPLACE VIEW raw_{name} AS SELECT * FROM read_parquet('{root}/raw_{name}.parquet')")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duckdb(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(spark_rows: Counter, ref_rows: Counter, limit: int = 5):
    only_spark = list((spark_rows - ref_rows).elements())[:limit]
    only_ref = list((ref_rows - spark_rows).elements())[:limit]
    return only_spark, only_ref
