"""Compare a Spark result with an independent DuckDB query over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from testdata import TABLES, data_dir


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder_name: str, ordered_by: str | None = None):
    folder = data_dir(folder_name)
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_norm = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d_norm = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_s = s_norm - d_norm
    only_d = d_norm - s_norm
    assert not only_s and not only_d, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
        f"only in spark: {list(only_s.items())[:5]}; only in duckdb: {list(only_d.items())[:5]}"
    )
    if ordered_by is not None:
        i = s_cols.index(ordered_by)
        values = [r[i] for r in s_rows]
        assert values == sorted(values, reverse=True), ordered_by
