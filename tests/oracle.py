"""Run reference SQL in DuckDB over a folder of Parquet tables and compare bags of rows."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter
from pathlib import Path

import duckdb


def duckdb_rows(tables: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(tables.glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_bag(spark_result, sql_result, what: str = "") -> None:
    s_names, s_rows = spark_result
    d_names, d_rows = sql_result
    assert s_names == d_names, f"{what}: columns {s_names} != {d_names}"
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs != cd:
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        raise AssertionError(f"{what}: {len(s_rows)} vs {len(d_rows)} rows; only in Spark {only_s}; only in SQL {only_d}")
