"""Helpers comparing a job's DataFrame with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

from gridiron.sources.tables import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.001"))))
    if isinstance(v, float):
        return ("d", str(decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.001"))))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v).quantize(decimal.Decimal("0.001"))))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return ("t", v.isoformat())
    return ("s", v)


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
