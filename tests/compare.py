"""Helpers to compare a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("order_feed", "user_dim", "commodity_dim", "city_dim", "site_dim", "site_history",
          "app_log", "score_feed", "user_amount")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if v is None:
        return ("null",)
    return ("str", str(v))


def normalized(rows) -> list:
    return sorted([tuple(_norm(v) for v in r) for r in rows], key=repr)


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return (f"spark rows {len(a)} vs sql rows {len(b)}\n only spark: {only_a}\n"
            f" only sql: {only_b}")


def compare(df, con, sql: str) -> str:
    spark_rows = [tuple(r) for r in df.collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    if names != list(df.columns):
        return f"columns differ: spark {df.columns} sql {names}"
    return diff_rows(spark_rows, duck_rows)


def duck_views(views: dict[str, str]) -> duckdb.DuckDBPyConnection:
    """A connection with one view per ``name -> parquet path or glob``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in views.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
