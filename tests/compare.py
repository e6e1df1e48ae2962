"""Compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["raw_weather", "responses", "locations", "weather_codes", "code_snapshots"]


def duckdb_result(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=columns, dtype=object)


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return ("f", v)
    try:
        if pd.isna(v):
            return ("~null",)
    except (TypeError, ValueError):
        pass
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, datetime.datetime):
        return ("s", v.isoformat(sep=" "))
    return ("s", str(v))


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def _sort_key(x):
    if x[0] == "f":
        return (x[0], f"{x[1]:.9g}")
    return (x[0], str(x[-1]))


def _close(a, b, rel: float) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= max(rel * max(abs(x), abs(y)), 1e-9)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    columns = list(expected.columns)
    assert list(actual.columns) == columns, (list(actual.columns), columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _rows(actual, columns), _rows(expected, columns)
    for i, (ra, re) in enumerate(zip(a, e)):
        if not all(_close(x, y, rel) for x, y in zip(ra, re)):
            raise AssertionError(f"row {i} differs:\n spark  {ra}\n duckdb {re}")


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)
