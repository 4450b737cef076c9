"""Compare a Spark DataFrame with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["locations", "sensors", "measurements", "location_docs", "sensor_docs", "measurement_pages"]


class Result:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duck(landing_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(landing_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("~v", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("~f", float(v))
    if isinstance(v, float):
        return ("~nan",) if math.isnan(v) else ("~f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("~t", v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return ("~v", v)


def _sort_key(row: tuple) -> str:
    parts = []
    for x in row:
        if x and x[0] == "~f":
            parts.append(("~f", f"{x[1]:.12g}"))
        else:
            parts.append((x[0], str(x[1:])))
    return repr(parts)


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "~f" and b[0] == "~f":
            x, y = a[1], b[1]
            return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return False


def assert_same(spark_df, expected: Result, rel: float = 1e-9) -> None:
    columns = list(spark_df.columns)
    assert expected.columns == columns, (expected.columns, columns)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected.rows), key=_sort_key)
    assert len(left) == len(right), (len(left), len(right))
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:2]}"
