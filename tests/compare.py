"""Compare a Spark result with a DuckDB statement over the same landed tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

LANDED = ("failure_log", "sensor_map_files", "equipment_files", "equipment_delivery_files")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        if os.path.exists(os.path.join(folder, f"{name}.parquet")):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((1, float(f"{v:.4g}"), ""))
        elif v is None:
            key.append((0, 0.0, ""))
        else:
            key.append((2, 0.0, repr(v)))
    return tuple(key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _normalized(rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same(df: DataFrame, folder: str, sql: str, ordered: bool = False) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(folder, sql)
    assert s_names == d_names, (s_names, d_names)
    left, right = _normalized(s_rows), _normalized(d_rows)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from DuckDB"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
