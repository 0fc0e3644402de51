"""Row-set comparison with a tolerance for floating-point summation order."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("sensor_readings", "sensor_feed", "text_lines"):
        path = f"{tables_dir}/{name}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            out.append((1, round(n[1], 6)))
        elif n[0] == "nan":
            out.append((2, 0))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((3, repr(n)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        if isinstance(b, float) and math.isnan(b):
            return False
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        if not (len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))):
            raise AssertionError(f"{label}: row {i} differs: {a!r} != {b!r}")


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
