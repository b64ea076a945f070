"""Compare a Spark DataFrame with the rows of a DuckDB query as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("daily_production", "field_readings", "field_volumes", "oil_fields")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(df, digits: int):
    return sorted((tuple(norm(v, digits) for v in r) for r in df.collect()), key=repr)


def _close(a, b, rel_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=rel_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel_tol) for x, y in zip(a, b))
    return a == b


def compare_close(df, data_dir: str, sql: str, rel_tol: float = 1e-9) -> list[str]:
    """Like :func:`compare`, but floats only need to agree within ``rel_tol``.

    Rows are aligned by a coarse key (floats at 6 significant digits), then
    compared value by value.
    """
    cols, expected = duck(data_dir, sql)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns {df.columns} != {cols}")
    got = sorted((tuple(norm(v, 17) for v in r) for r in df.collect()), key=lambda r: repr(tuple(norm(v, 6) for v in r)))
    want = sorted((tuple(norm(v, 17) for v in r) for r in expected), key=lambda r: repr(tuple(norm(v, 6) for v in r)))
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel_tol)]
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. {bad[:2]}")
    return problems


def compare(df, data_dir: str, sql: str, digits: int = 12) -> list[str]:
    """Differences between the job's rows and the SQL's; empty when equal."""
    cols, expected = duck(data_dir, sql)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns {df.columns} != {cols}")
    got = rows_of(df, digits)
    want = sorted((tuple(norm(v, digits) for v in r) for r in expected), key=repr)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra, missing = g - w, w - g
    if extra or missing:
        problems.append(f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:2]}")
        problems.append(f"{sum(missing.values())} missing rows, e.g. {list(missing)[:2]}")
    return problems
