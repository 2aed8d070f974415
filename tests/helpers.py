"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["station_readings", "feed_documents", "station_catalog", "snapshot_files"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    a = sorted((tuple(norm(v) for v in r) for r in actual), key=_key)
    b = sorted((tuple(norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"{x} vs {y}"
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                if not math.isclose(p, q, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} vs {y}"
            elif p != q:
                return False, f"{x} vs {y}"
    return True, ""


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
