"""Row comparison helpers: bag equality with float tolerance and UTC-normalised timestamps."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

INPUT_TABLES = ("economies", "series_catalog", "deliveries", "series_wide", "series_revisions")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if v is None:
        return ("0",)
    return ("s", v)


def _sort_key(row):
    return (repr(tuple((t[0], float(f"{t[1]:.4g}")) if t[0] == "f" else t for t in row)), repr(row))


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(x, y) -> bool:
    if x[0] == "f" and y[0] == "f":
        return math.isclose(x[1], y[1], rel_tol=1e-7, abs_tol=1e-9)
    return x == y


def assert_same_bag(actual_rows, expected_rows, label: str = "") -> None:
    a, e = normalise(actual_rows), normalise(expected_rows)
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q) for p, q in zip(x, y))]
    if len(a) != len(e) or bad:
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected; first differences: {bad[:5]}")
