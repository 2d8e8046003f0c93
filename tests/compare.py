"""Order-insensitive comparison of a Spark result with a DuckDB reference answer."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["bronze_hourly", "silver_hourly", "station_catalog", "events", "landing_archives"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """True when both bags of rows are equal, floats within a relative tolerance."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    na = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for x, y in zip(na, nb):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{x} vs {y}"
            elif u != v:
                return False, f"{x} vs {y}"
    return True, ""
