"""Per-file time series on made-up hourly rows: gaps and interpolation, also across months."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from meteolake import profile as P
from meteolake.operators.hourly import hourly_gap_runs, short_gap_interpolation

DDL = f"source_file string, timestamp_local timestamp_ntz, {P.AIR_TEMPERATURE} double"


def series(seed: int):
    rng = random.Random(seed)
    rows = []
    for f in range(3):
        t = dt.datetime(2024, 1, 28, 0)
        for _ in range(rng.randint(150, 400)):
            t += dt.timedelta(hours=rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 30]))
            temp = None if rng.random() < 0.15 else round(rng.uniform(15, 35), 1)
            rows.append((f"OBS_NE_PB_S{f}_X.CSV", t, temp))
    return rows


def brute_gaps(rows):
    out = []
    by_file = {}
    for f, t, _ in rows:
        by_file.setdefault(f, set()).add(t)
    for f, ts in by_file.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            hours = (b - a).total_seconds() / 3600
            if hours > 1:
                out.append((f, a, b, int(hours) - 1 if hours == int(hours) else int(hours)))
    return sorted(out)


def brute_fill(rows, max_missing=3):
    out = []
    by_file = {}
    for f, t, v in rows:
        if v is not None:
            by_file.setdefault(f, {})[t] = v
    for f, pts in by_file.items():
        ts = sorted(pts)
        for a, b in zip(ts, ts[1:]):
            hours = int((b - a).total_seconds() // 3600)
            if 2 <= hours <= max_missing + 1:
                for k in range(1, hours):
                    out.append((f, a + dt.timedelta(hours=k),
                                round(pts[a] + (pts[b] - pts[a]) * k / hours, 9)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_gaps_and_interpolation_match_brute_force(spark, seed):
    rows = series(seed)
    df = spark.createDataFrame(rows, DDL)
    gaps = sorted(tuple(r) for r in hourly_gap_runs(df).collect())
    assert gaps == brute_gaps(rows)
    assert any(a.month != b.month for _, a, b, _ in gaps)
    filled = sorted((r[0], r[1], round(r[2], 9)) for r in short_gap_interpolation(df).collect())
    assert filled == brute_fill(rows)
