"""Level shifts, trends and rare rainfall of stations against plain Python on made-up records."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics

import numpy as np
import pytest

from meteolake import profile as P
from meteolake.operators import longterm
from meteolake.plans import reports
from tests.conftest import data_dir

DDL = f"source_file string, timestamp_local timestamp_ntz, {P.AIR_TEMPERATURE} double, {P.PRECIPITATION} double"


@pytest.mark.parametrize("seed", range(4))
def test_periods_equal_a_search_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.normal(level, 1, rng.integers(1, 5)) for level in rng.integers(0, 4, 3)]).round(1)[:11]
    cost = lambda cuts: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise([0, *cuts, len(values)])) + 3 * len(cuts)
    every = [c for k in range(len(values)) for c in itertools.combinations(range(1, len(values)), k)]
    assert longterm.even_periods(values, 3) == [0, *min(every, key=lambda c: (round(cost(c), 9), len(c)))]
    assert longterm.even_periods(np.zeros(5), 0) == [0] and longterm.even_periods(np.zeros(1)) == [0]


def test_a_moved_station_has_two_periods(spark):
    rng = random.Random(2)
    first = dt.datetime(2022, 1, 1)
    rows = []
    for station, jump in (("A1", 2.5), ("B2", 0.0)):
        for day in range(700):
            when = first + dt.timedelta(days=day)
            usual = 25 + 4 * math.cos(2 * math.pi * when.month / 12) + rng.gauss(0, 0.8)
            if day % 50:
                rows += [(f"OBS_NE_PB_{station}_X.CSV", when + dt.timedelta(hours=h), usual + h + (jump if day >= 400 else 0), None) for h in (0, 1)]
    periods = longterm.temperature_break_points(spark.createDataFrame([*rows, ("no code", first, 1.0, None)], DDL)).orderBy("station_code", "first_day").collect()
    assert [r.station_code for r in periods] == ["A1", "A1", "B2"]
    before, after, even = periods
    assert abs((after.first_day - first.date()).days - 400) <= 3 and before.last_day < after.first_day
    assert after.shift == pytest.approx(2.5, abs=0.8) and before.shift is None and even.shift is None
    assert before.days + after.days == even.days == 686


def test_trends_equal_plain_comparisons(spark):
    rng = random.Random(8)
    rows = []
    for year, month in itertools.product(range(2018, 2024), (1, 2, 3)):
        hours = 359 if (year, month) == (2020, 2) else 361
        level = round(20 + 0.3 * (year - 2018) + month + rng.choice([0, 0.3, -0.3]), 1)
        rows += [("OBS_NE_PB_A1_X.CSV", dt.datetime(year, month, 1) + dt.timedelta(hours=h), level, 0.5 if month == 1 else None) for h in range(hours)]
    rows += [("OBS_NE_PB_A1_Y.CSV", *r[1:]) for r in rows[:50]] + [("OBS_NE_PB_B2_X.CSV", *r[1:]) for r in rows[:361]]
    got = {r.variable: r for r in longterm.station_trends(spark.createDataFrame(rows, DDL)).collect()}
    months = {}
    for _, when, level, _ in rows:
        months.setdefault(when.month, {})[when.year] = level
    del months[2][2020]
    pairs = [(b - a, months[m][b] - months[m][a]) for m in months for a, b in itertools.combinations(sorted(months[m]), 2)]
    score = sum((d > 1e-6) - (d < -1e-6) for _, d in pairs)
    ties = [[sum(abs(v - w) < 1e-6 for w in of.values()) for v in of.values()] for of in months.values()]
    variance = sum(len(t) * (len(t) - 1) * (2 * len(t) + 5) / 18 - sum((n - 1) * (2 * n + 5) / 18 for n in t) for t in ties)
    assert (got["temperature"].pairs, got["temperature"].station_code) == (len(pairs), "A1")
    assert got["temperature"].slope_per_year == pytest.approx(statistics.median(d / y for y, d in pairs))
    assert got["temperature"].p_value == pytest.approx(2 * (1 - statistics.NormalDist().cdf((abs(score) - 1) / math.sqrt(variance))))
    assert (got["rain"].pairs, got["rain"].slope_per_year, got["rain"].p_value) == (15, 0, 1)


def test_return_levels_equal_a_plain_fit(spark):
    rng = random.Random(4)
    first = dt.datetime(2021, 1, 1)
    hours = {h: round(rng.expovariate(0.2), 1) if rng.random() < 0.6 and h % 150 < 30 else 0.0 for h in range(12_000)}
    rows = [("OBS_NE_PB_A1_X.CSV", first + dt.timedelta(hours=h), None, r) for h, r in hours.items()]
    rows += [("OBS_NE_PB_B2_X.CSV", *r[1:]) for r in rows[:8000]] + [("OBS_NE_PB_C3_X.CSV", *r[1:3], 0.0) for r in rows[:9000]]
    got = {(r.duration_hours, r.return_years): r for r in longterm.rainfall_return_levels(spark.createDataFrame(rows, DDL)).collect()}
    events, last = [], -99
    for h, rain in hours.items():
        if rain > 0:
            if h - last > 6:
                events.append({})
            events[-1][h] = rain
            last = h
    years = len(hours) / 8766
    m = int(10 * years)
    for d in (1, 6, 24):
        depths = sorted((max(sum(e.get(h - i, 0) for i in range(d)) for h in e) for e in events), reverse=True)
        excess = [x - depths[m] for x in depths[:m]]
        l1, l2 = statistics.mean(excess), statistics.mean(abs(a - b) for a, b in itertools.combinations(excess, 2)) / 2
        k = l1 / l2 - 2
        for t in (2, 10, 50):
            assert got[d, t].depth_mm == pytest.approx(depths[m] + (1 + k) * l1 * (1 - (m * t / years) ** -k) / k)
            assert got[d, t].observed_years == pytest.approx(years)
    assert len(got) == 9 and {r.station_code for r in got.values()} == {"A1"}


@pytest.mark.parametrize("query", [reports.temperature_break_points, reports.station_trends, reports.rainfall_return_levels])
def test_reports_run_on_odd_rows(spark, query):
    assert query(spark, data_dir("odd")).count() >= 0
