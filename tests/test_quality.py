"""Corrected series and quality control against plain Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.operators import clean, quality
from meteolake.plans import reports
from tests.conftest import data_dir

HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_failed_checks_equal_plain_rules(spark, name):
    folder = data_dir(name)
    readings = [r.asDict() for r in clean.bronze_to_silver(reports._bronze(spark, folder)).collect()]
    good = {(r["source_file"], r["timestamp_local"]): {m: None if r[m] == -9999 else r[m] for m in P.MEASURES} for r in readings}
    expected = {(*k, m, "sentinel", -9999.0) for r in readings for k in [(r["source_file"], r["timestamp_local"])] for m in P.MEASURES if r[m] == -9999}
    differ = lambda a, b: a is not None and b is not None
    for (file, when), r in good.items():
        fail = lambda variable, check: expected.add((file, when, variable, check, r[variable]))
        for m, (low, high) in quality.BOUNDS.items():
            if (differ(r[m], r[low]) and r[m] < r[low]) or (differ(r[m], r[high]) and r[m] > r[high]):
                fail(m, "range")
        t = r[P.AIR_TEMPERATURE]
        if differ(r[quality.DEW_POINT], t) and r[quality.DEW_POINT] > t:
            fail(quality.DEW_POINT, "dew_point")
        if differ(r[quality.GUST], r[P.WIND_SPEED]) and r[quality.GUST] < r[P.WIND_SPEED]:
            fail(quality.GUST, "gust")
        before = good.get((file, when - HOUR), {}).get(P.AIR_TEMPERATURE)
        if differ(t, before) and abs(Decimal(str(t)) - Decimal(str(before))) > 10:
            fail(P.AIR_TEMPERATURE, "step")
        for m in (P.AIR_TEMPERATURE, quality.PRESSURE):
            run = 1
            for step in (HOUR, -HOUR):
                at = when + step
                while r[m] is not None and good.get((file, at), {}).get(m) == r[m]:
                    run, at = run + 1, at + step
            if run >= 6:
                fail(m, "frozen")
    assert {tuple(r) for r in reports.hourly_quality_control(spark, folder).collect()} == expected and expected


def test_a_sensor_that_stands_still_over_the_turn_of_a_part(spark):
    start = dt.datetime(1970, 1, 1) + dt.timedelta(days=30 * 700, hours=-3)
    rows = [("f", start + h * HOUR, 20.0 if h < 6 else 31.5 + h) for h in range(9)]
    silver = spark.createDataFrame(rows, f"source_file string, timestamp_local timestamp_ntz, {P.AIR_TEMPERATURE} double")
    checked = quality.with_failed_checks(silver.withColumns({m: F.lit(None).cast("double") for m in P.MEASURES if m != P.AIR_TEMPERATURE}))
    got = [[f["check"] for f in r.failures] for r in checked.orderBy("timestamp_local").collect()]
    assert got == [["frozen"]] * 6 + [["step"], [], []]
    assert [r[P.AIR_TEMPERATURE] for r in quality.without_failed_values(checked).orderBy("timestamp_local").collect()] == [None] * 7 + [38.5, 39.5]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_corrected_series_takes_the_last_value_of_each_measure(spark, name):
    raw = reports._with_late_rows(spark, data_dir(name))
    typed = clean.typed_readings(raw, keep=reports.DELIVERY_ORDER).where("timestamp_utc is not null").orderBy(*reports.DELIVERY_ORDER).collect()
    series = {}
    for r in typed:
        parts = r["source_file"].split("OBS_NE_PB_")
        if len(parts) > 1 and "_" in parts[1]:
            values = series.setdefault((parts[1].split("_")[0], r["timestamp_utc"] - 3 * HOUR), {m: [] for m in P.MEASURES})
            for m in P.MEASURES:
                if r[m] is not None and r[m] != -9999:
                    values[m].append(r[m])
    expected = {(*k, *[v[m][-1] if v[m] else None for m in P.MEASURES], sum(len(set(x)) > 1 for x in v.values())) for k, v in series.items() if any(v.values())}
    got = reports.corrected_hourly_readings(spark, data_dir(name))
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    again = quality.corrected_hourly_readings(raw.unionByName(raw.where("_delivery = 1").withColumn("_delivery", F.lit(2))), reports.DELIVERY_ORDER)
    assert again.drop("revised_measures").exceptAll(got.drop("revised_measures")).isEmpty()
