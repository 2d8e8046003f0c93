"""Silence alerts do not depend on how the stream is cut, and readings get the entry of their time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from meteolake.plans import reports
from meteolake.streaming.silence import silence_alerts, start_silence_alerts
from tests.conftest import data_dir

DAY = dt.timedelta(hours=24)


def expected_alerts(readings):
    end = max(t for _, t in readings)
    stations = {}
    for code, when in sorted(set(readings), key=lambda r: r[1]):
        stations.setdefault(code, []).append(when)
    return {(code, a, a + DAY) for code, times in stations.items() for a, b in zip(times, [*times[1:], None], strict=True)
            if (b > a + DAY if b else end >= a + DAY)}


@pytest.mark.parametrize("seed", range(3))
def test_alerts_for_any_cut_of_the_stream(spark, tmp_root, seed):
    rng = random.Random(seed)
    hours = [dt.datetime(2024, 2, 27) + dt.timedelta(hours=h) for h in range(0, 132, 12)]
    readings = [(s, h) for h in hours for s in "ABCD" if rng.random() < 0.4]
    readings += [("A", hours[0]), ("B", hours[-1])] if seed else [("A", hours[0]), ("A", hours[2]), ("B", hours[2])]
    readings.sort(key=lambda r: r[1])
    schema = "source_file string, timestamp_local timestamp_ntz"
    cuts = [0, *sorted(rng.sample(range(1, len(readings)), 3)), len(readings)]
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        rows = [(f"OBS_NE_PB_{s}_X.CSV", t) for s, t in readings[a:b]] + [("other.csv", hours[-1] + 9 * DAY)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_root}/in/{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{tmp_root}/in")
        start_silence_alerts(stream, f"{tmp_root}/out", available_now=True).awaitTermination()
        alerts = [tuple(r) for r in silence_alerts(spark, f"{tmp_root}/out").collect()]
        assert len(alerts) == len(set(alerts))
    assert set(alerts) == expected_alerts(readings)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_readings_have_the_entry_of_their_time(spark, name):
    folder = data_dir(name)
    got = reports.readings_with_valid_entry(spark, folder).select("source_file", "timestamp_local", "station_code", F.unix_micros("updated_at"), "status").collect()
    entries = {}
    for e in reports.catalog_history(spark, folder).select("station_code", F.unix_micros("updated_at").alias("at"), "status").collect():
        entries.setdefault(e.station_code, []).append((e["at"], e.status))
    assert len(got) == spark.read.parquet(f"{folder}/silver_hourly.parquet").count()
    epoch = dt.datetime(1970, 1, 1)
    for _, when, code, at, status in got:
        micros = (when + dt.timedelta(hours=3) - epoch) // dt.timedelta(microseconds=1)
        assert (at, status) == max((e for e in entries.get(code, []) if e[0] <= micros), default=(None, None))
    assert any(at for *_, at, _ in got) and any(at is None for *_, at, _ in got)
