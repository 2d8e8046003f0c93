"""Approximate and sampled queries within their stated tolerances."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.functions.parsing import station_code, station_key
from meteolake.operators import approx
from tests.conftest import data_dir


def silver(spark, name="sf0.01"):
    return spark.read.parquet(f"{data_dir(name)}/silver_hourly.parquet")


def test_quantiles_within_rank_tolerance(spark):
    s = silver(spark)
    got = {(r["municipio"], r["month"]): r for r in approx.approx_temperature_quantiles(s).collect()}
    values = {}
    for r in s.select(station_key("municipio").alias("k"), F.month("timestamp_local").alias("m"),
                      P.AIR_TEMPERATURE).collect():
        if r[2] is not None:
            values.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[key][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_daily_station_count_exact_when_small(spark):
    s = silver(spark)
    got = {r["data_local"]: r["stations"] for r in approx.approx_daily_station_count(s).collect()}
    exact = (s.select(F.to_date("timestamp_local").alias("d"),
                      station_code("source_file").alias("c"))
             .where("c IS NOT NULL").groupBy("d").agg(F.count_distinct("c").alias("n")).collect())
    assert {r["d"]: r["n"] for r in exact} == got


def test_sample_is_repeatable_and_proportional(spark):
    s = silver(spark, "sf0.1")
    a = approx.stratified_reading_sample(s)
    b = approx.stratified_reading_sample(s.repartition(13))
    def keys(df):
        return sorted((r["source_file"], r["timestamp_local"]) for r in df.collect())

    assert keys(a) == keys(b)
    assert a.columns == [f.name for f in P.SILVER_SCHEMA.fields]
    total = s.groupBy(station_key("municipio").alias("k")).count().collect()
    kept = {r["k"]: r["count"] for r in a.groupBy(station_key("municipio").alias("k")).count().collect()}
    for r in total:
        n, k = r["count"], kept.get(r["k"], 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert a.count() == a.dropDuplicates(["source_file", "timestamp_local"]).count()
