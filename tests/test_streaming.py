"""Streaming queries over several micro-batches, with a stop and restart between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.operators.clean import bronze_to_silver
from meteolake.operators.rollup import daily_rollup
from meteolake.plans import jobs
from meteolake.streaming.rollup import LATE_SCHEMA, start_late_reading_report, start_stream_rollup, stored_months
from tests.compare import same_rows
from tests.conftest import data_dir

BRONZE_DDL = ("read_seq long, data string, hora_utc string, "
              + ", ".join(f"{m} string" for m in P.MEASURES)
              + ", municipio string, source_file string, partition_year int")


def bronze_row(seq, day, hour, precip, file="OBS_NE_PB_A1_X.CSV", year=2024):
    values = {m: None for m in P.MEASURES}
    values[P.PRECIPITATION] = precip
    return (seq, day, hour, *values.values(), "X", file, year)


def run(start):
    q = start()
    q.awaitTermination()
    assert q.exception() is None


def test_late_reading_report_matches_batch_definition(spark, tmp_root):
    rows = [bronze_row(1, "2024/01/03", "0000 UTC", "1"), bronze_row(2, "2024/01/01", "2300 UTC", "1"),
            bronze_row(3, "2024/01/01", "2200 UTC", "1"), bronze_row(4, "2024/01/04", "0000 UTC", "1"),
            bronze_row(5, "bad", "0000 UTC", "1"), bronze_row(6, "2024/01/02", "0000 UTC", "1"),
            bronze_row(7, "2024/01/01", "0000 UTC", "1", file="OBS_NE_PB_A2_Y.CSV")]
    src = f"{tmp_root}/in"
    for i, part in enumerate([rows[:3], rows[3:]]):
        spark.createDataFrame(part, BRONZE_DDL).coalesce(1).write.parquet(f"{src}/b{i}")
    schema = spark.createDataFrame([], BRONZE_DDL).schema
    stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(src))
    run(lambda: start_late_reading_report(stream, f"{tmp_root}/out", f"{tmp_root}/cp",
                                          available_now=True))
    got = sorted(tuple(r) for r in spark.read.schema(LATE_SCHEMA).parquet(f"{tmp_root}/out").collect())
    assert [(r[0], r[4]) for r in got] == [(2, 25), (3, 26), (6, 48)]


def test_stream_rollup_updates_days_as_hours_arrive(spark, tmp_root):
    silver = spark.read.parquet(f"{data_dir('sf0.001')}/silver_hourly.parquet")
    src = f"{tmp_root}/in"
    # Split by a hash so most days get hours from both batches.
    silver.where(F.hash("source_file", "timestamp_local") % 2 == 0).write.parquet(f"{src}/b0")
    silver.where(F.hash("source_file", "timestamp_local") % 2 != 0).write.parquet(f"{src}/b1")
    stream = (spark.readStream.schema(silver.schema).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(src))
    gold_path, cp = f"{tmp_root}/gold", f"{tmp_root}/cp"
    run(lambda: start_stream_rollup(stream, gold_path, cp, available_now=True))
    run(lambda: start_stream_rollup(stream, gold_path, cp, available_now=True))
    got = [tuple(r) for r in jobs.read_gold(spark, gold_path).collect()]
    expected = [tuple(r) for r in daily_rollup(silver).collect()]
    ok, why = same_rows(got, expected)
    assert ok, why


def test_merge_reads_only_months_with_changed_days(spark, tmp_root):
    path = f"{tmp_root}/gold"
    jobs.silver_to_gold_job(spark.read.parquet(data_dir("sf0.01") + "/silver_hourly.parquet"), path)
    mart = jobs.read_gold(spark, path)
    month = mart.select("ano", "mes").first()
    changed = mart.where((F.col("ano") == month["ano"]) & (F.col("mes") == month["mes"]))
    read = stored_months(spark, path, changed)
    assert 0 < read.count() == changed.count() < mart.count()
    filters = read._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "ano" in filters and "mes" in filters


def two_file_table(spark, root):
    """bronze_hourly in two files, of which the one written first holds the rows read last."""
    for rows in ([bronze_row(3, "2024/01/01", "0100 UTC", "3"), bronze_row(4, "2024/01/05", "0000 UTC", "4")],
                 [bronze_row(1, "2024/01/01", "0100 UTC", "1"), bronze_row(2, "2024/01/03", "0000 UTC", "2")]):
        spark.createDataFrame(rows, BRONZE_DDL).coalesce(1).write.mode("append").parquet(f"{root}/bronze_hourly.parquet")
