"""Layer writes: partial overwrites, reruns, empty runs, month rebuilds and the full chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.operators.clean import bronze_to_silver
from meteolake.operators.rollup import daily_rollup
from meteolake.plans import jobs, reports
from meteolake.sources.layers import read_layer, write_layer
from tests.compare import same_rows
from tests.conftest import data_dir
from tests.test_ingest import sample_landing


def test_partition_overwrite_semantics(spark, tmp_root):
    path = f"{tmp_root}/layer"
    ddl = "data string, temperatura double, partition_year int"
    schema = spark.createDataFrame([], ddl).schema
    write_layer(spark.createDataFrame([("2023-01-01", 1.0, 2023), ("2024-01-01", 2.0, 2024)], ddl),
                path, ["partition_year"])
    write_layer(spark.createDataFrame([("2024-06-01", 3.0, 2024)], ddl), path, ["partition_year"])
    write_layer(spark.createDataFrame([], ddl), path, ["partition_year"])
    got = sorted(tuple(r) for r in read_layer(spark, path, schema).collect())
    assert got == [("2023-01-01", 1.0, 2023), ("2024-06-01", 3.0, 2024)]
    assert read_layer(spark, f"{tmp_root}/missing", schema).count() == 0


def test_bronze_rerun_is_idempotent(spark, tmp_root):
    landing = sample_landing(spark)
    once, again = f"{tmp_root}/once", f"{tmp_root}/again"
    jobs.raw_to_bronze(landing, once, P.REPORT_YEARS)
    jobs.raw_to_bronze(landing, again, P.REPORT_YEARS)
    jobs.raw_to_bronze(landing, again, years=(2024, 2024))
    jobs.raw_to_bronze(landing, again, years=(1000, 1000))
    a = [tuple(r) for r in jobs.read_bronze(spark, once).collect()]
    b = [tuple(r) for r in jobs.read_bronze(spark, again).collect()]
    assert same_rows(a, b)[0] and len(a) == 8


def test_yearly_runs_keep_years_that_left_the_window(spark):
    folder = data_dir("sf0.001")
    landing = spark.read.parquet(f"{folder}/landing_archives.parquet")
    expected = jobs.archives_to_raw_rows(landing, (2019, 2024)).select(jobs.BRONZE_COLUMNS)
    got = reports.moving_window_ingest(spark, folder)
    assert {r[0] for r in got.select("partition_year").distinct().collect()} >= {2019, 2024}
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_cleaning_job_on_empty_input_writes_nothing(spark, tmp_root):
    bronze = spark.read.parquet(f"{data_dir('sf0.001')}/bronze_hourly.parquet").where("false")
    audit = jobs.bronze_to_silver_job(bronze, f"{tmp_root}/silver")
    assert audit == {"rows_in": 0, "dropped_bad_timestamp": 0, "dropped_no_measures": 0,
                     "dropped_duplicates": 0, "rows_out": 0}
    assert jobs.read_silver(spark, f"{tmp_root}/silver").count() == 0


def test_month_rebuild_reads_two_utc_months(spark, tmp_root):
    silver = spark.read.parquet(f"{data_dir('sf0.01')}/silver_hourly.parquet").select(
        *[f.name for f in P.SILVER_SCHEMA.fields])
    # Two made-up hours of local 30 June 2022: one stored under UTC June, one under UTC July.
    extra = spark.createDataFrame(
        [(dt.datetime(2022, 6, 30, 10), 2022, 6, 20.0), (dt.datetime(2022, 6, 30, 22), 2022, 7, 30.0)],
        "timestamp_local timestamp_ntz, partition_year int, partition_month int, t double")
    extra = extra.select(*[
        (F.col("t") if f.name == P.AIR_TEMPERATURE else
         F.lit("EDGE") if f.name == "municipio" else
         F.lit("OBS_NE_PB_E1_EDGE.CSV") if f.name == "source_file" else
         F.col(f.name) if f.name in extra.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in P.SILVER_SCHEMA.fields])
    silver_path, gold_path = f"{tmp_root}/silver", f"{tmp_root}/gold"
    write_layer(silver.unionByName(extra), silver_path, P.SILVER_PARTITIONS)
    jobs.silver_to_gold_job(jobs.read_silver(spark, silver_path), gold_path)
    full = [tuple(r) for r in jobs.read_gold(spark, gold_path).collect()]
    # Damage June 2022 in the mart, then rebuild it alone.
    june = jobs.read_gold(spark, gold_path).where("ano = 2022 AND mes = 6")
    write_layer(june.withColumn("temp_media_diaria_c", F.lit(None).cast("decimal(10,2)")),
                gold_path, P.GOLD_PARTITIONS)
    jobs.rebuild_gold_month(spark, silver_path, gold_path, 2022, 6)
    rebuilt = jobs.read_gold(spark, gold_path)
    assert same_rows(full, [tuple(r) for r in rebuilt.collect()])[0]
    edge = rebuilt.where("municipio = 'EDGE'").first()
    assert edge["data_local"] == dt.date(2022, 6, 30)
    assert float(edge["temp_media_diaria_c"]) == 25.0
    plan = jobs.read_silver(spark, silver_path).where(
        "partition_year = 2022 AND partition_month IN (6, 7)")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan


def test_raw_to_gold_equals_composition(spark, tmp_root):
    landing = sample_landing(spark)
    gold = [tuple(r) for r in jobs.raw_to_gold(spark, landing, f"{tmp_root}/chain", P.REPORT_YEARS).collect()]
    raw = jobs.archives_to_raw_rows(landing, P.REPORT_YEARS)
    direct = daily_rollup(bronze_to_silver(raw, order_cols=jobs.READ_ORDER))
    assert same_rows(gold, [tuple(r) for r in direct.collect()])[0]
    days = {r[0] for r in gold}
    assert dt.date(2022, 12, 31) in days or dt.date(2023, 1, 1) in days


def test_month_rebuild_clears_a_withdrawn_station(spark, tmp_root):
    silver = spark.read.parquet(f"{data_dir('sf0.01')}/silver_hourly.parquet")
    jobs.silver_to_gold_job(silver, f"{tmp_root}/gold")
    before = jobs.read_gold(spark, f"{tmp_root}/gold").collect()
    year, month, station = next((r["ano"], r["mes"], r["municipio"]) for r in before)
    left = silver.where(F.upper(F.translate("municipio", " ", "_")) != station)
    write_layer(left.select(*[f.name for f in P.SILVER_SCHEMA.fields]), f"{tmp_root}/silver", P.SILVER_PARTITIONS)
    jobs.rebuild_gold_month(spark, f"{tmp_root}/silver", f"{tmp_root}/gold", year, month)
    expected = [r for r in before if (r["ano"], r["mes"], r["municipio"]) != (year, month, station)]
    assert len(expected) < len(before)
    assert sorted(jobs.read_gold(spark, f"{tmp_root}/gold").collect()) == sorted(expected)


def test_small_partitions_are_written_by_several_tasks(spark, tmp_root):
    rows = spark.range(64).select("id", (F.col("id") % 32).alias("station"))
    write_layer(rows, f"{tmp_root}/layer", ["station"], small_partitions=True)
    stored = spark.read.parquet(f"{tmp_root}/layer")
    files = [r[0] for r in stored.select(F.input_file_name()).distinct().collect()]
    assert stored.count() == 64 and len(files) == 32
    assert len({f.rsplit("/", 1)[1].split("-")[1] for f in files}) > 1
