"""Physical plans and invariance: no Python in the core stages, few exchanges, pruned scans,
and the same answers under another time zone and partition count."""

from __future__ import annotations

from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.functions.parsing import parse_number, parse_numbers
from meteolake.operators.clean import bronze_to_silver
from meteolake.operators.rollup import daily_rollup
from meteolake.plans.jobs import station_keys_folded
from tests.compare import same_rows
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_stages_stay_in_the_jvm(spark):
    folder = data_dir("sf0.01")
    bronze = spark.read.parquet(f"{folder}/bronze_hourly.parquet")
    silver = spark.read.parquet(f"{folder}/silver_hourly.parquet")
    for df in (bronze_to_silver(bronze), daily_rollup(silver)):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_rollup_shuffles_once_and_reads_only_needed_columns(spark):
    silver = spark.read.parquet(f"{data_dir('sf0.01')}/silver_hourly.parquet")
    text = plan(daily_rollup(silver))
    assert text.count("Exchange") == 1
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "pressao_atm_estacao_horaria_mb" not in scan
    assert "temperatura_max_hora_ant_c" in scan


def test_dedup_trims_copies_before_the_shuffle(spark):
    bronze = spark.read.parquet(f"{data_dir('sf0.01')}/bronze_hourly.parquet")
    text = plan(bronze_to_silver(bronze))
    assert text.count("WindowGroupLimit") == 2


def test_same_answer_under_other_zone_and_partitions(spark):
    folder = data_dir("odd")
    bronze = spark.read.parquet(f"{folder}/bronze_hourly.parquet")
    base = [tuple(r) for r in daily_rollup(bronze_to_silver(bronze)).collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = [tuple(r) for r in daily_rollup(bronze_to_silver(bronze.repartition(5))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    ok, why = same_rows(base, other)
    assert ok, why


def test_one_expression_parses_all_measures(spark):
    raw = {f.name: "1" for f in P.BRONZE_SCHEMA.fields} | {"partition_year": 2023}
    bronze = spark.createDataFrame([raw], P.BRONZE_SCHEMA).withColumn("read_seq", F.lit(0))
    optimized = bronze_to_silver(bronze, measures=P.MEASURES[:6])._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.upper().count("RLIKE") == 3  # the time as a filter and as a column, and all measures


def test_measures_parse_alike_alone_and_together(spark):
    texts = ["1,5", "-3", "+.5", "1.", "1e5", "NaN", " 1", "1 ", "", "1,2,3", "9" * 400, None]
    rows = spark.createDataFrame([(t, "2") for t in texts], "a string, b string")
    found = rows.select(F.array(parse_number("a"), parse_number("b")).alias("alone"), parse_numbers(["a", "b"]).alias("together")).collect()
    assert [r.together for r in found] == [r.alone for r in found]
    assert [r.together[0] for r in found][:4] == [1.5, -3.0, 0.5, None]


def test_station_names_are_not_folded_row_by_row(spark):
    silver = spark.createDataFrame([{"municipio": "São José"}], P.SILVER_SCHEMA)
    text = plan(daily_rollup(station_keys_folded(silver, silver)))
    assert not any(node in text for node in PYTHON_NODES)
