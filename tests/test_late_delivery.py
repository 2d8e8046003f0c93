"""Late deliveries, folded station names and the catalogue's history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meteolake.functions.parsing import folded_station_key
from meteolake.operators import clean
from meteolake.plans import reports
from tests.conftest import data_dir


def test_only_the_rebuilt_month_takes_in_late_rows(spark):
    folder = data_dir("sf0.001")
    bronze, late = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("bronze_hourly", "bronze_late"))
    month = (F.col("partition_year") == 2023) & (F.col("partition_month") == 1)
    before = clean.bronze_to_silver(bronze)
    expected = before.where(~month).unionByName(clean.bronze_to_silver(bronze.unionByName(late)).where(month))
    got = reports.silver_month_rebuild(spark, folder).select(expected.columns)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert not got.where(month).exceptAll(before.where(month)).isEmpty()


def test_spelling_variants_share_a_key(spark):
    names = [("São  José", "SAO_JOSE"), ("SAO JOSE\u00a0", "SAO_JOSE"), ("", ""), ("D'Água-Fria", "D'AGUA-FRIA")]
    rows = spark.createDataFrame(names, "name string, expected string")
    assert rows.where(folded_station_key("name") != F.col("expected")).isEmpty()


def test_mart_by_folded_names_has_each_day_once(spark):
    mart = reports.station_key_canonical(spark, data_dir("sf0.001"))
    assert mart.count() == mart.select("data_local", "municipio").distinct().count() > 0
    assert mart.where(F.col("municipio").rlike("[\\u0300-\\u036f ÁÃÇÉÍÓÚ]")).isEmpty()
