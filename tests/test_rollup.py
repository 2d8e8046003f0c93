"""Cleaned -> daily mart: the reference fixture, its variations and the null rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from meteolake import profile as P
from meteolake.operators.rollup import daily_rollup, order_daily

COLS = ["timestamp_local", "municipio", P.TEMP_MAX_PREV_HOUR, P.TEMP_MIN_PREV_HOUR,
        P.PRECIPITATION, P.AIR_TEMPERATURE, P.HUMIDITY]
DDL = "timestamp_local timestamp_ntz, municipio string, " + ", ".join(
    f"{c} double" for c in COLS[2:])


def ts(day, hour):
    return dt.datetime(2025, 4, day, hour)


FIXTURE = [
    (ts(1, 12), "JOAO PESSOA", 30.0, 29.0, 0.0, 29.5, 80.0),
    (ts(1, 13), "JOAO PESSOA", 32.5, 30.5, 5.2, 31.5, 75.0),
    (ts(1, 12), "PATOS", 35.0, 33.0, 0.0, 34.0, 50.0),
    (ts(1, 13), "PATOS", 36.0, 34.0, 0.0, 35.0, 48.0),
    (ts(2, 12), "JOAO PESSOA", 31.0, 30.0, 10.0, 30.5, 90.0),
]


def gold_rows(spark, rows, ddl=DDL):
    return {(r["data_local"], r["municipio"]): r
            for r in daily_rollup(spark.createDataFrame(rows, ddl)).collect()}


def test_reference_fixture(spark):
    gold = daily_rollup(spark.createDataFrame(FIXTURE, DDL))
    assert gold.schema == P.GOLD_SCHEMA
    rows = {(r["data_local"], r["municipio"]): r for r in gold.collect()}
    d = Decimal
    expected = {
        (dt.date(2025, 4, 1), "JOAO_PESSOA"): (d("32.50"), d("29.00"), d("5.2"), d("30.50"), d("77.50"), d("3.50")),
        (dt.date(2025, 4, 1), "PATOS"): (d("36.00"), d("33.00"), d("0.0"), d("34.50"), d("49.00"), d("3.00")),
        (dt.date(2025, 4, 2), "JOAO_PESSOA"): (d("31.00"), d("30.00"), d("10.0"), d("30.50"), d("90.00"), d("1.00")),
    }
    assert set(rows) == set(expected)
    for key, values in expected.items():
        r = rows[key]
        assert (r["temp_maxima_diaria_c"], r["temp_minima_diaria_c"],
                r["precipitacao_total_diaria_mm"], r["temp_media_diaria_c"],
                r["umidade_media_diaria_percentual"], r["amplitude_termica_diaria_c"]) == values
        # Absent sources give null metrics: wind is not in the fixture; radiation sums to 0
        # only when its column exists.
        assert r["vento_velocidade_media_diaria_ms"] is None
        assert r["radiacao_total_diaria_kj_m2"] is None
        assert (r["ano"], r["mes"]) == (2025, 4)


def test_rounding_of_an_extra_reading(spark):
    rows = FIXTURE + [(ts(1, 12), "JOAO PESSOA", 30.0, 29.0, 0.123, 29.5, 80.0)]
    r = gold_rows(spark, rows)[(dt.date(2025, 4, 1), "JOAO_PESSOA")]
    assert r["precipitacao_total_diaria_mm"] == Decimal("5.3")


def test_absent_column_and_missing_keys(spark):
    df = spark.createDataFrame(FIXTURE, DDL).drop(P.PRECIPITATION)
    assert all(r["precipitacao_total_diaria_mm"] is None for r in daily_rollup(df).collect())
    with pytest.raises(ValueError):
        daily_rollup(spark.createDataFrame(FIXTURE, DDL).drop("municipio"))
    with pytest.raises(ValueError):
        daily_rollup(spark.createDataFrame(FIXTURE, DDL).drop("timestamp_local"))


def test_null_rules(spark):
    ddl = DDL + f", {P.RADIATION} double, {P.WIND_SPEED} double, vento_rajada_maxima_ms double"
    rows = [
        # A day with temperatures but no rainfall or radiation values: totals are 0.
        (ts(3, 1), "São  X", 20.0, 10.0, None, 15.0, None, None, 3.0, 9.0),
        (ts(3, 2), "São  X", 21.0, 11.0, None, None, None, None, 1.0, 2.0),
        # A null station never reaches the mart.
        (ts(3, 1), None, 20.0, 10.0, 1.0, 15.0, 50.0, 1.0, 1.0, 1.0),
    ]
    got = gold_rows(spark, rows, ddl)
    assert list(got) == [(dt.date(2025, 4, 3), "SÃO__X")]
    r = got[(dt.date(2025, 4, 3), "SÃO__X")]
    assert r["precipitacao_total_diaria_mm"] == Decimal("0.0")
    assert r["radiacao_total_diaria_kj_m2"] == Decimal("0.00")
    assert r["umidade_media_diaria_percentual"] is None
    assert r["temp_media_diaria_c"] == Decimal("15.00")
    # The "maximum gust" metric follows hourly wind speed, not the gust column.
    assert r["vento_rajada_maxima_diaria_ms"] == Decimal("3.00")
    assert r["vento_velocidade_media_diaria_ms"] == Decimal("2.00")


def test_local_day_and_half_even_means(spark):
    rows = [(dt.datetime(2023, 12, 31, 22), "A", 1.0, 1.0, 0.05, 0.125, 1.0),
            (dt.datetime(2023, 12, 31, 23), "A", 1.0, 1.0, 0.0, 0.125, 1.0)]
    r = gold_rows(spark, rows)[(dt.date(2023, 12, 31), "A")]
    assert (r["ano"], r["mes"]) == (2023, 12)
    assert r["temp_media_diaria_c"] == Decimal("0.12")
    assert r["precipitacao_total_diaria_mm"] == Decimal("0.0")


def test_order_daily(spark):
    rows = [(ts(2, 1), "B", 1.0, 1.0, 1.0, 1.0, 1.0), (ts(1, 1), "Á", 1.0, 1.0, 1.0, 1.0, 1.0),
            (ts(1, 1), "Z", 1.0, 1.0, 1.0, 1.0, 1.0)]
    got = [(r["data_local"].day, r["municipio"])
           for r in order_daily(daily_rollup(spark.createDataFrame(rows, DDL))).collect()]
    assert got == [(1, "Z"), (1, "Á"), (2, "B")]
