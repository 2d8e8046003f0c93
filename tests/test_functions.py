"""Column functions on the parsing, rounding and naming edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meteolake.functions.numeric import haversine_km, heat_index_c, round_half_even, to_decimal
from meteolake.functions.parsing import (
    is_station_member,
    normalize_hour,
    parse_number,
    parse_utc_timestamp,
    station_code,
    station_key,
    utc_to_local,
)
from meteolake.operators.ingest import station_name


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_number_rule(spark):
    values = [",5", "---", "1.234,5", "NaN", "1d", "-0,1", "+3", "12", "", " 5", "inf", "1e3",
              "0x1p3", "12,", None]
    got = [r[0] for r in one_col(spark, values).select(parse_number("v")).collect()]
    assert got == [0.5, None, None, None, None, -0.1, 3.0, 12.0, None, None, None, None,
                   None, None, None]


def test_hour_padding_never_cuts(spark):
    hours = ["0 UTC", "100 UTC", "2400 UTC", "04:00", "04000 UTC", "0400 UTC"]
    got = [r[0] for r in one_col(spark, hours).select(normalize_hour("v")).collect()]
    assert got == ["0000", "0100", "2400", "04:00", "04000", "0400"]


def test_utc_time_rule(spark):
    rows = [("2023/01/01", "0 UTC"), ("2023/01/01", "100 UTC"), ("2023/01/01", "2400 UTC"),
            ("2023/01/01", "04:00"), ("2023/01/01", "04000 UTC"), ("2023/1/1", "0400 UTC"),
            ("2023/02/30", "0400 UTC"), ("2023-01-01", "0400 UTC"), ("2023/01/01", "0060 UTC"),
            (None, "0100 UTC")]
    df = spark.createDataFrame(rows, "d string, h string")
    got = [r[0] for r in df.select(parse_utc_timestamp("d", "h")).collect()]
    assert got == [dt.datetime(2023, 1, 1, 0), dt.datetime(2023, 1, 1, 1), None, None, None,
                   dt.datetime(2023, 1, 1, 4), None, None, None, None]


def test_local_time_ignores_session_zone(spark):
    # 02:30 UTC on a US daylight-saving night must not move.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2023/03/12", "0230 UTC")], "d string, h string")
        got = df.select(utc_to_local(parse_utc_timestamp("d", "h"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2023, 3, 11, 23, 30)


def test_round_half_even_in_double(spark):
    df = one_col(spark, [0.125, 1.015, 2.675, 5.323, -0.125], "v double")
    got = [r[0] for r in df.select(to_decimal(round_half_even(F.col("v"), 2), 10, 2)).collect()]
    assert got == [Decimal("0.12"), Decimal("1.01"), Decimal("2.68"), Decimal("5.32"),
                   Decimal("-0.12")]


def test_station_key_and_code(spark):
    df = one_col(spark, ["São  X", "Vila 1", None])
    assert [r[0] for r in df.select(station_key("v")).collect()] == ["SÃO__X", "VILA_1", None]
    files = one_col(spark, ["OBS_NE_PB_X0001_NAME_01.CSV", "2021/OBS_NE_PB_A7_2024.CSV",
                            "OBS_NE_PE_X1_2020.CSV", "OBS_NE_PB_NOCODE"])
    assert [r[0] for r in files.select(station_code("v")).collect()] == ["X0001", "A7", None,
                                                                          None]


def test_member_filter(spark):
    names = ["a_NE_PB_.csv", "a_NE_PB_.CSV", "a_ne_pb_.csv", "aXNEXPBX.csv", "a_NE_PB_.txt"]
    got = [r[0] for r in one_col(spark, names).select(is_station_member("v")).collect()]
    assert got == [True, True, False, False, False]


@pytest.mark.parametrize("lines, expected", [
    (["REGIAO:;NE", "Município: SÃO X;"], "SÃO X"),
    (["ESTACAO;PATOS;"], "PATOS"),
    (["ESTACAO:;A:B"], "A:B"),
    (["REGIAO:;NE", "UF:;PB"], "NAO_EXTRAIDO"),
    (["ESTACAO:;"], ""),
    (["NOME DA ESTACAO:;", "ESTAÇÃO:; JOAO PESSOA ;"], "JOAO PESSOA"),
    (["estacao sem separador"], "estacao sem separador"),
])
def test_station_name_rule(spark, lines, expected):
    df = spark.createDataFrame([(lines,)], "lines array<string>")
    assert df.select(station_name(F.col("lines"))).first()[0] == expected


def test_haversine_and_heat_index(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0, 30.0, 70.0, 20.0, 50.0)],
                               "a double, b double, c double, d double, t double, h double, "
                               "t2 double, h2 double")
    row = df.select(
        haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km"),
        heat_index_c(F.col("t"), F.col("h")).alias("hot"),
        heat_index_c(F.col("t2"), F.col("h2")).alias("mild"),
    ).first()
    assert row["km"] == pytest.approx(111.195, abs=0.01)
    # 86 °F at 70% RH is about 95 °F (35 °C) on the NWS chart.
    assert row["hot"] == pytest.approx(35.0, abs=0.7)
    # Below 80 °F the simple formula applies: close to the air temperature.
    assert row["mild"] == pytest.approx(19.6, abs=0.5)
