"""Raw -> cleaned layer: the reference fixture, rule order and the audit/reject reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.operators import clean
from meteolake.operators.clean import bronze_to_silver, cleaning_audit_row, rename_source_columns

HEADERS = ["Data", "Hora UTC", "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)",
           "UMIDADE RELATIVA DO AR, HORARIA (%)", "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)",
           "municipio", "source_file", "partition_year"]


def raw(spark, rows, with_seq=True):
    """Raw rows under the source headers, renamed, with read_seq in row order."""
    df = spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in HEADERS[:-1])
                               + ", partition_year int")
    df = rename_source_columns(df)
    if with_seq:
        df = df.withColumn("read_seq", F.monotonically_increasing_id())
    return df


def fixture_rows():
    return [
        ("2023/01/01", "0400 UTC", "0,1", "80", "25,5", "JOAO PESSOA", "file1.csv", 2023),
        ("2023/01/01", "0500 UTC", "---", "105", "26,0", "JOAO PESSOA", "file1.csv", 2023),
        ("2023/01/01", "0500 UTC", "0,3", "85", "26,1", "JOAO PESSOA", "file1.csv", 2023),
        ("2023/01/02", "0000 UTC", "-5", "90", "99", "CAMPINA GRANDE", "file2.csv", 2023),
    ]


def test_reference_fixture(spark):
    silver = bronze_to_silver(raw(spark, fixture_rows()))
    assert silver.columns == [f.name for f in P.SILVER_SCHEMA.fields]
    got = sorted((r["timestamp_local"], r["source_file"], r[P.PRECIPITATION],
                  r[P.AIR_TEMPERATURE], r[P.HUMIDITY], r["partition_year"], r["partition_month"])
                 for r in silver.collect())
    assert got == [
        (dt.datetime(2023, 1, 1, 1), "file1.csv", 0.1, 25.5, 80.0, 2023, 1),
        (dt.datetime(2023, 1, 1, 2), "file1.csv", None, 26.0, None, 2023, 1),
        (dt.datetime(2023, 1, 1, 21), "file2.csv", None, None, 90.0, 2023, 1),
    ]


def test_ranges_keep_rows(spark):
    values = [("0", "0", "-20"), ("0,0", "100", "50"), ("-0,1", "50", "20"),
              ("1", "100,1", "20"), ("1", "50", "50,1"), ("-1", "101", "-20,5")]
    rows = [("2023/01/01", f"{h:02d}00 UTC", p, u, t, "X", "f.csv", 2023)
            for h, (p, u, t) in enumerate(values)]
    got = sorted(tuple(r) for r in bronze_to_silver(raw(spark, rows)).select(
        "timestamp_local", P.PRECIPITATION, P.HUMIDITY, P.AIR_TEMPERATURE).collect())
    # Bad values become null and the row stays; a row left with no value is dropped.
    assert [g[1:] for g in got] == [(0.0, 0.0, -20.0), (0.0, 100.0, 50.0), (None, 50.0, 20.0),
                                    (1.0, None, 20.0), (1.0, 50.0, None)]


def test_rule_order(spark):
    rows = [
        # Out of range only -> no measure left -> dropped before deduplication,
        ("2023/01/01", "0100 UTC", "-1", "101", "60", "X", "a.csv", 2023),
        # so this later usable copy of the same key survives.
        ("2023/01/01", "0100 UTC", "1", None, None, "X", "a.csv", 2023),
        # An all-null first row does not hide a usable duplicate either.
        ("2023/01/01", "0200 UTC", None, None, None, "X", "a.csv", 2023),
        ("2023/01/01", "0200 UTC", "2", None, None, "X", "a.csv", 2023),
        # The same station hour in two files is not a duplicate.
        ("2023/01/01", "0300 UTC", "3", None, None, "X", "b.csv", 2023),
        ("2023/01/01", "0300 UTC", "4", None, None, "X", "c.csv", 2023),
        # The first copy wins even when a later one is more complete.
        ("2023/01/01", "0400 UTC", "5", None, None, "X", "a.csv", 2023),
        ("2023/01/01", "0400 UTC", "6", "50", "20", "X", "a.csv", 2023),
    ]
    got = sorted((r["timestamp_local"].hour, r["source_file"], r[P.PRECIPITATION])
                 for r in bronze_to_silver(raw(spark, rows)).collect())
    assert got == sorted([(22, "a.csv", 1.0), (23, "a.csv", 2.0), (0, "b.csv", 3.0),
                          (0, "c.csv", 4.0), (1, "a.csv", 5.0)])


def test_utc_partition_keys(spark):
    rows = [("2024/01/01", "0100 UTC", "1", None, None, "X", "a.csv", 2024)]
    r = bronze_to_silver(raw(spark, rows)).first()
    assert (r["partition_year"], r["partition_month"]) == (2024, 1)
    assert r["timestamp_local"] == dt.datetime(2023, 12, 31, 22)


def test_audit_and_rejects_agree(spark, tmp_root):
    rows = fixture_rows() + [
        ("2023/02/30", "0100 UTC", "1", None, None, "X", "a.csv", 2023),
        ("2023/01/01", "2400 UTC", "1", None, None, "X", "a.csv", 2023),
        ("2023/01/01", "0100 UTC", None, None, None, "X", "a.csv", 2023),
        ("2023/01/01", "0100 UTC", "NaN", "---", "", "X", "a.csv", 2023),
    ]
    bronze = raw(spark, rows)
    obs, out = Observation(), Observation()
    silver = bronze_to_silver(bronze, observation=obs).observe(out, F.count(F.lit(1)).alias("n"))
    silver.write.parquet(f"{tmp_root}/silver")
    audit = cleaning_audit_row(obs, out.get["n"])
    assert audit == {"rows_in": 8, "dropped_bad_timestamp": 2, "dropped_no_measures": 2,
                     "dropped_duplicates": 1, "rows_out": 3}
    rejects = {r["reason"]: r for r in clean.silver_rejects(bronze).collect()}
    counts = clean.silver_rejects(bronze).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in counts} == {
        "bad_timestamp": 2, "no_measures": 2, "duplicate": 1}
    dup = rejects["duplicate"]
    kept_seq = [r["read_seq"] for r in bronze.collect() if r[P.PRECIPITATION] == "---"][0]
    assert dup["kept_read_seq"] == kept_seq


def test_reports_on_built_rows(spark):
    rows = [
        ("2023/12/31", "2300 UTC", "1", "120", "60", "X", "OBS_NE_PB_A1_X.CSV", 2024),
        ("2023/12/31", "2300 UTC", "1", "120", "60", "X", "OBS_NE_PB_A1_X.CSV", 2024),
        ("2023/12/31", "2300 UTC", "2", "120", "60", "X", "OBS_NE_PB_A1_X.CSV", 2023),
        ("2024/01/01", "0000 UTC", "-3", "50", "20", "X", "OBS_NE_PB_A1_X.CSV", 2024),
        ("2024/01/01", "0000 UTC", "junk", "50", "20", "X", "OBS_NE_PB_A1_X.CSV", 2024),
    ]
    bronze = raw(spark, rows)
    late = [tuple(r) for r in clean.late_rows_report(bronze).collect()]
    assert late == [(2024, 2023, 2)]
    dup = {r["timestamp_utc"].year: r for r in clean.duplicate_hour_report(bronze).collect()}
    assert (dup[2023]["n_rows"], dup[2023]["n_versions"], dup[2023]["n_partition_years"]) == (3, 2, 2)
    assert (dup[2024]["n_rows"], dup[2024]["n_versions"]) == (2, 2)
    viol = sorted(tuple(r) for r in clean.range_violation_counts(bronze).collect())
    assert viol == [(P.PRECIPITATION, 2024, 1), (P.AIR_TEMPERATURE, 2023, 3),
                    (P.HUMIDITY, 2023, 3)]
    junk = [tuple(r) for r in clean.junk_value_profile(bronze).collect()]
    assert junk == [(P.PRECIPITATION, 1, "junk", 1)]
