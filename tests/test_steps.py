"""Single-step entry points: each runs on the odd tables and agrees with the whole stage."""

from __future__ import annotations

import datetime as dt
import inspect
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.plans import jobs, reports, steps
from tests.conftest import data_dir
from tests.test_ingest import sample_landing

STEP_FUNCTIONS = [f for n, f in inspect.getmembers(steps, inspect.isfunction)
                  if f.__module__ == steps.__name__ and not n.startswith("_")]


@pytest.mark.parametrize("fn", STEP_FUNCTIONS, ids=lambda f: f.__name__)
def test_step_runs(spark, fn):
    df = fn(spark, data_dir("odd"))
    assert df.count() >= 0 and df.columns


def test_archive_steps_on_made_up_archives(spark, tmp_root):
    sample_landing(spark).write.parquet(f"{tmp_root}/landing_archives.parquet")
    members = {r["member_name"]: r["selected"] for r in steps.filter_members(spark, tmp_root).collect()}
    assert len(members) == 8 and {m for m, chosen in members.items() if not chosen} == {
        "OBS_NE_PE_X9_OUTRA_2023.CSV", "obs_ne_pb_X9_copia_2023.csv", "LEIA-ME.txt"}
    assert {tuple(r) for r in steps.skip_bad_files(spark, tmp_root).collect()} == {
        ("landing/a/2022.zip", None, "unreadable archive"),
        ("landing/a/2023.zip", "OBS_NE_PB_X9_DANIFICADO_2023.CSV", "no data rows")}
    assert [(r["n_fields"], r["header_fields"]) for r in steps.skip_bad_lines(spark, tmp_root).collect()] == [(22, 20)]
    unnamed = steps.drop_unnamed_columns(spark, tmp_root).select("header_fields", "unnamed_fields").collect()
    assert sorted(tuple(r) for r in unnamed) == [(4, 1), (7, 1), (20, 1), (20, 1)]
    columns = {r["header"]: (r["column_name"], r["files"], r["kept"]) for r in steps.select_known_columns(spark, tmp_root).collect()}
    assert columns["Data"] == ("data", 4, True) and columns["Nivel"] == (None, 1, False)
    assert {h for h, (_, _, kept) in columns.items() if kept} == set(P.SOURCE_HEADERS)


def test_metric_steps_on_known_hours(spark, tmp_root):
    sources = [src for _, src, _, _ in P.DAILY_METRICS.values()]
    hours = [(dt.datetime(2023, 5, 1, h), "Vila Nova", *[v] * len(sources)) for h, v in ((0, 0.125), (1, 1.0), (2, None), (3, 2.25))]
    columns = ", ".join(f"{c} double" for c in dict.fromkeys(sources))
    hours = [h[:2 + len(set(sources))] for h in hours]
    spark.createDataFrame(hours, f"timestamp_local timestamp_ntz, municipio string, {columns}").write.parquet(f"{tmp_root}/silver_hourly.parquet")
    amplitude = steps.thermal_amplitude(spark, tmp_root).first()
    assert (amplitude["municipio"], amplitude["amplitude"], amplitude["amplitude_termica_diaria_c"]) == ("VILA_NOVA", 2.125, Decimal("2.12"))
    plain = {"max": 2.25, "min": 0.125, "sum": 3.375, "mean": 1.125}
    places = {1: {0.125: 0.1, 2.25: 2.2, 3.375: 3.4, 1.125: 1.1}, 2: {0.125: 0.12, 2.25: 2.25, 3.375: 3.38, 1.125: 1.12}}
    rounded, fixed = steps.round_metrics(spark, tmp_root).first(), steps.to_fixed_decimal(spark, tmp_root).first()
    for name, (fn, _, _, digits) in P.DAILY_METRICS.items():
        expected = places[digits][plain[fn]]
        assert (rounded[f"{name}_raw"], rounded[name]) == (plain[fn], expected)
        assert fixed[name] == Decimal(str(expected)), name
    available = {r["metric"]: (r["source"], r["present"], r["days_with_value"]) for r in steps.rollup_available_metrics(spark, tmp_root).collect()}
    assert available == {name: (src, True, 1) for name, (_, src, _, _) in P.DAILY_METRICS.items()}


def test_texts_of_measures_and_their_numbers(spark, tmp_root):
    texts = {"1,5": ("1.5", 1.5), "-,25": ("-.25", -0.25), "+7": ("+7", 7.0), "3.0": ("3.0", 3.0), "---": ("---", None), "": ("", None), "1,2,3": ("1.2.3", None), "1e3": ("1e3", None), "5.": ("5.", None)}
    rows = [(t, *[None] * (len(P.MEASURES) - 1)) for t in [*texts, "1,5", None]]
    spark.createDataFrame(rows, ", ".join(f"{m} string" for m in P.MEASURES)).write.parquet(f"{tmp_root}/bronze_hourly.parquet")
    got = {r["raw"]: (r["column_name"], r["with_point"], r["value"], r["is_number"], r["rows"]) for r in steps.parse_decimal_comma(spark, tmp_root).collect()}
    assert got == {t: (P.MEASURES[0], point, value, value is not None, 1 + (t == "1,5")) for t, (point, value) in texts.items()}


def test_steps_agree_with_the_cleaning_audit(spark, tmp_root):
    folder = data_dir("sf0.01")
    bronze = spark.read.parquet(f"{folder}/bronze_hourly.parquet")
    audit = jobs.bronze_to_silver_job(bronze, f"{tmp_root}/silver")
    assert steps.drop_invalid_timestamps(spark, folder).count() == audit["dropped_bad_timestamp"]
    assert steps.drop_empty_measurements(spark, folder).count() == audit["dropped_no_measures"]
    dropped = steps.dedup_keep_first(spark, folder).agg(F.sum("dropped")).first()[0]
    assert dropped == audit["dropped_duplicates"]
    assert steps.drop_working_columns(spark, folder).count() == audit["rows_out"]


def test_range_steps_only_report_values_outside(spark):
    folder = data_dir("sf0.01")
    hum = steps.null_invalid_humidity(spark, folder).collect()
    assert hum and all(not 0 <= r["parsed"] <= 100 for r in hum)
    rain = steps.null_negative_precipitation(spark, folder).collect()
    assert all(r["parsed"] < 0 for r in rain)
    temps = steps.null_invalid_temperatures(spark, folder).collect()
    assert {r["column_name"] for r in temps} <= {m for m in P.MEASURES if "temperatura" in m}
    assert all(not -20 <= r["parsed"] <= 50 for r in temps)


def test_rows_by_layout_add_up_and_leave_absent_columns_empty(spark):
    folder = data_dir("sf0.001")
    by_layout = steps.union_by_name(spark, folder)
    rows = by_layout.collect()
    assert by_layout._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sum(r["rows"] for r in rows) == steps.attach_file_metadata(spark, folder).agg(F.sum("count")).first()[0]
    for header, column in P.SOURCE_HEADERS.items():
        for r in rows:
            assert header in r["layout"].split("|") or r[column] == 0


def test_conform_schema_keeps_all_metrics(spark):
    df = steps.conform_schema(spark, data_dir("sf0.001"))
    assert df.schema == P.GOLD_SCHEMA
    assert sorted(df.collect()) == sorted(steps.daily_rollup(spark.read.parquet(data_dir("sf0.001") + "/silver_hourly.parquet")).collect())


def test_rollup_without_metric_columns_is_empty(spark):
    silver = spark.read.parquet(data_dir("sf0.001") + "/silver_hourly.parquet").select("timestamp_local", "municipio")
    assert steps.daily_rollup(silver).schema == P.GOLD_SCHEMA and steps.daily_rollup(silver).count() == 0


def test_quarantine_reports_are_empty_on_clean_data(spark, tmp_root):
    good = spark.read.parquet(data_dir("sf0.001") + "/bronze_hourly.parquet").where("data = '2023/01/05'").dropDuplicates(["hora_utc", "source_file"])
    good.withColumns({"hora_utc": F.lit("0100 UTC"), P.HUMIDITY: F.lit("50")}).dropDuplicates(["source_file"]).write.parquet(f"{tmp_root}/bronze_hourly.parquet")
    assert reports.silver_rejects(spark, tmp_root).count() == 0
    landing = spark.read.parquet(data_dir("sf0.001") + "/landing_archives.parquet").limit(0)
    landing.write.parquet(f"{tmp_root}/landing_archives.parquet")
    assert reports.malformed_line_report(spark, tmp_root).count() == 0
