"""Table-level entry points: each takes (spark, data_dir) and returns a DataFrame.

data_dir holds the input tables as <name>.parquet: landing_archives (a
binary-file scan of the landing folders), bronze_hourly, silver_hourly and
station_catalog. Jobs that must write (the layer writes, rebuilds and reruns)
write under a fresh folder of the session's shared working root and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.operators import approx, climate, clean, evapotranspiration, hourly, ingest, longterm, models, quality, reconcile, stations
from meteolake.operators.correlation import station_pair_correlation as _pair_correlation
from meteolake.operators.rollup import daily_rollup, order_daily as _order_daily
from meteolake.plans import jobs, refresh
from meteolake.session import run_folder, stored
from meteolake.sources import archives as arc
from meteolake.sources.layers import read_layer, read_table, write_layer


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_archives")


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_hourly")


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_hourly")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_catalog")


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rollup(_silver(spark, data_dir))


def _station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return arc.station_files(arc.archive_members(arc.year_archives(_landing(spark, data_dir), P.REPORT_YEARS)))


# Archives and station files ---------------------------------------------------------------

def scan_year_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly archives in the window and whether each opens as a ZIP."""
    return arc.archive_index(arc.year_archives(_landing(spark, data_dir), P.REPORT_YEARS))


def explode_zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member of each readable yearly archive, flagging kept station files."""
    members = arc.archive_members(arc.year_archives(_landing(spark, data_dir), P.REPORT_YEARS), inflate=False)
    return members.where(F.col("readable") & F.col("member_name").isNotNull()).select(
        "path", "archive_year", "member_name", "member_order", "selected", "uncompressed_bytes")


def decode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every selected station file decoded from Latin-1 into numbered lines."""
    return arc.numbered_lines(_station_files(spark, data_dir))


def extract_station_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station name of each selected station file by the preamble rule."""
    return ingest.file_station_names(_station_files(spark, data_dir))


def parse_station_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station metadata from each station file's preamble."""
    return ingest.station_preamble(_station_files(spark, data_dir))


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header layouts among selected station files."""
    return ingest.header_variants(_station_files(spark, data_dir))


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines whose field count differs from the header; the quarantine is written too."""
    path = run_folder(spark, "quarantine")
    bad = ingest.malformed_lines(_station_files(spark, data_dir))
    write_layer(bad, path, P.BRONZE_PARTITIONS)
    return read_layer(spark, path, bad.schema).select(
        "partition_year", "source_file", "line_no", "n_fields", "header_fields", "action")


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-file preambles compared with the published station catalogue."""
    return stations.catalog_reconciliation(
        ingest.station_preamble(_station_files(spark, data_dir)), _catalog(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows produced per archive year, plus the total."""
    return ingest.ingest_counts(jobs.archives_to_raw_rows(_landing(spark, data_dir), P.REPORT_YEARS))


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed archives into a raw layer and return it as stored."""
    path = run_folder(spark, "bronze")
    jobs.raw_to_bronze(_landing(spark, data_dir), path, P.REPORT_YEARS)
    return jobs.read_bronze(spark, path).select(*jobs.BRONZE_COLUMNS)


def bronze_year_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full ingest, a rerun of 2024, then a run with nothing readable: the raw layer after."""
    path = run_folder(spark, "bronze")
    landing = _landing(spark, data_dir)
    jobs.raw_to_bronze(landing, path, years=P.REPORT_YEARS)
    jobs.raw_to_bronze(landing, path, years=(2024, 2024))
    jobs.raw_to_bronze(landing, path, years=(1000, 1000))
    return jobs.read_bronze(spark, path).select(*jobs.BRONZE_COLUMNS)


def moving_window_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer after the yearly runs of 2023 and 2024; 2019 has left the second run's window and stays."""
    path = run_folder(spark, "bronze-window")
    for year in (2023, 2024):
        jobs.raw_to_bronze(_landing(spark, data_dir), path, P.recent_years(year))
    return jobs.read_bronze(spark, path).select(*jobs.BRONZE_COLUMNS)


def raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives through raw and cleaned layers to the daily mart, writing all three."""
    return jobs.raw_to_gold(spark, _landing(spark, data_dir), run_folder(spark, "layers"), P.REPORT_YEARS)


# Raw layer -----------------------------------------------------------------------------------

def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw layer into the cleaned layer and return it as stored."""
    path = run_folder(spark, "silver")
    jobs.bronze_to_silver_job(_bronze(spark, data_dir), path)
    return jobs.read_silver(spark, path)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the cleaning stage removes, by reason, counted during its write."""
    audit = jobs.bronze_to_silver_job(_bronze(spark, data_dir), run_folder(spark, "silver"))
    schema = ("rows_in bigint, dropped_bad_timestamp bigint, dropped_no_measures bigint, "
              "dropped_duplicates bigint, rows_out bigint")
    return spark.createDataFrame([audit], schema)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed raw rows with their reason; the quarantine is written with the raw rows."""
    path = run_folder(spark, "rejects")
    fates = clean.with_row_fates(_bronze(spark, data_dir), keep_raw=True)
    rejected = fates.where(F.col("reason").isNotNull()).select(
        "raw.*", "reason",
        F.when(F.col("reason") == "duplicate", F.col("_kept.read_seq")).alias("kept_read_seq"))
    write_layer(rejected, path, ["reason"])
    return read_layer(spark, path, rejected.schema).select("read_seq", "reason", "kept_read_seq")


def range_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.range_violation_counts(_bronze(spark, data_dir))


def duplicate_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.duplicate_hour_report(_bronze(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.late_rows_report(_bronze(spark, data_dir))


def junk_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.junk_value_profile(_bronze(spark, data_dir))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_name_variants(_bronze(spark, data_dir))


def unmatched_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.unmatched_station_files(_bronze(spark, data_dir), _catalog(spark, data_dir))


# Cleaned layer and daily mart ------------------------------------------------------------------

def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the cleaned layer up into the daily mart and return it as stored."""
    path = run_folder(spark, "gold")
    jobs.silver_to_gold_job(_silver(spark, data_dir), path)
    return jobs.read_gold(spark, path)


def gold_month_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned layer, build the mart, then rebuild local June 2022 alone."""
    root = run_folder(spark, "rebuild")
    silver_path, gold_path = f"{root}/silver", f"{root}/gold"
    write_layer(_silver(spark, data_dir).select(*[f.name for f in P.SILVER_SCHEMA.fields]),
                silver_path, P.SILVER_PARTITIONS)
    jobs.silver_to_gold_job(jobs.read_silver(spark, silver_path), gold_path)
    jobs.rebuild_gold_month(spark, silver_path, gold_path, 2022, 6)
    return jobs.read_gold(spark, gold_path)


def order_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _order_daily(_gold(spark, data_dir))


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.monthly_station_summary(_gold(spark, data_dir))


def annual_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.annual_station_summary(_gold(spark, data_dir))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.monthly_climatology(_gold(spark, data_dir))


def daily_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.daily_temperature_anomaly(_gold(spark, data_dir))


def rolling_7day_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.rolling_7day_precipitation(_gold(spark, data_dir))


def rolling_30day_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.rolling_30day_mean_temperature(_gold(spark, data_dir))


def dry_spell_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.dry_spell_lengths(_gold(spark, data_dir))


def heat_wave_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.heat_wave_runs(_gold(spark, data_dir))


def hottest_days_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.hottest_days_topk(_gold(spark, data_dir))


def wettest_days_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.wettest_days_topk(_gold(spark, data_dir))


def annual_rainfall_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.annual_rainfall_rank(_gold(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.day_over_day_change(_gold(spark, data_dir))


def monthly_precipitation_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.monthly_precipitation_pivot(_gold(spark, data_dir))


def cooling_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.cooling_degree_days(_gold(spark, data_dir))


def station_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pair_correlation(_gold(spark, data_dir))


def diurnal_temperature_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.diurnal_temperature_cycle(_silver(spark, data_dir))


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.daily_peak_hour(_silver(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.wind_rose(_silver(spark, data_dir))


def hourly_precipitation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_precipitation_histogram(_silver(spark, data_dir))


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.sentinel_counts(_silver(spark, data_dir))


def station_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.station_month_completeness(_silver(spark, data_dir))


def hourly_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_gap_runs(_silver(spark, data_dir))


def cross_file_station_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.cross_file_station_duplicates(_silver(spark, data_dir))


def utc_local_month_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.utc_local_month_shift(_silver(spark, data_dir))


def column_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.column_fill_rates(_silver(spark, data_dir))


def station_coverage_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.station_coverage_span(_silver(spark, data_dir))


def short_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.short_gap_interpolation(_silver(spark, data_dir))


def synoptic_3hour_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.synoptic_3hour_resample(_silver(spark, data_dir))


def heat_index_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.heat_index_daily_max(_silver(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_temperature_quantiles(_silver(spark, data_dir))


def approx_daily_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_station_count(_silver(spark, data_dir))


def stratified_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.stratified_reading_sample(_silver(spark, data_dir))


# Station catalogue -------------------------------------------------------------------------------

def regional_precipitation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.regional_precipitation_rollup(_silver(spark, data_dir),
                                                  _catalog(spark, data_dir))


def station_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_daily_rollup(_silver(spark, data_dir), _catalog(spark, data_dir))


def neighbour_precipitation_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.neighbour_precipitation_fill(_silver(spark, data_dir),
                                                 _catalog(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.nearest_stations(_catalog(spark, data_dir))


def station_proximity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_proximity_components(_catalog(spark, data_dir))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station catalogue as a stored history that reports join by station and day."""
    past = read_table(spark, data_dir, "station_catalog_past")
    return stored(stations.catalog_history(_catalog(spark, data_dir), past), "catalog-history")


def readings_with_valid_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings with the station's position, altitude and status at their time."""
    return stations.readings_with_valid_entry(_silver(spark, data_dir), catalog_history(spark, data_dir))


def temperature_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even periods of each station's temperature record."""
    return longterm.temperature_break_points(_silver(spark, data_dir))


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trends of temperature and rainfall over the years."""
    return longterm.station_trends(_silver(spark, data_dir))


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design rainfall of each station."""
    return longterm.rainfall_return_levels(_silver(spark, data_dir))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate rain events of each station."""
    return hourly.rain_events(_silver(spark, data_dir))


def reference_evapotranspiration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water that a reference meadow loses a day at each station, for irrigation and drought watch."""
    return evapotranspiration.reference_evapotranspiration(_silver(spark, data_dir), _catalog(spark, data_dir))


# Late deliveries -----------------------------------------------------------------------------------

DELIVERY_ORDER = ["_delivery", "read_seq"]


def _with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer followed by the later delivery, in DELIVERY_ORDER."""
    late = read_table(spark, data_dir, "bronze_late").withColumn("_delivery", F.lit(1))
    return _bronze(spark, data_dir).withColumn("_delivery", F.lit(0)).unionByName(late)


def silver_month_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned layer after a late delivery, with only UTC January 2023 cleaned again."""
    path = run_folder(spark, "silver-month")
    jobs.bronze_to_silver_job(_bronze(spark, data_dir), path)
    jobs.rebuild_silver_month(_with_late_rows(spark, data_dir), path, 2023, 1, DELIVERY_ORDER)
    return jobs.read_silver(spark, path)


def late_delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart after a later delivery was taken into the stored layers."""
    root = run_folder(spark, "layers")
    refresh.add_delivery(_bronze(spark, data_dir), root, 0)
    jobs.bronze_to_silver_job(_bronze(spark, data_dir), f"{root}/silver")
    jobs.silver_to_gold_job(jobs.read_silver(spark, f"{root}/silver"), f"{root}/gold")
    refresh.refresh_layers(read_table(spark, data_dir, "bronze_late"), root, 1)
    return jobs.read_gold(spark, f"{root}/gold")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a partial rerun after a late delivery has left missing or stale, by partition.

    The raw layer has the late rows, the cleaned layer has them for one month only, and
    the daily mart was not built again.
    """
    raw = _with_late_rows(spark, data_dir)
    silver_path, gold_path = run_folder(spark, "stale-silver"), run_folder(spark, "stale-gold")
    jobs.bronze_to_silver_job(_bronze(spark, data_dir), silver_path)
    jobs.silver_to_gold_job(jobs.read_silver(spark, silver_path), gold_path)
    jobs.rebuild_silver_month(raw, silver_path, 2023, 1, DELIVERY_ORDER)
    return reconcile.layer_reconciliation(raw, jobs.read_silver(spark, silver_path), jobs.read_gold(spark, gold_path), DELIVERY_ORDER)


def corrected_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored series of every station, with what later deliveries correct and complete."""
    return stored(quality.corrected_hourly_readings(_with_late_rows(spark, data_dir), DELIVERY_ORDER), "corrected")


def hourly_quality_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that fails a check; the readings without them are stored beside the report."""
    checked = stored(quality.with_failed_checks(clean.bronze_to_silver(_bronze(spark, data_dir))), "checked")
    write_layer(quality.without_failed_values(checked), run_folder(spark, "controlled"), P.SILVER_PARTITIONS)
    return checked.select("source_file", "timestamp_local", F.explode("failures").alias("f")).select("source_file", "timestamp_local", "f.*")


def station_key_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart by folded station name, so that spelling variants share their days."""
    raw = _with_late_rows(spark, data_dir)
    silver = jobs.station_keys_folded(clean.bronze_to_silver(raw, order_cols=DELIVERY_ORDER), raw)
    path = run_folder(spark, "folded-gold")
    jobs.silver_to_gold_job(silver, path)
    return jobs.read_gold(spark, path)


# Models ------------------------------------------------------------------------------------------

def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.station_climate_clusters(_silver(spark, data_dir), _catalog(spark, data_dir))


def hourly_temperature_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.hourly_temperature_imputation(_silver(spark, data_dir))


def rain_next_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.rain_next_day_classifier(daily_rollup(models.without_markers(_silver(spark, data_dir))))


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.reading_anomaly_scores(_silver(spark, data_dir))
