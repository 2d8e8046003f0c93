"""Single-step entry points: each applies one operator of the chain to the whole input table.

They make every step observable on its own, in the form a data team reviews
it: what a rule changes or removes, per row or aggregated per distinct value.
Each takes (spark, data_dir) like the queries in meteolake.plans.reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.functions.numeric import round_half_even, to_decimal
from meteolake.functions.parsing import (
    decimal_point_text,
    is_number_text,
    normalize_hour,
    parse_number,
    parse_utc_timestamp,
    station_key,
    utc_to_local,
)
from meteolake.operators import ingest
from meteolake.operators.clean import (
    DUCKDB_UTC_TIME,
    bronze_to_silver,
    typed_readings,
    with_row_fates,
)
from meteolake.operators.rollup import (
    SILVER_TO_GOLD_SQL,
    conform,
    daily_rollup,
    metric_aggregates,
    require_columns,
)
from meteolake.plans import jobs
from meteolake.session import run_folder
from meteolake.sources import archives as arc
from meteolake.sources.layers import read_layer, read_table, write_layer


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_hourly")


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_hourly")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = read_table(spark, data_dir, "landing_archives")
    return arc.station_files(arc.archive_members(arc.year_archives(landing, P.REPORT_YEARS)))


# Sources and sinks -------------------------------------------------------------------------------

def parse_preamble_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station files parsed into raw rows: preamble skipped, header aligned, fields as text."""
    return ingest.raw_rows(_files(spark, data_dir))


def scan_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer stored by archive year and read back with its partition column."""
    path = run_folder(spark, "bronze")
    write_layer(_bronze(spark, data_dir), path, P.BRONZE_PARTITIONS)
    schema = _bronze(spark, data_dir).schema
    return read_layer(spark, path, schema)


def scan_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned layer checked for its required columns, with each row's local date."""
    silver = _silver(spark, data_dir)
    require_columns(silver, ["timestamp_local", "municipio"])
    return silver.withColumn("data_local", F.to_date("timestamp_local"))


def write_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows written by archive year (only the years present are replaced), read back."""
    path = run_folder(spark, "bronze")
    bronze = _bronze(spark, data_dir)
    write_layer(bronze, path, P.BRONZE_PARTITIONS)
    return read_layer(spark, path, bronze.schema)


def write_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows written by UTC year and month, read back with the layer schema."""
    path = run_folder(spark, "silver")
    write_layer(_silver(spark, data_dir).select(*[f.name for f in P.SILVER_SCHEMA.fields]),
                path, P.SILVER_PARTITIONS)
    return jobs.read_silver(spark, path)


def write_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows written by local year, month and station, read back with the fixed schema."""
    path = run_folder(spark, "gold")
    write_layer(daily_rollup(_silver(spark, data_dir)), path, P.GOLD_PARTITIONS, small_partitions=True)
    return jobs.read_gold(spark, path)


# Ingestion rules ---------------------------------------------------------------------------------

def filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive members with the name filter's result (state marker and .csv in any case)."""
    landing = read_table(spark, data_dir, "landing_archives")
    members = arc.archive_members(arc.year_archives(landing, P.REPORT_YEARS), inflate=False)
    return members.where(F.col("member_name").isNotNull()).select(
        "path", "member_name", "selected",
        F.contains("member_name", F.lit(P.MEMBER_MARKER)).alias("has_marker"),
        F.endswith(F.lower("member_name"), F.lit(P.MEMBER_EXTENSION)).alias("csv_extension"))


def skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines dropped for having more fields than their header."""
    return (ingest.malformed_lines(_files(spark, data_dir)).where(F.col("action") == "dropped")
            .select("partition_year", "source_file", "line_no", "n_fields", "header_fields",
                    "line"))


def skip_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives and selected members that contribute no rows, with the reason."""
    landing = read_table(spark, data_dir, "landing_archives")
    return ingest.files_without_rows(arc.archive_members(arc.year_archives(landing, P.REPORT_YEARS)))


def drop_unnamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header fields without a name (such as after a trailing ';'), per station file."""
    files = _files(spark, data_dir)
    header = ingest.header_of(files)
    fields = F.split(header, ";", -1)
    return files.where(header.isNotNull()).select(
        "partition_year", "source_file",
        F.size(fields).alias("header_fields"),
        F.size(F.filter(fields, lambda f: f == "")).alias("unnamed_fields"))


def tag_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with their lineage: station file, archive year, archive, member and line."""
    return ingest.raw_rows(_files(spark, data_dir)).select(
        "source_file", "partition_year", "archive_path", "member_order", "line_no", "municipio")


def _header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _files(spark, data_dir)
    header = ingest.header_of(files)
    mapping = F.create_map(*[x for h, c in P.SOURCE_HEADERS.items() for x in (F.lit(h), F.lit(c))])
    return (files.where(header.isNotNull())
            .select("source_file", F.posexplode(F.split(header, ";", -1)).alias("pos", "header"))
            .where(F.col("header") != "")
            .select("source_file", (F.col("pos") + 1).alias("position"), "header",
                    F.try_element_at(mapping, F.col("header")).alias("column_name")))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source header of each file and the column name it is renamed to (null if unknown)."""
    return _header_columns(spark, data_dir)


def select_known_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct source header: how many files carry it and whether the raw layer keeps it."""
    return (_header_columns(spark, data_dir).groupBy("header", "column_name")
            .agg(F.count_distinct("source_file").alias("files"))
            .withColumn("kept", F.col("column_name").isNotNull()))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per header layout after stacking files by column name, with the columns filled."""
    files = _files(spark, data_dir)
    layout = F.array_join(F.filter(F.split(ingest.header_of(files), ";", -1),
                                   lambda f: f != ""), "|")
    return (ingest.raw_rows(files.withColumn("layout", layout), carry=("layout",))
            .groupBy("layout").agg(
                F.count(F.lit(1)).alias("rows"),
                *[F.count(c).alias(c) for c in P.RAW_COLUMNS]))


def attach_file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preamble's station name carried onto every row of its file, counted per file."""
    return (ingest.raw_rows(_files(spark, data_dir))
            .groupBy("partition_year", "source_file", "municipio").count())


# Cleaning rules ------------------------------------------------------------------------------------

def _range_report(bronze: DataFrame, columns: list[str]) -> DataFrame:
    """Parsed values a range rule sets to null, one row per (raw row, column), in one pass."""
    rules = P.range_rules()

    def entry(c: str) -> Column:
        v = parse_number(c)
        low, high = rules[c]
        inside = F.lit(True)
        if low is not None:
            inside = inside & (v >= low)
        if high is not None:
            inside = inside & (v <= high)
        return F.when(v.isNotNull() & ~inside, F.struct(
            F.lit(c).alias("column_name"), F.col(c).alias("raw"), v.alias("parsed")))

    ts = parse_utc_timestamp("data", "hora_utc")
    stacked = bronze.select("read_seq", ts.alias("timestamp_utc"), F.explode(F.filter(
        F.array(*[entry(c) for c in columns]), lambda x: x.isNotNull())).alias("v"))
    return stacked.select("read_seq", "timestamp_utc", "v.*",
                          F.lit(None).cast("double").alias("cleaned"))


def null_invalid_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly humidity values outside [0, 100] that cleaning sets to null (the row stays)."""
    return _range_report(_bronze(spark, data_dir), [P.HUMIDITY])


def null_negative_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative rainfall values that cleaning sets to null."""
    return _range_report(_bronze(spark, data_dir), [P.PRECIPITATION])


def null_invalid_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside [-20, 50] in the six temperature columns that cleaning sets to null."""
    return _range_report(_bronze(spark, data_dir), [m for m in P.MEASURES if "temperatura" in m])


def drop_invalid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose date and hour do not form a real UTC time."""
    bronze = _bronze(spark, data_dir)
    return (bronze.select("read_seq", "data", "hora_utc", "source_file",
                          parse_utc_timestamp("data", "hora_utc").alias("ts"))
            .where(F.col("ts").isNull()).drop("ts"))


def drop_empty_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a valid time whose measures are all null after parsing and ranges."""
    typed = typed_readings(_bronze(spark, data_dir), keep=("read_seq",))
    return (typed.where(F.col("timestamp_utc").isNotNull() & ~F.col("has_measure"))
            .select("read_seq", "source_file", "timestamp_utc"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (UTC hour, file) key with several usable rows: the row kept and how many were dropped."""
    fates = with_row_fates(_bronze(spark, data_dir))
    usable = fates.where(F.col("reason").isNull() | (F.col("reason") == "duplicate"))
    return (usable.groupBy("timestamp_utc", "source_file")
            .agg(F.min("read_seq").alias("kept_read_seq"),
                 F.count_if(F.col("reason") == "duplicate").alias("dropped"))
            .where(F.col("dropped") > 0))


def drop_working_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows as stored: date, hour and UTC time columns removed, partition keys added."""
    return bronze_to_silver(_bronze(spark, data_dir))


def require_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned layer after the required-column check (it raises if one is missing)."""
    silver = _silver(spark, data_dir)
    require_columns(silver, ["timestamp_local", "municipio"])
    return silver.select("timestamp_local", "municipio", "source_file")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows with the columns, order and types of the mart."""
    return conform(daily_rollup(_silver(spark, data_dir)), P.GOLD_SCHEMA)


def drop_null_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows that never reach the mart because their date or station key is null."""
    silver = _silver(spark, data_dir)
    return silver.where(F.col("timestamp_local").isNull() | F.col("municipio").isNull()).select(
        "source_file", "timestamp_local", "municipio")


# Daily metrics -------------------------------------------------------------------------------------

def daily_rollup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rollup in memory (no write): all nine metrics per local day and station key."""
    return daily_rollup(_silver(spark, data_dir))


def _one_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return daily_rollup(_silver(spark, data_dir)).select("data_local", "municipio", name)


def daily_temp_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "temp_maxima_diaria_c")


def daily_temp_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "temp_minima_diaria_c")


def daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "precipitacao_total_diaria_mm")


def daily_temp_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "temp_media_diaria_c")


def daily_humidity_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "umidade_media_diaria_percentual")


def daily_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "radiacao_total_diaria_kj_m2")


def daily_wind_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "vento_velocidade_media_diaria_ms")


def daily_wind_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_metric(spark, data_dir, "vento_rajada_maxima_diaria_ms")


def rollup_available_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: its source column, whether present, and the daily rows where it has a value."""
    silver = _silver(spark, data_dir)
    gold = daily_rollup(silver)
    counts = gold.agg(*[F.count(m).alias(m) for m in P.GOLD_METRICS[:-1]])
    long = counts.unpivot([], P.GOLD_METRICS[:-1], "metric", "days_with_value")
    sources = F.create_map(*[x for n, (_, src, _, _) in P.DAILY_METRICS.items()
                             for x in (F.lit(n), F.lit(src))])
    return long.select("metric", F.try_element_at(sources, F.col("metric")).alias("source"),
                       F.try_element_at(sources, F.col("metric")).isin(*silver.columns)
                       .alias("present"), "days_with_value")


# Scalar functions ------------------------------------------------------------------------------------

def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw measure texts per column with the number they parse to (null for junk)."""
    bronze = _bronze(spark, data_dir)
    stacked = bronze.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("column_name"), F.col(m).alias("raw")) for m in P.MEASURES
    ])).alias("v")).select("v.*").where(F.col("raw").isNotNull())
    return (stacked.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("rows"))
            .select("column_name", "raw", decimal_point_text(F.col("raw")).alias("with_point"),
                    parse_number(F.col("raw")).alias("value"),
                    is_number_text(F.col("raw")).alias("is_number"), "rows"))


def normalize_hour_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw hour texts and their padded form."""
    return (_bronze(spark, data_dir).groupBy("hora_utc").agg(F.count(F.lit(1)).alias("rows"))
            .select("hora_utc", normalize_hour("hora_utc").alias("hour"), "rows"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's UTC time from its date and hour text (null when not a real time)."""
    return _bronze(spark, data_dir).select(
        "read_seq", "data", "hora_utc", parse_utc_timestamp("data", "hora_utc").alias("timestamp_utc"))


def _utc(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_bronze(spark, data_dir)
            .select("read_seq", parse_utc_timestamp("data", "hora_utc").alias("timestamp_utc"))
            .where(F.col("timestamp_utc").isNotNull()))


def utc_to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid UTC time with its local wall-clock time (UTC-3)."""
    return _utc(spark, data_dir).withColumn("timestamp_local", utc_to_local("timestamp_utc"))


def utc_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid UTC time with the cleaned layer's partition keys (UTC year and month)."""
    return _utc(spark, data_dir).select(
        "read_seq", "timestamp_utc", F.year("timestamp_utc").alias("partition_year"),
        F.month("timestamp_utc").alias("partition_month"))


def local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned row's local calendar date."""
    return _silver(spark, data_dir).select("source_file", "timestamp_local",
                                           F.to_date("timestamp_local").alias("data_local"))


def normalize_station_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station names of the cleaned layer and the mart key each yields."""
    return (_silver(spark, data_dir).groupBy("municipio").agg(F.count(F.lit(1)).alias("rows"))
            .select("municipio", station_key("municipio").alias("station_key"), "rows"))


def _unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir)
    sources = sorted({src for _, src, _, _ in P.DAILY_METRICS.values() if src in silver.columns})
    hourly = silver.select(F.to_date("timestamp_local").alias("data_local"),
                           station_key("municipio").alias("municipio"), *sources)
    return hourly.groupBy("data_local", "municipio").agg(*metric_aggregates(sources))


def thermal_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum minus minimum temperature, taken before rounding."""
    daily = _unrounded(spark, data_dir)
    amp = F.col("temp_maxima_diaria_c") - F.col("temp_minima_diaria_c")
    return daily.select("data_local", "municipio", "temp_maxima_diaria_c", "temp_minima_diaria_c",
                        amp.alias("amplitude"),
                        to_decimal(round_half_even(amp, 2), 10, 2).alias("amplitude_termica_diaria_c"))


def round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics before and after rounding half to even (1 place for rain, else 2)."""
    daily = _unrounded(spark, data_dir)
    cols: list[Column] = []
    for name, (_, _, _, s) in P.DAILY_METRICS.items():
        cols += [F.col(name).alias(f"{name}_raw"), round_half_even(F.col(name), s).alias(name)]
    return daily.select("data_local", "municipio", *cols)


def local_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily row's mart partition keys: local year and month."""
    return daily_rollup(_silver(spark, data_dir)).select("data_local", "municipio", "ano", "mes")


def to_fixed_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded daily metrics as doubles and as the mart's fixed decimals."""
    daily = _unrounded(spark, data_dir)
    cols: list[Column] = []
    for name, (_, _, p, s) in P.DAILY_METRICS.items():
        r = round_half_even(F.col(name), s)
        cols += [r.alias(f"{name}_double"), to_decimal(r, p, s).alias(name)]
    return daily.select("data_local", "municipio", *cols)


_GOLD_SQL = f"WITH gold AS ({SILVER_TO_GOLD_SQL})"
_UTC_SQL = f"CAST({DUCKDB_UTC_TIME} AS TIMESTAMP)"

# Reference answers in DuckDB SQL over bronze_hourly and silver_hourly.
DROP_INVALID_TIMESTAMPS_SQL = f"""
SELECT read_seq, data, hora_utc, source_file FROM bronze_hourly WHERE {_UTC_SQL} IS NULL"""

PARSE_TIMESTAMP_SQL = f"""SELECT read_seq, data, hora_utc, {_UTC_SQL} AS timestamp_utc FROM bronze_hourly"""

UTC_TO_LOCAL_TIME_SQL = f"""
SELECT read_seq, ts AS timestamp_utc, ts - INTERVAL 3 HOUR AS timestamp_local
FROM (SELECT read_seq, {_UTC_SQL} AS ts FROM bronze_hourly) WHERE ts IS NOT NULL"""

UTC_PARTITION_KEYS_SQL = f"""
SELECT read_seq, ts AS timestamp_utc, CAST(year(ts) AS INTEGER) AS partition_year,
       CAST(month(ts) AS INTEGER) AS partition_month
FROM (SELECT read_seq, {_UTC_SQL} AS ts FROM bronze_hourly) WHERE ts IS NOT NULL"""

NORMALIZE_HOUR_TEXT_SQL = """
SELECT hora_utc, lpad(replace(hora_utc, ' UTC', ''),
                      CAST(greatest(length(replace(hora_utc, ' UTC', '')), 4) AS INTEGER), '0') AS hour,
       count(*) AS rows
FROM bronze_hourly GROUP BY hora_utc"""

LOCAL_DATE_SQL = """
SELECT source_file, timestamp_local, CAST(timestamp_local AS DATE) AS data_local FROM silver_hourly"""

NORMALIZE_STATION_KEY_SQL = """
SELECT municipio, upper(replace(municipio, ' ', '_')) AS station_key, count(*) AS rows
FROM silver_hourly GROUP BY municipio"""

DROP_NULL_GROUP_KEYS_SQL = """
SELECT source_file, timestamp_local, municipio FROM silver_hourly
WHERE timestamp_local IS NULL OR municipio IS NULL"""

DAILY_ROLLUP_METRICS_SQL = SILVER_TO_GOLD_SQL

LOCAL_PARTITION_KEYS_SQL = f"{_GOLD_SQL} SELECT data_local, municipio, ano, mes FROM gold"


def _metric_sql(name: str) -> str:
    return f"{_GOLD_SQL} SELECT data_local, municipio, {name} FROM gold"


DAILY_TEMP_MAX_SQL = _metric_sql("temp_maxima_diaria_c")
DAILY_TEMP_MIN_SQL = _metric_sql("temp_minima_diaria_c")
DAILY_PRECIPITATION_SQL = _metric_sql("precipitacao_total_diaria_mm")
DAILY_TEMP_MEAN_SQL = _metric_sql("temp_media_diaria_c")
DAILY_HUMIDITY_MEAN_SQL = _metric_sql("umidade_media_diaria_percentual")
DAILY_RADIATION_SQL = _metric_sql("radiacao_total_diaria_kj_m2")
DAILY_WIND_MEAN_SQL = _metric_sql("vento_velocidade_media_diaria_ms")
DAILY_WIND_MAX_SQL = _metric_sql("vento_rajada_maxima_diaria_ms")
