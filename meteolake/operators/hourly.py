"""Reports over the cleaned hourly layer: cycles, distributions, completeness and gaps.

Aggregations group by small keys and aggregate partially before the shuffle,
so a station key with a large share of rows costs no more than its bytes.
Per-file time-series steps never window over a whole file: they window over
(file, month) buckets and stitch the buckets with a small per-bucket summary,
so a file holding a large share of all rows is still split into many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.functions.numeric import exact, heat_index_c
from meteolake.functions.parsing import shift_hours, station_code, station_key

SENTINEL = -9999.0


def _mean(c: str | Column) -> Column:
    """Mean of non-null doubles as exact sum / count; null over none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(exact(col)).cast("double"), F.count(col).cast("double"))


def _keyed(silver: DataFrame, *cols: str) -> DataFrame:
    return silver.select(station_key("municipio").alias("municipio"), *cols)


def diurnal_temperature_cycle(silver: DataFrame) -> DataFrame:
    """Mean air temperature by local hour of day per station key."""
    t = P.AIR_TEMPERATURE
    rows = _keyed(silver, "timestamp_local", t).withColumn(
        "local_hour", F.hour("timestamp_local").cast("int"))
    return rows.groupBy("municipio", "local_hour").agg(
        _mean(t).alias("mean_temp"), F.count(t).alias("n"))


def daily_peak_hour(silver: DataFrame) -> DataFrame:
    """Local hour of each station key's daily maximum air temperature (earliest on ties)."""
    t = P.AIR_TEMPERATURE
    rows = _keyed(silver, "timestamp_local", t).where(F.col(t).isNotNull())
    daily = rows.groupBy("municipio", F.to_date("timestamp_local").alias("data_local")).agg(
        F.max(t).alias("peak_temp"),
        F.min_by("timestamp_local", F.struct(-F.col(t), F.col("timestamp_local"))).alias("_at"),
    )
    return daily.select("municipio", "data_local",
                        F.hour("_at").cast("int").alias("peak_hour"), "peak_temp")


def wind_rose(silver: DataFrame) -> DataFrame:
    """Share of hours by direction sector (16 x 22.5°) and speed band per station key."""
    d, s = F.col(P.WIND_DIRECTION), F.col(P.WIND_SPEED)
    rows = _keyed(silver, P.WIND_DIRECTION, P.WIND_SPEED).where(
        d.isNotNull() & s.isNotNull() & d.between(0, 360) & (s >= 0))
    sector = F.floor(F.pmod(d + 11.25, F.lit(360.0)) / 22.5).cast("int")
    band = F.when(s < 2, 0).when(s < 4, 1).when(s < 6, 2).otherwise(3)
    counts = rows.groupBy("municipio", sector.alias("sector"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("hours"))
    total = F.sum("hours").over(Window.partitionBy("municipio"))
    return counts.withColumn("share", F.col("hours") / total)


def hourly_precipitation_histogram(silver: DataFrame) -> DataFrame:
    """Hours per rainfall-intensity bin per station key."""
    p = F.col(P.PRECIPITATION)
    bin_ = (F.when(p == 0, "0").when(p <= 1, "0-1").when(p <= 5, "1-5")
            .when(p <= 10, "5-10").otherwise(">10"))
    rows = _keyed(silver, P.PRECIPITATION).where(p.isNotNull())
    return rows.groupBy("municipio", bin_.alias("bin")).agg(F.count(F.lit(1)).alias("hours"))


def sentinel_counts(silver: DataFrame, columns=P.UNRANGED_MEASURES) -> DataFrame:
    """-9999 sentinels left in the unranged columns, per column and station key."""
    per_key = _keyed(silver, *columns).groupBy("municipio").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c) == SENTINEL).alias(c) for c in columns],
    )
    long = per_key.unpivot(["municipio", "rows"], list(columns), "column_name", "sentinel_rows")
    return long.where(F.col("sentinel_rows") > 0).select(
        "column_name", "municipio", F.col("sentinel_rows").cast("bigint"), "rows")


def station_month_completeness(silver: DataFrame) -> DataFrame:
    """Share of a local calendar month's hours present per station key."""
    t = P.AIR_TEMPERATURE
    # Distinct hours first (files repeating an hour count once), then months.
    hours = _keyed(silver, "timestamp_local", t).groupBy("municipio", "timestamp_local").agg(
        F.max(F.col(t).isNotNull()).alias("has_temp"))
    month_start = F.trunc("timestamp_local", "month")
    months = hours.groupBy(
        "municipio",
        F.year("timestamp_local").cast("int").alias("year"),
        F.month("timestamp_local").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("hours_present"),
          F.count_if("has_temp").alias("temp_hours"),
          F.first(month_start).alias("_m"))
    expected = (F.date_diff(F.add_months("_m", 1), "_m") * 24).cast("int")
    return months.select(
        "municipio", "year", "month", "hours_present",
        expected.alias("expected_hours"),
        (F.col("hours_present") / expected).alias("completeness"),
        "temp_hours",
    )


def with_next_time(points: DataFrame, key: str, ts: str = "timestamp_local",
                   value: str | None = None) -> DataFrame:
    """Adds next_ts (and next_value for value): the next later point of the same key.

    points must hold distinct (key, ts). The lead runs inside (key, month)
    buckets, so window partitions are bounded by a month of points however
    large a key is. The first point of each bucket comes out of the same
    window (no second pass over the points); a lead over those few rows per
    key links each bucket's last point to the next non-empty bucket.
    """
    inner = Window.partitionBy(key, "_bucket").orderBy(ts)
    cols = {"_next_in": F.lead(ts).over(inner), "_rn": F.row_number().over(inner)}
    if value:
        cols["_next_v_in"] = F.lead(value).over(inner)
    bucketed = points.withColumn("_bucket", F.trunc(ts, "month")).withColumns(cols)
    following = Window.partitionBy(key).orderBy("_bucket")
    firsts = bucketed.where(F.col("_rn") == 1)
    links = firsts.select(
        key, "_bucket", F.lead(ts).over(following).alias("_next_bucket_first"),
        *([F.lead(value).over(following).alias("_next_bucket_v")] if value else []))
    out = (bucketed.join(links, [key, "_bucket"])
           .withColumn("next_ts", F.coalesce("_next_in", "_next_bucket_first")))
    drop = ["_bucket", "_next_in", "_rn", "_next_bucket_first"]
    if value:
        out = out.withColumn("next_value", F.when(F.col("_next_in").isNotNull(), F.col("_next_v_in"))
                             .otherwise(F.col("_next_bucket_v")))
        drop += ["_next_v_in", "_next_bucket_v"]
    return out.drop(*drop)


def _hours_between(a: str, b: str) -> Column:
    """Hours from wall-clock a to b, with no time-zone conversion."""
    return F.timestamp_diff("SECOND", F.col(a), F.col(b)) / 3600.0


def hourly_gap_runs(silver: DataFrame) -> DataFrame:
    """Gaps in each station file's hourly series: surrounding hours and hours missing."""
    points = silver.select("source_file", "timestamp_local").distinct()
    nxt = with_next_time(points, "source_file")
    gap = _hours_between("timestamp_local", "next_ts")
    return nxt.where(F.col("next_ts").isNotNull() & (gap > 1)).select(
        "source_file",
        F.col("timestamp_local").alias("gap_after"),
        F.col("next_ts").alias("gap_before"),
        (F.ceil(gap) - 1).cast("bigint").alias("missing_hours"),
    )


def short_gap_interpolation(silver: DataFrame, max_missing: int = 3) -> DataFrame:
    """Linear interpolation of runs of 1..max_missing missing hourly air temperatures per file."""
    t = P.AIR_TEMPERATURE
    points = (silver.where(F.col(t).isNotNull())
              .groupBy("source_file", "timestamp_local").agg(F.first(t).alias("v")))
    pairs = (with_next_time(points, "source_file", value="v")
             .where(F.col("next_ts").isNotNull())
             .withColumn("_gap", _hours_between("timestamp_local", "next_ts"))
             .where((F.col("_gap") > 1) & (F.col("_gap") <= max_missing + 1)))
    filled = pairs.select(
        "source_file", "timestamp_local", "next_ts", "v", F.col("next_value").alias("v_b"), "_gap",
        F.explode(F.sequence(F.lit(1), F.ceil("_gap").cast("int") - 1)).alias("_k"),
    ).withColumn("_h", F.col("timestamp_local") + F.make_dt_interval(F.lit(0), F.col("_k")))
    filled = filled.where(F.col("_h") < F.col("next_ts"))
    frac = F.col("_k") / F.col("_gap")
    return filled.select(
        "source_file",
        F.col("_h").alias("timestamp_local"),
        (F.col("v") + (F.col("v_b") - F.col("v")) * frac).alias("temp_filled"),
    )


def synoptic_3hour_resample(silver: DataFrame) -> DataFrame:
    """Three-hour local bins (00, 03, ..., 21) per station file."""
    ts = F.col("timestamp_local")
    # Wall-clock arithmetic keeps the value without zone: drop minutes, seconds
    # and the hour's remainder modulo 3.
    bin_start = ts - F.make_dt_interval(F.lit(0), F.hour(ts) % 3, F.minute(ts), F.second(ts))
    w = P.WIND_SPEED
    return silver.groupBy("source_file", bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        _mean(P.AIR_TEMPERATURE).alias("mean_temp"),
        F.sum(exact(F.col(P.PRECIPITATION))).cast("double").alias("precip"),
        F.max(F.when(F.col(w) >= 0, F.col(w))).alias("max_wind"),
    )


def heat_index_daily_max(silver: DataFrame) -> DataFrame:
    """Daily maximum NWS heat index per station key from hourly temperature and humidity."""
    t, h = F.col(P.AIR_TEMPERATURE), F.col(P.HUMIDITY)
    rows = _keyed(silver, "timestamp_local", P.AIR_TEMPERATURE, P.HUMIDITY).where(
        t.isNotNull() & h.isNotNull())
    return rows.groupBy("municipio", F.to_date("timestamp_local").alias("data_local")).agg(
        F.max(heat_index_c(t, h)).alias("max_heat_index_c"),
        F.count(F.lit(1)).alias("hours"),
    )


def utc_local_month_shift(silver: DataFrame) -> DataFrame:
    """Rows per stored UTC month whose local calendar month differs."""
    ts = F.col("timestamp_local")
    shifted = (F.year(ts) != F.col("partition_year")) | (F.month(ts) != F.col("partition_month"))
    return silver.groupBy("partition_year", "partition_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(shifted).alias("shifted_rows"))


def column_fill_rates(silver: DataFrame, measures=P.MEASURES) -> DataFrame:
    """Fraction of non-null values per measure column and UTC year."""
    per_year = silver.groupBy("partition_year").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(m).alias(m) for m in measures])
    long = per_year.unpivot(["partition_year", "rows"], list(measures), "column_name", "non_null")
    return long.select("column_name", "partition_year", "rows",
                       F.col("non_null").cast("bigint"),
                       (F.col("non_null") / F.col("rows")).alias("fill_rate"))


def station_coverage_span(silver: DataFrame) -> DataFrame:
    """First and last hour, distinct hours and files per station code."""
    rows = silver.select(station_code("source_file").alias("station_code"),
                         "source_file", "timestamp_local").where(
        F.col("station_code").isNotNull())
    spans = rows.groupBy("station_code").agg(
        F.min("timestamp_local").alias("first_hour"),
        F.max("timestamp_local").alias("last_hour"),
        F.count_distinct("timestamp_local").alias("hours"),
        F.count_distinct("source_file").alias("files"),
    )
    whole = F.floor(_hours_between("first_hour", "last_hour")) + 1
    return spans.withColumn("span_coverage", F.col("hours") / whole)


def cross_file_station_duplicates(silver: DataFrame) -> DataFrame:
    """Station-hours present in two or more files, with their temperature spread."""
    t = P.AIR_TEMPERATURE
    rows = silver.select(station_code("source_file").alias("station_code"),
                         "source_file", "timestamp_local", t).where(
        F.col("station_code").isNotNull())
    groups = rows.groupBy("station_code", "timestamp_local").agg(
        F.count_distinct("source_file").alias("n_files"),
        (F.max(t) - F.min(t)).alias("temp_spread"),
    )
    return groups.where(F.col("n_files") >= 2)


_KEY_SQL = "upper(replace(municipio, ' ', '_'))"
_CODE_SQL = ("CASE WHEN regexp_matches(source_file, 'OBS_NE_PB_([^_]*)_') "
             "THEN regexp_extract(source_file, 'OBS_NE_PB_([^_]*)_', 1) END")


def _mean_sql(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38,6))) AS DOUBLE) / nullif(count({c}), 0)"


def _heat_index_sql(t: str, h: str) -> str:
    f = f"({t} * 9.0 / 5.0 + 32.0)"
    simple = f"(0.5 * ({f} + 61.0 + ({f} - 68.0) * 1.2 + {h} * 0.094))"
    roth = (f"(-42.379 + 2.04901523 * {f} + 10.14333127 * {h} - 0.22475541 * {f} * {h} "
            f"- 0.00683783 * {f} * {f} - 0.05481717 * {h} * {h} + 0.00122874 * {f} * {f} * {h} "
            f"+ 0.00085282 * {f} * {h} * {h} - 0.00000199 * {f} * {f} * {h} * {h})")
    adj = (f"(CASE WHEN {h} < 13.0 AND {f} >= 80.0 AND {f} <= 112.0 "
           f"THEN {roth} - ((13.0 - {h}) / 4.0) * sqrt((17.0 - abs({f} - 95.0)) / 17.0) "
           f"WHEN {h} > 85.0 AND {f} >= 80.0 AND {f} <= 87.0 "
           f"THEN {roth} + (({h} - 85.0) / 10.0) * ((87.0 - {f}) / 5.0) ELSE {roth} END)")
    return f"((CASE WHEN ({simple} + {f}) / 2.0 >= 80.0 THEN {adj} ELSE {simple} END) - 32.0) * 5.0 / 9.0"


_T, _H, _P = P.AIR_TEMPERATURE, P.HUMIDITY, P.PRECIPITATION
_WD, _WS = P.WIND_DIRECTION, P.WIND_SPEED

def rainy_hours(silver: DataFrame, dry_hours: int = 6) -> DataFrame:
    """(station_code, timestamp_local, rain, event_start) of every hour with rain.

    An event is a run of rainy hours with at most dry_hours from one to the next.
    Overlapping files count once: an hour's rain is the largest value any file has for it.
    """
    p = F.col(P.PRECIPITATION)
    hours = (silver.select(station_code("source_file").alias("station_code"), "timestamp_local", p.alias("rain"))
             .where(F.col("station_code").isNotNull() & (F.col("rain") > 0) & (F.col("rain") < float("inf")))
             .groupBy("station_code", "timestamp_local").agg(F.max("rain").alias("rain")))
    in_time = Window.partitionBy("station_code").orderBy("timestamp_local")
    before = F.lag("timestamp_local").over(in_time)
    starts = hours.withColumn("_start", F.when(
        before.isNull() | (F.col("timestamp_local") > shift_hours(before, dry_hours)), F.col("timestamp_local")))
    return starts.withColumn("event_start", F.last("_start", ignorenulls=True).over(in_time)).drop("_start")


def rain_events(silver: DataFrame, dry_hours: int = 6) -> DataFrame:
    """Rain events per station, with their length, total and peak."""
    return rainy_hours(silver, dry_hours).groupBy("station_code", "event_start").agg(
        F.max("timestamp_local").alias("event_end"),
        F.count(F.lit(1)).alias("rainy_hours"),
        F.sum(exact(F.col("rain"))).cast("double").alias("total_mm"),
        F.max("rain").alias("peak_mm"),
        F.min(F.struct((-F.col("rain")).alias("r"), "timestamp_local")).getField("timestamp_local").alias("peak_hour"))


# Reference answers in DuckDB SQL over silver_hourly.
DIURNAL_TEMPERATURE_CYCLE_SQL = f"""
SELECT {_KEY_SQL} AS municipio, CAST(hour(timestamp_local) AS INTEGER) AS local_hour,
       {_mean_sql(_T)} AS mean_temp, count({_T}) AS n
FROM silver_hourly GROUP BY ALL"""

DAILY_PEAK_HOUR_SQL = f"""
SELECT municipio, data_local, CAST(hour(timestamp_local) AS INTEGER) AS peak_hour, {_T} AS peak_temp
FROM (SELECT {_KEY_SQL} AS municipio, CAST(timestamp_local AS DATE) AS data_local, timestamp_local, {_T}
      FROM silver_hourly WHERE {_T} IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY municipio, data_local
                           ORDER BY {_T} DESC, timestamp_local) = 1"""

WIND_ROSE_SQL = f"""
SELECT municipio, sector, band, hours, hours / sum(hours) OVER (PARTITION BY municipio) AS share
FROM (SELECT {_KEY_SQL} AS municipio,
             CAST(floor((({_WD} + 11.25) % 360) / 22.5) AS INTEGER) AS sector,
             CASE WHEN {_WS} < 2 THEN 0 WHEN {_WS} < 4 THEN 1 WHEN {_WS} < 6 THEN 2 ELSE 3 END AS band,
             count(*) AS hours
      FROM silver_hourly
      WHERE {_WD} BETWEEN 0 AND 360 AND {_WS} >= 0
      GROUP BY ALL)"""

HOURLY_PRECIPITATION_HISTOGRAM_SQL = f"""
SELECT {_KEY_SQL} AS municipio,
       CASE WHEN {_P} = 0 THEN '0' WHEN {_P} <= 1 THEN '0-1' WHEN {_P} <= 5 THEN '1-5'
            WHEN {_P} <= 10 THEN '5-10' ELSE '>10' END AS bin,
       count(*) AS hours
FROM silver_hourly WHERE {_P} IS NOT NULL GROUP BY ALL"""

SENTINEL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {_KEY_SQL} AS municipio,
       count(*) FILTER (WHERE {c} = -9999) AS sentinel_rows, count(*) AS rows
FROM silver_hourly GROUP BY 2 HAVING count(*) FILTER (WHERE {c} = -9999) > 0"""
    for c in P.UNRANGED_MEASURES)

STATION_MONTH_COMPLETENESS_SQL = f"""
WITH hours AS (
  SELECT {_KEY_SQL} AS municipio, timestamp_local, bool_or({_T} IS NOT NULL) AS has_temp
  FROM silver_hourly GROUP BY ALL
), months AS (
  SELECT municipio, CAST(year(timestamp_local) AS INTEGER) AS year,
         CAST(month(timestamp_local) AS INTEGER) AS month,
         count(*) AS hours_present, count(*) FILTER (WHERE has_temp) AS temp_hours
  FROM hours GROUP BY ALL
)
SELECT municipio, year, month, hours_present,
       CAST(24 * (last_day(make_date(year, month, 1)) - make_date(year, month, 1) + 1) AS INTEGER)
         AS expected_hours,
       hours_present / (24 * (last_day(make_date(year, month, 1)) - make_date(year, month, 1) + 1))
         AS completeness,
       temp_hours
FROM months"""

HOURLY_GAP_RUNS_SQL = """
SELECT source_file, timestamp_local AS gap_after, next_ts AS gap_before,
       CAST(ceil(date_diff('second', timestamp_local, next_ts) / 3600.0) - 1 AS BIGINT) AS missing_hours
FROM (SELECT source_file, timestamp_local,
             lead(timestamp_local) OVER (PARTITION BY source_file ORDER BY timestamp_local) AS next_ts
      FROM (SELECT DISTINCT source_file, timestamp_local FROM silver_hourly))
WHERE next_ts IS NOT NULL AND date_diff('second', timestamp_local, next_ts) > 3600"""

CROSS_FILE_STATION_DUPLICATES_SQL = f"""
SELECT {_CODE_SQL} AS station_code, timestamp_local, count(DISTINCT source_file) AS n_files,
       max({_T}) - min({_T}) AS temp_spread
FROM silver_hourly WHERE {_CODE_SQL} IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT source_file) >= 2"""

UTC_LOCAL_MONTH_SHIFT_SQL = """
SELECT partition_year, partition_month, count(*) AS rows,
       count(*) FILTER (WHERE year(timestamp_local) <> partition_year
                         OR month(timestamp_local) <> partition_month) AS shifted_rows
FROM silver_hourly GROUP BY ALL"""

COLUMN_FILL_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, partition_year, count(*) AS rows, count({c}) AS non_null,
       count({c}) / count(*) AS fill_rate
FROM silver_hourly GROUP BY partition_year""" for c in P.MEASURES)

STATION_COVERAGE_SPAN_SQL = f"""
SELECT station_code, first_hour, last_hour, hours, files,
       hours / (floor(date_diff('second', first_hour, last_hour) / 3600.0) + 1) AS span_coverage
FROM (SELECT {_CODE_SQL} AS station_code, min(timestamp_local) AS first_hour,
             max(timestamp_local) AS last_hour, count(DISTINCT timestamp_local) AS hours,
             count(DISTINCT source_file) AS files
      FROM silver_hourly WHERE {_CODE_SQL} IS NOT NULL GROUP BY 1)"""

SHORT_GAP_INTERPOLATION_SQL = f"""
WITH pts AS (
  SELECT source_file, timestamp_local, first({_T}) AS v
  FROM silver_hourly WHERE {_T} IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT source_file, timestamp_local AS a, v AS v_a,
         lead(timestamp_local) OVER w AS b, lead(v) OVER w AS v_b
  FROM pts WINDOW w AS (PARTITION BY source_file ORDER BY timestamp_local)
), short AS (
  SELECT *, date_diff('second', a, b) / 3600.0 AS gap FROM pairs
  WHERE b IS NOT NULL AND date_diff('second', a, b) > 3600 AND date_diff('second', a, b) <= 4 * 3600
)
SELECT source_file, a + to_hours(k) AS timestamp_local, v_a + (v_b - v_a) * k / gap AS temp_filled
FROM (SELECT *, unnest(generate_series(1, CAST(ceil(gap) AS BIGINT) - 1)) AS k FROM short)
WHERE a + to_hours(k) < b"""

SYNOPTIC_3HOUR_RESAMPLE_SQL = f"""
SELECT source_file,
       date_trunc('day', timestamp_local) + to_hours(CAST(floor(hour(timestamp_local) / 3) * 3 AS BIGINT))
         AS bin_start,
       count(*) AS n_rows, {_mean_sql(_T)} AS mean_temp,
       CAST(sum(CAST({_P} AS DECIMAL(38,6))) AS DOUBLE) AS precip,
       max(CASE WHEN {_WS} >= 0 THEN {_WS} END) AS max_wind
FROM silver_hourly GROUP BY ALL"""

HEAT_INDEX_DAILY_MAX_SQL = f"""
SELECT {_KEY_SQL} AS municipio, CAST(timestamp_local AS DATE) AS data_local,
       max({_heat_index_sql(_T, _H)}) AS max_heat_index_c, count(*) AS hours
FROM silver_hourly WHERE {_T} IS NOT NULL AND {_H} IS NOT NULL GROUP BY ALL"""

RAIN_EVENTS_SQL = f"""
WITH hours AS (
  SELECT regexp_extract(source_file, 'OBS_NE_PB_([^_]*)_', 1) AS station_code, timestamp_local AS t,
         max({P.PRECIPITATION}) AS rain
  FROM silver_hourly
  WHERE regexp_matches(source_file, 'OBS_NE_PB_([^_]*)_') AND {P.PRECIPITATION} > 0 AND isfinite({P.PRECIPITATION})
  GROUP BY ALL),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 6 HOUR, true) AS starts FROM hours
  WINDOW w AS (PARTITION BY station_code ORDER BY t)),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station_code ORDER BY t) AS event FROM marked)
SELECT station_code, min(t) AS event_start, max(t) AS event_end, count(*) AS rainy_hours,
       CAST(sum(CAST(rain AS DECIMAL(38,6))) AS DOUBLE) AS total_mm, max(rain) AS peak_mm,
       arg_max(t, (rain, -epoch(t))) AS peak_hour
FROM numbered GROUP BY station_code, event"""
