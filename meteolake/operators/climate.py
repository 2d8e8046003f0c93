"""Climate analytics over the daily mart (one row per local day and station key).

The daily mart is small next to the hourly data: a station key has at most one
row per day however many hourly rows or files feed it, so windows partitioned
by station key hold at most a few thousand rows even for the hottest key.
Exact decimal sums keep every total independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.rollup import SILVER_TO_GOLD_SQL

TEMP = "temp_media_diaria_c"
TMAX = "temp_maxima_diaria_c"
TMIN = "temp_minima_diaria_c"
PRECIP = "precipitacao_total_diaria_mm"
RAINY_DAY_MM = 1.0
HOT_DAY_C = 33.0
COOLING_BASE_C = 18.0


def _mean(c: str) -> Column:
    """Mean of the non-null decimals: exact sum / count, in double; null over none."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def _day_number(c: str = "data_local") -> Column:
    return F.unix_date(F.col(c))


def monthly_station_summary(gold: DataFrame) -> DataFrame:
    """Temperature mean and extremes, rainfall total and rainy days per key and month."""
    return gold.groupBy("municipio", "ano", "mes").agg(
        F.count(F.lit(1)).alias("days"),
        _mean(TEMP).alias("mean_temp"),
        F.max(TMAX).alias("max_temp"),
        F.min(TMIN).alias("min_temp"),
        F.sum(PRECIP).cast("decimal(18,1)").alias("total_precip"),
        F.count_if(F.col(PRECIP) >= RAINY_DAY_MM).alias("rainy_days"),
    )


def annual_station_summary(gold: DataFrame) -> DataFrame:
    """Yearly climate summary per station key, with the wettest day's total."""
    return gold.groupBy("municipio", "ano").agg(
        F.count(F.lit(1)).alias("days"),
        _mean(TEMP).alias("mean_temp"),
        F.max(TMAX).alias("max_temp"),
        F.min(TMIN).alias("min_temp"),
        F.sum(PRECIP).cast("decimal(18,1)").alias("total_precip"),
        F.count_if(F.col(PRECIP) >= RAINY_DAY_MM).alias("rainy_days"),
        F.max(PRECIP).alias("max_daily_precip"),
    )


def monthly_climatology(gold: DataFrame) -> DataFrame:
    """Calendar-month normals per station key over all years present."""
    return gold.groupBy("municipio", F.col("mes").alias("month")).agg(
        F.count_distinct("ano").alias("years"),
        _mean(TEMP).alias("mean_temp"),
        (F.sum(PRECIP).cast("double") / F.count_distinct("ano")).alias("mean_monthly_precip"),
    ).select("municipio", F.col("month").cast("int"), "years", "mean_temp",
             "mean_monthly_precip")


def daily_temperature_anomaly(gold: DataFrame) -> DataFrame:
    """Daily mean temperature minus the station key's calendar-month normal.

    The normal is a window aggregate over (key, calendar month), which avoids
    a second aggregation and join; each window holds ~31 rows per year.
    """
    w = Window.partitionBy("municipio", "mes")
    days = gold.where(F.col(TEMP).isNotNull()).select("data_local", "municipio", "mes", TEMP)
    clim = F.sum(TEMP).over(w).cast("double") / F.count(TEMP).over(w).cast("double")
    return days.select(
        "data_local", "municipio",
        F.col(TEMP).cast("double").alias("temp_media"),
        clim.alias("clim_mean"),
    ).withColumn("anomaly", F.col("temp_media") - F.col("clim_mean"))


def rolling_7day_precipitation(gold: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day rainfall total per station key and day."""
    w = Window.partitionBy("municipio").orderBy(_day_number()).rangeBetween(-6, 0)
    return gold.select(
        "data_local", "municipio",
        F.sum(PRECIP).over(w).cast("decimal(18,1)").alias("precip_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


def rolling_30day_mean_temperature(gold: DataFrame) -> DataFrame:
    """Trailing thirty-calendar-day mean of the daily mean temperature."""
    w = Window.partitionBy("municipio").orderBy(_day_number()).rangeBetween(-29, 0)
    return gold.select(
        "data_local", "municipio",
        F.try_divide(F.sum(TEMP).over(w).cast("double"),
                     F.count(TEMP).over(w).cast("double")).alias("mean_30d"),
        F.count(TEMP).over(w).cast("int").alias("n_days"),
    )


def _runs(days: DataFrame, part: list[str]) -> DataFrame:
    """Runs of consecutive calendar days (gaps and islands) within each partition."""
    order = Window.partitionBy(*part).orderBy("data_local")
    island = _day_number() - F.row_number().over(order)
    return (days.withColumn("_island", island)
            .groupBy(*part, "_island")
            .agg(F.min("data_local").alias("start_date"),
                 F.max("data_local").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"),
                 F.max(TMAX).alias("peak")))


def dry_spell_lengths(gold: DataFrame) -> DataFrame:
    """Longest run of consecutive dry days per station key and year (0 if none).

    One pass over the mart: dry and wet days form separate islands, so every
    (key, year) appears through its islands even without a dry day.
    """
    dry = F.col(PRECIP) < RAINY_DAY_MM
    days = gold.select("municipio", "ano", "data_local", dry.alias("_dry"))
    order = Window.partitionBy("municipio", "ano", "_dry").orderBy("data_local")
    islands = (days.withColumn("_island", _day_number() - F.row_number().over(order))
               .groupBy("municipio", "ano", "_dry", "_island")
               .agg(F.min("data_local").alias("start"), F.count(F.lit(1)).alias("days")))
    best = islands.groupBy("municipio", "ano").agg(
        F.max(F.when(F.col("_dry"), F.struct(
            F.col("days"), F.negative(F.unix_date("start")).alias("neg_start"))))
        .alias("_best"))
    return best.select(
        "municipio", "ano",
        F.coalesce(F.col("_best.days"), F.lit(0)).cast("int").alias("longest_spell"),
        F.date_from_unix_date(F.negative(F.col("_best.neg_start"))).alias("spell_start"))


def heat_wave_runs(gold: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of min_days or more consecutive hot days per station key, across months and years."""
    hot = gold.where(F.col(TMAX) >= HOT_DAY_C).select("municipio", "data_local", TMAX)
    return (_runs(hot, ["municipio"]).where(F.col("days") >= min_days)
            .select("municipio", "start_date", "end_date", "days", "peak"))


def _top_days(gold: DataFrame, metric: str, k: int) -> DataFrame:
    w = Window.partitionBy("municipio").orderBy(F.col(metric).desc(), F.col("data_local").asc())
    return (gold.where(F.col(metric).isNotNull())
            .select("municipio", "data_local", metric)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("municipio", F.col("rank").cast("int"), "data_local", metric))


def hottest_days_topk(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k hottest days of each station key; ties go to the earlier day."""
    return _top_days(gold, TMAX, k)


def wettest_days_topk(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k rainiest days of each station key; ties go to the earlier day."""
    return _top_days(gold, PRECIP, k)


def annual_rainfall_rank(gold: DataFrame) -> DataFrame:
    """Dense rank of station keys by yearly rainfall within each year."""
    totals = gold.groupBy("ano", "municipio").agg(
        F.sum(PRECIP).cast("decimal(18,1)").alias("total_precip"))
    w = Window.partitionBy("ano").orderBy(F.col("total_precip").desc())
    return totals.withColumn("rank", F.dense_rank().over(w).cast("int"))


def day_over_day_change(gold: DataFrame) -> DataFrame:
    """Change in daily mean temperature from the station key's previous reported day."""
    w = Window.partitionBy("municipio").orderBy("data_local")
    prev = gold.select(
        "data_local", "municipio", TEMP,
        F.lag("data_local").over(w).alias("prev_date"),
        F.lag(TEMP).over(w).alias("_prev_temp"),
    )
    return prev.where(F.col("prev_date").isNotNull()).select(
        "data_local", "municipio", "prev_date",
        F.date_diff("data_local", "prev_date").cast("int").alias("days_gap"),
        (F.col(TEMP) - F.col("_prev_temp")).cast("decimal(11,2)").alias("temp_change"),
    )


def monthly_precipitation_pivot(gold: DataFrame) -> DataFrame:
    """One row per station key and year with twelve monthly rainfall totals."""
    wide = (gold.groupBy("municipio", "ano")
            .pivot("mes", list(range(1, 13)))
            .agg(F.sum(PRECIP).cast("decimal(18,1)")))
    return wide.select("municipio", "ano",
                       *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def cooling_degree_days(gold: DataFrame, base_c: float = COOLING_BASE_C) -> DataFrame:
    """Monthly cooling degree days above base_c from the daily mean temperature."""
    excess = F.greatest(F.lit(0).cast("decimal(10,2)"),
                        F.col(TEMP) - F.lit(base_c).cast("decimal(10,2)"))
    return gold.where(F.col(TEMP).isNotNull()).groupBy("municipio", "ano", "mes").agg(
        F.sum(excess).cast("decimal(18,2)").alias("cdd"),
        F.count(F.lit(1)).alias("days"),
    )


_GOLD = f"WITH gold AS ({SILVER_TO_GOLD_SQL})"

# Reference answers in DuckDB SQL over silver_hourly.
MONTHLY_STATION_SUMMARY_SQL = f"""{_GOLD}
SELECT municipio, ano, mes, count(*) AS days,
       CAST(sum({TEMP}) AS DOUBLE) / nullif(count({TEMP}), 0) AS mean_temp,
       max({TMAX}) AS max_temp, min({TMIN}) AS min_temp,
       CAST(sum({PRECIP}) AS DECIMAL(18,1)) AS total_precip,
       count(*) FILTER (WHERE {PRECIP} >= 1.0) AS rainy_days
FROM gold GROUP BY ALL"""

ANNUAL_STATION_SUMMARY_SQL = f"""{_GOLD}
SELECT municipio, ano, count(*) AS days,
       CAST(sum({TEMP}) AS DOUBLE) / nullif(count({TEMP}), 0) AS mean_temp,
       max({TMAX}) AS max_temp, min({TMIN}) AS min_temp,
       CAST(sum({PRECIP}) AS DECIMAL(18,1)) AS total_precip,
       count(*) FILTER (WHERE {PRECIP} >= 1.0) AS rainy_days,
       max({PRECIP}) AS max_daily_precip
FROM gold GROUP BY ALL"""

MONTHLY_CLIMATOLOGY_SQL = f"""{_GOLD}
SELECT municipio, mes AS month, count(DISTINCT ano) AS years,
       CAST(sum({TEMP}) AS DOUBLE) / nullif(count({TEMP}), 0) AS mean_temp,
       CAST(sum({PRECIP}) AS DOUBLE) / count(DISTINCT ano) AS mean_monthly_precip
FROM gold GROUP BY ALL"""

DAILY_TEMPERATURE_ANOMALY_SQL = f"""{_GOLD}
SELECT data_local, municipio, CAST({TEMP} AS DOUBLE) AS temp_media,
       CAST(sum({TEMP}) OVER w AS DOUBLE) / count({TEMP}) OVER w AS clim_mean,
       CAST({TEMP} AS DOUBLE) - CAST(sum({TEMP}) OVER w AS DOUBLE) / count({TEMP}) OVER w AS anomaly
FROM gold WHERE {TEMP} IS NOT NULL
WINDOW w AS (PARTITION BY municipio, mes)"""

ROLLING_7DAY_PRECIPITATION_SQL = f"""{_GOLD}
SELECT data_local, municipio,
       CAST(sum({PRECIP}) OVER w AS DECIMAL(18,1)) AS precip_7d,
       CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM gold
WINDOW w AS (PARTITION BY municipio ORDER BY data_local
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

ROLLING_30DAY_MEAN_TEMPERATURE_SQL = f"""{_GOLD}
SELECT data_local, municipio,
       CAST(sum({TEMP}) OVER w AS DOUBLE) / nullif(count({TEMP}) OVER w, 0) AS mean_30d,
       CAST(count({TEMP}) OVER w AS INTEGER) AS n_days
FROM gold
WINDOW w AS (PARTITION BY municipio ORDER BY data_local
             RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""

DRY_SPELL_LENGTHS_SQL = f"""{_GOLD},
dry AS (
  SELECT municipio, ano, data_local,
         data_local - CAST(row_number() OVER (PARTITION BY municipio, ano ORDER BY data_local)
                           AS INTEGER) AS island
  FROM gold WHERE {PRECIP} < 1.0
), spells AS (
  SELECT municipio, ano, min(data_local) AS start_date, count(*) AS days
  FROM dry GROUP BY municipio, ano, island
), best AS (
  SELECT * FROM spells
  QUALIFY row_number() OVER (PARTITION BY municipio, ano ORDER BY days DESC, start_date) = 1
)
SELECT k.municipio, k.ano, CAST(coalesce(b.days, 0) AS INTEGER) AS longest_spell,
       b.start_date AS spell_start
FROM (SELECT DISTINCT municipio, ano FROM gold) k
LEFT JOIN best b USING (municipio, ano)"""

HEAT_WAVE_RUNS_SQL = f"""{_GOLD},
hot AS (
  SELECT municipio, data_local, {TMAX},
         data_local - CAST(row_number() OVER (PARTITION BY municipio ORDER BY data_local)
                           AS INTEGER) AS island
  FROM gold WHERE {TMAX} >= 33.0
)
SELECT municipio, min(data_local) AS start_date, max(data_local) AS end_date,
       CAST(count(*) AS INTEGER) AS days, max({TMAX}) AS peak
FROM hot GROUP BY municipio, island HAVING count(*) >= 3"""

HOTTEST_DAYS_TOPK_SQL = f"""{_GOLD}
SELECT municipio, CAST(rank AS INTEGER) AS rank, data_local, {TMAX} FROM (
  SELECT municipio, data_local, {TMAX},
         row_number() OVER (PARTITION BY municipio ORDER BY {TMAX} DESC, data_local) AS rank
  FROM gold WHERE {TMAX} IS NOT NULL) WHERE rank <= 10"""

WETTEST_DAYS_TOPK_SQL = f"""{_GOLD}
SELECT municipio, CAST(rank AS INTEGER) AS rank, data_local, {PRECIP} FROM (
  SELECT municipio, data_local, {PRECIP},
         row_number() OVER (PARTITION BY municipio ORDER BY {PRECIP} DESC, data_local) AS rank
  FROM gold WHERE {PRECIP} IS NOT NULL) WHERE rank <= 10"""

ANNUAL_RAINFALL_RANK_SQL = f"""{_GOLD}
SELECT ano, municipio, total_precip,
       CAST(dense_rank() OVER (PARTITION BY ano ORDER BY total_precip DESC) AS INTEGER) AS rank
FROM (SELECT ano, municipio, CAST(sum({PRECIP}) AS DECIMAL(18,1)) AS total_precip
      FROM gold GROUP BY ALL)"""

DAY_OVER_DAY_CHANGE_SQL = f"""{_GOLD}
SELECT data_local, municipio, prev_date, CAST(data_local - prev_date AS INTEGER) AS days_gap,
       CAST({TEMP} - prev_temp AS DECIMAL(11,2)) AS temp_change
FROM (SELECT data_local, municipio, {TEMP},
             lag(data_local) OVER w AS prev_date, lag({TEMP}) OVER w AS prev_temp
      FROM gold WINDOW w AS (PARTITION BY municipio ORDER BY data_local))
WHERE prev_date IS NOT NULL"""

MONTHLY_PRECIPITATION_PIVOT_SQL = f"""{_GOLD}
SELECT municipio, ano,
       {", ".join(f"CAST(sum({PRECIP}) FILTER (WHERE mes = {m}) AS DECIMAL(18,1)) AS m{m:02d}"
                  for m in range(1, 13))}
FROM gold GROUP BY ALL"""

COOLING_DEGREE_DAYS_SQL = f"""{_GOLD}
SELECT municipio, ano, mes,
       CAST(sum(greatest(0, {TEMP} - 18.00)) AS DECIMAL(18,2)) AS cdd, count(*) AS days
FROM gold WHERE {TEMP} IS NOT NULL GROUP BY ALL"""

ORDER_DAILY_SQL = f"""{_GOLD}
SELECT * FROM gold ORDER BY data_local, municipio"""
