"""Corrected series of stations, and readings checked against each other and their neighbours in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.functions.numeric import exact
from meteolake.functions.parsing import station_code, utc_to_local
from meteolake.operators.clean import typed_readings
from meteolake.operators.hourly import SENTINEL

PRESSURE, DEW_POINT, GUST = "pressao_atm_estacao_horaria_mb", "temperatura_ponto_orvalho_c", "vento_rajada_maxima_ms"
# Hourly values with the columns that hold the least and greatest of the hour before.
BOUNDS = {
    PRESSURE: ("pressao_atm_min_hora_ant_mb", "pressao_atm_max_hora_ant_mb"),
    P.AIR_TEMPERATURE: (P.TEMP_MIN_PREV_HOUR, P.TEMP_MAX_PREV_HOUR),
    DEW_POINT: ("temperatura_orvalho_min_hora_ant_c", "temperatura_orvalho_max_hora_ant_c"),
    P.HUMIDITY: ("umidade_rel_min_hora_ant_percent", "umidade_rel_max_hora_ant_percent"),
}
GREATEST_STEP = 10  # degrees within an hour
FROZEN_HOURS = 6
_HOUR = 3600


def corrected_hourly_readings(raw: DataFrame, order_cols: Sequence[str] = ("read_seq",)) -> DataFrame:
    """One row per station and hour, in which the last delivered value of each measure counts.

    An empty field never removes an earlier value, and -9999 is an empty field.
    revised_measures counts the measures for which different numbers were delivered.
    Everything comes from one aggregation, partial before the shuffle.
    """
    typed = typed_readings(raw, keep=order_cols).where("timestamp_utc is not null")
    rows = typed.select(*order_cols, station_code("source_file").alias("station_code"), utc_to_local("timestamp_utc").alias("timestamp_local"),
                        *[F.when(F.col(m) != SENTINEL, F.col(m)).alias(m) for m in P.MEASURES]).where("station_code is not null")
    last = {m: F.max(F.when(F.col(m).isNotNull(), F.struct(*order_cols, m))) for m in P.MEASURES}
    hours = rows.groupBy("station_code", "timestamp_local").agg(
        *[c.getField(m).alias(m) for m, c in last.items()],
        sum((F.coalesce((F.min(m) != F.max(m)).cast("int"), F.lit(0)) for m in P.MEASURES), F.lit(0)).alias("revised_measures"))
    return hours.where(F.coalesce(*P.MEASURES).isNotNull())


def with_failed_checks(silver: DataFrame) -> DataFrame:
    """The readings with `failures`: (variable, check, value) of each value that fails a check.

    Sentinels fail and count as missing in all other checks. A value fails if it lies
    outside the extremes of its hour (`range`), if the dew point is above the air
    temperature, a gust below the wind speed, if the temperature jumps within an hour
    (`step`), or stands still for hours (`frozen`). For the last two a file is cut into months
    that overlap by the hours needed, so no task holds a whole file.
    """
    time = F.col("timestamp_local")
    second = F.unix_date(F.to_date(time)).cast("long") * 86400 + F.hour(time) * _HOUR + F.minute(time) * 60 + F.second(time)
    reach = (FROZEN_HOURS - 1) * _HOUR
    month = lambda s: F.floor(s / (30 * 86400))
    rows = silver.withColumn("_second", second).withColumn("_own", month(F.col("_second"))).withColumn(
        "_part", F.explode(F.array_distinct(F.array("_own", month(F.col("_second") - reach), month(F.col("_second") + reach)))))
    in_time = Window.partitionBy("source_file", "_part", F.col("_second") % _HOUR).orderBy("_second")
    good = lambda m: F.when(F.col(m) != SENTINEL, F.col(m))
    before = F.first(good(P.AIR_TEMPERATURE)).over(in_time.rangeBetween(-_HOUR, -_HOUR))
    lately = in_time.rangeBetween(-reach, 0)
    still = lambda m: (F.count(good(m)).over(lately) == FROZEN_HOURS) & (F.min(good(m)).over(lately) == F.max(good(m)).over(lately))
    rows = rows.withColumns({"_before": before, "_still_t": still(P.AIR_TEMPERATURE), "_still_p": still(PRESSURE)}).withColumns(
        {c: F.max(c).over(in_time.rangeBetween(0, reach)) for c in ("_still_t", "_still_p")}).where("_part = _own")

    def failure(variable: str, check: str, failed: Column) -> Column:
        return F.when(failed, F.struct(F.lit(variable).alias("variable"), F.lit(check).alias("check"), F.col(variable).alias("value")))

    found = [failure(m, "sentinel", F.col(m) == SENTINEL) for m in P.MEASURES]
    found += [failure(m, "range", F.coalesce(good(m) < good(low), F.lit(False)) | F.coalesce(good(m) > good(high), F.lit(False))) for m, (low, high) in BOUNDS.items()]
    found += [failure(DEW_POINT, "dew_point", good(DEW_POINT) > good(P.AIR_TEMPERATURE)), failure(GUST, "gust", good(GUST) < good(P.WIND_SPEED)),
              failure(P.AIR_TEMPERATURE, "step", F.abs(exact(good(P.AIR_TEMPERATURE)) - exact(F.col("_before"))) > GREATEST_STEP),
              failure(P.AIR_TEMPERATURE, "frozen", F.col("_still_t") & good(P.AIR_TEMPERATURE).isNotNull()),
              failure(PRESSURE, "frozen", F.col("_still_p") & good(PRESSURE).isNotNull())]
    return rows.withColumn("failures", F.array_compact(F.array(*found))).select(*silver.columns, "failures")


def without_failed_values(checked: DataFrame) -> DataFrame:
    """The checked readings with null for every value that failed."""
    failed = lambda m: F.exists("failures", lambda f: f["variable"] == m)
    return checked.withColumns({m: F.when(~failed(m), F.col(m)) for m in P.MEASURES}).drop("failures")
