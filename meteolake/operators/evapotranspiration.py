"""Daily reference evapotranspiration of a station's surroundings (FAO-56 Penman-Monteith)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.functions.parsing import station_code

ALBEDO = 0.23
SOLAR_CONSTANT = 0.0820  # MJ per square metre and minute
STEFAN_BOLTZMANN = 4.903e-9  # MJ per square metre, day and K^4
SENSOR_HEIGHT_M = 10.0


def _saturation_pressure(celsius: Column) -> Column:
    """Vapour pressure of saturated air in kPa."""
    return 0.6108 * F.exp(F.try_divide(17.27 * celsius, celsius + 237.3))


def _sky_radiation(latitude: Column, day: Column) -> Column:
    """Radiation that reaches the top of the atmosphere on a day of the year, in MJ per square metre.

    It is null on days when the sun does not rise or does not set.
    """
    season = 2 * math.pi / 365 * day
    sun = 0.409 * F.sin(season - 1.39)
    place = F.radians(latitude)
    sunset = F.acos(-F.tan(place) * F.tan(sun))
    height = sunset * F.sin(place) * F.sin(sun) + F.cos(place) * F.cos(sun) * F.sin(sunset)
    radiation = 24 * 60 / math.pi * SOLAR_CONSTANT * (1 + 0.033 * F.cos(season)) * height
    return F.when(~F.isnan(radiation), radiation)


def _penman_monteith(t_max: Column, t_min: Column, humidity: Column, radiation: Column, wind: Column,
                     altitude: Column, sky: Column) -> Column:
    """Evapotranspiration in mm a day; radiation in MJ per square metre, wind at the sensor's height."""
    mean = (t_max + t_min) / 2
    saturated = (_saturation_pressure(t_max) + _saturation_pressure(t_min)) / 2
    vapour = humidity / 100 * saturated
    slope = F.try_divide(4098 * _saturation_pressure(mean), F.pow(mean + 237.3, 2))
    psychrometric = 0.665e-3 * 101.3 * F.pow((293 - 0.0065 * altitude) / 293, 5.26)
    wind_2m = wind * (4.87 / math.log(67.8 * SENSOR_HEIGHT_M - 5.42))
    clearness = F.try_divide(radiation, (0.75 + 2e-5 * altitude) * sky)
    clearness = F.when(clearness > 1, 1.0).otherwise(clearness)
    warmth = (F.pow(t_max + 273.16, 4) + F.pow(t_min + 273.16, 4)) / 2
    lost = STEFAN_BOLTZMANN * warmth * (0.34 - 0.14 * F.sqrt(vapour)) * (1.35 * clearness - 0.35)
    net = (1 - ALBEDO) * radiation - lost
    drying = F.try_divide(psychrometric * 900 * wind_2m * (saturated - vapour), mean + 273)
    return F.try_divide(0.408 * slope * net + drying, slope + psychrometric * (1 + 0.34 * wind_2m))


def reference_evapotranspiration(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """et0_mm of every station and local day with readings in all 24 hours.

    An hour that several files hold counts once, with the mean of what they say.
    et0_mm is null where an input is missing all day or has no place in the catalogue.
    """
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    positive = lambda c: F.when(~F.isnan(c) & (F.col(c) >= 0), F.col(c))
    hours = silver.groupBy(station_code("source_file").alias("station_code"), "timestamp_local").agg(
        F.avg(number(P.TEMP_MAX_PREV_HOUR)).alias("t_max"), F.avg(number(P.TEMP_MIN_PREV_HOUR)).alias("t_min"),
        F.avg(number(P.HUMIDITY)).alias("humidity"), F.avg(positive(P.RADIATION)).alias("radiation"),
        F.avg(positive(P.WIND_SPEED)).alias("wind")).where("station_code is not null")
    days = hours.groupBy("station_code", F.to_date("timestamp_local").alias("data_local")).agg(
        F.count_distinct(F.hour("timestamp_local")).alias("hours"), F.max("t_max").alias("t_max"), F.min("t_min").alias("t_min"),
        F.avg("humidity").alias("humidity"), (F.sum("radiation") / 1000).alias("radiation"), F.avg("wind").alias("wind")).where("hours = 24")
    places = catalog.select("station_code", "latitude", "altitude_m").distinct()
    et0 = _penman_monteith(*(F.col(c) for c in ("t_max", "t_min", "humidity", "radiation", "wind", "altitude_m", "sky")))
    return (days.join(places, "station_code").withColumn("sky", _sky_radiation(F.col("latitude"), F.dayofyear("data_local")))
            .withColumn("et0", et0)
            .select("station_code", "data_local", F.when(F.abs("et0") < float("inf"), F.col("et0")).alias("et0_mm")))
