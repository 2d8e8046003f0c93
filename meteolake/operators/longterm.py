"""Long records of single stations: shifts of level, trends over the years, and rare rainfall.

Hourly rows are first reduced to days, months or rain events. What one task then holds of
a station grows with its years, not with its rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.functions.numeric import exact
from meteolake.functions.parsing import station_code
from meteolake.operators.hourly import rainy_hours
from meteolake.operators.rollup import finish_metrics, metric_aggregates

CUT_COST = 100.0  # squared degrees
HOURS_A_YEAR = 8766
EVENTS_A_YEAR = 10  # as many of a station's largest rain events as this, on average, are taken as its rare ones
LEAST_HOURS = 360  # with a value, for a month to count
_EQUAL = 1e-6
_TIE = 1e-9
_DAILY_MEAN = "temp_media_diaria_c"


def even_periods(values: np.ndarray, cut_cost: float = CUT_COST) -> list[int]:
    """First places of the periods into which a series is best cut.

    The cost is the sum of squared differences from each period's mean, plus cut_cost
    for each cut; fewer cuts win ties. Prefix sums give any period's cost at once, and
    a first place that can never again be the best is given up.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    best = np.full(n + 1, -cut_cost)
    came_from, cuts = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    open_ = np.zeros(1, np.int64)
    for end in range(1, n + 1):
        spread = squares[end] - squares[open_] - (sums[end] - sums[open_]) ** 2 / (end - open_)
        costs = best[open_] + np.maximum(spread, 0)
        least = costs.min()
        equal = open_[costs <= least + _TIE]
        came_from[end] = equal[cuts[equal].argmin()]
        cuts[end] = cuts[came_from[end]] + 1
        best[end] = least + cut_cost
        open_ = np.append(open_[costs <= best[end] + _TIE], end)
    starts = []
    while n:
        n = int(came_from[n])
        starts.append(n)
    return starts[::-1]


def temperature_break_points(silver: DataFrame, cut_cost: float = CUT_COST) -> DataFrame:
    """Periods of even level in each station's daily mean temperature.

    (station_code, first_day, last_day, days, mean_c, shift): days counts the days with a
    value; shift is how far the level lies from that of the period before, once the
    station's usual temperature of each calendar month is taken off; null for the first.
    """
    metrics = {_DAILY_MEAN: P.DAILY_METRICS[_DAILY_MEAN]}
    source = metrics[_DAILY_MEAN][1]
    hours = silver.select(station_code("source_file").alias("station_code"), F.to_date("timestamp_local").alias("day"), source).where("station_code is not null")
    rolled = hours.groupBy("station_code", "day").agg(*metric_aggregates([source], metrics))
    days = finish_metrics(rolled, metrics).select("station_code", "day", F.col(_DAILY_MEAN).cast("double").alias("value")).where("value is not null")

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        value, day = pdf["value"].to_numpy(), pdf["day"].to_numpy()
        month = pd.to_datetime(pdf["day"]).dt.month.to_numpy()
        anomaly = value - (np.bincount(month, value) / np.maximum(np.bincount(month), 1))[month]
        starts = np.array(even_periods(anomaly, cut_cost))
        sizes = np.diff(np.append(starts, len(value)))
        level = np.add.reduceat(anomaly, starts) / sizes
        return pd.DataFrame({
            "station_code": pdf["station_code"].iloc[0], "first_day": day[starts], "last_day": day[starts + sizes - 1], "days": sizes,
            "mean_c": np.add.reduceat(value, starts) / sizes, "shift": np.concatenate([[np.nan], np.diff(level)])})

    found = days.groupBy("station_code").applyInPandas(cut, "station_code string, first_day date, last_day date, days long, mean_c double, shift double")
    return found.withColumn("shift", F.when(~F.isnan("shift"), F.col("shift")))


def seasonal_trend(year: np.ndarray, month: np.ndarray, value: np.ndarray) -> tuple[int, float, float]:
    """(pairs, median slope a year, p-value) of monthly values, comparing each month with itself in other years."""
    slopes, score, variance = [], 0, 0.0
    spread = lambda n: n * (n - 1) * (2 * n + 5) / 18
    for m in np.unique(month):
        order = np.argsort(year[month == m])
        years, values = year[month == m][order], value[month == m][order]
        i, j = np.triu_indices(len(years), 1)
        change = values[j] - values[i]
        slopes.append(change / (years[j] - years[i]))
        score += int(np.sign(np.where(np.abs(change) < _EQUAL, 0, change)).sum())
        equal = np.split(np.arange(len(values)), np.flatnonzero(np.diff(np.sort(values)) >= _EQUAL) + 1)
        variance += spread(len(values)) - sum(spread(len(g)) for g in equal)
    slopes = np.concatenate(slopes)
    p_value = math.erfc((abs(score) - 1) / math.sqrt(2 * variance)) if score else 1.0
    return len(slopes), float(np.median(slopes)) if len(slopes) else math.nan, p_value


def station_trends(silver: DataFrame) -> DataFrame:
    """Trends of air temperature (degrees) and rain (mm a day) of each station over the years.

    (station_code, variable, pairs, slope_per_year, p_value). Months are compared with the same month
    of other years only, so seasons have no part in it: the slope is the median over all
    such pairs, and p_value comes from the seasonal Kendall test. Stations without a pair have no row.
    """
    finite = lambda c: F.when(F.abs(c) < float("inf"), F.col(c))
    mean = lambda c: F.try_divide(F.sum(exact(F.col(c))).cast("double"), F.count(c))
    hours = silver.select(station_code("source_file").alias("station_code"), "timestamp_local", finite(P.AIR_TEMPERATURE).alias("temperature"),
                          finite(P.PRECIPITATION).alias("rain")).where("station_code is not null").groupBy("station_code", "timestamp_local").agg(
        mean("temperature").alias("temperature"), mean("rain").alias("rain"))
    long = hours.unpivot(["station_code", "timestamp_local"], ["temperature", "rain"], "variable", "value").where("value is not null")
    months = long.groupBy("station_code", "variable", F.year("timestamp_local").alias("year"), F.month("timestamp_local").alias("month")).agg(
        F.count("*").alias("hours"), mean("value").alias("value")).where(F.col("hours") >= LEAST_HOURS)
    months = months.withColumn("value", F.when(F.col("variable") == "rain", 24 * F.col("value")).otherwise(F.col("value")))

    def trend(pdf: pd.DataFrame) -> pd.DataFrame:
        found = seasonal_trend(*(pdf[c].to_numpy() for c in ("year", "month", "value")))
        return pd.DataFrame([(pdf["station_code"].iloc[0], pdf["variable"].iloc[0], *found)], columns=["station_code", "variable", "pairs", "slope_per_year", "p_value"])

    return months.groupBy("station_code", "variable").applyInPandas(
        trend, "station_code string, variable string, pairs long, slope_per_year double, p_value double").where("pairs > 0")


def rainfall_return_levels(silver: DataFrame, durations: tuple[int, ...] = (1, 6, 24), years: tuple[int, ...] = (2, 10, 50)) -> DataFrame:
    """Rain depth that a station sees once in so many years within 1, 6 and 24 hours.

    (station_code, duration_hours, return_years, depth_mm, observed_years). A generalised
    Pareto distribution is fitted by L-moments to what the largest events exceed the next
    one by. Stations observed for less than a year, or with too few events, have no rows;
    depth_mm is null where all large events are alike.
    """
    finite = silver.where(F.abs(P.PRECIPITATION) < float("inf")).select(station_code("source_file").alias("station_code"), "timestamp_local")
    observed = finite.where("station_code is not null").groupBy("station_code").agg(
        (F.count_distinct("timestamp_local") / HOURS_A_YEAR).alias("observed_years")).withColumn(
        "m", F.floor(EVENTS_A_YEAR * F.col("observed_years"))).where(F.col("m") >= EVENTS_A_YEAR)
    time = F.col("timestamp_local")
    hours = rainy_hours(silver).withColumn("_second", F.unix_date(F.to_date(time)).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time))
    event = Window.partitionBy("station_code", "event_start").orderBy("_second")
    within = {d: F.sum(exact(F.col("rain"))).over(event.rangeBetween(1 - 3600 * d, 0)) for d in durations}
    depths = hours.select("station_code", "event_start", *[c.alias(str(d)) for d, c in within.items()]).groupBy("station_code", "event_start").agg(
        *[F.max(str(d)).cast("double").alias(str(d)) for d in durations])
    long = depths.unpivot(["station_code", "event_start"], [str(d) for d in durations], "duration_hours", "depth").join(observed, "station_code")
    station = Window.partitionBy("station_code", "duration_hours")
    largest = long.withColumn("nth", F.row_number().over(station.orderBy(F.desc("depth"), "event_start"))).where(F.col("nth") <= F.col("m") + 1)
    excess = largest.withColumn("u", F.min("depth").over(station)).withColumn("x", F.col("depth") - F.col("u"))
    m, n = F.col("m"), F.col("nth")
    fit = excess.groupBy("station_code", "duration_hours", "observed_years", "m", "u").agg(
        F.count("*").alias("events"), F.sum(F.when(n <= m, F.col("x") / m)).alias("l1"),
        F.sum(F.when(n <= m, F.col("x") * (m + 1 - 2 * n) / (m * (m - 1)))).alias("l2")).where(F.col("events") > m)
    fit = fit.withColumn("k", F.try_divide("l1", "l2") - 2).withColumn("s", (1 + F.col("k")) * F.col("l1"))
    levels = fit.withColumn("return_years", F.explode(F.array(*map(F.lit, years))))
    rate = m * F.col("return_years") / F.col("observed_years")
    k, s = F.col("k"), F.col("s")
    above = F.when(F.abs(k) < 1e-6, s * F.log(rate)).otherwise(s * F.try_divide(1 - F.pow(rate, -k), k))
    return levels.select("station_code", F.col("duration_hours").cast("int").alias("duration_hours"), "return_years",
                         F.when(F.col("l2") >= 1e-6, F.col("u") + above).alias("depth_mm"), "observed_years")
