"""Rounding, exact sums and great-circle geometry as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Exact summation type: decimal with 6 fractional digits keeps tenths and
# hundredths exact and makes sums independent of row order.
EXACT_SUM_TYPE = "decimal(38,6)"


def round_half_even(c: Column, places: int) -> Column:
    """x * 10^d rounded to the nearest integer (ties to even) / 10^d, in double."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Rounded double -> fixed decimal; NaN and infinity become null."""
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, c).cast(f"decimal({precision},{scale})")


def exact(c: Column) -> Column:
    """Double -> exact decimal for order-independent summation."""
    return c.try_cast(EXACT_SUM_TYPE)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def heat_index_c(temp_c: Column, rh: Column) -> Column:
    """US National Weather Service heat index from temperature (°C) and relative humidity (%).

    The simple Steadman formula in Fahrenheit, replaced by the Rothfusz regression
    when the mean of the simple value and the temperature is 80 °F or more, with the
    low-humidity and high-humidity adjustments; converted back to °C.
    """
    t = temp_c * 9.0 / 5.0 + 32.0
    simple = 0.5 * (t + 61.0 + (t - 68.0) * 1.2 + rh * 0.094)
    rothfusz = (
        -42.379 + 2.04901523 * t + 10.14333127 * rh - 0.22475541 * t * rh
        - 0.00683783 * t * t - 0.05481717 * rh * rh + 0.00122874 * t * t * rh
        + 0.00085282 * t * rh * rh - 0.00000199 * t * t * rh * rh
    )
    low_rh = ((13.0 - rh) / 4.0) * F.sqrt((17.0 - F.abs(t - 95.0)) / 17.0)
    high_rh = ((rh - 85.0) / 10.0) * ((87.0 - t) / 5.0)
    adjusted = (
        F.when((rh < 13.0) & (t >= 80.0) & (t <= 112.0), rothfusz - low_rh)
        .when((rh > 85.0) & (t >= 80.0) & (t <= 87.0), rothfusz + high_rh)
        .otherwise(rothfusz)
    )
    hi_f = F.when((simple + t) / 2.0 >= 80.0, adjusted).otherwise(simple)
    return (hi_f - 32.0) * 5.0 / 9.0
