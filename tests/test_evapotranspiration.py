"""Reference evapotranspiration of a day worked out in the FAO-56 guide, and of incomplete days."""

from __future__ import annotations

import datetime as dt

import pytest

from meteolake import profile as P
from meteolake.operators.evapotranspiration import reference_evapotranspiration
from meteolake.plans import reports
from tests.conftest import data_dir

FILE = "OBS_NE_PB_A1_X.CSV"
COLUMNS = [P.TEMP_MAX_PREV_HOUR, P.TEMP_MIN_PREV_HOUR, P.HUMIDITY, P.RADIATION, P.WIND_SPEED]


def day(date: dt.datetime, hours: int = 24, file: str = FILE, radiation: float | None = 22_070.0 / 24):
    return [(file, date + dt.timedelta(hours=h), 21.5 if h == 14 else 18.0, 12.3 if h == 5 else 15.0, 73.5, radiation, 10 / 3.6) for h in range(hours)]


def test_a_known_day_and_incomplete_ones(spark):
    july = dt.datetime(2023, 7, 6)
    rows = [*day(july), *day(july, hours=7),  # the same hours again, as from an overlapping file
            *day(july + dt.timedelta(days=1), hours=23), *day(july + dt.timedelta(days=2), radiation=-9999.0),
            *day(july, file="OBS_NE_PB_C3_X.CSV"), *day(july, file="OBS_NE_PB_B2_X.CSV"), *day(july, file="other.csv")]
    silver = spark.createDataFrame(rows, "source_file string, timestamp_local timestamp_ntz, " + ", ".join(f"{c} double" for c in COLUMNS))
    catalog = spark.createDataFrame([("A1", 50.8, 100.0), ("C3", 75.0, 100.0)], "station_code string, latitude double, altitude_m double")
    got = {(r.station_code, r.data_local.day): r.et0_mm for r in reference_evapotranspiration(silver, catalog).collect()}
    # The guide gives 3.88 mm with humidity from the day's extremes; from its mean it is 0.09 mm less.
    assert got == {("A1", 6): pytest.approx(3.79, abs=0.02), ("A1", 8): None, ("C3", 6): None}  # no sunset at 75 degrees in July


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stations_of_the_network(spark, name):
    values = [r.et0_mm for r in reports.reference_evapotranspiration(spark, data_dir(name)).collect()]
    assert all(v is None or -5 < v < 30 for v in values)
    assert name == "odd" or any(values)
