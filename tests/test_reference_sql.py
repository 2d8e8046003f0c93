"""Each report against its DuckDB reference SQL, on the shared tables and on the odd copy."""

from __future__ import annotations

import pytest
from meteolake.plans import steps
from tests.compare import duckdb_rows, same_rows
from tests.conftest import data_dir

STEP_CASES = {
    "drop_invalid_timestamps": steps.DROP_INVALID_TIMESTAMPS_SQL,
    "parse_timestamp": steps.PARSE_TIMESTAMP_SQL,
    "utc_to_local_time": steps.UTC_TO_LOCAL_TIME_SQL,
    "utc_partition_keys": steps.UTC_PARTITION_KEYS_SQL,
    "normalize_hour_text": steps.NORMALIZE_HOUR_TEXT_SQL,
    "local_date": steps.LOCAL_DATE_SQL,
    "normalize_station_key": steps.NORMALIZE_STATION_KEY_SQL,
    "drop_null_group_keys": steps.DROP_NULL_GROUP_KEYS_SQL,
    "daily_rollup_metrics": steps.DAILY_ROLLUP_METRICS_SQL,
    "local_partition_keys": steps.LOCAL_PARTITION_KEYS_SQL,
    "daily_temp_max": steps.DAILY_TEMP_MAX_SQL,
    "daily_temp_min": steps.DAILY_TEMP_MIN_SQL,
    "daily_precipitation": steps.DAILY_PRECIPITATION_SQL,
    "daily_temp_mean": steps.DAILY_TEMP_MEAN_SQL,
    "daily_humidity_mean": steps.DAILY_HUMIDITY_MEAN_SQL,
    "daily_radiation": steps.DAILY_RADIATION_SQL,
    "daily_wind_mean": steps.DAILY_WIND_MEAN_SQL,
    "daily_wind_max": steps.DAILY_WIND_MAX_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STEP_CASES))
def test_step_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    df = getattr(steps, name)(spark, folder)
    cols, expected = duckdb_rows(folder, STEP_CASES[name])
    assert df.columns == cols
    ok, why = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, why
