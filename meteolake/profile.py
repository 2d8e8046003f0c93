"""Weather-station profile: every value the jobs take from the station-file format.

Operators take these as arguments with these defaults, so another network with
other headers, ranges or time zone only needs a different profile.
"""

from __future__ import annotations

import datetime

from pyspark.sql import types as T

# Source header -> raw/cleaned column name, for the two time columns and the
# 17 hourly measures, in output order. Headers match exactly (accents, spacing
# and case as the station files write them).
TIME_HEADERS: dict[str, str] = {
    "Data": "data",
    "Hora UTC": "hora_utc",
}

MEASURE_HEADERS: dict[str, str] = {
    "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)": "precipitacao_total_horario_mm",
    "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)": "pressao_atm_estacao_horaria_mb",
    "PRESSÃO ATMOSFERICA MAX.NA HORA ANT. (AUT) (mB)": "pressao_atm_max_hora_ant_mb",
    "PRESSÃO ATMOSFERICA MIN. NA HORA ANT. (AUT) (mB)": "pressao_atm_min_hora_ant_mb",
    "RADIACAO GLOBAL (Kj/m²)": "radiacao_global_kj_m2",
    "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)": "temperatura_ar_bulbo_seco_horaria_c",
    "TEMPERATURA DO PONTO DE ORVALHO (°C)": "temperatura_ponto_orvalho_c",
    "TEMPERATURA MÁXIMA NA HORA ANT. (AUT) (°C)": "temperatura_max_hora_ant_c",
    "TEMPERATURA MÍNIMA NA HORA ANT. (AUT) (°C)": "temperatura_min_hora_ant_c",
    "TEMPERATURA ORVALHO MAX. NA HORA ANT. (AUT) (°C)": "temperatura_orvalho_max_hora_ant_c",
    "TEMPERATURA ORVALHO MIN. NA HORA ANT. (AUT) (°C)": "temperatura_orvalho_min_hora_ant_c",
    "UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)": "umidade_rel_max_hora_ant_percent",
    "UMIDADE REL. MIN. NA HORA ANT. (AUT) (%)": "umidade_rel_min_hora_ant_percent",
    "UMIDADE RELATIVA DO AR, HORARIA (%)": "umidade_relativa_ar_horaria_percent",
    "VENTO, DIREÇÃO HORARIA (gr) (° (gr))": "vento_direcao_horaria_gr",
    "VENTO, RAJADA MAXIMA (m/s)": "vento_rajada_maxima_ms",
    "VENTO, VELOCIDADE HORARIA (m/s)": "vento_velocidade_horaria_ms",
}

MEASURES: list[str] = list(MEASURE_HEADERS.values())
SOURCE_HEADERS: dict[str, str] = {**TIME_HEADERS, **MEASURE_HEADERS}
RAW_COLUMNS: list[str] = list(SOURCE_HEADERS.values())

PRECIPITATION = "precipitacao_total_horario_mm"
HUMIDITY = "umidade_relativa_ar_horaria_percent"
AIR_TEMPERATURE = "temperatura_ar_bulbo_seco_horaria_c"
DEW_POINT = "temperatura_ponto_orvalho_c"
RADIATION = "radiacao_global_kj_m2"
WIND_SPEED = "vento_velocidade_horaria_ms"
WIND_DIRECTION = "vento_direcao_horaria_gr"
TEMP_MAX_PREV_HOUR = "temperatura_max_hora_ant_c"
TEMP_MIN_PREV_HOUR = "temperatura_min_hora_ant_c"

# Validity ranges of the cleaning stage: (low, high), None meaning unbounded.
# Every column whose name contains "temperatura" gets the temperature range.
HUMIDITY_RANGE = (0.0, 100.0)
PRECIPITATION_RANGE = (0.0, None)
TEMPERATURE_RANGE = (-20.0, 50.0)


def range_rules(measures: list[str] = MEASURES) -> dict[str, tuple[float | None, float | None]]:
    """Checked columns and their inclusive ranges; the rest stay unchecked."""
    rules: dict[str, tuple[float | None, float | None]] = {}
    if HUMIDITY in measures:
        rules[HUMIDITY] = HUMIDITY_RANGE
    if PRECIPITATION in measures:
        rules[PRECIPITATION] = PRECIPITATION_RANGE
    for name in measures:
        if "temperatura" in name:
            rules[name] = TEMPERATURE_RANGE
    return rules


UNRANGED_MEASURES: list[str] = [m for m in MEASURES if m not in range_rules()]

# Metadata preamble of a station file: lines before the header line.
PREAMBLE_LINES = 8
FIELD_SEPARATOR = ";"
FILE_ENCODING = "ISO-8859-1"
# Lower-cased words that mark the station-name line of the preamble.
STATION_LINE_WORDS = ("municipio", "município", "estacao", "estação")
STATION_NAME_MISSING = "NAO_EXTRAIDO"
# Member-name filter: state marker (case-sensitive) and file extension (any case).
MEMBER_MARKER = "_NE_PB_"
MEMBER_EXTENSION = ".csv"
# The station code sits between the marker and the next underscore of a file name.
STATION_CODE_PATTERN = r"OBS_NE_PB_([^_]*)_"

# Local time of the network: fixed UTC offset in hours (no daylight saving).
UTC_OFFSET_HOURS = -3

# Archive years that the reports cover: an inclusive window.
REPORT_YEARS = (2020, 2024)


def recent_years(current: int | None = None, count: int = 5) -> tuple[int, int]:
    """The current year (today's, if not given) and those before it: what ingestion loads by default."""
    current = current or datetime.date.today().year
    return current - count + 1, current


# Daily metrics: output column -> (aggregate, source column, decimal precision, scale).
# The "maximum gust" metric is computed from hourly wind speed, not from the gust column.
DAILY_METRICS: dict[str, tuple[str, str, int, int]] = {
    "temp_maxima_diaria_c": ("max", TEMP_MAX_PREV_HOUR, 10, 2),
    "temp_minima_diaria_c": ("min", TEMP_MIN_PREV_HOUR, 10, 2),
    "precipitacao_total_diaria_mm": ("sum", PRECIPITATION, 10, 1),
    "temp_media_diaria_c": ("mean", AIR_TEMPERATURE, 10, 2),
    "umidade_media_diaria_percentual": ("mean", HUMIDITY, 10, 2),
    "radiacao_total_diaria_kj_m2": ("sum", RADIATION, 12, 2),
    "vento_velocidade_media_diaria_ms": ("mean", WIND_SPEED, 10, 2),
    "vento_rajada_maxima_diaria_ms": ("max", WIND_SPEED, 10, 2),
}
AMPLITUDE = ("amplitude_termica_diaria_c", "temp_maxima_diaria_c", "temp_minima_diaria_c", 10, 2)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("data_local", T.DateType()),
        T.StructField("municipio", T.StringType()),
        T.StructField("temp_maxima_diaria_c", T.DecimalType(10, 2)),
        T.StructField("temp_minima_diaria_c", T.DecimalType(10, 2)),
        T.StructField("precipitacao_total_diaria_mm", T.DecimalType(10, 1)),
        T.StructField("temp_media_diaria_c", T.DecimalType(10, 2)),
        T.StructField("umidade_media_diaria_percentual", T.DecimalType(10, 2)),
        T.StructField("radiacao_total_diaria_kj_m2", T.DecimalType(12, 2)),
        T.StructField("vento_velocidade_media_diaria_ms", T.DecimalType(10, 2)),
        T.StructField("vento_rajada_maxima_diaria_ms", T.DecimalType(10, 2)),
        T.StructField("amplitude_termica_diaria_c", T.DecimalType(10, 2)),
        T.StructField("ano", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
    ]
)
GOLD_METRICS: list[str] = [f.name for f in GOLD_SCHEMA.fields[2:-2]]

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [
        T.StructField("municipio", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("partition_year", T.IntegerType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in MEASURES]
    + [
        T.StructField("municipio", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("partition_year", T.IntegerType()),
        T.StructField("timestamp_local", T.TimestampNTZType()),
        T.StructField("partition_month", T.IntegerType()),
    ]
)

BRONZE_PARTITIONS = ["partition_year"]
SILVER_PARTITIONS = ["partition_year", "partition_month"]
GOLD_PARTITIONS = ["ano", "mes", "municipio"]
