"""Spark jobs that turn archives of hourly weather-station files into analysis-ready tables.

Layers: raw (every source column as text), cleaned (typed, validated,
deduplicated hourly readings) and the daily mart (one row per local day and
station). Each step is a DataFrame -> DataFrame operator; the jobs in
meteolake.plans chain them and write partitioned Parquet.
"""

__version__ = "0.1.0"
