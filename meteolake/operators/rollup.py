"""Silver -> Gold: one row per local day and station with nine rounded metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.functions.numeric import exact, round_half_even, to_decimal
from meteolake.functions.parsing import station_key


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Fail before any job starts when a required column is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def metric_aggregates(columns: Sequence[str],
                      metrics: dict[str, tuple[str, str, int, int]] = P.DAILY_METRICS
                      ) -> list[Column]:
    """Unrounded double aggregates for the metrics whose source column is present.

    Sums are exact decimals (order independent) and 0 over no values; means are
    exact sum / count in double and null over no values.
    """
    aggs = []
    for name, (fn, src, _, _) in metrics.items():
        if src not in columns:
            continue
        c = F.col(src)
        if fn == "sum":
            a = F.coalesce(F.sum(exact(c)), F.lit(0)).cast("double")
        elif fn == "mean":
            a = F.try_divide(F.sum(exact(c)).cast("double"), F.count(c).cast("double"))
        elif fn == "max":
            a = F.max(c)
        elif fn == "min":
            a = F.min(c)
        else:
            raise ValueError(f"unknown aggregate {fn} for {name}")
        aggs.append(a.alias(name))
    return aggs


def finish_metrics(df: DataFrame,
                   metrics: dict[str, tuple[str, str, int, int]] = P.DAILY_METRICS,
                   amplitude: tuple[str, str, str, int, int] = P.AMPLITUDE) -> DataFrame:
    """Thermal amplitude from the unrounded extremes, then rounding and fixed decimals.

    Metrics whose source was absent are added as nulls of their decimal type.
    """
    out = {}
    for name, (_, _, p, s) in metrics.items():
        if name in df.columns:
            out[name] = to_decimal(round_half_even(F.col(name), s), p, s)
        else:
            out[name] = F.lit(None).cast(f"decimal({p},{s})")
    amp_name, hi, lo, p, s = amplitude
    if hi in df.columns and lo in df.columns:
        out[amp_name] = to_decimal(round_half_even(F.col(hi) - F.col(lo), s), p, s)
    else:
        out[amp_name] = F.lit(None).cast(f"decimal({p},{s})")
    return df.withColumns(out)


def daily_rollup(silver: DataFrame,
                 metrics: dict[str, tuple[str, str, int, int]] = P.DAILY_METRICS) -> DataFrame:
    """Daily mart rows from cleaned hourly readings, with the Gold schema.

    The station key is the municipio with spaces as '_' in upper case; rows
    with a null date or key are dropped. Only the columns the metrics need are
    read, the aggregation is partial before the shuffle, and a hot station key
    spreads over its many days. Without any metric's column the result is empty.
    """
    require_columns(silver, ["timestamp_local", "municipio"])
    sources = sorted({src for _, src, _, _ in metrics.values() if src in silver.columns})
    if not sources:
        return silver.sparkSession.createDataFrame([], P.GOLD_SCHEMA)
    hourly = silver.select(
        F.to_date("timestamp_local").alias("data_local"),
        station_key("municipio").alias("municipio"),
        *sources,
    ).where(F.col("data_local").isNotNull() & F.col("municipio").isNotNull())
    daily = hourly.groupBy("data_local", "municipio").agg(*metric_aggregates(sources, metrics))
    daily = finish_metrics(daily, metrics)
    return daily.select(
        "data_local", "municipio", *P.GOLD_METRICS,
        F.year("data_local").alias("ano"), F.month("data_local").alias("mes"),
    )


def conform(df: DataFrame, schema) -> DataFrame:
    """Add missing columns as nulls, drop extras and fix order and types to the schema."""
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def order_daily(gold: DataFrame) -> DataFrame:
    """Daily mart rows in natural order: local date, then station key by code point."""
    # Spark compares strings by their UTF-8 bytes, which is code-point order.
    return gold.orderBy(F.col("data_local").asc(), F.col("municipio").asc())


def _duckdb_round(expr: str, p: int, s: int) -> str:
    return f"CAST(round_even(({expr}) * {10 ** s}, 0) / {10 ** s} AS DECIMAL({p},{s}))"


def _duckdb_metric(fn: str, src: str) -> str:
    if fn == "sum":
        return f"CAST(coalesce(sum(CAST({src} AS DECIMAL(38,6))), 0) AS DOUBLE)"
    if fn == "mean":
        return f"CAST(sum(CAST({src} AS DECIMAL(38,6))) AS DOUBLE) / nullif(count({src}), 0)"
    return f"{fn}({src})"


# Daily metrics per (group_expr, data_local) in DuckDB over a relation `hourly`.
def _duckdb_daily(key_expr: str, key_name: str, source: str) -> str:
    metric_cols = ", ".join(f"{_duckdb_metric(fn, src)} AS {name}"
                            for name, (fn, src, _, _) in P.DAILY_METRICS.items())
    rounded = ", ".join(_duckdb_round(name, p, s) + f" AS {name}"
                        for name, (_, _, p, s) in P.DAILY_METRICS.items())
    amp, hi, lo, p, s = P.AMPLITUDE
    return f"""
SELECT data_local, {key_name}, {rounded}, {_duckdb_round(f'{hi} - {lo}', p, s)} AS {amp}
FROM (
  SELECT CAST(timestamp_local AS DATE) AS data_local, {key_expr} AS {key_name}, {metric_cols}
  FROM {source}
  WHERE timestamp_local IS NOT NULL AND ({key_expr}) IS NOT NULL
  GROUP BY 1, 2
)"""


# Daily mart from silver_hourly, in DuckDB SQL: the reference answer for silver_to_gold.
SILVER_TO_GOLD_SQL = f"""
SELECT *, CAST(year(data_local) AS INTEGER) AS ano, CAST(month(data_local) AS INTEGER) AS mes
FROM ({_duckdb_daily("upper(replace(municipio, ' ', '_'))", "municipio", "silver_hourly")})
"""
