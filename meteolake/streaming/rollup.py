"""Streaming daily mart and late-reading detection.

The daily rollup keeps one aggregate state per (local day, station key) and
runs in update mode: each micro-batch yields the complete current metrics of
the days it touched, however late their hours arrive. foreachBatch rewrites
only the mart partitions of those days (other days of the partition are
carried over), so a replayed batch rewrites the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteolake import profile as P
from meteolake.functions.parsing import station_key
from meteolake.operators.clean import DUCKDB_UTC_TIME, valid_time_rows
from meteolake.operators.rollup import finish_metrics, metric_aggregates
from meteolake.plans.jobs import read_gold
from meteolake.session import work_root
from meteolake.sources.layers import write_layer

_KEY = ["data_local", "municipio"]


def stored_months(spark: SparkSession, gold_path: str, changed: DataFrame) -> DataFrame:
    """The mart's rows of the months in which days have changed; folders of other months are not read."""
    months = [r["ano"] * 100 + r["mes"] for r in changed.select("ano", "mes").distinct().collect()]  # calendar months
    return read_gold(spark, gold_path).where((F.col("ano") * 100 + F.col("mes")).isin(months))


def _merge_days(spark: SparkSession, gold_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = finish_metrics(batch).select(
            "data_local", "municipio", *P.GOLD_METRICS,
            F.year("data_local").alias("ano"), F.month("data_local").alias("mes"))
        changed = changed.checkpoint()
        parts = changed.select(*P.GOLD_PARTITIONS).distinct()
        current = stored_months(spark, gold_path, changed).join(parts, P.GOLD_PARTITIONS, "left_semi")
        kept = current.join(changed.select(*_KEY), _KEY, "left_anti")
        # Materialise before overwriting the partitions it was read from.
        merged = kept.unionByName(changed).checkpoint()
        write_layer(merged, gold_path, P.GOLD_PARTITIONS, small_partitions=True)

    return merge


def start_stream_rollup(silver: DataFrame, gold_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Maintain the daily mart from a stream of cleaned hourly readings.

    Each micro-batch's merge is checkpointed in the session's shared work folder.
    """
    spark = silver.sparkSession
    work_root(spark)
    sources = sorted({src for _, src, _, _ in P.DAILY_METRICS.values() if src in silver.columns})
    hourly = silver.select(
        F.to_date("timestamp_local").alias("data_local"),
        station_key("municipio").alias("municipio"), *sources,
    ).where(F.col("data_local").isNotNull() & F.col("municipio").isNotNull())
    daily = hourly.groupBy(*_KEY).agg(*metric_aggregates(sources))
    writer = (daily.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_merge_days(spark, gold_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


LATE_SCHEMA = ("read_seq long, source_file string, timestamp_utc timestamp_ntz, "
               "high_water timestamp_ntz, lag_hours long")
_HIGH_WATER_STATE = "high_water timestamp_ntz"


def _late_rows(lag_hours: int):
    """Grouped-state function: rows far behind the file's high-water mark, in read order."""

    def run(key, batches, state):
        import pandas as pd

        pdf = pd.concat(list(batches), ignore_index=True)
        if pdf.empty:
            return
        pdf = pdf.sort_values("read_seq", kind="stable").reset_index(drop=True)
        ts = pd.to_datetime(pdf["timestamp_utc"])
        # Latest time among earlier rows: earlier batches (state), then earlier rows here.
        prior = ts.cummax().shift(1)
        if state.exists:
            seen = pd.Timestamp(state.get[0])
            prior = prior.where(prior.notna() & (prior > seen), seen)
            state.update((max(ts.max(), seen).to_pydatetime(),))
        else:
            state.update((ts.max().to_pydatetime(),))
        late = prior.notna() & (ts < prior - pd.Timedelta(hours=lag_hours))
        if not late.any():
            return
        yield pd.DataFrame({
            "read_seq": pdf.loc[late, "read_seq"].astype("int64"),
            "source_file": pdf.loc[late, "source_file"],
            "timestamp_utc": ts[late],
            "high_water": prior[late],
            "lag_hours": ((prior[late] - ts[late]) // pd.Timedelta(hours=1)).astype("int64"),
        })

    return run


def start_late_reading_report(bronze: DataFrame, report_path: str, checkpoint: str,
                              lag_hours: int = 24,
                              available_now: bool = False) -> StreamingQuery:
    """Flag raw rows more than lag_hours behind their file's high-water UTC time.

    The state is one timestamp per station file; rows whose time fails to
    parse are ignored. Within a batch rows are taken in read order.
    """
    rows = valid_time_rows(bronze, "read_seq", "source_file")
    late = rows.groupBy("source_file").applyInPandasWithState(
        _late_rows(lag_hours), T.StructType.fromDDL(LATE_SCHEMA),
        T.StructType.fromDDL(_HIGH_WATER_STATE), "append", "NoTimeout")
    writer = (late.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(report_path)


# Reference answer in DuckDB SQL over bronze_hourly: the batch definition of late rows.
STREAM_LATE_READING_REPORT_SQL = f"""
SELECT read_seq, source_file, ts AS timestamp_utc, high_water,
       CAST(floor(date_diff('second', ts, high_water) / 3600) AS BIGINT) AS lag_hours
FROM (SELECT read_seq, source_file, ts,
             max(ts) OVER (PARTITION BY source_file ORDER BY read_seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
      FROM (SELECT read_seq, source_file, CAST({DUCKDB_UTC_TIME} AS TIMESTAMP) AS ts
            FROM bronze_hourly) WHERE ts IS NOT NULL)
WHERE high_water IS NOT NULL AND ts < high_water - INTERVAL 24 HOUR"""
