"""Alerts about stations that have fallen silent, from the running stream of readings.

Time is what the stream says: the latest hour read so far. Each micro-batch takes the
last reading of every station from the batch before, adds its own, and writes the alerts
that have become certain. All files of a batch are named after it, so a batch that is
run again after a stop replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meteolake.functions.parsing import shift_hours, station_code
from meteolake.session import work_root
from meteolake.sources.layers import read_layer

ALERTS = "station_code string, last_reading timestamp_ntz, alert_at timestamp_ntz"
_LAST = "station_code string, timestamp_local timestamp_ntz, time timestamp_ntz, alerted boolean"


def _take_in(root: str, silent_hours: int):
    def take_in(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_layer(spark, f"{root}/last/{(batch_id + 1) % 2}", StructType.fromDDL(_LAST))
        if batch_id == 0:
            before = before.limit(0)
        hours = batch.select(station_code("source_file").alias("station_code"), "timestamp_local").where("station_code is not null").distinct()
        known = before.select("station_code", "timestamp_local", "alerted", "time").unionByName(
            hours.select("*", F.lit(False).alias("alerted"), F.col("timestamp_local").alias("time")))
        rows = known.groupBy("station_code", "timestamp_local").agg(F.bool_or("alerted").alias("alerted"), F.max("time").alias("time")).checkpoint()
        now = F.lit(rows.agg(F.max("time")).first()[0]).cast("timestamp_ntz")
        following = F.lead("timestamp_local").over(Window.partitionBy("station_code").orderBy("timestamp_local"))
        alert_at = shift_hours("timestamp_local", silent_hours)
        # An hour may go on in the next batch, so a silence is certain only when a later hour has begun.
        seen = rows.withColumns({"next": following, "alert_at": alert_at}).withColumn("certain", F.coalesce("next", now) > F.col("alert_at"))
        seen.where("certain and not alerted").select("station_code", F.col("timestamp_local").alias("last_reading"), "alert_at").write.mode(
            "overwrite").parquet(f"{root}/alerts/batch={batch_id}")
        seen.where("next is null").select("station_code", "timestamp_local", now.alias("time"), (F.col("alerted") | F.col("certain")).alias("alerted")).write.mode(
            "overwrite").parquet(f"{root}/last/{batch_id % 2}")

    return take_in


def start_silence_alerts(silver: DataFrame, root: str, silent_hours: int = 24, available_now: bool = False) -> StreamingQuery:
    """Write an alert under root/alerts for each station without a reading for silent_hours.

    The readings come in order of time, all stations together; they may be cut into
    batches anywhere. Each silence gives one alert, and the next reading arms the station
    again. What is kept between batches is one row for each station.
    """
    work_root(silver.sparkSession)
    writer = silver.select("source_file", "timestamp_local").writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(_take_in(root, silent_hours))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def silence_alerts(spark: SparkSession, root: str, silent_hours: int = 24) -> DataFrame:
    """All alerts so far, with those that fall due in the latest hour read."""
    schema = StructType.fromDDL(ALERTS)
    given = read_layer(spark, f"{root}/alerts", schema)
    last = spark.read.schema(_LAST).option("recursiveFileLookup", "true").parquet(f"{root}/last")
    latest = last.groupBy("station_code").agg(F.max(F.struct("time", "timestamp_local", "alerted")).alias("l")).select("station_code", "l.*")
    due = latest.where(~F.col("alerted") & (F.col("time") >= shift_hours("timestamp_local", silent_hours)))
    return given.unionByName(due.select("station_code", F.col("timestamp_local").alias("last_reading"), shift_hours("timestamp_local", silent_hours).alias("alert_at")))
