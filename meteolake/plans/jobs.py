"""End-to-end jobs: landed archives -> raw layer -> cleaned layer -> daily mart.

Each job is one Spark plan ending in a partitioned Parquet write that replaces
only the partitions it produces, so reruns and partial runs are safe and a
failed task or lost executor is retried by Spark's commit protocol. Any error
propagates: a failed stage stops the run and later stages do not start.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake import profile as P
from meteolake.functions.parsing import folded_station_key, parse_utc_timestamp
from meteolake.operators import ingest
from meteolake.operators.clean import bronze_to_silver, cleaning_audit_row
from meteolake.operators.rollup import daily_rollup
from meteolake.sources.archives import archive_members, station_files, year_archives
from meteolake.session import observable, stored
from meteolake.sources.layers import read_layer, write_layer

log = logging.getLogger("meteolake.jobs")

# The stored raw layer keeps its lineage so the cleaning stage can order rows
# by archive year, archive path, member order and line number.
READ_ORDER = ["partition_year", "archive_path", "member_order", "line_no"]
BRONZE_STORED_SCHEMA = T.StructType(
    P.BRONZE_SCHEMA.fields[:-1]
    + [T.StructField("archive_path", T.StringType()),
       T.StructField("member_order", T.IntegerType()),
       T.StructField("line_no", T.IntegerType()),
       P.BRONZE_SCHEMA.fields[-1]]
)
BRONZE_COLUMNS = [f.name for f in P.BRONZE_SCHEMA.fields]


def archives_to_raw_rows(landing: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Raw-layer rows (with lineage) of the readable yearly archives in the window."""
    files = station_files(archive_members(year_archives(landing, years)))
    return ingest.raw_rows(files)


def raw_to_bronze(landing: DataFrame, bronze_path: str,
                  years: tuple[int, int] | None = None) -> dict:
    """Ingest landed archives into the raw layer, partitioned by archive year.

    Only the years present in the data are replaced; a run that finds no
    readable archive changes nothing. Returns the rows written per year.
    """
    if year_archives(landing, years).select("path").isEmpty():
        log.info("raw layer: no archive for years %s; nothing written", years)
        return {"rows": 0, "years": []}
    obs = Observation("raw_to_bronze")
    rows = archives_to_raw_rows(landing, years).observe(
        obs, F.count(F.lit(1)).alias("rows"),
        F.collect_set("partition_year").alias("years"))
    with observable(landing.sparkSession):
        write_layer(rows.select(*[f.name for f in BRONZE_STORED_SCHEMA.fields]), bronze_path,
                    P.BRONZE_PARTITIONS)
    result = {"rows": int(obs.get["rows"]), "years": sorted(obs.get["years"])}
    log.info("raw layer: %s rows for years %s", result["rows"], result["years"])
    return result


def bronze_to_silver_job(bronze: DataFrame, silver_path: str,
                         order_cols: Sequence[str] = ("read_seq",)) -> dict:
    """Clean raw rows into the cleaned layer and return the cleaning audit.

    The audit counts are observed while the write runs, not by a second pass.
    """
    obs = Observation("bronze_to_silver")
    out_obs = Observation("bronze_to_silver_out")
    silver = bronze_to_silver(bronze, order_cols=order_cols, observation=obs)
    silver = silver.observe(out_obs, F.count(F.lit(1)).alias("rows_out"))
    with observable(bronze.sparkSession):
        write_layer(silver, silver_path, P.SILVER_PARTITIONS)
    audit = cleaning_audit_row(obs, int(out_obs.get["rows_out"]))
    log.info("cleaned layer: %s", audit)
    return audit


def silver_to_gold_job(silver: DataFrame, gold_path: str) -> None:
    """Roll the cleaned layer up into the daily mart, partitioned by ano, mes, municipio."""
    write_layer(daily_rollup(silver), gold_path, P.GOLD_PARTITIONS, small_partitions=True)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, BRONZE_STORED_SCHEMA)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, P.SILVER_SCHEMA)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The daily mart with its fixed schema (partition values keep their declared types).

    An empty station name is stored as the default partition and reads back as
    null; null keys never reach the mart, so null here always means ''.
    """
    gold = read_layer(spark, path, P.GOLD_SCHEMA)
    return gold.withColumn("municipio", F.coalesce("municipio", F.lit("")))


def raw_to_gold(spark: SparkSession, landing: DataFrame, root: str,
                years: tuple[int, int] | None = None) -> DataFrame:
    """Run the whole chain, writing all three layers under root; returns the daily mart.

    The cleaning stage keeps the first row per key in archive read order:
    archive year, archive path, member order, line number.
    """
    bronze_path, silver_path, gold_path = (f"{root}/bronze", f"{root}/silver", f"{root}/gold")
    raw_to_bronze(landing, bronze_path, years)
    bronze_to_silver_job(read_bronze(spark, bronze_path), silver_path, order_cols=READ_ORDER)
    silver_to_gold_job(read_silver(spark, silver_path), gold_path)
    return read_gold(spark, gold_path)


def rebuild_gold_month(spark: SparkSession, silver_path: str, gold_path: str,
                       year: int, month: int) -> None:
    """Recompute one local month of the daily mart without touching other months.

    Local days of month M draw hours stored under UTC months M and M+1 (the
    local offset is negative), so exactly those two partitions are read, and
    only the folder ano=year/mes=month is replaced, as a whole: a station that
    has left the month's readings leaves the mart too.
    """
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    silver = read_silver(spark, silver_path).where(
        ((F.col("partition_year") == year) & (F.col("partition_month") == month))
        | ((F.col("partition_year") == ny) & (F.col("partition_month") == nm)))
    month_rows = daily_rollup(silver).where((F.col("ano") == year) & (F.col("mes") == month))
    (month_rows.drop("ano", "mes").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("municipio").parquet(f"{gold_path}/ano={year}/mes={month}"))


def rebuild_silver_month(bronze: DataFrame, silver_path: str, year: int, month: int,
                         order_cols: Sequence[str] = ("read_seq",)) -> None:
    """Clean one UTC month again from all raw rows, whatever archive year brought them.

    Only the month's own folder is replaced, as a whole; files of other months stay.
    """
    start = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    time = parse_utc_timestamp("data", "hora_utc")
    of_month = bronze.where((time >= start) & (time < start + F.expr("INTERVAL 1 MONTH")))
    (bronze_to_silver(of_month, order_cols=order_cols).drop(*P.SILVER_PARTITIONS)
     .write.mode("overwrite").parquet(f"{silver_path}/partition_year={year}/partition_month={month}"))


def station_keys_folded(silver: DataFrame, names: DataFrame) -> DataFrame:
    """Cleaned rows with municipio as the folded key; names holds every municipio in use.

    Each distinct name is folded once, not once for each of its hours. The keys are stored,
    since a later filter on them would otherwise move ahead and fold the name of every row.
    """
    keys = stored(names.select("municipio").distinct().withColumn("_key", folded_station_key("municipio")), "station-keys")
    return silver.join(keys, "municipio").withColumn("municipio", F.col("_key")).drop("_key")
