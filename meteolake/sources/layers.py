"""Stored layers: partitioned Parquet that reruns can safely rewrite.

Writes replace only the partitions present in the data (dynamic partition
overwrite), so rerunning one year or month never clears the others, and an
empty input replaces nothing. Task retries are safe through Spark's commit
protocol. Reads take the layer's schema, so a folder without data files reads
as an empty table and partition values keep their declared types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_layer(df: DataFrame, path: str, partition_cols: Sequence[str],
                small_partitions: bool = False) -> None:
    """Write df under path, replacing only the partitions it holds.

    A rebalance on the partition columns gives each partition value a few
    evenly sized files; adaptive execution splits a hot partition value
    into several tasks instead of one. With small_partitions the work lies in the
    number of files and not in their size, by which a rebalance would leave
    them all to one task; so the partition values are dealt to all tasks.
    """
    if small_partitions:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = df.repartition(tasks, *partition_cols)
    else:
        spread = df.hint("rebalance", *partition_cols)
    (spread.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored layer with its declared schema; a missing folder reads as empty."""
    try:
        # Partition columns come back last; restore the declared order.
        return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table stored as <data_dir>/<name>.parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
