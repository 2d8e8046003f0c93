"""Session helpers: the shared working folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and checkpoints.

    Taken from the session's checkpoint directory (spark.checkpoint.dir or
    SparkContext.setCheckpointDir). Only a local-mode session without one gets
    a fresh temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meteolake-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the session's shared folder and read back, which ends their lineage."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _file_system(spark: SparkSession, path: str):
    """The store that holds a path, and the path as that store takes it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to the folder has ended well."""
    store, marker = _file_system(spark, f"{folder}/_SUCCESS")
    return store.exists(marker)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has written, once its rows are no longer read."""
    store, path = _file_system(spark, folder)
    store.delete(path, True)


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a side proven small by counting it; otherwise left to the planner.

    Above the bound the join falls back to a shuffle join, where adaptive
    execution may still pick a broadcast from runtime sizes.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def session(app_name: str = "meteolake", master: str | None = None,
            shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and no web UI, for command-line runs."""
    b = (SparkSession.builder.appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


_EMPTY_RELATION_RULE = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"


@contextmanager
def observable(spark: SparkSession):
    """Keep Observation metrics of a write whose input may turn out empty.

    Adaptive execution replaces a plan whose shuffle produced no rows with an
    empty relation and drops the metrics nodes with it; excluding that one
    rule for the duration of the write keeps them.
    """
    key = "spark.sql.adaptive.optimizer.excludedRules"
    before = spark.conf.get(key, "") or ""
    rules = [r for r in before.split(",") if r]
    if _EMPTY_RELATION_RULE not in rules:
        spark.conf.set(key, ",".join(rules + [_EMPTY_RELATION_RULE]))
    try:
        yield
    finally:
        if before:
            spark.conf.set(key, before)
        else:
            spark.conf.unset(key)
