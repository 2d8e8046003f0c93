"""Approximate and sampled summaries of the hourly layer.

Quantiles use Spark's mergeable percentile sketch and distinct counts a
DataSketches HLL sketch, both of which combine partial results map-side, so
their cost does not depend on how rows are spread over keys. Sampling hashes
each row's key, so the same seed keeps the same rows however the data is
partitioned or retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.functions.parsing import station_code, station_key

# Relative rank error of the percentile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# log2 of the HLL sketch size: about 1.6% standard error, exact for small counts.
HLL_LG_K = 12


def approx_temperature_quantiles(silver: DataFrame,
                                 quantiles=(0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate percentiles of hourly air temperature per station key and calendar month."""
    t = P.AIR_TEMPERATURE
    rows = silver.select(station_key("municipio").alias("municipio"),
                         F.month("timestamp_local").cast("int").alias("month"), t).where(
        F.col(t).isNotNull())
    q = F.percentile_approx(t, list(quantiles), QUANTILE_ACCURACY)
    out = rows.groupBy("municipio", "month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{round(x * 100):02d}" for x in quantiles]
    return out.select("municipio", "month", "n",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_daily_station_count(silver: DataFrame) -> DataFrame:
    """Estimated number of distinct reporting station codes per local day."""
    rows = silver.select(F.to_date("timestamp_local").alias("data_local"),
                         station_code("source_file").alias("code")).where(
        F.col("code").isNotNull())
    sketch = F.hll_sketch_agg("code", HLL_LG_K)
    return (rows.groupBy("data_local").agg(sketch.alias("_s"))
            .select("data_local", F.hll_sketch_estimate("_s").cast("bigint").alias("stations")))


def stratified_reading_sample(silver: DataFrame, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample: each row kept with probability fraction.

    The decision hashes the row's key (file, local hour) with the seed, so it
    is independent of partitioning and every station key is represented in
    proportion to its rows.
    """
    resolution = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), "source_file", "timestamp_local"), F.lit(resolution))
    kept = silver.where(h < F.lit(int(fraction * resolution)))
    return kept.select(*[f.name for f in P.SILVER_SCHEMA.fields])
