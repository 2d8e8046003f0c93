"""Pearson correlation of daily mean temperature between station keys.

Correlating every pair of keys needs per-pair sums over their common days.
Instead of joining each day's keys with each other (one row per pair per day),
keys are hashed into blocks of about BLOCK_SIZE; each day becomes one row per
block holding that block's values. A pair of blocks meets once per day it
shares, and one task per block pair accumulates all its key pairs with dense
matrix products in numpy. Shuffled rows grow with blocks squared, not keys
squared, and only the pairs themselves (the output) are ever materialised.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.climate import TEMP
from meteolake.operators.rollup import SILVER_TO_GOLD_SQL
from meteolake.session import work_root

BLOCK_SIZE = 256
MIN_COMMON_DAYS = 30

PAIR_SCHEMA = "municipio_a string, municipio_b string, common_days bigint, correlation double"


def _block_pair_correlations(min_days: int):
    """Self-contained grouped-map function: all key pairs of one block pair."""

    def run(pdf):
        import numpy as np
        import pandas as pd

        left = pdf[pdf["_side"] == 0]
        right = pdf[pdf["_side"] == 1]
        keys_a = sorted({k for ks in left["_keys"] for k in ks})
        keys_b = sorted({k for ks in right["_keys"] for k in ks})
        empty = pd.DataFrame({"municipio_a": pd.Series([], dtype=object),
                              "municipio_b": pd.Series([], dtype=object),
                              "common_days": pd.Series([], dtype="int64"),
                              "correlation": pd.Series([], dtype="float64")})
        if not keys_a or not keys_b:
            return empty
        days = sorted(set(left["data_local"]) & set(right["data_local"]))
        if not days:
            return empty
        day_ix = {d: i for i, d in enumerate(days)}

        def matrix(side, keys):
            ix = {k: j for j, k in enumerate(keys)}
            x = np.zeros((len(days), len(keys)))
            m = np.zeros((len(days), len(keys)))
            for d, ks, vs in zip(side["data_local"], side["_keys"], side["_values"]):
                i = day_ix.get(d)
                if i is None:
                    continue
                for k, v in zip(ks, vs):
                    x[i, ix[k]] = v
                    m[i, ix[k]] = 1.0
            return x, m

        xa, ma = matrix(left, keys_a)
        xb, mb = matrix(right, keys_b)
        # Daily means carry two decimals: scaled to integers, every sum below is
        # exact in float64, so constant series give exactly zero variance.
        xa, xb = np.rint(xa * 100.0), np.rint(xb * 100.0)
        n = ma.T @ mb
        sa = xa.T @ mb
        sb = ma.T @ xb
        saa = (xa * xa).T @ mb
        sbb = ma.T @ (xb * xb)
        sab = xa.T @ xb
        cov = n * sab - sa * sb
        va = n * saa - sa * sa
        vb = n * sbb - sb * sb
        same_block = bool(pdf["_ba"].iloc[0] == pdf["_bb"].iloc[0])
        rows = []
        for i, ka in enumerate(keys_a):
            for j, kb in enumerate(keys_b):
                if n[i, j] < min_days or ka == kb or (same_block and ka > kb):
                    continue
                c = None
                if va[i, j] > 0 and vb[i, j] > 0:
                    c = float(max(-1.0, min(1.0, cov[i, j] / np.sqrt(va[i, j] * vb[i, j]))))
                lo, hi = (ka, kb) if ka < kb else (kb, ka)
                rows.append((lo, hi, int(n[i, j]), c))
        if not rows:
            return empty
        out = pd.DataFrame(rows, columns=["municipio_a", "municipio_b", "common_days",
                                          "correlation"])
        return out.astype({"common_days": "int64", "correlation": "float64"})

    return run


def station_pair_correlation(gold: DataFrame, min_days: int = MIN_COMMON_DAYS,
                             block_size: int = BLOCK_SIZE) -> DataFrame:
    """Pearson correlation of daily mean temperature for key pairs a < b with enough common days."""
    work_root(gold.sparkSession)
    # The key count sizes the blocks; the daily values are checkpointed so the
    # count and the correlation read them instead of recomputing the rollup.
    days = gold.where(F.col(TEMP).isNotNull()).select(
        "municipio", "data_local", F.col(TEMP).cast("double").alias("v")).checkpoint()
    n_keys = days.agg(F.count_distinct("municipio")).first()[0] or 0
    blocks = max(1, math.ceil(n_keys / block_size))
    block = F.pmod(F.xxhash64("municipio"), F.lit(blocks)).cast("int")
    per_block_day = (days.withColumn("_block", block)
                     .groupBy("_block", "data_local")
                     .agg(F.collect_list("municipio").alias("_keys"),
                          F.collect_list("v").alias("_values")))
    # Each block-day row goes to every block pair it belongs to, on the pair's side.
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    as_left = per_block_day.select(
        "_block", "data_local", "_keys", "_values", F.explode(others).alias("_other"),
    ).where(F.col("_other") >= F.col("_block")).select(
        F.col("_block").alias("_ba"), F.col("_other").alias("_bb"), "data_local", "_keys", "_values",
        F.lit(0).alias("_side"))
    as_right = per_block_day.select(
        "_block", "data_local", "_keys", "_values", F.explode(others).alias("_other"),
    ).where(F.col("_other") <= F.col("_block")).select(
        F.col("_other").alias("_ba"), F.col("_block").alias("_bb"), "data_local", "_keys", "_values",
        F.lit(1).alias("_side"))
    pairs = as_left.unionByName(as_right)
    return pairs.groupBy("_ba", "_bb").applyInPandas(_block_pair_correlations(min_days),
                                                     PAIR_SCHEMA)


# Reference answer in DuckDB SQL over silver_hourly.
STATION_PAIR_CORRELATION_SQL = f"""
WITH gold AS ({SILVER_TO_GOLD_SQL}),
d AS (SELECT municipio, data_local, CAST({TEMP} AS DOUBLE) AS v FROM gold WHERE {TEMP} IS NOT NULL)
SELECT a.municipio AS municipio_a, b.municipio AS municipio_b, count(*) AS common_days,
       CASE WHEN var_pop(a.v) = 0 OR var_pop(b.v) = 0 THEN NULL ELSE corr(a.v, b.v) END AS correlation
FROM d a JOIN d b ON a.data_local = b.data_local AND a.municipio < b.municipio
GROUP BY ALL HAVING count(*) >= {MIN_COMMON_DAYS}"""
