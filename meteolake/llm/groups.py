"""Links within groups of candidates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512  # members of a group that one task compares with as many others


def candidate_groups(members: DataFrame) -> DataFrame:
    """Groups of two members or more, each set of members once.

    members has (bucket, id) without repeats; returns (bucket, n). Groups with the
    same members are told by their size, least member and combined hashes, so no
    list of members is gathered.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("mark"))
    return sizes.where("n > 1").groupBy("n", "least", "mark").agg(F.min("bucket").alias("bucket")).select("bucket", "n")


def in_blocks(members: DataFrame, tasks: int | None = None) -> DataFrame:
    """members (bucket, n, id, ...) dealt out so that every pair of a group meets in exactly one unit.

    Adds own, low and high: a unit compares block `low` of a group with block
    `high`. A group of any size so becomes many units of bounded size.
    With `tasks` given, they are dealt to so many tasks however few bytes they have.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    units = members.withColumn("own", F.pmod(F.xxhash64("id", F.lit("block")), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
    return units.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "n").repartition(
        *([tasks] if tasks else []), "bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")


def runs_of(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows of each run of equal keys; the rows come sorted by them."""
    current, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.column_stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(values[a].tolist())
            if key != current and parts:
                yield pa.Table.from_batches(parts)
                parts = []
            current = key
            parts.append(batch.slice(a, b - a))
    if parts:
        yield pa.Table.from_batches(parts)


def roots(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The least id that each member reaches over the links (a square of booleans)."""
    found = ids
    while True:
        least = np.minimum(found, np.where(linked, found[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == found).all():
            return found
        found = least


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n members the first one that it reaches over the links from a[i] to b[i]."""
    found = np.arange(n)
    while True:
        least, new = np.minimum(found[a], found[b]), found.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == found).all():
            return found
        found = new
