"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.session import stored


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, root) of every end of an edge (a, b): root is the least id of all that hang together.

    In each round every id joins the neighbour, or itself, that comes first in an
    order drawn for the round, and the graph shrinks to the ids that were joined. So
    long chains take a number of rounds that grows with their logarithm. Ids are
    numbers or text; an edge from an id to itself links nothing and is left out.
    """
    edges = stored(_tidy(edges), "edges")
    ids = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("root"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        near = edges.select(F.explode(F.expr("array(struct(a, b), struct(b AS a, a AS b), struct(a, a AS b), struct(b AS a, b))")).alias("e")).select("e.a", "e.b")
        step = stored(near.groupBy("a").agg(F.min_by("b", F.xxhash64("b", F.lit(turn))).alias("to")), "step")
        ids = stored(ids.join(step.withColumnRenamed("a", "root"), "root", "left").select("id", F.coalesce("to", "root").alias("root")), "ids")
        moved = edges.join(step, "a").select(F.col("to").alias("a"), "b").join(
            step.select(F.col("a").alias("b"), F.col("to").alias("c")), "b").select("a", F.col("c").alias("b"))
        edges = stored(_tidy(moved), "edges")
    least = ids.groupBy("root").agg(F.min("id").alias("least"))
    return ids.join(least, "root").select("id", F.col("least").alias("root"))
