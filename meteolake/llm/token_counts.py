"""Token counts of a corpus under every context limit, from an exact histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.textbytes import closed, text_slices
from meteolake.llm.tokens import shared_encoder
from meteolake.session import stored

RANGE = 1024  # lengths in one range of the suffix sums


def length_histogram(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Number of documents of each encoded length: (length, documents).

    Null and empty texts have length 0. Each task counts its own documents before
    the shuffle, so at most one row per task and length moves.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, int] = {}
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                lengths, times = np.unique(encoder().lengths(data, offsets), return_counts=True)
                for n, t in zip(lengths.tolist(), times.tolist(), strict=True):
                    found[n] = found.get(n, 0) + t
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())],
                                         ["length", "documents"])

    counted = docs.select(closed(text)).mapInArrow(count, "length long, documents long")
    return counted.groupBy("length").agg(F.sum("documents").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps of the corpus; one row per occurring length.

    * context_limit, documents: a length and the documents of exactly that length
    * documents_longer, tokens_longer: documents beyond the limit, and their tokens
    * tokens_kept: tokens left when every document is cut at the limit
    * share_fitting: share of documents that fit whole, so the q-quantile of the
      lengths is the first limit whose share is q or more

    Between two rows tokens_kept grows by documents_longer per token of the limit,
    so the rows answer every limit exactly. An empty corpus gives no rows. Suffix
    sums run inside ranges of lengths, with the ranges' own totals added.
    """
    h = histogram.withColumns({"range": F.floor(F.col("length") / RANGE), "tokens": F.col("length") * F.col("documents")})
    after = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = h.groupBy("range").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "range", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("d_after"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("t_after"),
        F.sum("d").over(Window.partitionBy()).alias("all_documents"), F.sum("t").over(Window.partitionBy()).alias("all_tokens"))
    inside = Window.partitionBy("range").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = h.join(ranges, "range").withColumns({
        "documents_longer": F.coalesce(F.sum("documents").over(inside), F.lit(0)) + F.col("d_after"),
        "tokens_longer": F.coalesce(F.sum("tokens").over(inside), F.lit(0)) + F.col("t_after")})
    return longer.select(
        F.col("length").alias("context_limit"), "documents", "documents_longer", "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("length") * F.col("documents_longer")).alias("tokens_kept"),
        (1 - F.col("documents_longer") / F.col("all_documents")).alias("share_fitting"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the documents table for every context limit."""
    histogram = length_histogram(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return context_totals(stored(histogram, "lengths"))  # read twice, counted once
