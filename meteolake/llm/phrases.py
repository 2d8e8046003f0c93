"""Phrases of two to four words that occur together more often than their parts do alone.

Phrases are counted by dynamic itemset counting. The corpus is read shard by shard,
round and round. A phrase is counted from the moment that both phrases one word
shorter in it are known to be frequent, and for one full cycle of shards from then
on, so phrases of all lengths are counted side by side.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.textbytes import LOWER, U64, closed, hash_spans, mix, text_slices, word_spans
from meteolake.session import remove_folder, run_folder, stored

LONGEST = 4
LEAST_COUNT = 30
KEPT_PER_LANGUAGE = 2000
#: A phrase goes if a longer one accounts for this share of it, in percent.
ABSORBED_PERCENT = 80
SHARDS = 2
#: Bits of the set of frequent phrases that tasks get (16 MB). A fuller set lets more phrases be counted, not fewer.
FILTER_BITS = 1 << 27
_BLOCK_BITS = 1 << 15  # of one value of Spark's bitmap functions
_SLICE_BYTES = 8 << 20

# Lower case; marks that end a piece of text become line breaks.
_PIECES = LOWER.copy()
_PIECES[[ord(c) for c in ".,;:!?\v\f\r"]] = 10


class FrequentSet:
    """Keys of phrases, each as one bit; now and then it also holds a key that was not added."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8) if bits is None else bits

    @classmethod
    def of(cls, keys: DataFrame) -> FrequentSet:
        """The set of all values of `key`; at most FILTER_BITS bits reach the driver."""
        found = cls()
        place = F.col("key").bitwiseAND(FILTER_BITS - 1)
        blocks = keys.groupBy(F.shiftright(place, 15).alias("block")).agg(F.bitmap_construct_agg(place.bitwiseAND(_BLOCK_BITS - 1)).alias("bits"))
        for row in blocks.collect():
            start = row["block"] * _BLOCK_BITS // 8
            found.bits[start:start + _BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
        return found

    def __getstate__(self) -> bytes:
        return zlib.compress(self.bits, 1)  # tasks get it packed, mostly zeros

    def __setstate__(self, packed: bytes) -> None:
        self.bits = np.frombuffer(zlib.decompress(packed), np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys & U64(8 * len(self.bits) - 1)
        return (self.bits[place >> U64(3)] >> (place & U64(7)).astype(np.uint8) & 1).astype(bool)


class Words:
    """The words of some texts: `keys[k]` are the keys of the k-word phrases that begin at each word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = _PIECES[data]
        self.starts, self.ends = word_spans(self.data)
        self.piece = np.cumsum(self.data == 10, dtype=np.int32)[self.starts]
        self.per_text = np.diff(np.searchsorted(self.starts, offsets))
        self.plain = hash_spans(self.data, self.starts, self.ends)
        self.keys = {1: mix(self.plain + np.repeat(languages, self.per_text))}

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all runs of `size` words, and whether each lies in one piece."""
        n = max(len(self.starts) - size + 1, 0)
        if size not in self.keys:
            self.keys[size] = mix(self.keys[size - 1][:n] * U64(0x9E3779B97F4A7C15) + self.plain[size - 1:])
        return self.keys[size], self.piece[:n] == self.piece[size - 1:]

    def text(self, start: int, size: int) -> bytes:
        return b" ".join(self.data[self.starts[start]:self.ends[start + size - 1]].tobytes().split())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, Words]]:
    """(languages, their keys, words) of runs of rows of (language, its key, closed text)."""
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(2), _SLICE_BYTES):
            languages = batch.column(1).slice(first, last - first).to_numpy().astype(U64)
            yield batch.column(0).slice(first, last - first), languages, Words(data, offsets, languages)


def _count(shard: DataFrame, sets: Broadcast) -> DataFrame:
    """(key, 8 n + size) of the phrases that are due, by two sets of frequent phrases: now, and one cycle ago.

    A phrase is due if the first set holds both its parts and the second did not. Without
    the second, as in the first cycle, single words are counted too, with size 1, and
    the words of each language under the key of the language, with size 0. Each task
    adds up the phrases of some MB of text before the shuffle.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = sets.value
        for _, languages, words in _slices(batches):
            found = []
            if before is None:
                totals, which = np.unique(languages, return_inverse=True)
                found += [(0, totals, np.bincount(which, words.per_text).astype(np.int64)), (1, *np.unique(words.keys[1], return_counts=True))]
            for size in range(2, LONGEST + 1):
                parts = words.phrases(size - 1)[0]
                keys, whole = words.phrases(size)
                at = np.flatnonzero(whole)
                at = at[now.holds(parts[at])]
                at = at[now.holds(parts[at + 1])]
                if before is not None:
                    at = at[~(before.holds(parts[at]) & before.holds(parts[at + 1]))]
                found.append((size, *np.unique(keys[at], return_counts=True)))
            for size, keys, n in found:
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n * 8 + size)], ["key", "packed"])

    return shard.mapInArrow(counted, "key long, packed long")


def count_phrases(texts: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS) -> DataFrame:
    """Exact counts of all phrases found `least` times or more: (key, size, n), stored.

    texts has the columns (language, language_key, text, shard). The sets of frequent
    phrases only grow. A phrase joins in when both its parts are in the set, and leaves
    one cycle later; all is counted when a cycle adds nothing. Counts are kept in tables
    bucketed by key, so adding a step's counts moves no earlier ones, and rare phrases
    are forgotten once their cycle is complete.
    """
    spark = texts.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run, folder = f"phrases_{uuid.uuid4().hex}", run_folder(spark, "phrase-counts")

    def save(rows: DataFrame, step: int) -> None:
        rows.write.bucketBy(buckets, "key").option("path", f"{folder}/{step}").saveAsTable(f"{run}_{step}", mode="append")

    sets = [FrequentSet()]
    for step in count():
        if step >= shards and np.array_equal(sets[step].bits, sets[step - shards].bits):
            break
        shared = spark.sparkContext.broadcast((sets[step], sets[step - shards] if step >= shards else None))
        found = _count(texts.where(F.col("shard") == step % shards).select("language", "language_key", "text"), shared)
        save(found.repartition(buckets, "key").select("key", (F.col("packed") % 8).cast("byte").alias("size"), F.shiftright("packed", 3).alias("n"), F.lit(step).alias("since")), step)
        shared.destroy()
        totals = spark.table(f"{run}_{step}").groupBy("key", "size").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        save(totals.where((F.col("n") >= least) | (F.col("size") == 0) | (F.col("since") + shards > step + 1)), step + 1)
        spark.sql(f"DROP TABLE {run}_{step}")
        remove_folder(spark, f"{folder}/{step}")
        sets.append(FrequentSet.of(spark.table(f"{run}_{step + 1}").where((F.col("n") >= least) & F.col("size").between(1, LONGEST - 1))))
        if step >= shards:
            sets[step - shards] = None
    counts = stored(spark.table(f"{run}_{step}").where((F.col("n") >= least) | (F.col("size") == 0)).select("key", "size", "n"), "phrases")
    spark.sql(f"DROP TABLE {run}_{step}")
    remove_folder(spark, folder)
    return counts


def _spelled(texts: DataFrame, wanted: DataFrame, one_in: int) -> DataFrame:
    """The words of the phrases with the wanted keys: (key, language, language_key, phrase, lefts, rights).

    lefts[i] and rights[i] are the keys of the first i + 1 words and of the rest. A
    phrase is written out by one in so many of the tasks' slices that hold it, drawn by
    its key, so that phrases found everywhere are not sent from everywhere.
    """
    shared = texts.sparkSession.sparkContext.broadcast(FrequentSet.of(wanted))

    def lists(columns: list[np.ndarray]) -> pa.Array:
        values = np.stack(columns, axis=1).view(np.int64)
        return pa.ListArray.from_arrays(np.arange(0, values.size + 1, len(columns), dtype=np.int32), values.ravel())

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, language_keys, words in _slices(batches):
            text_of = np.repeat(np.arange(len(languages)), words.per_text)
            slice_key = words.plain[:1].sum() + U64(len(words.plain))
            for size in range(2, LONGEST + 1):
                keys, whole = words.phrases(size)
                at = np.flatnonzero(whole)
                at = at[shared.value.holds(keys[at])]
                at = at[mix(keys[at] ^ slice_key) % U64(one_in) == 0]
                keys, first = np.unique(keys[at], return_index=True)
                at = at[first]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), languages.take(pa.array(text_of[at])), pa.array(language_keys[text_of[at]].view(np.int64)),
                    pa.array([words.text(i, size) for i in at.tolist()], pa.binary()).cast(pa.string()),
                    lists([words.keys[k][at] for k in range(1, size)]), lists([words.keys[size - k][at + k] for k in range(1, size)])],
                    ["key", "language", "language_key", "phrase", "lefts", "rights"])

    return texts.select("language", "language_key", "text").mapInArrow(
        spell, "key long, language string, language_key long, phrase string, lefts array<long>, rights array<long>").dropDuplicates(["key"])


def _spell(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """All counted phrases with their words and their count a, stored."""
    wanted = counts.where("size > 1").select("key", F.col("n").alias("a"))
    most = stored(_spelled(texts, wanted, 8).join(wanted, "key"), "phrase-texts")
    rest = stored(wanted.join(most, "key", "left_anti"), "phrases-left")
    return most.unionByName(stored(_spelled(texts, rest, 1).join(rest, "key"), "phrase-texts"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, kept: int = KEPT_PER_LANGUAGE, shards: int = SHARDS,
                 text: str = "text", language: str = "lang") -> DataFrame:
    """The strongest phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase is a run of 2 to 4 words with no `.,;:!?` or line break between them, found
    `least` times or more (a). Cut in two, its parts are found l and r times; its score is
    floor(2000000 a / (l + r)) at the cut where that is lowest, the first such cut on ties.
    n counts the words of the language. Phrases that mostly occur inside one longer
    frequent phrase are left out. The first `kept` of each language by score, then count,
    then phrase are ranked from 1.

    Letters A-Z count as lower case. Null texts have no words, a null language is `und`,
    repeated rows count each time, and other columns are not read. Without frequent
    phrases there are no rows.
    """
    spark = docs.sparkSession
    languages = F.coalesce(F.col(language), F.lit("und"))
    folder = run_folder(spark, "phrase-texts")
    docs.select(languages.alias("language"), F.xxhash64(languages).alias("language_key"), closed(text).alias("text"),
                F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard")).write.partitionBy("shard").parquet(folder)
    texts = spark.read.schema("language string, language_key long, text string, shard int").parquet(folder)
    counts = count_phrases(texts, least, shards)
    phrases = _spell(texts, counts)
    remove_folder(spark, folder)

    number = counts.select("key", "n")
    # What a much longer phrase accounts for, one that is a word longer accounts for too.
    inside = phrases.where("size(lefts) > 1").select("a", F.explode(F.array(F.element_at("lefts", -1), F.get("rights", 0))).alias("key"))
    absorbed = inside.groupBy("key").agg(F.max("a").alias("longer"))
    free = phrases.join(absorbed, "key", "left").where(F.coalesce(100 * F.col("longer") < ABSORBED_PERCENT * F.col("a"), F.lit(True)))
    cuts = free.select("key", "language", "language_key", "phrase", "a", F.posexplode(F.arrays_zip("lefts", "rights")).alias("cut", "parts"))
    scored = cuts.select("*", "parts.*").join(number.toDF("lefts", "l"), "lefts").join(number.toDF("rights", "r"), "rights").withColumn(
        "score", F.expr("cast(a as decimal(20, 0)) * 2000000 div cast(l + r as decimal(20, 0))"))
    lowest = scored.groupBy("key", "language", "language_key", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("s"))
    best = Window.partitionBy("language").orderBy(F.desc("s.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kept)
    return ranked.join(number.toDF("language_key", "words"), "language_key").select(
        F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "s.l", "s.r", F.col("words").alias("n"), "s.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
