"""Rules that keep prose and reject junk, in built-in Spark functions alone.

Fixed rules on words and repetition come first. Then each document's n-grams are
weighed by how much likelier they are in trusted documents than in the raw corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.textbytes import unused

BUCKETS = 8192
#: The trusted n-gram counts come from about this many trusted documents at most.
TRUSTED_SAMPLE = 20_000
#: Least mean log-likelihood ratio of a document that is kept.
LEAST_RATIO = -0.25
MIN_WORDS = 50

_SPACE = r"[\x20\x09-\x0D]+"
_TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more."""
    windows = F.when(F.size(words) >= 3, F.transform(
        F.slice(words, 1, F.size(words) - 2), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
    previous = lambda s, k: F.when(k > 0, F.get(s, k - 1))
    again = lambda h: F.array_distinct(_let(F.sort_array(h), lambda s: F.filter(s, lambda x, k: F.coalesce(x == previous(s, k), F.lit(False)))))
    covered = lambda p: F.aggregate(F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
                                    F.lit(0), lambda total, n: total + n)
    places = lambda h, chosen: F.filter(F.transform(h, lambda x, i: F.when(chosen(x, i), i)), lambda i: i.isNotNull())
    # Few repeated windows are looked up one by one; many are found by sorting all windows with their places.
    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    same = lambda s, x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
    sorted_places = lambda h: _let(placed(h), lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, k: same(s, x, k + 1) | F.when(k > 0, same(s, x, k - 1)).otherwise(False)), lambda x: x["i"])))
    found = lambda h: _let(again(h), lambda d: F.when(
        F.size(d) <= 50, places(h, lambda x, i: F.array_contains(d, x))).otherwise(sorted_places(h)))
    # A set of the hashes tells at less cost that nothing repeats, as in most texts.
    repeated = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _let(found(h), covered)))
    return F.coalesce(repeated, F.lit(0)).cast("long")


def with_word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    base_failed: fewer than 50 words, or more than half of them in repeated runs of
    three. A null text has no words. Columns of the same names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = _let(F.array_remove(F.split(body, _SPACE), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    own = unused(docs, "_measures")
    counted = docs.withColumns({
        own: measures,
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    return counted.withColumns({name: F.col(own)[name] for name in ("n_words", "word_chars", "n_repeat_words")}).drop(
        own).withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words"))


def _bucket(*parts: Column) -> Column:
    """The bucket of an n-gram: a token, or a token with the one after it and a 2."""
    return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")


def ratio_weights(docs: DataFrame, trusted: DataFrame, text: str = "text", sample: int = TRUSTED_SAMPLE) -> list[float]:
    """For each bucket the log of how much likelier its n-grams are in trusted documents than in all.

    The corpus counts cover every document. trusted has the doc_id of trusted
    documents; a repeatable sample of them is small enough to broadcast.
    """
    total = trusted.count()
    chosen = trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct().where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit((1 << 30) * min(1.0, sample / max(1, total))))
    marked = docs.select("doc_id", text).join(F.broadcast(chosen.withColumn("trusted", F.lit(1))), "doc_id", "left")
    tokens = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_TOKEN), F.lit(0))
    pairs = marked.select("trusted", tokens.alias("t")).select("trusted", F.explode(F.arrays_zip("t", F.expr("slice(t, 2, greatest(size(t) - 1, 0))").alias("next"))).alias("p"))
    both = F.array(_bucket(F.col("p.t")), _bucket(F.col("p.t"), F.col("p.next"), F.lit(2)))
    counts = pairs.select("trusted", F.explode(both).alias("bucket")).groupBy(
        "bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("t")).collect()  # at most BUCKETS rows
    n, t = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counts:
        n[row["bucket"]] += row["n"]
        t[row["bucket"]] += row["t"]
    if sum(t) == BUCKETS:  # nothing is trusted, so nothing can be told apart
        return [0.0] * BUCKETS
    return [math.log(a / sum_t) - math.log(b / sum_n) for sum_t, sum_n in [(sum(t), sum(n))] for a, b in zip(t, n, strict=True)]


def judge(docs: DataFrame, trusted: DataFrame, text: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The documents with the word counts, `ratio` and `kept`.

    ratio is the mean of the weights of the document's n-grams (0 without any).
    A document is kept if it passes the fixed rules and its ratio is not below
    the limit. Repeated rows are judged alike; an empty table gives no rows.
    """
    weights = F.split(F.lit(",".join(f"{w:.6f}" for w in ratio_weights(docs, trusted, text))), ",").cast("array<double>")
    tokens = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_TOKEN), F.lit(0))
    weight = lambda t: F.transform(t, lambda x, i: F.get(weights, _bucket(x)) + F.get(weights, _bucket(x, F.get(t, i + 1), F.lit(2))))
    ratio = _let(tokens, lambda t: F.when(F.size(t) > 0, F.aggregate(weight(t), F.lit(0.0), lambda a, b: a + b) / (2 * F.size(t))).otherwise(0.0))
    return with_word_counts(docs, text).withColumn("ratio", ratio).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id of the documents labelled as good."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs, trusted_documents(spark, data_dir)).drop("text")
