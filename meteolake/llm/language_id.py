"""Language identification: hashed subword embeddings, averaged, under a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.textbytes import LOWER, closed, text_slices, unused

UNKNOWN = "und"
BUCKETS = 1 << 16
GRAM_SIZES = (3, 4)
#: The classifier is fitted on about this many labelled documents of each language.
SAMPLE_PER_LANGUAGE = 1500

# Letters count, in lower case; ASCII digits, marks and white space all read as a space.
_LETTERS = np.where((np.arange(256) >= 128) | np.isin(LOWER, np.arange(97, 123)), LOWER, 32).astype(np.uint32)


def subword_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size the bucket of the subword at every byte, and a mask of those that lie inside one text."""
    padded = np.concatenate([_LETTERS[data], np.full(max(GRAM_SIZES), 32, np.uint32)])
    for size in GRAM_SIZES:
        h = np.full(len(data), size, np.uint32)
        for k in range(size):
            h = h * np.uint32(0x01000193) ^ padded[k:k + len(data)]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x85EBCA6B)
        inside = np.ones(len(data), dtype=bool)
        for k in range(1, size):
            inside[np.maximum(offsets[1:] - k, 0)] = False
        yield h >> np.uint32(16), inside


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # (buckets, languages): each bucket's embedding times the softmax weights
    temperature: float
    threshold: float  # least confidence at which a prediction is accepted


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(examples: list[tuple[str, np.ndarray, np.ndarray]], dim: int = 16, epochs: int = 5, rate: float = 4.0,
          precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fit by stochastic gradient descent on (language, buckets, shares of the buckets).

    A fifth of the examples is kept apart: it sets the temperature that makes the
    confidences honest, and the threshold from which accepted predictions reach
    the wanted precision.
    """
    languages = sorted({e[0] for e in examples})
    index = {name: i for i, name in enumerate(languages)}
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(examples))
    apart = max(1, len(order) // 5)
    fit, check = (order[apart:] if len(order) > apart else order), order[:apart]
    vectors = rng.uniform(-1, 1, (BUCKETS, dim)) / dim
    weights = np.zeros((dim, len(languages)))
    steps = epochs * len(fit)
    for step, i in enumerate(np.concatenate([rng.permutation(fit) for _ in range(epochs)])):
        language, buckets, shares = examples[i]
        if not len(buckets):
            continue
        mean = shares @ vectors[buckets]
        gap = -_softmax(mean @ weights)
        gap[index[language]] += 1
        gap *= rate * (1 - step / steps)
        back = weights @ gap
        weights += np.outer(mean, gap)
        vectors[buckets] += np.outer(shares, back)
    scores = vectors @ weights
    logits = np.array([examples[i][2] @ scores[examples[i][1]] if len(examples[i][1]) else np.zeros(len(languages)) for i in check])
    truth = np.array([index[examples[i][0]] for i in check])
    temperature = min(np.geomspace(0.05, 20, 60),
                      key=lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean())
    chance = _softmax(logits / temperature)
    confidence, right = chance.max(axis=1), chance.argmax(axis=1) == truth
    by_confidence = np.argsort(-confidence, kind="stable")
    reached = np.flatnonzero(np.cumsum(right[by_confidence]) >= precision * np.arange(1, len(truth) + 1))
    threshold = float(confidence[by_confidence][reached[-1]]) if len(reached) else 1.0
    return LanguageModel(languages, scores.astype(np.float32), float(temperature), threshold)


def fit_language_model(docs: DataFrame, learn: Column, text: str = "text", lang: str = "lang",
                       sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """A model from a repeatable sample of the labelled documents for which `learn` holds; None without any.

    Copies of a text count once for each language.
    Texts stay on the executors: the driver gets each sampled document's bucket
    shares, at most BUCKETS numbers each.
    """
    labelled = docs.where(learn & F.col(lang).isNotNull()).select(closed(text).alias("text"), F.col(lang).alias("lang")).withColumn("hash", F.xxhash64("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))]), F.col("lang"))
    sample = labelled.where(F.pmod("hash", F.lit(1 << 30)) < share * (1 << 30)).dropDuplicates(["lang", "hash"]).select("text", "lang")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(0)):
                found = [(b, m) for b, m in subword_buckets(data, offsets)]
                buckets, shares = [], []
                for a, z in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    own, times = np.unique(np.concatenate([b[a:z][m[a:z]] for b, m in found]), return_counts=True)
                    buckets.append(own.astype(np.int32))
                    shares.append((times / max(1, times.sum())).astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, last - first), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                    ["lang", "buckets", "shares"])

    rows = sample.mapInArrow(features, "lang string, buckets array<int>, shares array<float>").toArrow()
    return train(sorted(
        ((name, np.asarray(b.values), np.asarray(s.values, dtype=np.float64)) for name, b, s in
         zip(rows["lang"].to_pylist(), rows["buckets"], rows["shares"], strict=True)), key=lambda e: (e[0], len(e[1]), e[1].tobytes())))


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """The documents with lang_pred, score (the confidence, 0 to 1) and accepted.

    A text that is null or has no letter, and every text without a model, is
    `und` with score 0. `accepted` is false below the model's threshold. Columns
    of the same names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in docs.columns if c != text]
    schema = docs.select(*keep).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        limit = max(1 << 16, (8 << 20) // len(m.languages))
        for batch in batches:
            names, scores = [], []
            letters = batch.column(1).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_slices(batch.column(0), limit):
                total, count = np.zeros((last - first, len(m.languages))), np.zeros(last - first)
                for buckets, inside in subword_buckets(data, offsets):
                    values = m.scores[buckets]
                    values[~inside] = 0
                    total += np.add.reduceat(values, offsets[:-1], axis=0, dtype=np.float64)
                    count += np.add.reduceat(inside, offsets[:-1], dtype=np.int64)
                chance = _softmax(total / np.maximum(count, 1)[:, None] / m.temperature)
                names += [m.languages[i] for i in chance.argmax(axis=1)]
                scores.append(chance.max(axis=1))
            score = np.where(letters, np.concatenate(scores) if scores else np.empty(0), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array([n if known else UNKNOWN for n, known in zip(names, letters, strict=True)], pa.string()),
                 pa.array(score), pa.array(letters & (score >= m.threshold))],
                [*keep, "lang_pred", "score", "accepted"])

    out = schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return docs.select(closed(text).alias(unused(docs, "_text")), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias(unused(docs, "_letters")), *keep).mapInArrow(predict, out)


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the labelled ones is held out of the learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_language_model(docs, ~F.col("held_out"))
    return identify(docs.drop("lang"), model)
