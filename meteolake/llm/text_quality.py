"""Text quality learnt from trusted documents and unlabelled ones (positive-unlabelled learning)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from meteolake.llm.textbytes import closed, hash_spans, text_slices, unused, window_hashes, word_spans

#: The classifier is fitted on at most about this many trusted and this many unlabelled documents.
SAMPLE = 20_000
ACCEPT = 0.7

_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "|", "!?", ".,;:", "#*$%&<>@^~=+_\\/", "()[]{}\"'`", "-"]
_CLASS = np.zeros(256, np.uint8)
for _i, _chars in enumerate(_CLASSES, 1):
    _CLASS[[ord(c) for c in _chars]] = _i


def _distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of different hashes in each text."""
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    return np.bincount(t[new], minlength=len(counts))


def style_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: shares of character classes, word lengths and repetition; about 0 to 1 each."""
    size = np.maximum(np.diff(offsets), 1)
    classes = _CLASS[data]
    columns = [np.sqrt(np.add.reduceat(classes == i, offsets[:-1], dtype=np.int64) / size) for i in range(1, len(_CLASSES) + 1)]
    starts, ends = word_spans(data)
    texts = np.searchsorted(starts, offsets)
    words = np.diff(texts)
    hashes = hash_spans(data, starts, ends)
    runs, run_texts = window_hashes(hashes, texts, 3)
    breaks = np.flatnonzero(data == 10) + 1
    lines = hash_spans(data, np.concatenate([[0], breaks[:-1]]).astype(np.int64), breaks)
    line_texts = np.searchsorted(breaks, offsets, "right")
    some = np.maximum(words, 1)
    columns += [
        np.minimum(1, (np.diff(np.concatenate([[0], np.cumsum(ends - starts)])[texts]) / some) / 20),
        1 - _distinct(hashes, texts) / some,
        1 - _distinct(runs, run_texts) / np.maximum(np.diff(run_texts), 1),
        1 - _distinct(lines, line_texts) / np.maximum(np.diff(line_texts), 1),
        np.minimum(1, np.log1p(words) / 10),
        words < 5]
    return np.column_stack(columns).astype(np.float64)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # the last one is the constant

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        return _logistic(x @ self.weights[:-1] + self.weights[-1])


def fit_non_negative(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.05,
                     batch: int = 1024, seed: int = 3) -> QualityModel:
    """Minimise the non-negative unbiased risk of a linear model under the logistic loss.

    The risk of the hidden negatives is that of the unlabelled texts less the
    prior times that of the trusted ones taken as negative. It can't be below 0:
    where a batch says so, the step goes the other way and undoes overfitting.
    """
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.02
    one = lambda x: np.column_stack([np.clip((x - mean) / spread, -8, 8), np.ones(len(x))])
    p, u = one(trusted), one(unlabelled)
    rng = np.random.default_rng(seed)
    w, first, second = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
    for step in range(1, steps + 1):
        a, b = p[rng.integers(0, len(p), batch)], u[rng.integers(0, len(u), batch)]
        za, zb = a @ w, b @ w
        negative = np.logaddexp(0, zb).mean() - prior * np.logaddexp(0, za).mean()
        gradient_negative = (_logistic(zb) @ b - prior * _logistic(za) @ a) / batch
        gradient = -gradient_negative if negative < 0 else -prior * _logistic(-za) @ a / batch + gradient_negative
        gradient = gradient + 1e-4 * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w = w - rate * (1 - step / (steps + 1)) * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, spread, w)


def with_features(docs: DataFrame, text: str, *keep: str) -> DataFrame:
    """The kept columns and `features`, an array of doubles."""
    schema = docs.select(*keep).schema.add("features", ArrayType(DoubleType()))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(0)):
                x = style_features(data, offsets)
                rows = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
                yield pa.RecordBatch.from_arrays([*(c.slice(first, last - first) for c in batch.columns[1:]), rows], [*keep, "features"])

    return docs.select(closed(text).alias(unused(docs, "_text")), *keep).mapInArrow(compute, schema)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, text: str = "text") -> QualityModel | None:
    """A model from documents and the labels (doc_id, quality) of some of them; None without a trusted document.

    Trusted are the documents labelled 1; all documents serve as unlabelled ones.
    The class prior is the share of 1 among the labels. Both sets are repeatable
    samples of bounded expected size.
    """
    marked = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = marked.agg(F.count("*").alias("n"), F.sum("quality").alias("good")).first()
    total = docs.count()
    if not counts["good"] or not total:
        return None
    part = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    take = lambda df, n: np.array([r[0] for r in with_features(df.where(part < sample / n), text, "doc_id").select("features").collect()])
    trusted = take(docs.join(marked.where("quality = 1").select("doc_id").where(part < sample / counts["good"]), "doc_id", "left_semi"), counts["good"])
    unlabelled = take(docs, total)
    if not len(trusted) or not len(unlabelled):
        return None
    return fit_non_negative(trusted, unlabelled, min(0.99, counts["good"] / counts["n"]))


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", accept: float = ACCEPT) -> DataFrame:
    """The documents, without their text, with score (0 to 1) and predicted (1 from `accept` on).

    Null and empty texts are scored as texts without words; without a model every
    score is 0. Columns of the same names are replaced.
    """
    keep = [c for c in docs.columns if c not in (text, "score", "predicted")]
    if model is None:
        return docs.select(*keep, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    schema = docs.select(*keep).schema.add("score", "double").add("predicted", "integer")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(0)):
                s = model.score(style_features(data, offsets))
                yield pa.RecordBatch.from_arrays([*(c.slice(first, last - first) for c in batch.columns[1:]), pa.array(s), pa.array((s >= accept).astype(np.int32))],
                                                 [*keep, "score", "predicted"])

    return docs.select(closed(text).alias(unused(docs, "_text")), *keep).mapInArrow(score, schema)


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of a quarter of the documents are held out of the learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out).select("doc_id", "quality")
    return score_quality(docs, fit_quality(docs.where("not held_out"), labels))
