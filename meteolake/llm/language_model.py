"""Perplexity under an interpolated modified Kneser-Ney n-gram model of the corpus.

Spark counts words, then runs of two words, of three and so on. Each shard of the counts is merged by one
task and written to the session's shared folder as sorted arrays; workers map
these files into memory, so they read only the pages they look up and hold no
copy. Nothing of the model but a few totals passes through the driver. Most counts
are small, so a byte each holds them, and the few large ones stand apart in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.sidefiles import mapped_array, save_array
from meteolake.llm.textbytes import LOWER, closed, mix, text_slices, unused, word_hashes
from meteolake.session import remove_folder, run_folder

U64 = np.uint64
END = mix(np.array([1], U64))[0]  # stands for the end of a text
SHARD_BYTES = 8 << 20  # of training text for each shard of the counts
KEPT_KEYS = 3_000_000  # a task sums up so many keys before it passes them on
ORDER = 3  # words of the longest runs that count
PAYLOAD = "shard int, keys binary, counts binary"
LARGE = 255  # counts from here on are not held in a byte


def planes(values: np.ndarray) -> bytes:
    """Numbers with all their lowest bytes first, then the next ones: the zeros of small numbers lie together, and shuffles compress them away."""
    return values.astype(U64).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(U64)[:, 0]


def save_counts(folder: str, name: str, counts: np.ndarray) -> None:
    """Store counts of up to 64 bits."""
    counts = counts.ravel().astype(np.int64)
    large = np.flatnonzero(counts >= LARGE)
    save_array(folder, name, np.minimum(counts, LARGE).astype(np.uint8))
    save_array(folder, f"{name}-large", np.stack([large, counts[large]]))


def stored_counts(folder: str, name: str, places: np.ndarray) -> np.ndarray:
    counts = mapped_array(folder, name, np.uint8)[places].astype(np.int64)
    large = counts == LARGE
    if large.any():
        known, values = mapped_array(folder, f"{name}-large", np.int64).reshape(2, -1)
        counts[large] = values[np.searchsorted(known, places[large])]
    return counts


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _payloads(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Sorted keys cut at the shards' lower bounds; one row for each shard that has any."""
    cuts = np.concatenate([np.searchsorted(keys, bounds), [len(keys)]]).tolist()
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    return pa.RecordBatch.from_arrays([
        pa.array([i for i, _, _ in rows], pa.int32()), pa.array([planes(np.diff(keys[a:b], prepend=U64(0))) for _, a, b in rows], pa.binary()),
        pa.array([planes(counts[a:b]) for _, a, b in rows], pa.binary())], ["shard", "keys", "counts"])


def _counted(texts: DataFrame, keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray], bounds: np.ndarray) -> DataFrame:
    """Counts of the keys of all texts, summed up within each task, by shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return summed(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))

        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                keys, counts = np.unique(keys_of(data, offsets), return_counts=True)
                parts.append((keys, counts))
                held += len(keys)
                if held > KEPT_KEYS:
                    parts = [merged()]
                    held = len(parts[0][0])
                    if held > KEPT_KEYS // 2:
                        yield _payloads(*parts[0], bounds)
                        parts, held = [], 0
        if parts:
            yield _payloads(*merged(), bounds)

    return texts.mapInArrow(count, PAYLOAD)


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.cumsum(from_planes(x.as_buffer()), dtype=U64) for x in table["keys"]]
    return summed(np.concatenate(keys), np.concatenate([from_planes(x.as_buffer()) for x in table["counts"]]).astype(np.int64))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text with its end, and the texts' offsets among them."""
    words, at = word_hashes(LOWER[data], offsets)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 1, 2 and 3 or more, from the numbers of keys counted 1, 2, 3 and 4 times."""
    y = n[0] / max(1, n[0] + 2 * n[1])
    d = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else 0.5 * k for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(x, 0.1), k - 0.05) for k, x in enumerate(d, 1))])


@dataclass
class NgramModel:
    """Where the model's files are, with the few totals that scoring needs.

    The runs of each size are numbered in the order of their keys. A key is the number
    of the run without its last word, and that word's number.
    """

    folder: str
    shards: int
    order: int = ORDER
    first_id: list[int] = field(default_factory=lambda: [0])  # of each shard of the vocabulary, and the number of words
    tokens: int = 0
    first_run: dict[int, list[int]] = field(default_factory=dict)  # the same for the runs of each size
    discounts: dict[int, np.ndarray] = field(default_factory=dict)  # by size
    pairs: int = 0  # distinct pairs
    spare: float = 1.0  # share of the word distribution that is spread evenly over all words

    @property
    def words(self) -> int:
        return self.first_id[-1]

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each word, and its count in the training texts; unknown words have the number words + 1 and count 0."""
        keys, inverse = np.unique(hashes, return_inverse=True)
        ids, counts = np.full(len(keys), self.words + 1, np.int64), np.zeros(len(keys), np.int64)
        cuts = np.searchsorted(keys, self.hash_bounds()).tolist() + [len(keys)]
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            wanted = keys[cuts[shard]:cuts[shard + 1]]
            if self.first_id[shard + 1] > self.first_id[shard]:
                known = mapped_array(self.folder, f"word-{shard}", U64)
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                found = np.flatnonzero(known[at] == wanted)
                ids[cuts[shard] + found] = self.first_id[shard] + at[found]
                counts[cuts[shard] + found] = stored_counts(self.folder, f"word-count-{shard}", at[found])
        return ids[inverse], counts[inverse]

    def hash_bounds(self) -> np.ndarray:
        return np.array([(i << 64) // self.shards for i in range(self.shards)], dtype=U64)

    def bounds(self, size: int) -> np.ndarray:
        """First number of each shard among runs of a size; the number after the last run stands for the beginning of a text."""
        n = (self.words if size == 1 else self.first_run[size][-1]) + 1
        return np.array([i * n // self.shards for i in range(self.shards)] + [n], dtype=np.int64)

    def key_bounds(self, size: int) -> np.ndarray:
        return self.bounds(size - 1)[:-1].astype(U64) * U64(self.words + 2)

    def keys(self, before: np.ndarray, ids: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the runs of a size that end in each word, and which have a known beginning; before numbers the runs one word shorter."""
        start = np.empty_like(before)
        start[1:] = before[:-1]
        start[at[:-1]] = self.bounds(size - 1)[-1] - 1
        known = start >= 0
        return np.where(known, start, 0).astype(U64) * U64(self.words + 2) + ids.astype(U64), known

    def run_ids(self, keys: np.ndarray, known: np.ndarray, size: int) -> np.ndarray:
        """Number of each run, -1 for those not in the training texts."""
        values, inverse = np.unique(keys, return_inverse=True)
        out = np.full(len(values), -1, np.int64)
        cuts = [*np.searchsorted(values, self.key_bounds(size)).tolist(), len(values)]
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            wanted, first = values[cuts[shard]:cuts[shard + 1]], self.first_run[size][shard]
            if self.first_run[size][shard + 1] > first:
                stored = mapped_array(self.folder, f"run-{size}-{shard}", U64)
                index = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
                out[cuts[shard]:cuts[shard + 1]] = np.where(stored[index] == wanted, first + index, -1)
        return np.where(known, out[inverse], -1)

    def run_keys(self, data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
        """For each word of training texts the key of the run that ends in it."""
        hashes, at = _words(data, offsets)
        ids = own = self.word_ids(hashes)[0]
        for shorter in range(2, size):
            own = self.run_ids(*self.keys(own, ids, at, shorter), shorter)
        return self.keys(own, ids, at, size)[0]

    def looked_up(self, name: str, numbers: np.ndarray, bounds: np.ndarray, width: int = 1) -> np.ndarray:
        """Rows of counts that are stored in shards; zeros for negative numbers and for shards without runs."""
        values, inverse = np.unique(numbers, return_inverse=True)
        out = np.zeros((len(values), width), np.int64)
        cuts = np.searchsorted(values, bounds)
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            a, b = cuts[shard], cuts[shard + 1]
            if len(mapped_array(self.folder, f"{name}-{shard}", np.uint8)):
                places = (values[a:b, None] - bounds[shard]) * width + np.arange(width)
                out[a:b] = stored_counts(self.folder, f"{name}-{shard}", places.ravel()).reshape(-1, width)
        return out[inverse]

    def log10(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """log10 probability of each word after the words before it."""
        n = self.looked_up("count-1", np.where(ids < self.words, ids, -1), self.bounds(1))[:, 0]
        chance = self.spare / (self.words + 1) + np.maximum(n - self.discounts[1][np.minimum(n, 3).astype(int)], 0) / max(1, self.pairs)
        own = ids
        for size in range(2, self.order + 1):
            own = np.where(own <= self.words, own, -1) if size == 2 else own
            keys, known = self.keys(own, ids, at, size)
            start = np.where(known, (keys // U64(self.words + 2)).astype(np.int64), -1)
            context = self.looked_up(f"context-{size}", start, self.bounds(size - 1), 4)
            own = self.run_ids(keys, known, size)
            seen = self.looked_up(f"count-{size}", own, np.array(self.first_run[size]))[:, 0]
            total = np.maximum(context[:, 0], 1)
            rest = np.where(context[:, 0] > 0, context[:, 1:] @ self.discounts[size][1:] / total, 1.0)
            chance = rest * chance + np.maximum(seen - self.discounts[size][np.minimum(seen, 3).astype(int)], 0) / total
        return np.log10(chance)


def _times(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def fit_model(docs: DataFrame, order: int = ORDER, text: str = "text") -> NgramModel:
    """Count the words and runs of up to `order` words (two at least) of all documents; texts may be null or empty.

    The longest runs count as often as they occur, shorter ones by the different words before them.
    """
    spark = docs.sparkSession
    texts = docs.select(closed(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    model = NgramModel(run_folder(spark, "ngram-model"), max(4, -(-size // SHARD_BYTES)), order)
    folder = model.folder

    def save_words(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        keys, counts = _merged(table)
        save_array(folder, f"word-{shard}", keys)
        save_counts(folder, f"word-count-{shard}", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "words": [len(keys)], "tokens": [int(counts.sum())]})

    sizes = _counted(texts, lambda data, offsets: _words(data, offsets)[0], model.hash_bounds()).groupBy("shard").applyInArrow(
        save_words, "shard int, words long, tokens long").collect()  # a row for each shard
    words = dict.fromkeys(range(model.shards), 0) | {r["shard"]: r["words"] for r in sizes}
    model.first_id = np.concatenate([[0], np.cumsum([words[i] for i in range(model.shards)])]).tolist()
    model.tokens = sum(r["tokens"] for r in sizes)
    if not model.tokens:
        return model
    rests = run_folder(spark, "ngram-rests")
    for size in range(2, order + 1):
        _count_runs(texts, model, size, rests)
    if order > 3:
        remove_folder(spark, rests)
    return model


def _count_runs(texts: DataFrame, model: NgramModel, size: int, rests: str) -> None:
    """Store the runs of a size, and by how many of them each run one word shorter is preceded.

    The folder `rests` holds what only the next size needs.
    """
    folder, base, top = model.folder, U64(model.words + 2), size == model.order
    starts = model.bounds(size - 1)

    def save_run_counts(shard: int, of: int, keys: np.ndarray, counts: np.ndarray) -> None:
        first = model.bounds(of - 1)
        before, n = (keys // base).astype(np.int64) - first[shard], int(first[shard + 1] - first[shard])
        context = np.column_stack([np.bincount(before, w, n) for w in (counts, counts == 1, counts == 2, counts > 2)])
        save_counts(folder, f"count-{of}-{shard}", counts)
        save_counts(folder, f"context-{of}-{shard}", context)

    def save_runs(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        keys, counts = _merged(table)
        save_array(folder, f"run-{size}-{shard}", keys)
        if top:
            save_run_counts(shard, size, keys, counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "runs": [len(keys)], "times": pa.array([_times(counts)], pa.list_(pa.int64()))})

    def without_first(numbers: np.ndarray) -> np.ndarray:
        """Number of each run of the size before without its first word; the runs come in order, and after them the beginnings of texts."""
        out = np.full(len(numbers), model.bounds(size - 2)[-1] - 1)
        cuts = np.searchsorted(numbers, model.first_run[size - 1])
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            a, b = cuts[shard], cuts[shard + 1]
            at = numbers[a:b] - model.first_run[size - 1][shard]
            out[a:b] = mapped_array(folder, f"run-2-{shard}", U64)[at] % base if size == 3 else mapped_array(rests, f"rest-{size - 1}-{shard}", np.int64)[at]
        return out

    def count_rests(table: pa.Table) -> pa.Table:
        """How often each run without its first word comes up."""
        shard = table["shard"][0].as_py()
        keys = mapped_array(folder, f"run-{size}-{shard}", U64)
        rest = (keys % base).astype(np.int64)
        if size > 2:
            middle = without_first((keys // base).astype(np.int64))
            rest = model.run_ids(middle.astype(U64) * base + rest.astype(U64), np.ones(len(rest), bool), size - 1)
        if 2 < size < model.order:
            save_array(rests, f"rest-{size}-{shard}", rest)
        own = starts if size == 2 else np.array(model.first_run[size - 1])
        return pa.Table.from_batches([_payloads(*(x.astype(U64) for x in np.unique(rest, return_counts=True)), own[:-1].astype(U64))])

    def save_before(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        numbers, counts = _merged(table)
        if size == 2:
            every = np.zeros(int(starts[shard + 1] - starts[shard]), np.int64)
            every[numbers.astype(np.int64) - starts[shard]] = counts
            save_counts(folder, f"count-1-{shard}", every)
        else:  # every run has one before it, be it the beginning of a text
            save_run_counts(shard, size - 1, mapped_array(folder, f"run-{size - 1}-{shard}", U64), counts)
        return pa.table({"times": pa.array([_times(counts) + [int((counts > 2).sum()), int(counts.sum())]], pa.list_(pa.int64()))})

    rows = _counted(texts, lambda data, offsets: model.run_keys(data, offsets, size), model.key_bounds(size)).groupBy("shard").applyInArrow(
        save_runs, "shard int, runs long, times array<long>").collect()  # a row for each shard
    found = {r["shard"]: r["runs"] for r in rows}
    model.first_run[size] = np.concatenate([[0], np.cumsum([found.get(i, 0) for i in range(model.shards)])]).tolist()
    if top:
        model.discounts[size] = discounts(np.sum([r["times"] for r in rows], axis=0))
    shards = texts.sparkSession.createDataFrame([(i,) for i in sorted(found)], "shard int")
    times = shards.groupBy("shard").applyInArrow(count_rests, PAYLOAD).groupBy("shard").applyInArrow(save_before, "times array<long>").collect()
    *_, more, total = sums = np.sum([r["times"] for r in times], axis=0)
    model.discounts[size - 1] = discounts(sums[:4])
    if size == 2:
        model.pairs = int(total)
        model.spare = float(model.discounts[1][1:] @ [sums[0], sums[1], more]) / model.pairs


def score_texts(docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """The documents, without their text, with their log10 probability and what it rests on.

    Adds n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score (by single words with one added to each count) and
    score (by the model). The perplexity is 10 ** (-score / n_tokens). Null and
    empty texts are an end alone. Columns of the same names are replaced.
    """
    new = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}
    keep = [c for c in docs.columns if c != text and c not in new]
    schema = docs.select(*keep).schema
    for name, kind in new.items():
        schema = schema.add(name, kind)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(0), 8 << 20):
                hashes, at = _words(data, offsets)
                if model.tokens:
                    ids, counts = model.word_ids(hashes)
                    logs = model.log10(ids, at)
                else:
                    counts, logs = np.zeros(len(hashes), np.int64), np.zeros(len(hashes))
                base = np.log10((counts + 1) / (model.tokens + model.words + 1))
                sums = [np.add.reduceat(x, at[:-1]) for x in ((counts > 0).astype(np.int64), base, logs)]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, last - first) for c in batch.columns[1:]), pa.array(np.diff(at)), pa.array(sums[0]),
                     pa.array(np.full(last - first, model.tokens, np.int64)), pa.array(sums[1]), pa.array(sums[2])], [*keep, *new])

    return docs.select(closed(text).alias(unused(docs, "_text")), *keep).mapInArrow(score, schema)


def score_corpus(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Score all documents by a model of those that are not held out."""
    docs = docs.withColumn("held_out", held_out)
    return score_texts(docs, fit_model(docs.where("not held_out"), order))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of the counts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_corpus(docs, F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2)
