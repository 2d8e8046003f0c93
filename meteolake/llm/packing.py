"""Packing of documents into training sequences of a fixed length with little padding.

Packing only looks at lengths, and there are no more lengths than tokens in a
sequence. So Spark counts the pieces of each length, the packing is worked out
once for those counts, and Spark then gives every piece its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.textbytes import closed, text_slices
from meteolake.llm.tokens import shared_encoder
from meteolake.session import run_folder

SEQUENCE_TOKENS = 2048

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def pieces(docs: DataFrame, capacity: int, tokenizer: str | None = None) -> DataFrame:
    """Documents as token sequences closed by an id 0, cut only where longer than the capacity.

    `nth` numbers the pieces of one length within a task.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                ids, bounds = encoder().encode(data, offsets)
                size = np.diff(bounds)
                parts = -(-size // capacity)
                row = np.repeat(np.arange(last - first), parts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
                start = piece * capacity
                length = np.minimum(size[row] - start, capacity)
                at = bounds[row] + start
                raw = memoryview(ids.astype("<u4")).cast("B")
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                begins = np.searchsorted(length[order], length[order])
                nth = np.empty(len(row), np.int64)
                nth[order] = np.arange(len(row)) - begins
                nth += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                    pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(row), task, np.int32)), pa.array(nth)],
                    schema=schema)

    return docs.select(F.col("doc_id").cast("long"), closed("text")).mapInArrow(cut, PIECES)


class Packing:
    """Places for given numbers of pieces of each length, found in two steps.

    First the dominance reduction of Martello and Toth: for the longest piece left,
    a partner is fixed for good where no other filling of the remaining space can be
    better. Then best fit, longest first, for what is left. Equal pieces and equal
    sequences are handled together, so the work depends on the capacity and not on
    the number of pieces. `slots` has (length, first rank, count, first sequence,
    offset): pieces of that length with these ranks go to consecutive sequences.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        self.capacity, self.left = capacity, counts.astype(np.int64).copy()
        self.rank = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.slots: list[tuple[int, int, int, int, int]] = []
        self._reduce()
        self._best_fit()

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.slots.append((length, int(self.rank[length]), count, sequence, offset))
        self.rank[length] += count
        self.left[length] -= count

    def _fix(self, count: int, *lengths: int) -> None:
        offset = 0
        for length in lengths:
            self._place(length, count, self.sequences, offset)
            offset += length
        self.sequences += count

    def _heaviest_pair(self, space: int) -> int:
        """The largest total of two pieces that fit into the space, or 0."""
        sizes = np.flatnonzero(self.left[:space + 1])
        if not len(sizes):
            return 0
        twice = sizes[self.left[sizes] > 1] * 2
        best = int(twice[twice <= space].max(initial=0))
        partner = np.searchsorted(sizes, space - sizes, "right") - 1
        partner = np.minimum(partner, np.arange(len(sizes)) - 1)
        ok = partner >= 0
        return max(best, int((sizes[ok] + sizes[partner[ok]]).max(initial=0)))

    def _reduce(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                space = self.capacity - length
                self.left[length] -= 1  # look at the others only
                fitting = np.flatnonzero(self.left[:space + 1])
                partner = int(fitting[-1]) if len(fitting) else 0
                # The best single partner dominates when it fills the space, or when
                # no three pieces fit beside it and no two weigh more than it does.
                settled = not partner or partner == space or (
                    3 * int(fitting[0]) > space and self._heaviest_pair(space) <= partner)
                self.left[length] += 1
                if not settled:
                    break
                if not partner:
                    self._fix(int(self.left[length]), length)
                elif partner == length:
                    self._fix(int(self.left[length]) // 2, length, length)
                else:
                    self._fix(int(min(self.left[length], self.left[partner])), length, partner)

    def _best_fit(self) -> None:
        free: dict[int, list[tuple[int, int]]] = {}  # space left -> runs of sequences (first, count)
        for length in range(self.capacity, 0, -1):
            while n := int(self.left[length]):
                space = min((s for s in free if s >= length), default=0)
                if space:
                    sequence, count = free[space].pop()
                    if not free[space]:
                        del free[space]
                else:
                    space, sequence, count = self.capacity, self.sequences, -(-n // (self.capacity // length))
                    self.sequences += count
                each = min(space // length, n)
                filled = min(count, n // each)
                for k in range(each):
                    self._place(length, filled, sequence, self.capacity - space + k * length)
                if space - each * length:
                    free.setdefault(space - each * length, []).append((sequence, filled))
                if filled < count:
                    free.setdefault(space, []).append((sequence + filled, count - filled))


def pack(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Sequence and offset of every piece of every document.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. A null
    or empty text is one piece of one token; repeated rows are packed as often as
    they come; other columns are not read. No documents, no rows.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "pieces")
    pieces(docs, capacity, tokenizer).write.parquet(folder)
    cut = spark.read.parquet(folder)
    by_task = cut.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        counts[row["length"]] = row["n"]
    slots = np.array(sorted(Packing(counts, capacity).slots), dtype=np.int64).reshape(-1, 5)
    places = spark.sparkContext.broadcast(slots)  # its size depends on the capacity alone
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = cut.join(firsts, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            slot = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 3] + rank - slot[:, 1]), pa.array(slot[:, 4])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table packed into sequences of 2,048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
