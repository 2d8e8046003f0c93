"""Documents that hold passages of an evaluation benchmark, also with small changes.

A passage copied with few edits keeps many of its character q-grams, and on nearly
one diagonal. Documents are read once: q-grams of the benchmark are counted in
overlapping bands of diagonals, and regions with as many as the edit budget
leaves are aligned with the passage. Long passages are looked for in overlapping
parts as well, so a shortened copy is found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.textbytes import LOWER, SPACE, closed, text_slices

Q = 8
EDIT_SHARE = 0.1  # edits allowed for each character of a passage
PART = 120  # bytes of a longer passage that count as the passage
ITEMS = 7_000  # passages that one pass over the documents looks for
_FILTER_BITS = 22
_ALIGNED_BYTES = 4 << 20
_SEARCHED_BYTES = 1 << 19  # of text at once; a search holds some 100 times as much

_PLAIN = np.where(SPACE, 32, LOWER).astype(np.uint8)


def _qgrams(plain: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each place on."""
    n = len(plain) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    eight = np.ndarray((len(plain) - 7,), "<u8", np.ascontiguousarray(plain), strides=(1,))  # the 8 bytes from each place on
    h = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += eight[Q - 8:Q - 8 + n]
    return h * np.uint64(0xD6E8FEB86659FD93)


def _parts(plain: np.ndarray) -> list[np.ndarray]:
    """Overlapping parts of a long passage, the last one at its end, and the passage itself."""
    if len(plain) <= PART:
        return [plain]
    return [*(plain[a:a + PART] for a in [*range(0, len(plain) - PART, PART // 2), len(plain) - PART]), plain]


@dataclass
class Passages:
    """The q-grams of some passages and their parts in order, with the part and place of each."""

    ids: list[int | None]
    texts: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray  # q-grams that a copy within the edits still shares
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray  # whether any q-gram has a hash with these first bits

    @classmethod
    def of(cls, rows: list[tuple[int, str]], edit_share: float) -> Passages:
        kept = [(i, p) for i, text in rows for p in _parts(_PLAIN[np.frombuffer(" ".join((text or "").lower().split()).encode(), np.uint8)]) if len(p) >= Q]
        size = np.array([len(p) for _, p in kept], dtype=np.int64)
        edits = np.minimum((size * edit_share).astype(np.int64), (size - Q) // Q)
        grams = [_qgrams(p) for _, p in kept]
        every = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(every, kind="stable")
        found = np.zeros(1 << _FILTER_BITS, dtype=bool)
        found[every >> np.uint64(64 - _FILTER_BITS)] = True
        return cls([i for i, _ in kept], [p for _, p in kept], edits, size - Q + 1 - Q * edits, every[order],
                   np.repeat(np.arange(len(kept)), [len(g) for g in grams])[order],
                   np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else np.empty(0, np.int64), found)


def fitting(passages: list[np.ndarray], edits: np.ndarray, data: np.ndarray, diagonal: np.ndarray, width: int,
            begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each passage, whether its number of edits turns it into some part of data[begin:end].

    Only alignments in a band are tried: those that match the passage's first byte with
    one of the `width` bytes from `diagonal` on, and shift by less than the band from there.
    All passages are aligned at once, byte by byte.
    """
    size = np.array([len(p) for p in passages])
    letters = np.zeros((len(passages), size.max()), np.uint8)
    for row, p in zip(letters, passages, strict=True):
        row[:len(p)] = p
    place = diagonal[:, None] + np.arange(size.max() + width)
    inside = (place >= begin[:, None]) & (place < end[:, None])
    region = np.where(inside, data[np.where(inside, place, 0)], 255)  # no byte of UTF-8
    across = np.arange(width + 1, dtype=np.int32)
    costs = np.zeros((len(passages), width + 1), np.int32)
    costs[:, width] = 1 << 20
    left, fit = np.arange(len(passages)), np.zeros(len(passages), dtype=bool)
    for n in range(size.max()):
        moved = costs[:, :-1] + (region[:, n:n + width] != letters[:, n:n + 1])
        np.minimum(moved, costs[:, 1:] + 1, out=moved)
        costs[:, :-1] = np.minimum.accumulate(moved - across[:-1], axis=1) + across[:-1]
        least = costs.min(axis=1)
        ended = size[left] == n + 1
        fit[left[ended & (least <= edits[left])]] = True
        open_ = ~ended & (least <= edits[left])
        if 4 * open_.sum() < 3 * len(left) or ended.any():
            left, costs, region, letters = left[open_], costs[open_], region[open_], letters[open_]
            if not len(left):
                break
    return fit


def _single_spaces(plain: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with one space for each run of them, their offsets, and the former place of each byte."""
    space = plain == 32
    kept = np.flatnonzero(~(space[1:] & space[:-1]))
    kept = np.append(kept, len(plain) - 1) if len(plain) else kept  # the last space of each run stays
    return plain[kept], np.searchsorted(kept, offsets), kept


def found_passages(passages: Passages, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int | None, int]]:
    """(text, id of the passage, place): each passage once for each text that holds it or a part of it."""
    begins = offsets[:-1]
    plain, offsets, origin = _single_spaces(_PLAIN[data], offsets)
    grams = _qgrams(plain)
    hits = np.flatnonzero(passages.filter[grams >> np.uint64(64 - _FILTER_BITS)])
    low = np.searchsorted(passages.grams, grams[hits], "left")
    times = np.searchsorted(passages.grams, grams[hits], "right") - low
    at = np.repeat(hits, times)
    index = np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(at))
    item, diagonal = passages.item[index], at - passages.place[index]
    text = np.repeat(np.searchsorted(offsets, hits, "right") - 1, times)
    # Bands are twice as wide as the edits can shift a copy and overlap by half,
    # so some band holds all of it.
    width = passages.edits[item] + 1
    band = np.concatenate([diagonal // width, diagonal // width + 1])
    item, text = (np.concatenate([x, x]) for x in (item, text))
    longest = max((len(p) for p in passages.texts), default=0)
    span = len(data) + 2 * longest + 4  # more than there are bands
    regions, counts = np.unique((text * len(passages.ids) + item) * span + band + longest + 1, return_counts=True)
    pair, band = regions // span, regions % span - longest - 1
    text, item = pair // max(1, len(passages.ids)), pair % max(1, len(passages.ids))
    full = counts >= passages.least[item]
    text, item, band = text[full], item[full], band[full]
    edits = passages.edits[item]
    first = (band - 1) * (edits + 1) - edits
    fit = np.zeros(len(item), dtype=bool)
    # Passages with about as many edits are aligned together, some MB at a time.
    order = np.argsort(edits, kind="stable")
    start = 0
    while start < len(order):
        most = int(edits[order[start]]) * 5 // 4 + 4
        upto = min(int(np.searchsorted(edits[order], most, "right")), start + max(1, _ALIGNED_BYTES // (12 * most + 12 * Q)))
        chosen = order[start:upto]
        fit[chosen] = fitting([passages.texts[i] for i in item[chosen]], edits[chosen], plain, first[chosen], 4 * int(edits[chosen].max()) + 2,
                              offsets[text[chosen]], offsets[text[chosen] + 1])
        start = upto
    out: dict[tuple[int, int | None], int] = {}
    for t, i, place in zip(text[fit].tolist(), item[fit].tolist(), np.maximum(first[fit], offsets[text[fit]]).tolist(), strict=True):
        out.setdefault((t, passages.ids[i]), int(origin[place] - begins[t]))
    return [(t, i, max(0, place)) for (t, i), place in out.items()]


def leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, text: str = "text") -> DataFrame:
    """(doc_id, item_id, place): benchmark passages in documents, a row for each pair.

    A passage counts as held if the document has it, or a part of PART bytes, with at
    most edit_share edits for each byte, whatever the case and white space between words;
    place is about where that begins, in bytes. Of passages under 32 bytes, 8 bytes in a row must be as they were. Passages shorter than 8
    bytes, and null texts, match nothing. Repeated documents each give their rows; an item
    without item_id gives rows with null. The benchmark is searched in blocks of bounded size, so it may
    be of any length.
    """
    spark = docs.sparkSession
    blocks = max(1, -(-benchmark.count() // ITEMS))
    result = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(Passages.of(sorted(map(tuple, rows), key=str), edit_share))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, last, data, offsets in text_slices(batch.column(1), _SEARCHED_BYTES):
                    if found := found_passages(shared.value, data, offsets):
                        text, item, place = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).slice(first, last - first).take(pa.array(text)),
                            pa.array(item, pa.int64()), pa.array(place, pa.int64())], ["doc_id", "item_id", "place"])

        own = docs.select(F.col("doc_id").cast("long"), F.lower(closed(text))).mapInArrow(search, "doc_id long, item_id long, place long")
        result = own if result is None else result.unionByName(own)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage; documents without doc_id stay."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark passages, with the passages."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return leaks(docs, benchmark).groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
