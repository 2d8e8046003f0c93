"""Runs of words that repeat with a fixed period, and texts without the repeats.

Every periodic run crosses points of a grid as wide as its period, so only words at
such points are compared. How far a repeat reaches from there is read off a grammar
of the texts, made by recompression: equal neighbours become one block, then some
pairs become one symbol, and so on until one symbol is left. Equal stretches of words
get equal symbols apart from their rims, so two places are compared in a few steps
however far they agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.textbytes import U64, closed, mix, text_slices, word_hashes

MIN_WORDS = 6
MIN_REPEATS = 4
_GRID_POINTS = 1 << 21  # compared at a time
_FACTOR = U64(0x9E3779B97F4A7C15)


class _Level:
    """Symbols of the grammar and the places where they start, with the end of the last one.

    `before` and `after` count the equal symbols in a row that end and begin at each,
    where the next level joins them into blocks.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray):
        self.symbols, self.starts = symbols, starts
        self.before = self.after = None

    def blocks(self) -> _Level:
        """The next level, with every row of equal symbols as one symbol."""
        heads = np.flatnonzero(np.concatenate([[True], self.symbols[1:] != self.symbols[:-1]]))
        sizes = np.diff(np.append(heads, len(self.symbols)))
        self.before = np.arange(1, len(self.symbols) + 1) - np.repeat(heads, sizes)
        self.after = np.repeat(sizes, sizes) - self.before + 1
        symbols = self.symbols[heads]
        return _Level(np.where(sizes > 1, mix(symbols * _FACTOR + sizes.astype(U64)), symbols), self.starts[np.append(heads, -1)])

    def pairs(self, seed: int) -> _Level:
        """The next level: half of all kinds of symbols may begin a pair, and the others end one."""
        begins = (mix(self.symbols ^ mix(np.array([seed], U64))) & U64(1)).astype(bool)
        first = np.flatnonzero(begins[:-1] & ~begins[1:])
        symbols = self.symbols.copy()
        symbols[first] = mix(mix(symbols[first] + _FACTOR) * _FACTOR + symbols[first + 1])
        keep = np.ones(len(self.starts), dtype=bool)
        keep[first + 1] = False
        return _Level(symbols[keep[:-1]], self.starts[keep])

    def has_edge(self, places: np.ndarray) -> np.ndarray:
        return self.starts[np.searchsorted(self.starts, places)] == places

    def step(self, x: np.ndarray, y: np.ndarray, forward: bool) -> tuple[np.ndarray, np.ndarray]:
        """Both places moved past one symbol, or past equal ones in a row, where the same symbol follows (or precedes) both."""
        i, j = np.searchsorted(self.starts, x), np.searchsorted(self.starts, y)
        at_i, at_j = (i, j) if forward else (i - 1, j - 1)
        alike = self.after if forward else self.before
        n = np.where(self.symbols[at_i] == self.symbols[at_j], 1 if alike is None else np.minimum(alike[at_i], alike[at_j]), 0)
        n = n if forward else -n
        return self.starts[i + n], self.starts[j + n]


class Grammar:
    """A grammar of a sequence whose first and last symbols occur nowhere else in it."""

    def __init__(self, symbols: np.ndarray):
        self.levels = [_Level(symbols, np.arange(len(symbols) + 1))]
        while len(self.levels[-1].symbols) > 1:
            self.levels.append(self.levels[-1].blocks())
            self.levels.append(self.levels[-1].pairs(len(self.levels)))

    def agreement(self, x: np.ndarray, y: np.ndarray, forward: bool) -> np.ndarray:
        """For how many symbols the sequence reads the same from x as from y on (or back from both); no x equals its y."""
        start, x, y = x, x.copy(), y.copy()
        left_at = np.zeros(len(x), np.int64)  # the level where the next symbols differ
        rising = np.arange(len(x))
        for number, (level, above) in enumerate(pairwise(self.levels)):
            inside = rising[~(above.has_edge(x[rising]) & above.has_edge(y[rising]))]
            x[inside], y[inside] = level.step(x[inside], y[inside], forward)
            left_at[inside[~(above.has_edge(x[inside]) & above.has_edge(y[inside]))]] = number + 1
            rising = rising[left_at[rising] == 0]
        for number in range(len(self.levels) - 2, -1, -1):
            falling = np.flatnonzero(left_at > number + 1)
            x[falling], y[falling] = self.levels[number].step(x[falling], y[falling], forward)
        return np.abs(x - start)


def _grid(counts: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, place in it, period) for the multiples of every period that a text has room for, short periods first."""
    periods = counts // repeats
    text = np.repeat(np.arange(len(counts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    order = np.argsort(period, kind="stable")
    text, period = text[order], period[order]
    points = (counts[text] - 1) // np.maximum(period, 1) - repeats + 2
    sums = np.concatenate([[0], np.cumsum(points)])
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(sums, sums[first] + _GRID_POINTS, "right")) - 1)
        n = points[first:last]
        nth = np.arange(sums[last] - sums[first]) - np.repeat(sums[first:last] - sums[first], n)
        width = np.repeat(period[first:last], n)
        yield np.repeat(text[first:last], n), nth * width, width
        first = last


def find_runs(words: np.ndarray, offsets: np.ndarray, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> np.ndarray:
    """All periodic runs of texts given as word keys: rows of (text, start, length, period), in that order.

    A run is a longest stretch in which words one period apart are equal, for its smallest
    period; it has `min_words` words and `repeats` periods at least, which must be two or more.
    """
    counts = np.diff(offsets)
    # Each text lies between two marks that occur once.
    sequence = np.insert(words, offsets, mix(np.arange(len(offsets), dtype=U64) + _FACTOR))
    begins = offsets[:-1] + np.arange(1, len(offsets))
    found = np.empty((0, 3), np.int64)
    covered_to, covered_by = np.zeros(len(sequence), np.int64), np.ones(len(sequence), np.int64)
    grammar = None
    for text, place, period in _grid(counts, repeats):
        place = place + begins[text]
        for k in range(1, repeats):
            same = sequence[place] == sequence[place + k * period]
            place, period = place[same], period[same]
        # Inside a run of a shorter period, its multiples say nothing new.
        new = (covered_to[place] < place + 2 * period) | (period % covered_by[place] != 0)
        place, period = place[new], period[new]
        if not len(place):
            continue
        grammar = grammar or Grammar(sequence)
        start = place - grammar.agreement(place, place + period, forward=False)
        end = place + period + grammar.agreement(place, place + period, forward=True)
        long = end - start >= np.maximum(min_words, repeats * period)
        runs = np.unique(np.stack([start[long], end[long], period[long]], axis=1), axis=0)
        found = np.concatenate([found, runs])
        for a, b, p in runs.tolist():
            covered_to[a:b], covered_by[a:b] = b, p
    found = found[np.lexsort(found.T[::-1])]
    if len(found):
        found = found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1)])]
    text = np.searchsorted(begins, found[:, 0], "right") - 1
    found = np.stack([text, found[:, 0] - begins[text], found[:, 1] - found[:, 0], found[:, 2]], axis=1)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words joined by single spaces, without what repeats the first period of a run."""
    words = text.split()
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 1] + runs[:, 3], 1)
        np.add.at(edges, runs[:, 1] + runs[:, 2], -1)
        words = compress(words, (np.cumsum(edges) == 0).tolist())
    return b" ".join(words)


def collapse_repetition(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """Every text without its periodic repeats: (key, n_words, runs, collapsed).

    runs lists each run's start, length and period in words, ordered by start, then
    period (see `find_runs`). collapsed has the words that remain, joined by single spaces,
    when only the first period of each run is kept. Words are separated by ASCII white
    space. Null and empty texts have no words. Every row gives one row, repeated rows and
    null keys too; other columns are not read.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                words, at = word_hashes(data, offsets)
                runs = find_runs(words, at, min_words, repeats)
                of_text = np.searchsorted(runs[:, 0], np.arange(last - first + 1))
                fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
                raw = data.tobytes()
                texts = [_collapsed(raw[a:b], runs[c:d]) for (a, b), (c, d) in zip(pairwise(offsets.tolist()), pairwise(of_text.tolist()), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(at)), pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), fields),
                     pa.array(texts, pa.binary()).cast(pa.string())], [key, "n_words", "runs", "collapsed"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.make_valid_utf8(closed(text))).mapInArrow(
        search, f"`{key}` {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
