"""Periodic runs and grammar queries against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from meteolake.llm import repetition
from meteolake.llm.textbytes import U64, mix


def plain_runs(words, min_words, repeats):
    """Every longest stretch with a period, by trying all periods at all places."""
    best = {}
    for p in range(1, len(words) // repeats + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - start >= max(min_words, repeats * p):
                best.setdefault((start, end), p)
            start = end - p + 1
    return sorted((a, b - a, p) for (a, b), p in best.items())


def made_up(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        part = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(1, 7))
        words += part * rng.randint(1, 9) + part[:rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize("min_words,repeats", [(6, 4), (1, 2), (5, 3)])
def test_runs_equal_a_search_by_all_periods(min_words, repeats):
    rng = random.Random(repeats)
    texts = [made_up(rng) for _ in range(400)] + [["a"] * 3000, list("ab") * 700 + list("abc") * 500, []]
    offsets = np.cumsum([0, *map(len, texts)])
    keys = mix(np.array([ord(w) for t in texts for w in t], U64))
    got = repetition.find_runs(keys, offsets, min_words, repeats).tolist()
    assert got == [[i, *run] for i, t in enumerate(texts) for run in plain_runs(t, min_words, repeats)]
    assert repetition.find_runs(keys[:0], np.zeros(1, np.int64)).shape == (0, 4)


def test_small_parts_of_the_grid_give_the_same_runs(monkeypatch):
    monkeypatch.setattr(repetition, "_GRID_POINTS", 7)
    text = list("xyxyxyxyxyxyx") + list("aabaabaabaabaab") + ["z"] * 20
    keys = mix(np.array([ord(w) for w in text], U64))
    assert repetition.find_runs(keys, np.array([0, len(text)]))[:, 1:].tolist() == [list(r) for r in plain_runs(text, 6, 4)]


def test_agreement_equals_plain_comparison():
    rng = np.random.default_rng(3)
    sequence = np.concatenate([[99], np.tile(rng.integers(0, 2, 37), 12), rng.integers(0, 2, 300), np.ones(60, int), [98]]).astype(U64)
    grammar = repetition.Grammar(sequence)
    x, y = rng.integers(1, len(sequence) - 1, (2, 5000))
    x, y = x[x != y], y[x != y]
    values = sequence.tolist()
    for forward, step in ((True, 1), (False, -1)):
        for a, b, n in zip(x.tolist(), y.tolist(), grammar.agreement(x, y, forward).tolist(), strict=True):
            i, j, same = (a, b, 0) if forward else (a - 1, b - 1, 0)
            while values[i] == values[j]:
                i, j, same = i + step, j + step, same + 1
            assert same == n


def test_texts_lose_their_repeats_and_odd_rows_stay(spark):
    rows = [(1, "x  a b\na b a b\ta b a y", "k"), (1, "x  a b\na b a b\ta b a y", "k"), (None, None, "k"), (2, "", None), (3, "é é é é é", "k"), (4, "w " * 9000, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repetition.collapse_repetition(docs).collect()), key=str)
    one = (1, 11, [(1, 9, 2)], "x a b y")
    assert got == sorted([one, one, (None, 0, [], ""), (2, 0, [], ""), (3, 5, [], "é é é é é"), (4, 9000, [(0, 9000, 1)], "w")], key=str)
    assert repetition.collapse_repetition(docs.limit(0)).count() == 0
