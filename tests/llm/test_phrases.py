"""Phrase counts and scores against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from meteolake.llm import phrases


def expected(rows, least, kept):
    """All of it by counting every phrase."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            found.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p, c in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * c >= 80 * f[p[i:j]]}
        ranked = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(ranked)[:kept], 1)]
    return sorted(out)


def corpus(seed, n):
    """Made-up texts with fixed phrases among random words."""
    rng = random.Random(seed)
    fixed = ["New York city hall", "et  al", "a b a b", "über\talles", "x x x x x", "of the, of the"]
    text = lambda: "".join(rng.choice([rng.choice(fixed), rng.choice("abcdé")]) + rng.choice([" "] * 8 + [", ", ".\n", "\x0b", "\t"]) for _ in range(rng.randint(0, 30)))
    return [(text(), rng.choice(["en", "en", "fr", None, "und"])) for _ in range(n)]


@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_equal_plain_counts(spark, shards):
    rows = corpus(shards, 300) + [(None, "en"), ("", None), ("word", "de"), ("long " * 3000, "en")]
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, key string, n int").repartition(3)
    got = phrases.collocations(docs, least=5, kept=40, shards=shards)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 5, 40)


def test_a_crowded_set_of_phrases_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 1 << 15)
    rows = corpus(5, 100)
    got = phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), least=3, kept=1000)
    assert sorted(map(tuple, got.collect())) == expected(rows, 3, 1000)


def test_no_texts_no_phrases(spark):
    docs = spark.createDataFrame([("a b", "en")], "text string, lang string")
    assert phrases.collocations(docs).count() == phrases.collocations(docs.limit(0)).count() == 0
