"""Hashing, tokens, packing, token totals and duplicate search against plain Python."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteolake.llm import decontaminate, groups, ngram_join, packing, textbytes, token_counts, tokens
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", "\n\n", " ", "a", "Ärger, <|x|> don't  stop!\tÇa va?", "x" * 5000, "one two three four five six\n" * 3]


def random_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)], SCHEMA)


def test_word_hashes_depend_on_the_words_alone():
    texts = ["ab cd  ab\n", "\n", "cd\tab\n", "é" * 700_000 + " ab\n"]
    data, offsets = textbytes.column_bytes(pa.array(texts))
    hashes, at = textbytes.word_hashes(data, offsets)
    assert np.diff(at).tolist() == [3, 0, 2, 2]
    assert hashes[0] == hashes[2] == hashes[4] == hashes[6] != hashes[1] == hashes[3]


def test_word_encoder_equals_the_tokenizer_on_whole_texts(spark):
    plain = Tokenizer.from_str(tokens.tokenizer_file())
    texts = [t or "" for t in ODD_TEXTS]
    texts += [r["text"] for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("text").collect()]
    data, offsets = textbytes.column_bytes(pa.array([t + "\n" for t in texts]))
    encoder = tokens.WordEncoder(tokens.tokenizer_file(), keep_words=50)
    expected = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        ids, at = encoder.encode(data, offsets)
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(at)] == [e + [0] for e in expected]
        assert encoder.lengths(data, offsets).tolist() == [len(e) for e in expected]


@pytest.mark.parametrize("seed", range(6))
def test_packing_places_every_piece_once_and_wastes_little(seed):
    rng = np.random.default_rng(seed)
    capacity = 40
    sizes = rng.integers(1, (capacity, capacity // 2, 10)[seed % 3] + 1, rng.integers(1, 400))
    plan = packing.Packing(np.bincount(sizes, minlength=capacity + 1), capacity)
    used = {}
    placed = []
    for length, _, count, sequence, offset in plan.slots:
        for k in range(count):
            used.setdefault(sequence + k, []).append((offset, length))
            placed.append(length)
    assert sorted(placed) == sorted(sizes.tolist())
    for parts in used.values():
        parts.sort()
        assert [o for o, _ in parts] == list(itertools.accumulate((n for _, n in parts[:-1]), initial=0))
        assert sum(parts[-1]) <= capacity
    assert len(used) == plan.sequences <= -(-sizes.sum() // capacity) * 11 / 9 + 1


def test_packing_is_best_for_small_sets():
    def fewest(sizes, capacity):
        best = len(sizes)
        def place(i, bins):
            nonlocal best
            if len(bins) >= best:
                return
            if i == len(sizes):
                best = len(bins)
                return
            for k in range(len(bins)):
                if bins[k] + sizes[i] <= capacity:
                    place(i + 1, (*bins[:k], bins[k] + sizes[i], *bins[k + 1:]))
            place(i + 1, (*bins, sizes[i]))
        place(0, ())
        return best
    rng = random.Random(1)
    for _ in range(60):  # with pieces over a third, the reduction alone finds the fewest sequences
        sizes = sorted((rng.randint(8, 20) for _ in range(8)), reverse=True)
        assert packing.Packing(np.bincount(sizes, minlength=21), 20).sequences == fewest(sizes, 20)


def test_packed_documents_read_back(spark):
    texts = [*ODD_TEXTS, "word and word " * 3000, "word"]
    rows = packing.pack(documents(spark, texts).withColumnsRenamed({"source": "length"})).collect()
    plain = Tokenizer.from_str(tokens.tokenizer_file())
    sequences = {}
    for r in rows:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        part = ids[r.start:r.start + r.length]
        assert r.start == 2048 * r.piece and len(part) == r.length == min(2048, len(ids) - r.start)
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in itertools.pairwise(parts)) and sum(parts[-1]) <= 2048
    assert packing.pack(documents(spark, texts).limit(0)).count() == 0


def test_context_totals_equal_sums_over_documents(spark):
    texts = [*ODD_TEXTS, *(" ".join(random_words(random.Random(i), i * 40)) for i in range(60))]
    plain = Tokenizer.from_str(tokens.tokenizer_file())
    sizes = [len(plain.encode(t or "", add_special_tokens=False).ids) for t in texts]
    rows = token_counts.context_totals(token_counts.length_histogram(documents(spark, texts))).collect()
    assert {r.context_limit for r in rows} == set(sizes) and max(sizes) > 2 * token_counts.RANGE
    for r in rows:
        limit = r.context_limit
        assert r.documents == sizes.count(limit) and r.documents_longer == sum(n > limit for n in sizes)
        assert r.tokens_longer == sum(n for n in sizes if n > limit) and r.tokens_kept == sum(min(n, limit) for n in sizes)
        assert r.share_fitting == pytest.approx(sum(n <= limit for n in sizes) / len(sizes))
    assert token_counts.context_totals(token_counts.length_histogram(documents(spark, texts).limit(0))).count() == 0


def classes(pairs, ids):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK", 7)  # so that groups are split
    rng = random.Random(5)
    texts = [None, "", " ", "two words", "two  words", "x"]
    for _ in range(4):
        base = random_words(rng, 120)
        texts += [" ".join(base)] * 3
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(1, 5)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
    grams = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    pairs = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(documents(spark, texts)).collect()}
    root = classes(pairs, range(len(texts)))
    assert got == {i: (root[i], sum(i in p for p in pairs)) for i in range(len(texts))}
    kept = {r.doc_id for r in ngram_join.one_of_each(documents(spark, texts)).collect()}
    assert kept == {i for i in root if root[i] == i}
    assert ngram_join.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_one_row_stays_of_a_repeated_row(spark):
    docs = documents(spark, ["one text of some words", "one text of some words", "another text"])
    unnamed = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    rows = ngram_join.one_of_each(docs.union(docs).union(unnamed).union(unnamed)).collect()
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in rows) == [-1, -1, 0, 2]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        i = rng.randrange(len(line))
        line = line[:i] + rng.choice(["", "z", line[i] + "y"]) + line[i + 1:]
    return line


def test_leaks_are_found_with_changes_and_nothing_else(spark):
    rng = random.Random(9)
    passages = [" ".join(random_words(rng, 25)) for _ in range(6)] + ["short", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    filler = lambda: " ".join(random_words(rng, 60))
    texts = [None, "", "short", filler()]
    expected = set()
    for i, passage in enumerate(passages[:6]):
        for copy in (passage, passage.upper().replace(" ", "\n"), edited(rng, passage, 3)):
            expected.add((len(texts), i))
            texts.append(f"{filler()} {copy} {filler()}")
        texts.append(f"{filler()} {passage[:len(passage) // 2]} {filler()}")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, benchmark).collect()} == expected
    assert {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert decontaminate.without_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_leaks_are_found_with_many_edits_and_without_the_last_sentence(spark):
    rng = random.Random(3)
    short = " ".join(random_words(rng, 40))[:150].strip()
    long = " ".join(random_words(rng, 80))
    copy = list(short)
    for i in range(6, 6 + 12 * 11, 11):
        copy[i] = "#"
    filler = lambda: " ".join(random_words(rng, 60))
    texts = [f"{filler()} {part} {filler()}" for part in ("".join(copy), long[:-90], long[90:], "")]
    benchmark = spark.createDataFrame([(7, short), (8, long)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.leaks(documents(spark, texts), benchmark).collect()) == [(0, 7), (1, 8), (2, 8)]


def test_indented_items_are_found_whatever_the_white_space(spark):
    code = "def total(rows):\n    found = 0\n    for row in rows:\n        if row.kind == 'a':\n            found += row.size\n    return found\n"
    benchmark = spark.createDataFrame([(1, code), (None, "a passage that came without an id of its own")], "item_id long, text string")
    texts = [f"see:\n\n{code}\nend", code.replace("    ", "\t"), f"{'x ' * 300}{' '.join(code.split())}", code.replace("\n", "\n\n      "), code[:60],
             "so a passage that came   without an id of its own"]
    got = {(r.doc_id, r.item_id): r.place for r in decontaminate.leaks(documents(spark, texts), benchmark).collect()}
    assert set(got) == {(0, 1), (1, 1), (2, 1), (3, 1), (5, None)} and 560 <= got[2, 1] <= 601
    assert [r.doc_id for r in decontaminate.without_leaks(documents(spark, texts), benchmark).collect()] == [4]


@pytest.mark.parametrize("seed", range(3))
def test_banded_alignment_equals_the_full_table(seed):
    rng = np.random.default_rng(seed)
    width, found = 9, []
    passages = [rng.integers(97, 100, rng.integers(5, 30)).astype(np.uint8) for _ in range(200)]
    edits, data = rng.integers(0, 9, 200), rng.integers(97, 100, 400).astype(np.uint8)
    diagonal, begin = rng.integers(-5, 380, (2, 200))
    begin = np.clip(np.minimum(begin, diagonal + 3), 0, None)
    end = np.minimum(begin + 60, 400)
    for p, e, d, a, b in zip(passages, edits, diagonal, begin, end, strict=True):
        costs = {j: 0 for j in range(width)}  # by how far the text has moved on from the passage
        for n, char in enumerate(p):
            now = {}
            for j in range(width):
                place = d + j + n
                same = a <= place < b and data[place] == char
                now[j] = min(costs[j] + (not same), costs.get(j + 1, 999) + 1, now.get(j - 1, 999) + 1)
            costs = now
        found.append(min(costs.values()) <= e)
    assert decontaminate.fitting(passages, edits, data, diagonal, width, begin, end).tolist() == found and len(set(found)) == 2


def test_leaks_equal_a_search_for_the_text(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    space = lambda t: re.sub(r"\s", " ", t.lower())
    plain = {(d.doc_id, i.item_id) for d in docs for i in items if space(i.text) in space(d.text)}
    found = {(r.doc_id, i) for r in decontaminate.find_leaks(spark, folder).collect() for i in r.item_ids}
    assert plain and found == plain and os.path.isdir(folder)
