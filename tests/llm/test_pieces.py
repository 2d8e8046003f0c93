"""Subword pieces against the library that the model files belong to."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from meteolake.llm import pieces
from meteolake.llm.textbytes import text_slices
from tests.conftest import data_dir

TEXTS = ["", "a", " ", "  a  b ", "\n\n x\ty", "ﬁ Å  é ｶﾞ ½", "▁▁a▁b ▁", "a\0b", "日本語 😀😀 …", "<s> </s> <0x0A>",
         "x" * 3000, "  " * 500 + "end  ", "é​ 　z ­", " ̈ ¨", "tail ▁ "]


def model(rule: str | None, single_spaces: bool) -> bytes:
    """The default model, with another character map."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(pieces.model_file())
    if rule:
        other = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = single_spaces
    return proto.SerializeToString()


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("single_spaces", [False, True])
def test_ids_places_and_texts_equal_the_library(rule, single_spaces):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("ab c  \n\t▁é́ﬁÅ½日😀　​Ａ①", k=rng.randint(0, 40))) for _ in range(300)]
    definition = model(rule, single_spaces)
    library, own = SentencePieceProcessor(model_proto=definition), pieces.PieceModel(definition)
    for first, last, data, offsets in text_slices(pa.array(texts)):
        ids, starts, ends, at = own.encode(data, offsets)
        decoded = own.decode(ids, at).to_pylist()
        for i, text in enumerate(texts[first:last]):
            run = slice(at[i], at[i + 1])
            expected = library.encode(text, add_bos=True, add_eos=True)
            assert ids[run].tolist() == expected
            assert decoded[i] == library.decode(expected)
            spans = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
            assert list(zip(starts[run].tolist(), ends[run].tolist(), strict=True))[1:-1] == spans


def test_broken_characters_decode_as_the_library_does():
    own, library = pieces.PieceModel(pieces.model_file()), SentencePieceProcessor(model_proto=pieces.model_file())
    cut = [i for i in library.encode("a 🦩🦩 b")][:-3]
    runs = [cut, cut[2:], [1, 2], []]
    at = np.cumsum([0, *map(len, runs)])
    assert own.decode(np.array(sum(runs, []), np.int32), at).to_pylist() == [library.decode(r) for r in runs]


def test_a_full_store_of_units_is_emptied(monkeypatch):
    monkeypatch.setattr(pieces, "KEEP_UNITS", 3)
    own, library = pieces.PieceModel(pieces.model_file()), SentencePieceProcessor(model_proto=pieces.model_file())
    for text in ["one two three four five", "five six seven", "one two"]:
        _, _, data, offsets = next(text_slices(pa.array([text])))
        assert own.encode(data, offsets)[0].tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_encode_keeps_every_row(spark):
    library = SentencePieceProcessor(model_proto=pieces.model_file())
    rows = [(1, None, "x"), (1, "a b", "x"), (1, "a b", "x"), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(((r["doc_id"], r["ids"], r["decoded"]) for r in pieces.encode(docs).collect()), key=str)
    assert got == sorted(((i, library.encode(t or "", add_bos=True, add_eos=True), t or "") for i, t, _ in rows), key=str)
    assert pieces.encode(docs.limit(0)).count() == 0


def test_digests_of_the_table(spark):
    library = SentencePieceProcessor(model_proto=pieces.model_file())
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()}
    rows = pieces.piece_digests(spark, data_dir("sf0.001")).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = library.encode(docs[r["doc_id"]], add_bos=True, add_eos=True)
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
