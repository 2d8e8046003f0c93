"""Subword pieces of whole texts, each with the bytes of the text that it stands for.

A text is normalised by the model's compiled character map, always taking the
longest entry that fits, while each new byte keeps the place it comes from. Pieces
never reach across the start of a run of spaces, so each distinct unit between such
starts is segmented once, and its pieces are laid back over the text.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.textbytes import hash_spans, text_slices

SPACE_MARK = "▁"  # how a model's pieces write a space
KEEP_UNITS = 500_000  # distinct units whose pieces a worker keeps
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of piece in a model file

codecs.register_error("replace-each-byte", lambda e: ("�", e.start + 1))

_models: dict[int, PieceModel] = {}


def model_file(path: str | None = None) -> bytes:
    """A model file, or piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.texts = compiled[4 + size:]
        # ASCII characters that stay as they are if another one follows
        ascii_bytes = [bytes([c]) for c in range(128)]
        inert = [a for a in ascii_bytes if not self.longest(a, 0)[0] and not any(self.longest(a + b, 0)[0] for b in ascii_bytes)]
        inert = b"[" + b"".join(map(re.escape, inert)) + b"]" if inert else b"(?!)"
        self.unchanged = re.compile(inert + rb"+(?=[\x00-\x7f])")

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length and replacement of the longest entry that begins there; length 0 if none does."""
        found = 0, b""
        node = self._children(0, self.units[0])
        for n in range(at, len(data)):
            node ^= data[n]
            if node >= len(self.units) or self.units[node] & 0x800000FF != data[n]:
                break
            unit = self.units[node]
            node = self._children(node, unit)
            if unit & 0x100:
                begin = self.units[node] & 0x7FFFFFFF
                found = n + 1 - at, self.texts[begin:self.texts.index(0, begin)]
        return found

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << (8 if unit & 0x200 else 0))

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes the start of what it replaces."""
        out, origin, at = [], [], 0
        while at < len(data):
            if same := self.unchanged.match(data, at):
                out.append(same.group())
                origin.append(np.arange(at, same.end()))
                at = same.end()
                continue
            length, new = self.longest(data, at)
            if not length:
                length = 1 + next((i for i, b in enumerate(data[at + 1:at + 4]) if b & 0xC0 != 0x80), len(data[at + 1:at + 4]))
                new = data[at:at + length]
            out.append(new)
            origin.append(np.full(len(new), at))
            at += length
        return b"".join(out), np.concatenate(origin) if origin else np.empty(0, np.int64)


class PieceModel:
    """Encodes and decodes columns of texts with a byte-pair model that falls back to bytes."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(definition)
        kinds = np.array([p.type for p in model.pieces])
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or not np.isin(kinds, [NORMAL, UNKNOWN, CONTROL, BYTE]).all():
            raise ValueError("only byte-pair models with byte fallback and without user-defined or unused pieces are supported")
        spec = model.normalizer_spec
        if model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError("the model must mark spaces before words")
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefixed, self.single_spaces = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        texts = [{CONTROL: b"", BYTE: b"", UNKNOWN: b" \xe2\x81\x87 "}.get(p.type, p.piece.replace(SPACE_MARK, " ").encode()) for p in model.pieces]
        for i in np.flatnonzero(kinds == BYTE).tolist():
            texts[i] = bytes([int(model.pieces[i].piece[3:5], 16)])
        self.high_byte = np.array([k == BYTE and t[0] > 127 for k, t in zip(kinds, texts, strict=True)])
        self.piece_ends = np.cumsum([len(t) for t in texts])
        self.piece_sizes = np.diff(self.piece_ends, prepend=0)
        self.piece_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.splits = not any(b" " in t.lstrip(b" ") for t, k in zip(texts, kinds, strict=True) if k == NORMAL)
        # Units come normalised, so their segmentation must not normalise again.
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.units = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.begin, self.end = self.units.bos_id(), self.units.eos_id()
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)  # of each slot's ids; slot 0 is empty

    def _learn(self, keys: list[int], units: list[str]) -> None:
        encoded = self.units.encode(units, out_type=int, num_threads=1)
        self.slots.update(zip(keys, range(len(self.ends), len(self.ends) + len(keys)), strict=True))
        self.ends = np.concatenate([self.ends, len(self.ids) + np.cumsum([len(e) for e in encoded])])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.int32)])

    def normalised(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes with a plain space for each marked one, where each comes from, each text's offsets, and where its source ends."""
        if self.map:
            raw = data.tobytes()
            mapped = [self.map.apply(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            origin = np.concatenate([np.empty(0, np.int64), *(o + a for (_, o), a in zip(mapped, offsets.tolist(), strict=False))])
            data, ends = np.frombuffer(b"".join(t for t, _ in mapped), np.uint8), offsets[1:]
            offsets = np.concatenate([[0], np.cumsum([len(t) for t, _ in mapped], dtype=np.int64)])
        else:
            origin = np.maximum.accumulate(np.where(data & 0xC0 == 0x80, 0, np.arange(len(data))))
            ends = offsets[1:]
        keep = np.ones(len(data), dtype=bool)
        if self.single_spaces:
            space = data == 32
            after = np.concatenate([[True], space[:-1]]) if len(data) else space
            after[offsets[:-1][offsets[:-1] < len(data)]] = True
            keep &= ~(space & after)
        marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
        keep[marks + 1] = keep[marks + 2] = False
        data = data.copy()
        data[marks] = 32
        data, origin, offsets = data[keep], origin[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
        if self.single_spaces:
            # a text ends with its last byte that is no space
            last = np.concatenate([[0], np.maximum.accumulate(np.where(data != 32, np.arange(1, len(data) + 1), 0))])[offsets[1:]]
            last = np.maximum(last, offsets[:-1])
            cut = last < offsets[1:]
            ends = np.where(cut, np.append(origin, 0)[last], ends)
            keep = np.ones(len(data), dtype=bool)
            for a, b in zip(last[cut].tolist(), offsets[1:][cut].tolist(), strict=True):
                keep[a:b] = False
            data, origin, offsets = data[keep], origin[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
        if self.prefixed:
            filled = np.diff(offsets) > 0
            first = offsets[:-1][filled]
            data, origin = np.insert(data, first, 32), np.insert(origin, first, origin[first])
            offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        return data, origin, offsets, ends

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the source bytes [start, end) of each within its text, and each text's offsets among the ids.

        Every text has the begin id first and the end id last, which stand for no bytes.
        The bytes of a character without a piece stand at its start, the last one for all of it.
        """
        source, (data, origin, offsets, source_ends) = offsets[:-1], self.normalised(data, offsets)
        opens = np.zeros(len(data) + 1, dtype=bool)
        if self.splits:
            opens[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        opens[offsets] = True
        starts = np.flatnonzero(opens[:-1])
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys, first, inverse = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.slots) > KEEP_UNITS:
            self._clear()
        keys = keys.tolist()
        if missing := [i for i, k in enumerate(keys) if k not in self.slots]:
            raw = data.tobytes()
            self._learn([keys[i] for i in missing], [raw[starts[first[i]]:ends[first[i]]].decode("utf-8", "replace") for i in missing])
        slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))[inverse]
        begins = self.ends[slots - 1]
        sizes = self.ends[slots] - begins
        sums = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begins - sums[:-1], sizes) + np.arange(sums[-1])]
        texts = sums[np.searchsorted(starts, offsets)]
        own = np.arange(len(ids)) + 2 * np.repeat(np.arange(len(source)), np.diff(texts)) + 1
        offsets = texts + 2 * np.arange(len(texts))
        framed = np.full(offsets[-1], self.begin, np.int32)
        framed[own], framed[offsets[1:] - 1] = ids, self.end
        places = np.zeros(len(framed), np.int32)
        places[own] = origin[np.cumsum(self.piece_sizes[ids]) - self.piece_sizes[ids]] - np.repeat(source, np.diff(texts))
        places[offsets[1:] - 1] = source_ends - source
        upto = np.append(places[1:], 0).astype(np.int32)
        upto[offsets[:-1]], upto[offsets[1:] - 1] = 0, source_ends - source
        return framed, places, upto, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each run of ids, without the space that encoding puts before it; broken characters become U+FFFD."""
        sizes = self.piece_sizes[ids]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        data = self.piece_bytes[np.repeat(self.piece_ends[ids] - sums[1:], sizes) + np.arange(sums[-1])]
        broken = np.concatenate([[0], np.cumsum(self.high_byte[ids])])[offsets]
        offsets = sums[offsets]
        if self.prefixed:
            keep = np.ones(len(data), dtype=bool)
            first = offsets[:-1][np.diff(offsets) > 0]
            while len(first := first[data[first] == 32]):
                keep[first] = False
                if not self.single_spaces:
                    break
                # a piece that was one space alone lets the next piece lose its first space too
                first = first[np.isin(first + 1, sums)] + 1
                first = first[~np.isin(first, offsets)]
            data, offsets = data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
        if broken[-1]:
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            texts = [t.decode("utf-8", "replace-each-byte").encode() if bad else t for t, bad in zip(texts, np.diff(broken).tolist(), strict=True)]
            return pa.array(texts, pa.large_binary()).view(pa.large_string())
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def shared_model(spark: SparkSession, path: str | None = None):
    """A function for tasks that returns the worker process's model."""
    definition = spark.sparkContext.broadcast(model_file(path))

    def model() -> PieceModel:
        key = hash(definition.value)
        if key not in _models:
            _models[key] = PieceModel(definition.value)
        return _models[key]

    return model


def encode(docs: DataFrame, model: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every whole text: (key, ids, starts, ends, decoded).

    ids begin and end with the model's begin and end id; piece i stands for the bytes
    [starts[i], ends[i]) of the text in UTF-8, and the ranges follow one another without
    gaps. decoded is the text that the ids give back. Null counts as empty, bytes that are
    no valid UTF-8 as U+FFFD. Every row gives one row, repeated rows and null keys too;
    other columns are not read.
    """
    shared = shared_model(docs.sparkSession, model)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                ids, starts, ends, at = shared().encode(data, offsets)
                lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(column)) for column in (ids, starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *lists, shared().decode(ids, at).cast(pa.string())],
                    [key, "ids", "starts", "ends", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.make_valid_utf8(F.coalesce(text, F.lit("")))).mapInArrow(
        pieces, f"`{key}` {kind}, ids array<int>, starts array<int>, ends array<int>, decoded string")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document its number of ids and the digests of the ids and of the text they give back.

    Two runs, or two tokenizer versions, agree on a document if these columns do.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            values, at = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy().tolist()
            digests = [hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(at), pa.int64()), pa.array(digests), batch.column(2)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    encoded = encode(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return encoded.select("doc_id", "ids", F.sha2("decoded", 256)).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
