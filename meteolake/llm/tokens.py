"""Token ids of whole texts by a ready tokenizer, at the cost of its distinct words."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
from pyspark.sql import SparkSession

from meteolake.llm.textbytes import LOWER, hash_spans, word_spans

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_CLOSING = np.zeros(256, dtype=bool)
_CLOSING[[ord(c) for c in ".,;:!?"]] = True

_encoders: dict[int, WordEncoder] = {}


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's JSON text, read once by the driver (a vocabulary file of a few MB).

    Without a path it is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def shared_encoder(spark: SparkSession, path: str | None = None):
    """A function for tasks that returns the worker process's encoder."""
    definition = spark.sparkContext.broadcast(tokenizer_file(path))

    def encoder() -> WordEncoder:
        text = definition.value
        key = hash(text)
        if key not in _encoders:
            _encoders[key] = WordEncoder(text)
        return _encoders[key]

    return encoder


class WordEncoder:
    """Encodes texts word by word, keeping the ids of words it has seen.

    For tokenizers that lower-case, drop white space and split letters from
    punctuation, as the word-level BPE files do: there a text's ids are those of
    its words in order. A full store is emptied and filled again, so memory is
    bounded and no word is left out.
    """

    def __init__(self, definition: str, keep_words: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.keep_words = keep_words
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # ids that end a run of letters
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # of each slot's ids
        self.ends[0] = 1  # slot 0 is the id 0 that closes a document

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has; either all words are of letters alone or none is."""
        if not words[0].isalpha():
            return self._one_by_one(words)
        joined = self.tokenizer.encode_batch_fast([" ".join(words[i:i + 100]) for i in range(0, len(words), 100)], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in joined), np.uint32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._one_by_one(words)

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(map(len, encoded), np.int64, len(encoded))

    def _learn(self, keys: list[int], words: list[str]) -> None:
        """Store the ids of new words; words of letters alone are encoded many at a time."""
        for letters in (True, False):
            own = [(k, w) for k, w in zip(keys, words, strict=True) if w.isalpha() == letters]
            if own:
                self._store([k for k, _ in own], *self._encoded([w for _, w in own]))

    def _store(self, keys: list[int], ids: np.ndarray, lengths: np.ndarray) -> None:
        used = len(self.slots) + 1
        start = self.ends[used - 1]
        ends = start + np.cumsum(lengths)
        while len(self.ends) < used + len(keys):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ends[used:used + len(keys)] = ends
        self.ids[start:ends[-1]] = ids
        self.slots.update(zip(keys, range(used, used + len(keys)), strict=True))

    def _word_slots(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each unit (a word, or the one mark that closes it), and each text's offsets among the units."""
        data = LOWER[data]
        starts, ends = word_spans(data)
        marked = np.flatnonzero((ends - starts > 1) & _CLOSING[data[ends - 1]] & _LETTER[data[ends - 2]])
        starts = np.insert(starts, marked + 1, ends[marked] - 1)
        ends = np.insert(ends, marked, ends[marked] - 1)
        keys, first, inverse = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.slots) > self.keep_words:
            self._clear()
        known = self.slots
        keys = keys.tolist()
        missing = [i for i, k in enumerate(keys) if k not in known]
        if missing:
            raw = data.tobytes()
            spans = zip(starts[first[missing]].tolist(), ends[first[missing]].tolist(), strict=True)
            self._learn([keys[i] for i in missing], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        slots = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))
        return slots[inverse], np.searchsorted(starts, offsets)

    def lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of ids of each text."""
        slots, texts = self._word_slots(data, offsets)
        sums = np.concatenate([[0], np.cumsum(self.ends[slots] - self.ends[slots - 1])])
        return sums[texts[1:]] - sums[texts[:-1]]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, an id 0 after each, and the offsets of the texts among them."""
        slots, texts = self._word_slots(data, offsets)
        slots = np.insert(slots, texts[1:], 0)
        starts = np.where(slots > 0, self.ends[slots - 1], 0)
        lengths = self.ends[slots] - starts
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts - sums[:-1], lengths) + np.arange(sums[-1])]
        return ids, sums[texts + np.arange(len(texts))]
