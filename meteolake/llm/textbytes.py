"""Words and their hashes in columns of text, computed on whole Arrow batches at once.

Inside a task a column of texts is one array of UTF-8 bytes plus the offset of
each text. Words are found and hashed with array operations, so no Python code
runs per word. Every text must end with a line break (`closed`), which keeps the
last word of one text apart from the first word of the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

U64 = np.uint64
SLICE_BYTES = 2 << 20
MIXED_AT_ONCE = 1 << 15  # values; so few stay in the processor's cache

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_FACTOR = 0x9E3779B97F4A7C15  # odd, so powers of it have inverses modulo 2**64
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def closed(text: Column | str) -> Column:
    """The text with a final line break; null counts as empty."""
    return F.concat(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit("\n"))


def unused(df: DataFrame, name: str) -> str:
    """The name, or one like it that no column of df has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    if x.ndim == 1 and len(x) > MIXED_AT_ONCE:
        return np.concatenate([mix(x[k:k + MIXED_AT_ONCE]) for k in range(0, len(x), MIXED_AT_ONCE)])
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts and the offsets of the texts in them."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) of runs of texts of about `limit` bytes.

    A text is never cut: one that is longer than the limit comes alone.
    """
    if not len(column):
        return
    data, offsets = column_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not ASCII white space."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _FACTOR if kind == "up" else pow(_FACTOR, -1, 1 << 64)
        steps = np.full(1 << (n - 1).bit_length(), base, U64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=U64)
    return _powers[kind][:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               values: np.ndarray = _BYTE_VALUES, chunk: int = 1 << 20) -> np.ndarray:
    """64-bit hash of data[start:end] for each span, the spans ordered by start.

    Equal spans have equal hashes wherever they stand. `values` gives each byte
    its 64-bit value; None takes the (already wide) elements as they are.
    """
    out = np.empty(len(starts), U64)
    done = 0
    while done < len(starts):
        base = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(starts, base + chunk, "left")))
        a, b = starts[done:upto] - base, ends[done:upto] - base
        part = data[base:base + int(b.max())]
        terms = (values[part] if values is not None else mix(part.astype(U64) + U64(1))) * power("up", len(part))
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(terms, out=sums[1:])
        out[done:upto] = (sums[b] - sums[a]) * power("down", len(part) + 1)[a] + (b - a).astype(U64)
        done = upto
    return mix(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the offsets of each text's words among them."""
    starts, ends = word_spans(data)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words inside a text, and each text's offsets among them.

    A text of fewer words, but one at least, has its whole word sequence as its only run.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(offsets[:-1] - out_offsets[:-1], runs) + np.arange(out_offsets[-1])
    length = np.minimum(np.repeat(counts, runs), size)
    padded = np.concatenate([words, np.zeros(size, U64)])
    out = length.astype(U64)
    for k in range(size):
        out = mix(out * U64(_FACTOR) + np.where(k < length, padded[first + k], U64(0)))
    return out, out_offsets
