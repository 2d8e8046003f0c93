"""Arrays that tasks write to the session's shared folder and other tasks map into memory.

Workers read only the pages that they look up and hold no copy, and a table of
keys meets the rows of a large table of texts without a shuffle of the texts.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.session import run_folder, stored

SHARD_KEYS = 2_000_000  # keys for each shard of a key set

_maps: dict[str, np.ndarray] = {}


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array as one file; a repeated task replaces the file by an equal one."""
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).tobytes())
    store.move(part, f"{path}/{name}")


def mapped_array(folder: str, name: str, dtype: type) -> np.ndarray:
    """The array, mapped into memory; from a remote store by way of a local file that has no name any more."""
    key = f"{folder}/{name}"
    if key not in _maps:
        while len(_maps) > 4096:
            del _maps[next(iter(_maps))]
        store, path = _store(folder)
        path = f"{path}/{name}"
        if not store.get_file_info(path).size:
            _maps[key] = np.empty(0, dtype)
        elif isinstance(store, fs.LocalFileSystem):
            _maps[key] = np.memmap(path, dtype, "r")
        else:
            with tempfile.TemporaryFile() as local, store.open_input_stream(path) as remote:
                while block := remote.read(1 << 24):
                    local.write(block)
                local.flush()
                _maps[key] = np.memmap(local, dtype, "r")
    return _maps[key]


class KeySet:
    """Whether given 64-bit keys are among those of a column, for use inside tasks.

    The keys are dealt by their remainder to shards of bounded size, each stored as
    a sorted array. So hashes and small running numbers spread alike.
    """

    def __init__(self, keys: DataFrame):
        """keys: one column of longs; nulls are left out."""
        keys = stored(keys.toDF("key").where("key is not null").distinct(), "key-rows")
        self.folder = folder = run_folder(keys.sparkSession, "keys")
        self.shards = max(16, keys.count() // SHARD_KEYS) | 1  # odd, so that even steps between keys do no harm

        def save(table: pa.Table) -> pa.Table:
            save_array(folder, f"keys-{table['shard'][0].as_py()}", np.sort(table["key"].to_numpy()))
            return table.select(["shard"]).slice(0, 1)

        found = keys.select(F.pmod("key", F.lit(self.shards)).cast("int").alias("shard"), "key").groupBy("shard").applyInArrow(save, "shard int").collect()
        self.present = {r["shard"] for r in found}

    def holds(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        out = np.zeros(len(keys), dtype=bool)
        shard = keys % self.shards
        order = np.argsort(shard, kind="stable")
        own_shards, starts = np.unique(shard[order], return_index=True)
        for s, own in zip(own_shards.tolist(), np.split(order, starts[1:]), strict=False):
            if s in self.present:
                known = mapped_array(self.folder, f"keys-{s}", np.int64)
                out[own] = known[np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)] == keys[own]
        return out
