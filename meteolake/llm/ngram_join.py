"""Near-duplicate documents: the Jaccard similarity join of their word n-grams.

MinHash bands bring similar documents together; full sets of n-grams then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.groups import candidate_groups, in_blocks, roots, runs_of
from meteolake.llm.sidefiles import KeySet
from meteolake.llm.textbytes import closed, mix, text_slices, window_hashes, word_hashes
from meteolake.operators.components import components
from meteolake.session import stored

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999  # of pairs that are just similar enough; more similar ones are found more surely
MOST_HASHES = 128


def bands_for(similarity: float, recall: float, most: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands that reach the recall with so many hashes."""
    for rows in range(most, 0, -1):
        bands = most // rows
        if 1 - (1 - similarity ** rows) ** bands >= recall:
            return bands, rows
    return most, 1


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return window_hashes(*word_hashes(data, offsets), WORDS)


def sketches(docs: DataFrame, bands: int, rows: int, text: str = "text") -> DataFrame:
    """(doc_id, same, bands): equal `same` for equal sequences of n-grams, and the hashes of the MinHash bands.

    Both are null for a text without a word.
    """
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                grams, at = _grams(data, offsets)
                some = np.flatnonzero(np.diff(at))
                same = np.zeros((last - first, 2), np.uint64)
                keys = np.zeros((last - first, bands), np.uint64)
                if len(some):
                    starts = at[some]
                    same[some, 0] = np.add.reduceat(grams * (grams >> np.uint64(7) | np.uint64(1)), starts)
                    same[some, 1] = np.add.reduceat(mix(grams), starts)
                    short = (grams >> np.uint64(32)).astype(np.uint32)
                    for band in range(bands):
                        key = np.full(len(some), band + 1, np.uint64)
                        for factor in factors[band * rows:(band + 1) * rows]:
                            mixed = short * factor
                            mixed ^= mixed >> np.uint32(15)
                            key = mix(key ^ np.minimum.reduceat(mixed, starts))
                        keys[some, band] = key
                empty = np.diff(at) == 0
                raw = same.view(np.uint8).reshape(len(same), 16)
                signed = keys.view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    pa.array([None if e else r.tobytes() for e, r in zip(empty, raw, strict=True)], pa.binary()),
                    pa.array([None if e else r for e, r in zip(empty, signed, strict=True)], pa.list_(pa.int64()))], ["doc_id", "same", "bands"])

    return docs.select(F.col("doc_id").cast("long"), closed(text)).mapInArrow(sketch, "doc_id long, same binary, bands array<long>")


def _sets(docs: DataFrame, wanted: KeySet, text: str) -> DataFrame:
    """(id, grams): the sorted set of n-gram hashes of the wanted documents."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(-1).to_numpy()
            batch = batch.filter(pa.array(wanted.holds(ids)))
            for first, last, data, offsets in text_slices(batch.column(1)):
                grams, at = _grams(data, offsets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    pa.array([np.unique(grams[a:b]).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())], ["id", "grams"])

    return docs.select(F.col("doc_id").cast("long"), closed(text)).mapInArrow(read, "id long, grams binary").dropDuplicates(["id"])


def similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Which pairs of sets have at least this Jaccard similarity."""
    size = np.array([len(s) for s in sets])
    values, index, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = np.cumsum(counts > 1) - 1  # n-grams of one set alone are in no intersection
    keep = counts[index] > 1
    column, owner = shared[index[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    total = int((counts > 1).sum())
    for start in range(0, total, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), min(4096, total - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = common >= least * (size[:, None] + size[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    return linked


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, text: str = "text") -> DataFrame:
    """(doc_id, class_id, n_links) for every document.

    Two documents are linked if their sets of five-word n-grams (a shorter text is
    one n-gram) have at least the given similarity. class_id is the least doc_id of
    those that links connect; n_links counts the linked documents, equal copies
    included. Equal texts are compared once. A null or empty text has no links, nor
    has a document without doc_id. Rows that share a doc_id are one document.
    """
    bands, rows = bands_for(similarity, recall)
    sketch = stored(sketches(docs, bands, rows, text), "sketches")
    texts = sketch.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
    texts = stored(texts, "texts")
    by_band = texts.select("id", F.posexplode("bands").alias("band", "bucket"))
    members = stored(by_band.join(candidate_groups(by_band.select("bucket", "id")), "bucket"), "members")
    groups_of = members.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("band", "bucket"))).alias("groups"))  # one for each band at most
    groups_of = groups_of.select("id", F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.coalesce(F.try_element_at("groups", b), F.lit(0))).alias("groups"))
    sets = _sets(docs, KeySet(groups_of.select("id")), text)
    content = texts.select("id", "copies").join(groups_of, "id").join(sets, "id")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs_of(batches, "bucket", "low", "high"):
            own, low, high = (unit[c].to_numpy() for c in ("own", "low", "high"))
            linked = similar([np.frombuffer(x.as_buffer(), np.uint64) for x in unit["grams"]], similarity)
            if low[0] != high[0]:
                linked &= own[:, None] != own[None, :]
            if not linked.any():
                continue
            # A pair that meets in several bands is counted in the first of them.
            groups = np.asarray(unit["groups"].combine_chunks().flatten()).reshape(-1, bands)[:, :unit["band"][0].as_py()]
            again = np.zeros_like(linked)
            for column in groups.T:
                again |= (column[:, None] == column[None, :]) & (column != 0)[:, None]
            ids = unit["id"].to_numpy()
            links = (linked & ~again) @ unit["copies"].to_numpy()
            some = linked.any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(roots(ids, linked)[some])], ["id", "links", "root"])

    found = in_blocks(members.join(content, "id")).mapInArrow(verify, "id long, links long, root long")
    found = stored(found.groupBy("id", "root").agg(F.sum("links").alias("links")), "links")
    classes = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(classes, "id")
    known = texts.select("same", "id", "copies").join(links, "id", "left").select(
        "same", F.coalesce("root", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketch.select("doc_id", "same").join(known, "same", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that repeat an earlier one closely.

    Of rows with the same doc_id and text one stays; rows without doc_id all stay.
    """
    repeats = near_duplicates(docs).where("doc_id <> class_id").select("doc_id").distinct()
    left = docs.join(repeats, "doc_id", "left_anti").withColumn("_row", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
    return left.dropDuplicates(["doc_id", "text", "_row"]).select(docs.columns)


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
