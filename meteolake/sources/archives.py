"""Landed yearly ZIP archives -> archive members -> numbered text lines.

Spark's file readers cannot open ZIP archives, so one Arrow-batched Python
step lists and inflates them on the executors (zipfile, no extraction to
disk). It reads only the central directory to list members and inflates only
the station files ingestion keeps, one member per Arrow batch so memory stays
bounded by the largest member. Everything after it (decoding, line splitting)
is built-in Spark expressions. An archive that does not open as a ZIP yields
a single row with readable = false and loses only its own year.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake import profile as P

# Last path segment of a yearly archive: exactly four digits and ".zip".
YEAR_ARCHIVE_PATTERN = r"(^|/)([0-9]{4})\.zip\z"
LINE_BREAK = "\r\n|\r|\n"

MEMBER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("archive_year", T.IntegerType()),
    T.StructField("length", T.LongType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("member_count", T.IntegerType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("member_order", T.IntegerType()),
    T.StructField("selected", T.BooleanType()),
    T.StructField("uncompressed_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Scan a landing folder tree as (path, modification_time, length, content) rows.

    Only *.zip files are listed, so partial copies and notes are never loaded.
    """
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.zip")
            .load(landing_dir))


def year_archives(landing: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Rows whose last path segment is <yyyy>.zip with the year in the inclusive window.

    Without a window it is the current year and the four before it.
    """
    years = years or P.recent_years()
    year = F.regexp_extract("path", YEAR_ARCHIVE_PATTERN, 2)
    return (landing.where(F.col("path").rlike(YEAR_ARCHIVE_PATTERN))
            .withColumn("archive_year", year.cast("int"))
            .where(F.col("archive_year").between(years[0], years[1])))


def _zip_reader(marker: str, extension: str, mode: str):
    """Self-contained executor function for mapInArrow (imports inside, no module globals).

    mode "index": one row per archive; "members": one row per member, nothing
    inflated; "inflate": as members, with the bytes of selected members.
    """
    inflate = mode == "inflate"

    def read(batches: Iterator) -> Iterator:
        import io
        import logging
        import zipfile

        import pyarrow as pa

        log = logging.getLogger("meteolake.archives")
        schema = pa.schema([
            ("path", pa.string()), ("archive_year", pa.int32()), ("length", pa.int64()),
            ("readable", pa.bool_()),
            ("member_count", pa.int32()), ("member_name", pa.string()),
            ("member_order", pa.int32()), ("selected", pa.bool_()),
            ("uncompressed_bytes", pa.int64()), ("content", pa.binary()), ("error", pa.string()),
        ])

        def one(path, year, length, readable, count, name=None, order=None, selected=None,
                size=None, content=None, error=None):
            return pa.RecordBatch.from_pylist([{
                "path": path, "archive_year": year, "length": length,
                "readable": readable, "member_count": count,
                "member_name": name, "member_order": order, "selected": selected,
                "uncompressed_bytes": size, "content": content, "error": error,
            }], schema=schema)

        for batch in batches:
            paths = batch.column("path").to_pylist()
            years = batch.column("archive_year").to_pylist()
            lengths = batch.column("length").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(contents[i].as_py()))
                    infos = archive.infolist()
                except Exception as e:  # not a ZIP, truncated, or unreadable directory
                    log.warning("skipping unreadable archive %s: %s", path, e)
                    yield one(path, years[i], lengths[i], False, None, error=repr(e))
                    continue
                if mode == "index":
                    yield one(path, years[i], lengths[i], True, len(infos))
                    continue
                rows = []
                for order, info in enumerate(infos, start=1):
                    name = info.filename
                    selected = marker in name and name.lower().endswith(extension)
                    data, error = None, None
                    if inflate and selected:
                        try:
                            data = archive.read(info)
                        except Exception as e:  # corrupt member: skip it, keep the rest
                            log.warning("skipping unreadable member %s in %s: %s", name, path, e)
                            error = repr(e)
                    row = one(path, years[i], lengths[i], True, len(infos), name, order,
                              selected, info.file_size, data, error)
                    if inflate and selected:
                        yield row
                    else:
                        rows.append(row)
                if rows:
                    yield pa.Table.from_batches(rows, schema=schema).combine_chunks().to_batches()[0]
                if not infos:
                    yield one(path, years[i], lengths[i], True, 0)

    return read


def archive_members(archives: DataFrame,
                    inflate: bool = True,
                    marker: str = P.MEMBER_MARKER,
                    extension: str = P.MEMBER_EXTENSION) -> DataFrame:
    """One row per member of each archive (or one unreadable row per bad archive).

    With inflate, selected members carry their bytes in content. Inflation is a
    Python step; the rows are then hash-partitioned on (path, member) so that
    later parsing spreads over many tasks instead of one task per archive.
    """
    mode = "inflate" if inflate else "members"
    members = archives.select("path", "archive_year", "length", "content").mapInArrow(
        _zip_reader(marker, extension.lower(), mode), MEMBER_SCHEMA)
    if inflate:
        members = members.repartition("path", "member_name")
    return members


def archive_index(archives: DataFrame) -> DataFrame:
    """One row per archive: whether it opens as a ZIP and how many members it lists."""
    return (archives.select("path", "archive_year", "length", "content")
            .mapInArrow(_zip_reader(P.MEMBER_MARKER, P.MEMBER_EXTENSION, "index"), MEMBER_SCHEMA)
            .select("path", "archive_year", "length", "readable", "member_count"))


def split_lines(text: Column) -> Column:
    """Lines of a text ending at LF, CRLF or CR; a final terminator starts no new line."""
    parts = F.split(text, LINE_BREAK, -1)
    ends_with_break = text.rlike(r"(\r\n|\r|\n)\z")
    return (F.when(text == "", F.array().cast("array<string>"))
            .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))


def decode_latin1(content: Column) -> Column:
    return F.decode(content, P.FILE_ENCODING)


def station_files(members: DataFrame) -> DataFrame:
    """Selected, successfully inflated members as (partition_year, source_file, lines...)."""
    return members.where(F.col("selected") & F.col("error").isNull()).select(
        F.col("archive_year").alias("partition_year"),
        F.col("member_name").alias("source_file"),
        "path",
        "member_order",
        split_lines(decode_latin1(F.col("content"))).alias("lines"),
    )


def numbered_lines(files: DataFrame) -> DataFrame:
    """One row per line of each station file, with its 1-based line number."""
    return files.select(
        "partition_year", "source_file",
        F.posexplode("lines").alias("pos", "line"),
    ).select("partition_year", "source_file",
             (F.col("pos") + 1).cast("int").alias("line_no"), "line")
