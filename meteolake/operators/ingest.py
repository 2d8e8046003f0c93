"""Station files -> raw layer: preamble metadata, header alignment and row parsing.

A station file is Latin-1 text: 8 preamble lines, a ';'-separated header line
and one data row per line. Headers differ between files (order, missing
columns), so every data row looks its fields up by header name: the header
travels with the file's lines as an array and array_position finds each
column's field. This aligns any number of layouts in one projection, without
collecting headers to the driver or unioning one branch per layout, and the
preamble is read on the file row before the lines are exploded, so no join or
shuffle attaches the station name to its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.functions.parsing import parse_number, strip_value
from meteolake.sources.archives import decode_latin1, split_lines

# A ';' outside double quotes (an even number of quotes follows it).
UNQUOTED_SEPARATOR = ';(?=(?:[^"]*"[^"]*")*[^"]*\\z)'
# Python's str.strip white space, as found in Latin-1 text.
_WS_CHARS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"


def _is_blank(c: Column) -> Column:
    return F.btrim(c, F.lit(_WS_CHARS)) == ""


def split_fields(line: Column) -> Column:
    """';'-separated fields, honouring double quotes; quoted fields are unquoted.

    Lines without a quote (nearly all) take a plain split.
    """
    quoted = F.transform(
        F.split(line, UNQUOTED_SEPARATOR, -1),
        lambda f: F.when(f.rlike(r'^".*"\z'),
                         F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')))
        .otherwise(f),
    )
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ";", -1))


def station_name(preamble: Column, words=P.STATION_LINE_WORDS,
                 missing: str = P.STATION_NAME_MISSING) -> Column:
    """Station name from the preamble lines by the ingestion rule.

    A candidate line contains one of the station words (lower-cased). Its value
    is the text after the first ':', else the last non-blank ';' field, else the
    whole line, stripped of white space and ';'. The first non-empty value wins;
    no candidate gives the missing marker, empty candidates the empty string.
    """
    def is_candidate(line: Column) -> Column:
        low = F.lower(line)
        cond = F.lit(False)
        for w in words:
            cond = cond | F.contains(low, F.lit(w))
        return cond

    def value(line: Column) -> Column:
        after_colon = F.try_element_at(F.split(line, ":", 2), F.lit(2))
        nonblank = F.filter(F.split(line, ";", -1), lambda p: ~_is_blank(p))
        last_field = F.coalesce(F.try_element_at(nonblank, F.lit(-1)), F.lit(""))
        raw = (F.when(F.contains(line, F.lit(":")), after_colon)
               .when(F.contains(line, F.lit(";")), last_field)
               .otherwise(line))
        return strip_value(raw)

    candidates = F.filter(preamble, is_candidate)
    values = F.filter(F.transform(candidates, value), lambda v: v != "")
    return (F.when(F.size(candidates) == 0, F.lit(missing))
            .when(F.size(values) > 0, F.try_element_at(values, F.lit(1)))
            .otherwise(F.lit("")))


def preamble_of(files: DataFrame, lines: int = P.PREAMBLE_LINES) -> Column:
    return F.slice(F.col("lines"), 1, lines)


def header_of(files: DataFrame, lines: int = P.PREAMBLE_LINES) -> Column:
    """The header line (the one after the preamble); null for shorter files."""
    return F.try_element_at(F.col("lines"), F.lit(lines + 1))


def _label_value(preamble: Column, label: str) -> Column:
    line = F.try_element_at(F.filter(preamble, lambda l: F.startswith(l, F.lit(label))), F.lit(1))
    return strip_value(F.try_element_at(F.split(line, ":", 2), F.lit(2)))


def _short_date(text: Column) -> Column:
    """dd/mm/yy (20yy) -> date; null unless a real date."""
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    return F.when(text.rlike(pattern),
                  F.try_make_timestamp_ntz(part(3) + 2000, part(2), part(1), F.lit(0), F.lit(0),
                                           F.lit(0)).cast("date"))


def station_preamble(files: DataFrame) -> DataFrame:
    """Typed station metadata of each file's preamble, plus its header width."""
    pre = preamble_of(files)
    header = header_of(files)
    nonempty = F.filter(F.split(header, ";", -1), lambda f: f != "")
    return files.select(
        "partition_year", "source_file",
        F.nullif(_label_value(pre, "CODIGO (WMO):"), F.lit("")).alias("station_code"),
        station_name(pre).alias("municipio"),
        parse_number(_label_value(pre, "LATITUDE:")).alias("latitude"),
        parse_number(_label_value(pre, "LONGITUDE:")).alias("longitude"),
        parse_number(_label_value(pre, "ALTITUDE:")).alias("altitude_m"),
        _short_date(_label_value(pre, "DATA DE FUNDACAO:")).alias("founded_on"),
        F.when(header.isNotNull(), F.size(nonempty)).cast("int").alias("header_fields"),
    )


def file_station_names(files: DataFrame) -> DataFrame:
    return files.select("partition_year", "source_file",
                        station_name(preamble_of(files)).alias("municipio"))


def header_variants(files: DataFrame) -> DataFrame:
    """Distinct header layouts among station files, with how many files use each."""
    header = header_of(files)
    fields = F.filter(F.split(header, ";", -1), lambda f: f != "")
    layouts = files.where(header.isNotNull()).select(
        F.array_join(fields, "|").alias("layout"),
        F.size(fields).cast("int").alias("n_fields"),
        "source_file",
    )
    return layouts.groupBy("layout").agg(
        F.first("n_fields").alias("n_fields"),
        F.count(F.lit(1)).alias("n_files"),
        F.min("source_file").alias("example_file"),
    )


def data_lines(files: DataFrame, lines: int = P.PREAMBLE_LINES,
               headers: dict[str, str] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Non-blank lines after the header, with their file's station name and header width.

    carry names further columns of files that every line keeps.

    Everything per file (station name, header width and, with headers, the
    field position of each output column) is computed in a projection before
    the lines are exploded, so it runs once per file rather than once per line
    and the file's line array is not carried along each exploded row.
    """
    header = header_of(files)
    per_file = {
        "partition_year": F.col("partition_year"),
        "source_file": F.col("source_file"),
        "path": F.col("path"),
        "member_order": F.col("member_order"),
        "municipio": station_name(preamble_of(files)),
        "header_width": F.size(split_fields(header)).cast("int"),
        "_data": F.slice(F.col("lines"), lines + 2, 1 << 30),
    } | {c: F.col(c) for c in carry}
    if headers:
        names = split_fields(header)
        per_file["_positions"] = F.array(*[
            F.array_position(names, F.lit(h)).cast("int") for h in headers])
    meta = files.where(header.isNotNull()).select(*[c.alias(n) for n, c in per_file.items()])
    keep = [n for n in per_file if n != "_data"]
    exploded = meta.select(*keep, F.posexplode("_data").alias("pos", "line"))
    return (exploded.where(~_is_blank(F.col("line")))
            .withColumn("line_no", (F.col("pos") + lines + 2).cast("int"))
            .drop("pos"))


def files_without_rows(members: DataFrame, lines: int = P.PREAMBLE_LINES) -> DataFrame:
    """Archives that do not open and selected members that give no raw row, with the reason.

    members are those of archive_members with their content; each is read once.
    """
    # The explode of one array keeps the optimizer from copying the decoding to every place that reads the lines.
    files = members.where(~F.col("readable") | F.col("selected")).select(
        "path", "member_name", "readable", "error", F.explode(F.array(split_lines(decode_latin1(F.col("content"))))).alias("lines"))
    # The narrowest data line tells whether any fits its header. A comparison with the header inside the lambda would decode the file for each line.
    widths = F.transform(F.filter(F.slice("lines", lines + 2, 1 << 30), lambda x: ~_is_blank(x)), lambda x: F.size(split_fields(x)))
    header = header_of(files)
    has_rows = header.isNotNull() & (F.array_min(widths) <= F.size(split_fields(header)))
    reason = (F.when(~F.col("readable"), "unreadable archive").when(F.col("error").isNotNull(), "unreadable member")
              .when(~F.coalesce(has_rows, F.lit(False)), "no data rows"))
    return files.select("path", "member_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def malformed_lines(files: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's, with the ingestion action."""
    rows = data_lines(files).select(
        "partition_year", "source_file", "line_no", "line",
        F.size(split_fields(F.col("line"))).cast("int").alias("n_fields"),
        F.col("header_width").alias("header_fields"),
    )
    return (rows.where(F.col("n_fields") != F.col("header_fields"))
            .withColumn("action", F.when(F.col("n_fields") < F.col("header_fields"),
                                         F.lit("padded")).otherwise(F.lit("dropped"))))


def raw_rows(files: DataFrame, headers: dict[str, str] = P.SOURCE_HEADERS,
             carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw-layer rows: every source column as text under its column name.

    Rows with more fields than the header are dropped, shorter rows padded with
    nulls, empty fields become null and text is otherwise kept as written.
    Lineage columns (path, member_order, line_no) give the read order; carry
    names further columns of files that every row keeps.
    """
    lines = data_lines(files, headers=headers, carry=carry)
    parsed = lines.select(
        "partition_year", "source_file", "path", "member_order", "line_no", "municipio",
        "header_width", "_positions", split_fields(F.col("line")).alias("_fields"), *carry,
    ).where(F.size("_fields") <= F.col("header_width"))

    def column_for(i: int) -> Column:
        pos = F.col("_positions")[i]
        return F.when(pos > 0, F.nullif(F.try_element_at(F.col("_fields"), pos), F.lit("")))

    return parsed.select(
        *[column_for(i).alias(name) for i, name in enumerate(headers.values())],
        "municipio", "source_file", "partition_year",
        F.col("path").alias("archive_path"), "member_order", "line_no", *carry,
    )


def ingest_counts(bronze: DataFrame) -> DataFrame:
    """Raw rows per archive year plus a total row whose partition_year is null."""
    return (bronze.rollup("partition_year").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("partition_year").cast("int"), "rows"))
