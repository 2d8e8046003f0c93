"""Column expressions that turn raw station-file text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meteolake import profile as P

# A measure is a plain decimal number once its decimal comma became a point:
# an optional sign and digits, digits.digits or .digits. Nothing else
# (no exponent, NaN, infinity, spaces or thousands separators).
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"
# Date and hour joined by a space: yyyy/M/d HHMM.
TIMESTAMP_PATTERN = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{2})([0-9]{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def decimal_point_text(c: str | Column) -> Column:
    """Raw measure text with every decimal comma replaced by a point."""
    return F.replace(_col(c).cast("string"), F.lit(","), F.lit("."))


def is_number_text(c: str | Column) -> Column:
    """True when the raw text passes the number rule, false for junk, null for null."""
    return decimal_point_text(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """Raw measure text -> double; junk, empty and non-finite text become null."""
    text = decimal_point_text(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_numbers(columns: Sequence[str]) -> Column:
    """Array of the columns' raw measure texts, each read as by parse_number."""
    texts = F.array(*[decimal_point_text(c) for c in columns]).cast("array<string>")
    return F.transform(texts, lambda text: F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))


def normalize_hour(c: str | Column) -> Column:
    """Remove ' UTC' and left-pad with zeros to 4 characters, never cutting longer text."""
    h = F.replace(_col(c).cast("string"), F.lit(" UTC"), F.lit(""))
    return F.lpad(h, F.greatest(F.length(h), F.lit(4)), F.lit("0"))


def parse_utc_timestamp(date_col: str | Column, hour_col: str | Column) -> Column:
    """Date text plus hour text read as yyyy/M/d HHMM; null unless it is a real time.

    One regular expression validates the shape; the parts are then cut by
    position and built with try_make_timestamp_ntz, so the session time zone
    never shifts the value and invalid dates (Feb 30, hour 24) give null.
    """
    date, hour = _col(date_col), normalize_hour(hour_col)
    ok = F.concat(date, F.lit(" "), hour).rlike(TIMESTAMP_PATTERN)
    ymd = F.split(date, "/", 3)

    def part(c: Column) -> Column:
        return c.cast("int")

    return F.when(ok, F.try_make_timestamp_ntz(
        part(ymd[0]), part(ymd[1]), part(ymd[2]),
        part(F.substring(hour, 1, 2)), part(F.substring(hour, 3, 2)), F.lit(0)))


def shift_hours(ts: str | Column, hours: int) -> Column:
    """Wall-clock shift of a timestamp without zone by a fixed number of hours."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(hours))


def utc_to_local(ts: str | Column, offset_hours: int = P.UTC_OFFSET_HOURS) -> Column:
    """UTC wall clock -> local wall clock of a fixed-offset zone."""
    return shift_hours(ts, offset_hours)


def station_key(municipio: str | Column) -> Column:
    """Daily-mart station key: each space becomes '_', then upper case; nothing trimmed."""
    return F.upper(F.replace(_col(municipio), F.lit(" "), F.lit("_")))


@F.pandas_udf(StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    """Accented letters split into letter and marks, which Spark has no function for."""
    return names.str.normalize("NFD")


def folded_station_key(municipio: str | Column) -> Column:
    """Station key that ignores accents, case and the amount of white space.

    Meant for distinct names: the letters are split in Python.
    """
    plain = F.upper(F.regexp_replace(_decomposed(_col(municipio)), r"\p{M}+", ""))
    trimmed = F.regexp_replace(plain, r"(?U)^\s+|\s+\z", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", "_")


def station_code(source_file: str | Column, pattern: str = P.STATION_CODE_PATTERN) -> Column:
    """Station code embedded in a station-file name; null when the name lacks it."""
    sf = _col(source_file)
    return F.when(sf.rlike(pattern), F.regexp_extract(sf, pattern, 1))


def is_station_member(name: str | Column,
                      marker: str = P.MEMBER_MARKER,
                      extension: str = P.MEMBER_EXTENSION) -> Column:
    """Archive member kept by ingestion: marker anywhere (case-sensitive), extension in any case."""
    n = _col(name)
    return F.contains(n, F.lit(marker)) & F.endswith(F.lower(n), F.lit(extension.lower()))


def strip_value(c: Column) -> Column:
    """Strip white space, then ';', then white space again (Python str.strip semantics)."""
    ws = r"[\s\x1c-\x1f\x85\xa0]"
    s = F.regexp_replace(c, rf"^{ws}+|{ws}+\z", "")
    s = F.regexp_replace(s, r"^;+|;+\z", "")
    return F.regexp_replace(s, rf"^{ws}+|{ws}+\z", "")
