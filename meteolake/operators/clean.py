"""Bronze -> Silver: type, validate and deduplicate hourly station readings.

Order matters and follows the cleaning rules: numbers and times are parsed,
rows without a valid UTC time are dropped, range rules null bad values, rows
with no measure left are dropped, and only then is each (UTC hour, file) key
reduced to its first-read row. The data-quality reports of this module apply
the same rules so their counts agree with the cleaning stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from meteolake import profile as P
from meteolake.functions.parsing import (
    is_number_text,
    parse_number,
    parse_numbers,
    parse_utc_timestamp,
    utc_to_local,
)

DEDUP_KEY = ["timestamp_utc", "source_file"]


def rename_source_columns(df: DataFrame, mapping: dict[str, str] = P.SOURCE_HEADERS) -> DataFrame:
    """Rename source headers to column names; absent keys are ignored.

    Uses toDF so headers with dots or odd characters are taken literally.
    """
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def _range_check(c: Column, low: float | None, high: float | None) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (c >= F.lit(low))
    if high is not None:
        cond = cond & (c <= F.lit(high))
    return cond


def typed_readings(bronze: DataFrame,
                   measures: Sequence[str] = P.MEASURES,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Parse the time and every measure, apply the range rules, keep invalid rows.

    Adds timestamp_utc (null when the time fails to parse) and has_measure. Rows
    are not filtered, so reports can count what the cleaning stage removes.
    Measures absent from the input become null columns.
    """
    rules = P.range_rules(list(measures))
    # One expression parses the measures of a row. Seventeen of them would make a generated
    # method that is too long for the JVM to compile, which takes far more time.
    present = [m for m in measures if m in bronze.columns]
    numbers = bronze.withColumn("_numbers", parse_numbers(present))
    parsed = numbers.select(
        *[F.col(c) for c in keep],
        parse_utc_timestamp("data", "hora_utc").alias("timestamp_utc"),
        *[(F.get("_numbers", F.lit(present.index(m))) if m in present else F.lit(None).cast("double")).alias(m)
          for m in measures],
        "municipio",
        "source_file",
    )
    # Range rules in a second projection over the parsed columns: each raw value
    # is parsed once, although the rule reads the parsed value twice.
    typed = parsed.withColumns({
        m: F.when(_range_check(F.col(m), *rules[m]), F.col(m)) for m in measures if m in rules
    })
    has_measure = F.lit(False)
    for m in measures:
        has_measure = has_measure | F.col(m).isNotNull()
    return typed.withColumn("has_measure", has_measure)


def bronze_to_silver(bronze: DataFrame,
                     order_cols: Sequence[str] = ("read_seq",),
                     offset_hours: int = P.UTC_OFFSET_HOURS,
                     measures: Sequence[str] = P.MEASURES,
                     observation: Observation | None = None) -> DataFrame:
    """Cleaned hourly readings with the Silver schema.

    order_cols gives the read order; the first row of each (UTC hour, file)
    key in that order is kept even if a later copy is more complete.
    With an Observation, rows_in, dropped_bad_timestamp and dropped_no_measures
    are gathered while the plan runs (no second pass); see cleaning_audit_row.
    """
    typed = typed_readings(bronze, measures, keep=order_cols)
    if observation is not None:
        typed = typed.observe(
            observation,
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("timestamp_utc").isNull()).alias("dropped_bad_timestamp"),
            F.count_if(F.col("timestamp_utc").isNotNull() & ~F.col("has_measure")).alias(
                "dropped_no_measures"),
        )
    # Only the cheap time check runs before the shuffle. Rows without measures
    # rank after every row with one and are dropped behind the window, which
    # keeps the optimizer from copying the 17 parsing expressions into a filter
    # (each value is parsed once); the map-side group limit still trims copies.
    timed = typed.where(F.col("timestamp_utc").isNotNull())
    first = Window.partitionBy(*DEDUP_KEY).orderBy(
        F.col("has_measure").desc(), *[F.col(c).asc() for c in order_cols])
    kept = (timed.withColumn("_rank", F.row_number().over(first))
            .where((F.col("_rank") == 1) & F.col("has_measure")))
    silver = kept.select(
        *[F.col(m) for m in measures],
        "municipio",
        "source_file",
        F.year("timestamp_utc").alias("partition_year"),
        utc_to_local("timestamp_utc", offset_hours).alias("timestamp_local"),
        F.month("timestamp_utc").alias("partition_month"),
    )
    return silver


def with_row_fates(bronze: DataFrame,
                   order_cols: Sequence[str] = ("read_seq",),
                   measures: Sequence[str] = P.MEASURES,
                   keep_raw: bool = False) -> DataFrame:
    """Every raw row with its cleaning fate: kept, bad_timestamp, no_measures or duplicate.

    One pass: the first usable row of each (UTC hour, file) key is a window
    minimum over the key, so every value is parsed once and there is no join.
    Rows without a valid time are not grouped at all (each gets its own window
    partition), so they never collect in one null-key partition.
    With keep_raw the raw row travels along as a struct column "raw".
    """
    source = bronze.withColumn("raw", F.struct(*bronze.columns)) if keep_raw else bronze
    typed = typed_readings(source, measures, keep=[*order_cols, *(["raw"] if keep_raw else [])])
    order = F.struct(*[F.col(c) for c in order_cols])
    timed = F.col("timestamp_utc").isNotNull()
    eligible = timed & F.col("has_measure")
    alone = F.when(~timed, F.xxhash64(*[F.col(c) for c in order_cols]))
    key = Window.partitionBy(*DEDUP_KEY, alone)
    tagged = (typed.withColumn("_order", order)
              .withColumn("_kept", F.min(F.when(eligible, F.col("_order"))).over(key)))
    reason = (
        F.when(~timed, F.lit("bad_timestamp"))
        .when(~F.col("has_measure"), F.lit("no_measures"))
        .when(F.col("_order") != F.col("_kept"), F.lit("duplicate"))
    )
    return tagged.withColumn("reason", reason)


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """One row per raw row the cleaning stage removes, with its reason.

    For duplicates kept_read_seq names the row that was kept instead.
    """
    fates = with_row_fates(bronze, order_cols=("read_seq",))
    return fates.where(F.col("reason").isNotNull()).select(
        "read_seq",
        "reason",
        F.when(F.col("reason") == "duplicate", F.col("_kept.read_seq")).alias("kept_read_seq"),
    )


def cleaning_audit_row(observation: Observation, rows_out: int) -> dict[str, int]:
    """Counts of one cleaning run from the metrics observed during its write."""
    m = observation.get
    rows_in = int(m["rows_in"])
    bad = int(m["dropped_bad_timestamp"])
    empty = int(m["dropped_no_measures"])
    return {
        "rows_in": rows_in,
        "dropped_bad_timestamp": bad,
        "dropped_no_measures": empty,
        "dropped_duplicates": rows_in - bad - empty - rows_out,
        "rows_out": rows_out,
    }


def range_violation_counts(bronze: DataFrame, measures: Sequence[str] = P.MEASURES) -> DataFrame:
    """Numbers the range rules null out, per checked column and UTC year.

    Aggregates one count per checked column and year first, then unpivots the
    small result, so the hourly rows are read once and never multiplied.
    """
    rules = P.range_rules(list(measures))
    checked = [m for m in measures if m in rules and m in bronze.columns]
    rows = bronze.select(
        F.year(parse_utc_timestamp("data", "hora_utc")).alias("year"),
        *[parse_number(m).alias(m) for m in checked],
    ).where(F.col("year").isNotNull())
    counts = rows.groupBy("year").agg(
        *[F.count_if(F.col(m).isNotNull() & ~_range_check(F.col(m), *rules[m])).alias(m)
          for m in checked]
    )
    long = counts.unpivot("year", checked, "column_name", "violations")
    return (long.where(F.col("violations") > 0)
            .select("column_name", F.col("year").cast("int"), F.col("violations").cast("bigint")))


def junk_value_profile(bronze: DataFrame, measures: Sequence[str] = P.MEASURES,
                       top: int = 5) -> DataFrame:
    """Most frequent raw texts per measure column that the number rule rejects.

    Only rejected values are unpivoted, so the stacked stream is as small as the
    junk itself; counts are partially aggregated before the shuffle.
    """
    present = [m for m in measures if m in bronze.columns]
    junk = F.array(*[
        F.when(F.col(m).isNotNull() & ~is_number_text(m),
               F.struct(F.lit(m).alias("column_name"), F.col(m).alias("value")))
        for m in present
    ])
    stacked = (bronze.select(F.explode(F.filter(junk, lambda x: x.isNotNull())).alias("j"))
               .select("j.column_name", "j.value"))
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    # Strings compare by UTF-8 bytes, which is code-point order.
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("column_name").orderBy(
            F.col("rows").desc(), F.col("value").asc())),
    )
    return ranked.where(F.col("rank") <= top).select(
        "column_name", F.col("rank").cast("int"), "value", F.col("rows").cast("bigint"))


def valid_time_rows(bronze: DataFrame, *extra: str) -> DataFrame:
    """Raw rows with a parseable UTC time, with the parsed time as timestamp_utc."""
    return (bronze.select(parse_utc_timestamp("data", "hora_utc").alias("timestamp_utc"), *extra)
            .where(F.col("timestamp_utc").isNotNull()))


def duplicate_hour_report(bronze: DataFrame, measures: Sequence[str] = P.MEASURES) -> DataFrame:
    """Raw (file, UTC hour) keys delivered more than once, with their distinct versions."""
    present = [m for m in measures if m in bronze.columns]
    rows = valid_time_rows(bronze, "source_file", "read_seq", "partition_year",
                           F.struct(*present).alias("_version"))
    # Two-level aggregation: versions first (absorbs exact copies map-side), then keys.
    versions = rows.groupBy("source_file", "timestamp_utc", "_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("read_seq").alias("first_read_seq"),
        F.collect_set("partition_year").alias("years"),
    )
    keys = versions.groupBy("source_file", "timestamp_utc").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("first_read_seq").alias("first_read_seq"),
        F.size(F.array_distinct(F.flatten(F.collect_list("years")))).alias("n_partition_years"),
    )
    return keys.where(F.col("n_rows") >= 2).select(
        "source_file", "timestamp_utc", F.col("n_rows").cast("bigint"),
        F.col("n_versions").cast("bigint"), "first_read_seq",
        F.col("n_partition_years").cast("int"))


def late_rows_report(bronze: DataFrame) -> DataFrame:
    """Raw rows delivered in an archive of another year than their own UTC date."""
    rows = valid_time_rows(bronze, "partition_year")
    return (rows.select("partition_year", F.year("timestamp_utc").alias("row_year"))
            .where(F.col("row_year") != F.col("partition_year"))
            .groupBy("partition_year", "row_year").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("partition_year").cast("int"), F.col("row_year").cast("int"), "rows"))


def _duckdb_number(col: str) -> str:
    text = f"replace(\"{col}\", ',', '.')"
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)') "
            f"THEN CAST({text} AS DOUBLE) END")


def _duckdb_ranged(col: str) -> str:
    rules = P.range_rules()
    v = _duckdb_number(col)
    if col not in rules:
        return v
    low, high = rules[col]
    conds = []
    if low is not None:
        conds.append(f"({v}) >= {low}")
    if high is not None:
        conds.append(f"({v}) <= {high}")
    return f"CASE WHEN {' AND '.join(conds)} THEN {v} END"


# DuckDB form of the UTC time rule over a raw row (data, hora_utc).
_DUCKDB_HOUR = "replace(hora_utc, ' UTC', '')"
_DUCKDB_TIME_TEXT = (f"data || ' ' || lpad({_DUCKDB_HOUR}, "
                     f"CAST(greatest(length({_DUCKDB_HOUR}), 4) AS INTEGER), '0')")
DUCKDB_UTC_TIME = (
    f"CASE WHEN regexp_full_match({_DUCKDB_TIME_TEXT}, "
    "'[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{2}[0-9]{2}') "
    f"THEN try_strptime({_DUCKDB_TIME_TEXT}, '%Y/%m/%d %H%M') END"
)

# Cleaned layer from bronze_hourly, in DuckDB SQL: the reference answer for bronze_to_silver.
BRONZE_TO_SILVER_SQL = f"""
WITH typed AS (
  SELECT read_seq, CAST({DUCKDB_UTC_TIME} AS TIMESTAMP) AS ts,
         {", ".join(f'{_duckdb_ranged(m)} AS {m}' for m in P.MEASURES)},
         municipio, source_file
  FROM bronze_hourly
), valid AS (
  SELECT * FROM typed
  WHERE ts IS NOT NULL AND NOT ({" AND ".join(f"{m} IS NULL" for m in P.MEASURES)})
  QUALIFY row_number() OVER (PARTITION BY ts, source_file ORDER BY read_seq) = 1
)
SELECT {", ".join(P.MEASURES)}, municipio, source_file,
       CAST(year(ts) AS INTEGER) AS partition_year,
       ts - INTERVAL 3 HOUR AS timestamp_local,
       CAST(month(ts) AS INTEGER) AS partition_month
FROM valid
"""

_TYPED_SQL = f"""
SELECT read_seq, partition_year, source_file, municipio, CAST({DUCKDB_UTC_TIME} AS TIMESTAMP) AS ts,
       {", ".join(f'{_duckdb_ranged(m)} AS {m}' for m in P.MEASURES)}
FROM bronze_hourly"""

_FATES_SQL = f"""
WITH typed AS ({_TYPED_SQL}),
flagged AS (
  SELECT read_seq, ts, source_file,
         ts IS NOT NULL AND NOT ({" AND ".join(f"{m} IS NULL" for m in P.MEASURES)}) AS eligible
  FROM typed
), kept AS (
  SELECT ts, source_file, min(read_seq) AS kept_read_seq FROM flagged WHERE eligible GROUP BY ALL
)
SELECT f.read_seq,
       CASE WHEN f.ts IS NULL THEN 'bad_timestamp'
            WHEN NOT f.eligible THEN 'no_measures'
            WHEN f.read_seq <> k.kept_read_seq THEN 'duplicate' END AS reason,
       k.kept_read_seq
FROM flagged f LEFT JOIN kept k ON f.eligible AND f.ts = k.ts AND f.source_file = k.source_file"""

# Reference answers in DuckDB SQL over bronze_hourly.
SILVER_REJECTS_SQL = f"""
SELECT read_seq, reason, CASE WHEN reason = 'duplicate' THEN kept_read_seq END AS kept_read_seq
FROM ({_FATES_SQL}) WHERE reason IS NOT NULL"""

CLEANING_AUDIT_SQL = f"""
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS dropped_bad_timestamp,
       count(*) FILTER (WHERE reason = 'no_measures') AS dropped_no_measures,
       count(*) FILTER (WHERE reason = 'duplicate') AS dropped_duplicates,
       count(*) FILTER (WHERE reason IS NULL) AS rows_out
FROM ({_FATES_SQL})"""


def _violation_sql(col: str) -> str:
    low, high = P.range_rules()[col]
    v = _duckdb_number(col)
    outside = []
    if low is not None:
        outside.append(f"({v}) < {low}")
    if high is not None:
        outside.append(f"({v}) > {high}")
    return f"""SELECT '{col}' AS column_name, CAST(year(ts) AS INTEGER) AS year, count(*) AS violations
FROM (SELECT CAST({DUCKDB_UTC_TIME} AS TIMESTAMP) AS ts, "{col}" FROM bronze_hourly)
WHERE ts IS NOT NULL AND ({" OR ".join(outside)})
GROUP BY ALL"""


RANGE_VIOLATION_COUNTS_SQL = "\nUNION ALL\n".join(
    _violation_sql(c) for c in P.MEASURES if c in P.range_rules())

DUPLICATE_HOUR_REPORT_SQL = f"""
SELECT source_file, ts AS timestamp_utc, count(*) AS n_rows,
       count(DISTINCT struct_pack({", ".join(f'{m} := {m}' for m in P.MEASURES)})) AS n_versions,
       min(read_seq) AS first_read_seq, CAST(count(DISTINCT partition_year) AS INTEGER) AS n_partition_years
FROM (SELECT *, CAST({DUCKDB_UTC_TIME} AS TIMESTAMP) AS ts FROM bronze_hourly)
WHERE ts IS NOT NULL GROUP BY source_file, ts HAVING count(*) >= 2"""

LATE_ROWS_REPORT_SQL = f"""
SELECT partition_year, CAST(year(ts) AS INTEGER) AS row_year, count(*) AS rows
FROM (SELECT partition_year, CAST({DUCKDB_UTC_TIME} AS TIMESTAMP) AS ts FROM bronze_hourly)
WHERE ts IS NOT NULL AND year(ts) <> partition_year GROUP BY ALL"""

JUNK_VALUE_PROFILE_SQL = f"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows FROM (
  SELECT column_name, value, rows,
         row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS rank
  FROM ({" UNION ALL ".join(
      f"SELECT '{m}' AS column_name, {m} AS value, count(*) AS rows FROM bronze_hourly "
      f"WHERE {m} IS NOT NULL AND NOT regexp_full_match(replace({m}, ',', '.'), "
      f"'[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)') GROUP BY 2" for m in P.MEASURES)}))
WHERE rank <= 5"""
