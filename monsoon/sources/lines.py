"""Readers of landed CSV text, one row per physical line (``src_file``, ``line_no``, ``line``).

Landed files are comma-separated with no quoting; line 1 of each file is its
header, which may carry units ('sunshine_duration (s)') or a byte-order mark,
and about a third of files end lines with a carriage return. Every reader here
is a projection over the lines, plus a join to the one-row-per-file header
table where header names decide field positions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon import duckdb_sql as dsql
from monsoon.functions.parsing import read_integer, read_number, trimmed, with_standard_date
from monsoon.operators.joins import sized_broadcast
from monsoon.sources.landed_files import read_lines
from monsoon.sources.tables import FEED_FIELDS, MEASURES

BYTE_ORDER_MARK = "\ufeff"


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def is_blank(line: Column) -> Column:
    """True for a line that is empty or white space only (after removing one trailing CR)."""
    return trimmed(without_cr(line)) == ""


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line except each file's first (header) line."""
    return lines.filter(F.col("line_no") > 1)


def header_lines(lines: DataFrame) -> DataFrame:
    """Each file's header line without a leading byte-order mark or trailing CR, as ``header``."""
    first = lines.filter(F.col("line_no") == 1)
    return first.select("src_file", F.regexp_replace(without_cr(F.col("line")),
                                                     f"^{BYTE_ORDER_MARK}", "").alias("header"))


def scan_positional_lines(lines: DataFrame) -> DataFrame:
    """Fields by position, with the validity of each data line for the two line-based reports.

    Trailing empty fields are dropped and fields trimmed; a line is well formed with at least
    14 fields. ``valid_monthly`` needs the id, date, mean temperature (field 5) and
    precipitation hours (field 13); ``valid_period`` only the date and field 13.
    """
    body = data_lines(lines).withColumn(
        "_f", F.split(F.regexp_replace(without_cr(F.col("line")), ",+$", ""), ",", -1))
    body = body.withColumn("_f", F.transform("_f", lambda x: trimmed(x)))
    body = with_standard_date(body, F.get(F.col("_f"), 1), "obs_date")
    read = body.select(
        "src_file", "line_no",
        read_integer(F.get(F.col("_f"), 0)).alias("location_id"), "obs_date",
        read_number(F.get(F.col("_f"), 5)).alias("temperature_2m_mean"),
        read_number(F.get(F.col("_f"), 13)).alias("precipitation_hours"),
        (F.size("_f") >= 14).alias("_well_formed"))
    ok = F.col("_well_formed") & F.col("obs_date").isNotNull() & F.col("precipitation_hours").isNotNull()
    return read.select(
        "src_file", "line_no", "location_id", "obs_date", "temperature_2m_mean", "precipitation_hours",
        (ok & F.col("location_id").isNotNull() & F.col("temperature_2m_mean").isNotNull())
        .alias("valid_monthly"),
        ok.alias("valid_period"))


def named_lines(lines: DataFrame) -> DataFrame:
    """Data lines of ``lines`` (with ``landed_at``) as raw feed records, fields found by the name in each file's header.

    Names lose a byte-order mark, outer spaces and a unit; the first of equal names counts. Fields are trimmed and lose
    one pair of enclosing double quotes. A column that the header or the line lacks is NULL, as are empty text other than id and
    date, and measures that are no finite decimal number. Blank lines are skipped, fields beyond the header ignored.
    """
    names = F.transform(F.split("header", ",", -1), lambda name: F.regexp_replace(trimmed(name), UNIT_SUFFIX, ""))
    maps = header_lines(lines).withColumn("_names", names).select(
        "src_file", *(F.array_position("_names", F.lit(name)).cast("int").alias(f"_{name}") for name in FEED_FIELDS))
    body = data_lines(lines).filter(~is_blank(F.col("line")))
    body = body.withColumn("_f", F.split(without_cr(F.col("line")), ",", -1)).join(sized_broadcast(maps), "src_file")

    def field(name: str) -> Column:
        text = F.regexp_replace(trimmed(F.when(F.col(f"_{name}") > 0, F.get("_f", F.col(f"_{name}") - 1))), '(?s)^"(.*)"$', "$1")
        if name in MEASURES:
            return read_number(text)
        return text if name in ("location_id", "date") else F.nullif(text, F.lit(""))

    return body.select(*(field(name).alias(name) for name in FEED_FIELDS), "src_file", F.col("line_no").alias("src_line"),
                       F.col("landed_at").alias("loaded_at"))


def normalize_headers(lines: DataFrame) -> DataFrame:
    """One row per header field of every file: raw name, canonical name and unit.

    A trailing parenthesised unit and the space before it are removed from the trimmed name:
    'sunshine_duration (s)' gives 'sunshine_duration' with unit 's'.
    """
    fields = header_lines(lines).select(
        "src_file", F.posexplode(F.split("header", ",", -1)).alias("position", "raw_name"))
    t = trimmed(F.col("raw_name"))
    unit_pattern = r"^(.*?)\s*\(([^()]*)\)$"
    has_unit = t.rlike(unit_pattern)
    return fields.select(
        "src_file", F.col("position").cast("int").alias("position"), "raw_name",
        F.when(has_unit, F.regexp_extract(t, unit_pattern, 1)).otherwise(t).alias("column_name"),
        F.when(has_unit, F.regexp_extract(t, unit_pattern, 2)).alias("unit"))


class MissingMeasureError(ValueError):
    """A landed file has no header column containing the requested measure name."""


def scan_measure(lines: DataFrame, substring: str = "shortwave_radiation_sum", alias: str = "value") -> DataFrame:
    """One measure per non-blank data line, found by a header substring (headers may carry units).

    The measure column is the first header name containing ``substring``; the id and date
    columns are those named exactly 'location_id' and 'date'. The measure is returned as column
    ``alias``. Raises MissingMeasureError naming ``substring`` when a file has no matching column.
    """
    names = F.split(F.col("header"), ",", -1)
    headers = header_lines(lines).select(
        "src_file",
        F.array_position(F.transform(names, lambda n: F.instr(n, substring) > 0), F.lit(True))
        .cast("int").alias("_m"),
        F.array_position(names, "location_id").cast("int").alias("_i"),
        F.array_position(names, "date").cast("int").alias("_d"))
    missing = headers.filter(F.col("_m") == 0).select("src_file").first()
    if missing is not None:
        raise MissingMeasureError(
            f"no header column contains '{substring}' in landed file {missing['src_file']}")
    body = data_lines(lines).filter(~is_blank(F.col("line")))
    body = body.withColumn("_f", F.split(without_cr(F.col("line")), ",", -1))
    joined = body.join(sized_broadcast(headers), "src_file", "inner")

    def field(pos: str) -> Column:
        return F.when(F.col(pos) > 0, F.get(F.col("_f"), F.col(pos) - 1))

    return joined.select("src_file", "line_no", read_integer(field("_i")).alias("location_id"),
                         field("_d").alias("date"), read_number(field("_m")).alias(alias))


def read_inferred_csv(spark, path: str, canonical_names: bool = True) -> DataFrame:
    """Landed CSV files under ``path`` with a header per file and column types inferred from text.

    Column names come from a header as written, so by default unit suffixes and a byte-order
    mark are removed (``with_canonical_names``). Inference reads the data once more to decide
    types; it suits exploration of small landings, while production loads use the declared
    readers above.
    """
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    return with_canonical_names(df) if canonical_names else df


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed from landed CSV files under ``path``, with the columns of its Parquet form.

    Fields are taken by position, so headers may carry units or a byte-order mark; every file's
    first line is skipped. A measure that is no finite decimal number is NULL, as are missing and
    empty fields. ``src_file`` is the file's path, ``src_line`` the line's number in it and ``loaded_at`` the time it landed.
    """
    lines = read_lines(spark, path)
    body = data_lines(lines).filter(~is_blank(F.col("line"))).withColumn("_f", F.split(without_cr(F.col("line")), ",", -1))
    fields = {name: F.get("_f", F.lit(i)) for i, name in enumerate(FEED_FIELDS)}
    return body.select(*((read_number(field) if name in MEASURES else F.nullif(field, F.lit(""))).alias(name) for name, field in fields.items()),
                       "src_file", F.col("line_no").alias("src_line"), F.col("landed_at").alias("loaded_at"))


_WS = dsql.WS
_NO_CR = "regexp_replace(line, '\\r$', '')"

# Reference SQL (DuckDB, over the ``weather_lines`` view) for the positional scan.
SCAN_POSITIONAL_LINES_SQL = f"""
WITH f AS (SELECT src_file, line_no,
             list_transform(string_split(regexp_replace({_NO_CR}, ',+$', ''), ','), lambda x: trim(x, {_WS})) AS f
           FROM weather_lines WHERE line_no > 1),
r AS (SELECT src_file, line_no, {dsql.integer_text('f[1]')} AS location_id,
        {dsql.standard_date('f[2]')} AS obs_date, {dsql.finite_number('f[6]')} AS temperature_2m_mean,
        {dsql.finite_number('f[14]')} AS precipitation_hours, len(f) >= 14 AS ok FROM f)
SELECT src_file, line_no, location_id, obs_date, temperature_2m_mean, precipitation_hours,
  coalesce(ok AND location_id IS NOT NULL AND obs_date IS NOT NULL AND temperature_2m_mean IS NOT NULL
           AND precipitation_hours IS NOT NULL, false) AS valid_monthly,
  coalesce(ok AND obs_date IS NOT NULL AND precipitation_hours IS NOT NULL, false) AS valid_period
FROM r
"""

# Reference SQL (DuckDB) for the counters of the two line-based reports.
INGEST_COUNTERS_SQL = f"""
WITH p AS ({SCAN_POSITIONAL_LINES_SQL}), s AS ({dsql.STATIONS_SQL})
SELECT 'district_monthly' AS job, 'MalformedRecords' AS counter, count(*) FILTER (WHERE NOT valid_monthly) AS value
FROM p
UNION ALL
SELECT 'district_monthly', 'DistrictMonthlyRecords', count(*) FROM (
  SELECT DISTINCT {dsql.DISTRICT_OF.format(id='p.location_id')} AS district, month(p.obs_date) AS month
  FROM p LEFT JOIN s ON p.location_id = s.location_id WHERE p.valid_monthly)
UNION ALL
SELECT 'highest_precipitation', 'MalformedRecords', count(*) FILTER (WHERE NOT valid_period) FROM p
"""

_HEADERS = (f"SELECT src_file, regexp_replace({_NO_CR}, '^\\x{{FEFF}}', '') AS header "
            "FROM weather_lines WHERE line_no = 1")

# Reference SQL (DuckDB) for the header names of every landed file.
NORMALIZE_HEADERS_SQL = f"""
WITH h AS (SELECT src_file, string_split(header, ',') AS names FROM ({_HEADERS})),
e AS (SELECT src_file, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS position, unnest(names) AS raw_name
      FROM h)
SELECT src_file, position, raw_name,
  CASE WHEN regexp_full_match(trim(raw_name, {_WS}), '(.*?)\\s*\\(([^()]*)\\)')
       THEN regexp_extract(trim(raw_name, {_WS}), '^(.*?)\\s*\\(([^()]*)\\)$', 1)
       ELSE trim(raw_name, {_WS}) END AS column_name,
  CASE WHEN regexp_full_match(trim(raw_name, {_WS}), '(.*?)\\s*\\(([^()]*)\\)')
       THEN regexp_extract(trim(raw_name, {_WS}), '^(.*?)\\s*\\(([^()]*)\\)$', 2) END AS unit
FROM e
"""

# Reference SQL (DuckDB) for shortwave radiation found by header substring.
SCAN_MEASURE_SQL = f"""
WITH h AS (SELECT src_file, string_split(header, ',') AS names FROM ({_HEADERS})),
k AS (SELECT src_file, list_position(list_transform(names, lambda x: contains(x, 'shortwave_radiation_sum')), true) AS m,
        list_position(names, 'location_id') AS i, list_position(names, 'date') AS d FROM h),
b AS (SELECT src_file, line_no, string_split({_NO_CR}, ',') AS f FROM weather_lines
      WHERE line_no > 1 AND trim({_NO_CR}, {_WS}) <> '')
SELECT b.src_file, b.line_no, {dsql.integer_text('b.f[k.i]')} AS location_id, b.f[k.d] AS date,
  {dsql.finite_number('b.f[k.m]')} AS value
FROM b JOIN k ON b.src_file = k.src_file
"""

# Reference SQL (DuckDB) for the typed observation table declared over landed lines.
REGISTER_WEATHER_TABLES_SQL = f"""
WITH b AS (SELECT src_file, line_no, string_split({_NO_CR}, ',') AS f FROM weather_lines
           WHERE line_no > 1 AND trim({_NO_CR}, {_WS}) <> '')
SELECT src_file, line_no, f[1] AS location_id, f[2] AS date, f[3] AS weather_code,
  {", ".join(f"{dsql.finite_number(f'f[{i + 4}]')} AS {m}" for i, m in enumerate(MEASURES))},
  f[20] AS sunrise, f[21] AS sunset
FROM b
"""


# A trailing parenthesised unit and the white space before it, as in 'sunshine_duration (s)'.
UNIT_SUFFIX = r"\s*\([^()]*\)$"


def canonical_name(raw_name: str) -> str:
    """A header name without a byte-order mark, surrounding spaces or a trailing unit."""
    name = raw_name.lstrip(BYTE_ORDER_MARK).strip()
    return re.sub(UNIT_SUFFIX, "", name)


def with_canonical_names(df: DataFrame) -> DataFrame:
    """Renames unit-suffixed columns ('sunshine_duration (s)') to their canonical names."""
    return df.withColumnsRenamed({c: canonical_name(c) for c in df.columns if canonical_name(c) != c})

_VALID_MONTHLY = f"SELECT * FROM ({SCAN_POSITIONAL_LINES_SQL}) WHERE valid_monthly"

# Reference SQL (DuckDB) for the district-month report over positionally read lines.
LINE_DISTRICT_MONTHLY_REPORT_SQL = f"""
WITH p AS ({_VALID_MONTHLY}), s AS ({dsql.STATIONS_SQL}),
g AS (SELECT {dsql.DISTRICT_OF.format(id='p.location_id')} AS district, CAST(month(p.obs_date) AS INTEGER) AS month,
        sum({dsql.micro('p.precipitation_hours')}) AS sp, sum({dsql.micro('p.temperature_2m_mean')}) AS st,
        count(*) AS n
      FROM p LEFT JOIN s ON p.location_id = s.location_id GROUP BY 1, 2)
SELECT district, month, {dsql.MONTH_NAMES_LIST}[month] AS month_name,
  {dsql.round_ratio('sp', '1000000')} AS total_precipitation,
  {dsql.micro_mean_rounded('st', 'n')} AS mean_temperature, n AS record_count,
  district || ' had a total precipitation of ' || {dsql.fixed2(dsql.round_ratio('sp', '1000000'))}
    || ' hours with a mean temperature of ' || {dsql.fixed2(dsql.micro_mean_rounded('st', 'n'))}
    || '°C for ' || {dsql.ORDINALS_LIST}[month] || ' month' AS summary
FROM g
"""

# Reference SQL (DuckDB) for the year-month totals over positionally read lines.
LINE_PRECIPITATION_BY_PERIOD_SQL = f"""
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
  {dsql.MONTH_NAMES_LIST}[month(obs_date)] AS month_name,
  {dsql.round_ratio(f"sum({dsql.micro('precipitation_hours')})", '1000000')} AS total_precipitation,
  count(*) AS record_count
FROM ({SCAN_POSITIONAL_LINES_SQL}) WHERE valid_period GROUP BY 1, 2, 3
"""
