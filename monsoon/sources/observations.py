"""Curating the raw observation feed.

Each raw record keeps its lineage (file, line, load time). A record is usable
when its station id reads as an integer and its date reads under the standard
reading; usable records become curated rows with calendar parts and NaN-free
measures, and the rest go to a quarantine with the first failing reason. The
split is a single narrow projection: no shuffle, so it scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon import duckdb_sql as dsql
from monsoon.functions.calendar import week_of_year
from monsoon.functions.parsing import nan_to_null, read_integer, with_standard_date
from monsoon.sources.tables import MEASURES

CURATED_COLUMNS = [
    "location_id", "obs_date", "year", "month", "day_of_year", "week_of_year",
    "weather_code", *MEASURES, "sunrise", "sunset", "src_file", "src_line", "loaded_at",
]

REJECT_COLUMNS = ["src_file", "src_line", "location_id", "date", "reason"]

# Types of the curated and rejected rows, for empty results.
CURATED_SCHEMA = ", ".join(
    ["location_id INT", "obs_date DATE", "year INT", "month INT", "day_of_year INT", "week_of_year INT",
     "weather_code STRING"] + [f"{m} DOUBLE" for m in MEASURES]
    + ["sunrise STRING", "sunset STRING", "src_file STRING", "src_line BIGINT", "loaded_at TIMESTAMP"])
REJECT_SCHEMA = "src_file STRING, src_line BIGINT, location_id STRING, date STRING, reason STRING"


def keep_rows(df: DataFrame, keep: Column, computed: list[str]) -> DataFrame:
    """Rows of ``df`` where ``keep`` is true, evaluating the ``computed`` columns once per row.

    A plain ``filter`` on computed columns would be pushed below their projection with the
    expressions inlined, so an expensive reading (the date reading runs three regular
    expressions) would be evaluated twice for every kept row. Exploding a one-element array
    that is NULL for dropped rows keeps the readings in a single projection; other columns
    still prune down to the scan.
    """
    kept = F.when(keep, F.array(F.struct(*[F.col(c).alias(c) for c in computed])))
    rest = [c for c in df.columns if c not in computed]
    out = df.select(*rest, *computed, F.explode(kept).alias("_kept"))
    return out.select(*rest, *[F.col("_kept")[c].alias(c) for c in computed])


# Reading columns a staged feed carries beside the raw columns (see ``plans.nightly``).
READINGS = ["_id", "_date"]


def is_staged(raw: DataFrame) -> bool:
    """True when ``raw`` already carries the id and date readings, so they are not parsed again."""
    return all(c in raw.columns for c in READINGS)


def with_readings(raw: DataFrame) -> DataFrame:
    """Adds ``_id`` (INT), ``_date`` (DATE) and ``_reason`` ('bad_id', 'bad_date' or NULL).

    A staged feed keeps its readings; a raw feed is parsed.
    """
    read = raw if is_staged(raw) else with_standard_date(
        raw.withColumn("_id", read_integer("location_id")), "date", "_date")
    return read.withColumn("_reason", F.when(F.col("_id").isNull(), F.lit("bad_id"))
                           .when(F.col("_date").isNull(), F.lit("bad_date")))


def curated_projection(read: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Curated columns (then ``extra`` ones) from records carrying ``_id`` and ``_date`` readings."""
    d = F.col("_date")
    return read.select(
        F.col("_id").alias("location_id"),
        d.alias("obs_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofyear(d).alias("day_of_year"),
        week_of_year(d).alias("week_of_year"),
        "weather_code",
        *[nan_to_null(m).alias(m) for m in MEASURES],
        "sunrise", "sunset", "src_file", "src_line", "loaded_at",
        *(extra or []),
    )


def curate_observations(raw: DataFrame) -> DataFrame:
    """Curated rows: every raw record whose id and date read, repeats and re-sends kept.

    Measures are copied with NaN made NULL; other columns are copied unchanged.
    """
    return curated_projection(usable_readings(raw))


def usable_readings(raw: DataFrame) -> DataFrame:
    """Raw records whose id and date both read, with ``_id`` and ``_date``, readings evaluated once."""
    readings = with_readings(raw)
    return keep_rows(readings, F.col("_reason").isNull(), ["_id", "_date"]).drop("_reason")


def observation_rejects(raw: DataFrame) -> DataFrame:
    """Raw records the curation rejects, with the reason; the id is checked before the date."""
    return (with_readings(raw)
            .filter(F.col("_reason").isNotNull())
            .select(*REJECT_COLUMNS[:-1], F.col("_reason").alias("reason")))


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every listed column is present: not NULL, and not NaN for DOUBLE columns."""
    types = dict(df.dtypes)
    for c in columns:
        present = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            present = present & ~F.isnan(F.col(c))
        df = df.filter(present)
    return df


def rows_with_readable_date(raw: DataFrame) -> DataFrame:
    """Raw records whose date reads, whatever their id; adds ``_id``, ``obs_date``, year and month.

    Reports over all stations (period totals, overall monthly means) count these rows, so records
    with unreadable or unknown ids still contribute.
    """
    if is_staged(raw):
        read = raw.withColumnRenamed("_date", "obs_date").filter(F.col("obs_date").isNotNull())
    else:
        dated = with_standard_date(raw, "date", "obs_date")
        read = keep_rows(dated, F.col("obs_date").isNotNull(), ["obs_date"]).withColumn(
            "_id", read_integer("location_id"))
    return read.withColumns({
        "year": F.year("obs_date"),
        "month": F.month("obs_date"),
        "week_of_year": week_of_year(F.col("obs_date")),
    })


def station_id(raw: DataFrame) -> Column:
    """The integer station id of a raw or staged record (NULL when it does not read)."""
    return F.col("_id") if is_staged(raw) else read_integer("location_id")


# Reference SQL (DuckDB, over the raw ``weather_obs`` view) for the curated rows.
CURATED_OBSERVATIONS_SQL = dsql.CURATED_SQL

# Reference SQL (DuckDB) for the rejected raw rows and their reasons.
OBSERVATION_REJECTS_SQL = f"""
SELECT src_file, src_line, location_id, date,
  CASE WHEN id_read IS NULL THEN 'bad_id' ELSE 'bad_date' END AS reason
FROM ({dsql.FEED_READINGS_SQL}) WHERE id_read IS NULL OR obs_date IS NULL
"""

# Reference SQL (DuckDB) for the district of every curated row.
ATTACH_DISTRICT_SQL = f"""
SELECT c.src_file, c.src_line, c.location_id, c.obs_date, {dsql.DISTRICT_OF.format(id='c.location_id')} AS district
FROM ({dsql.CURATED_SQL}) c LEFT JOIN ({dsql.STATIONS_SQL}) s ON c.location_id = s.location_id
"""

# Reference SQL (DuckDB) for the curated rows kept by the continuous load (same rows).
STREAMING_OBSERVATION_LOAD_SQL = f"""
SELECT location_id, obs_date, src_file, src_line, loaded_at FROM ({dsql.CURATED_SQL})
"""

# Reference SQL (DuckDB) for the four SQL calendar functions over every raw date.
CALENDAR_SQL_FUNCTIONS_SQL = f"""
SELECT src_file, src_line, date, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
  CAST(dayofyear(obs_date) AS INTEGER) AS day_of_year,
  CAST((dayofyear(obs_date) - 1) // 7 + 1 AS INTEGER) AS week_of_year
FROM ({dsql.FEED_READINGS_SQL})
"""
