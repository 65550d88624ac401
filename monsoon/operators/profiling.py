"""Profiles of the raw feed and the curated rows: completeness, coverage and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon import duckdb_sql as dsql
from monsoon.operators.joins import attach_district
from monsoon.sources.observations import with_readings


def null_counts(raw: DataFrame) -> DataFrame:
    """One row per column: how many rows hold NULL there (NaN and empty text are values).

    One aggregate pass computes every count; ``stack`` then turns the single row into rows.
    """
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in raw.columns)
    return counts.selectExpr(f"stack({len(raw.columns)}, {pairs}) AS (column_name, null_count)")


def date_range(curated: DataFrame) -> DataFrame:
    """The earliest and latest observation date; both NULL when there are no rows."""
    return curated.agg(F.min("obs_date").alias("min_date"), F.max("obs_date").alias("max_date"))


def station_coverage(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station id: district, rows, distinct days, repeated rows, first and last date.

    Distinct days are counted by first collapsing (station, day) pairs, which combines
    map-side, so a station with a third of all rows never lands whole in one task.
    """
    per_day = (curated.groupBy("location_id", "obs_date")
               .agg(F.count(F.lit(1)).alias("_n")))
    agg = per_day.groupBy("location_id").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_days"),
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"))
    named = attach_district(agg, stations)
    return named.select("location_id", "district", "row_count", "distinct_days",
                        (F.col("row_count") - F.col("distinct_days")).alias("repeated_rows"),
                        "first_date", "last_date")


def station_month_completeness(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, year and month: days with an observation out of the month's days, and rows.

    (station, day) pairs are collapsed first, so repeated rows of a dense station combine
    map-side; ``completeness`` is observed days divided by the days of the calendar month.
    """
    per_day = curated.groupBy("location_id", "obs_date").agg(F.count(F.lit(1)).alias("_n"))
    monthly = per_day.groupBy("location_id", F.year("obs_date").alias("year"),
                              F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("observed_days"), F.sum("_n").alias("rows"))
    days = F.dayofmonth(F.last_day(F.make_date(F.col("year"), F.col("month"), F.lit(1))))
    named = attach_district(monthly.withColumn("days_in_month", days), stations)
    return named.select("location_id", "district", "year", "month", "observed_days", "days_in_month",
                        (F.col("observed_days") / F.col("days_in_month")).alias("completeness"), "rows")


def duplicate_observations(raw: DataFrame) -> DataFrame:
    """Groups of two or more raw rows equal in every column (NULLs and NaNs compare equal).

    Copies share their file and line, so rows are grouped by (src_file, src_line) and a 64-bit
    hash of all columns and of which are NULL (the hash itself skips NULLs): the shuffle carries the key and the hash instead of every column, and
    rows that share a line but differ in content still land in different groups. Copies of one
    row collapse map-side, so a row repeated many times is never gathered in one task.
    """
    content = F.xxhash64(*[F.col(c) for c in raw.columns], *[F.col(c).isNull() for c in raw.columns])
    groups = raw.groupBy("src_file", "src_line", content.alias("_content")).agg(
        F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2).select("src_file", "src_line", "copies")


def resent_observations(curated: DataFrame) -> DataFrame:
    """Station-days delivered in two or more files, with first and last load times."""
    per_file = (curated.groupBy("location_id", "obs_date", "src_file")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("loaded_at").alias("_first"),
                     F.max("loaded_at").alias("_last")))
    agg = per_file.groupBy("location_id", "obs_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_n").alias("rows"),
        F.min("_first").alias("first_loaded_at"), F.max("_last").alias("last_loaded_at"))
    return agg.filter(F.col("files") >= 2)


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def delivery_lag_by_file(raw: DataFrame) -> DataFrame:
    """Per delivered file: load time, rows, readable rows, observation span and arrival lag.

    One pass: the id and date readings are evaluated once per record and every figure is an
    aggregate over the file's records, readable or not.
    """
    readings = with_readings(raw)
    ok = F.col("_reason").isNull()
    readable_date = F.when(ok, F.col("_date"))
    files = readings.groupBy("src_file").agg(
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("readable_rows"),
        F.min(readable_date).alias("min_obs_date"), F.max(readable_date).alias("max_obs_date"))
    return files.withColumn("max_lag_days", F.datediff(utc_date(F.col("loaded_at")), F.col("min_obs_date")))


def pearson(x: str, y: str) -> F.Column:
    """Pearson correlation as an aggregate; NULL when either column is constant or under two rows.

    Built from sample covariance and deviations (all mergeable), guarded so that a constant
    column gives NULL instead of a division by zero, and clamped to [-1, 1].
    """
    cx, cy = F.col(x), F.col(y)
    varies = (F.count(F.lit(1)) >= 2) & (F.min(cx) < F.max(cx)) & (F.min(cy) < F.max(cy))
    r = F.try_divide(F.covar_samp(cx, cy), F.stddev_samp(cx) * F.stddev_samp(cy))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def monthly_et_correlations(curated: DataFrame) -> DataFrame:
    """Per calendar month (years pooled): correlation of ET0 with hours, sunshine and wind."""
    cols = ["precipitation_hours", "sunshine_duration", "wind_speed_10m_max", "et0_fao_evapotranspiration"]
    rows = curated
    for c in cols:
        rows = rows.filter(F.col(c).isNotNull())
    et = "et0_fao_evapotranspiration"
    return rows.groupBy("month").agg(
        pearson(et, "precipitation_hours").alias("r_precipitation"),
        pearson(et, "sunshine_duration").alias("r_sunshine"),
        pearson(et, "wind_speed_10m_max").alias("r_wind"),
        F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB, over the raw views) for the profiles.
DATE_RANGE_SQL = f"SELECT min(obs_date) AS min_date, max(obs_date) AS max_date FROM ({dsql.CURATED_SQL})"

STATION_COVERAGE_SQL = f"""
WITH c AS ({dsql.CURATED_SQL}), s AS ({dsql.STATIONS_SQL})
SELECT c.location_id, {dsql.DISTRICT_OF.format(id='c.location_id')} AS district, count(*) AS row_count,
  count(DISTINCT c.obs_date) AS distinct_days, count(*) - count(DISTINCT c.obs_date) AS repeated_rows,
  min(c.obs_date) AS first_date, max(c.obs_date) AS last_date
FROM c LEFT JOIN s ON c.location_id = s.location_id GROUP BY c.location_id, s.district
"""

RESENT_OBSERVATIONS_SQL = f"""
SELECT location_id, obs_date, count(DISTINCT src_file) AS files, count(*) AS rows,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ({dsql.CURATED_SQL}) GROUP BY location_id, obs_date HAVING count(DISTINCT src_file) >= 2
"""

DELIVERY_LAG_BY_FILE_SQL = f"""
WITH f AS (SELECT src_file, max(loaded_at) AS loaded_at, count(*) AS rows FROM weather_obs GROUP BY src_file),
c AS (SELECT src_file, count(*) AS readable_rows, min(obs_date) AS min_obs_date, max(obs_date) AS max_obs_date
      FROM ({dsql.CURATED_SQL}) GROUP BY src_file)
SELECT f.src_file, f.loaded_at, f.rows, coalesce(c.readable_rows, 0) AS readable_rows, c.min_obs_date,
  c.max_obs_date, CAST(CAST(timezone('UTC', f.loaded_at) AS DATE) - c.min_obs_date AS INTEGER) AS max_lag_days
FROM f LEFT JOIN c ON f.src_file = c.src_file
"""

_FEED_COLUMNS = [
    "location_id", "date", "weather_code", "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
    "apparent_temperature_max", "apparent_temperature_min", "apparent_temperature_mean", "daylight_duration",
    "sunshine_duration", "precipitation_sum", "rain_sum", "precipitation_hours", "wind_speed_10m_max",
    "wind_gusts_10m_max", "wind_direction_10m_dominant", "shortwave_radiation_sum", "et0_fao_evapotranspiration",
    "sunrise", "sunset", "src_file", "src_line", "loaded_at",
]

# Reference SQL (DuckDB) for NULL counts of every raw feed column.
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM weather_obs"
    for c in _FEED_COLUMNS)

# Reference SQL (DuckDB) for raw rows delivered more than once with identical content.
DUPLICATE_OBSERVATIONS_SQL = f"""
SELECT src_file, src_line, count(*) AS copies FROM weather_obs
GROUP BY {", ".join(_FEED_COLUMNS)} HAVING count(*) >= 2
"""

# Reference SQL (DuckDB) for per-month correlations of ET0 with three conditions.
MONTHLY_ET_CORRELATIONS_SQL = f"""
SELECT month,
  CASE WHEN min(precipitation_hours) < max(precipitation_hours) AND min(e) < max(e)
       THEN corr(e, precipitation_hours) END AS r_precipitation,
  CASE WHEN min(sunshine_duration) < max(sunshine_duration) AND min(e) < max(e)
       THEN corr(e, sunshine_duration) END AS r_sunshine,
  CASE WHEN min(wind_speed_10m_max) < max(wind_speed_10m_max) AND min(e) < max(e)
       THEN corr(e, wind_speed_10m_max) END AS r_wind,
  count(*) AS rows
FROM (SELECT *, et0_fao_evapotranspiration AS e FROM ({dsql.CURATED_SQL}))
WHERE precipitation_hours IS NOT NULL AND sunshine_duration IS NOT NULL AND wind_speed_10m_max IS NOT NULL
  AND e IS NOT NULL
GROUP BY month
"""


# Reference SQL (DuckDB) for the share of days observed per station and month.
STATION_MONTH_COMPLETENESS_SQL = f"""
WITH c AS ({dsql.CURATED_SQL}), s AS ({dsql.STATIONS_SQL}),
m AS (SELECT location_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
        count(DISTINCT obs_date) AS observed_days, count(*) AS rows FROM c GROUP BY 1, 2, 3)
SELECT m.location_id, {dsql.DISTRICT_OF.format(id='m.location_id')} AS district, m.year, m.month, m.observed_days,
  CAST(day(last_day(make_date(m.year, m.month, 1))) AS INTEGER) AS days_in_month,
  m.observed_days / day(last_day(make_date(m.year, m.month, 1))) AS completeness, m.rows
FROM m LEFT JOIN s ON m.location_id = s.location_id
"""
