"""Precipitation reports: district-month, year-month and their derived rankings.

"Precipitation" in these reports is precipitation *hours* (not millimetres):
the district and period reports sum the hours it rained. Totals are exact DECIMAL sums rounded
half up to two decimals only where a report says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon import duckdb_sql as dsql
from monsoon.functions.calendar import month_name, month_ordinal, quarter_label
from monsoon.functions.exact import exact_mean, exact_sum, fixed_text, round_half_up
from monsoon.functions.parsing import finite
from monsoon.operators.joins import attach_district
from monsoon.sources.observations import drop_incomplete, rows_with_readable_date

REPORT_COLUMNS = ["district", "month", "month_name", "total_precipitation",
                  "mean_temperature", "record_count", "summary"]


def monthly_rows(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Curated rows usable by the district-month report, with their district."""
    usable = drop_incomplete(curated, ["temperature_2m_mean", "precipitation_hours"])
    return attach_district(usable, stations)


def district_summary(district, total_text, mean_text, month) -> F.Column:
    """'<district> had a total precipitation of <t> hours with a mean temperature of <m>°C for <ord> month'."""
    return F.concat(district, F.lit(" had a total precipitation of "), total_text,
                    F.lit(" hours with a mean temperature of "), mean_text,
                    F.lit("°C for "), month_ordinal(month), F.lit(" month"))


def district_monthly_report(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Per district and calendar month, years pooled: hours total, mean temperature, rows.

    Both measures are rounded half up to two decimals from their exact values.
    """
    return district_monthly_report_of_rows(monthly_rows(curated, stations))


def district_monthly_report_of_rows(rows: DataFrame) -> DataFrame:
    """The district-month report over usable rows that already carry their district."""
    agg = (rows
           .groupBy("district", "month")
           .agg(exact_sum(F.col("precipitation_hours")).alias("_total"),
                exact_mean(F.col("temperature_2m_mean")).alias("_mean"),
                F.count(F.lit(1)).alias("record_count")))
    return agg.select(
        "district", "month",
        month_name(F.col("month")).alias("month_name"),
        round_half_up(F.col("_total")).alias("total_precipitation"),
        round_half_up(F.col("_mean")).alias("mean_temperature"),
        "record_count",
        district_summary(F.col("district"), fixed_text(F.col("_total")),
                         fixed_text(F.col("_mean")), F.col("month")).alias("summary"),
    )


def district_monthly_by_year(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """As the district-month report but per district, year and month, unrounded."""
    return (monthly_rows(curated, stations)
            .groupBy("district", "year", "month")
            .agg(exact_sum(F.col("precipitation_hours")).cast("double").alias("total_precipitation"),
                 exact_mean(F.col("temperature_2m_mean")).cast("double").alias("mean_temperature"),
                 F.count(F.lit(1)).alias("record_count")))


def period_rows(raw: DataFrame) -> DataFrame:
    """Raw records with a readable date and a finite precipitation-hours value, any station id."""
    return rows_with_readable_date(raw).filter(finite("precipitation_hours"))


def precipitation_by_period(raw: DataFrame) -> DataFrame:
    """Total precipitation hours over all stations per year and month, rounded half up."""
    agg = (period_rows(raw).groupBy("year", "month")
           .agg(exact_sum(F.col("precipitation_hours")).alias("_total"),
                F.count(F.lit(1)).alias("record_count")))
    return agg.select("year", "month", month_name(F.col("month")).alias("month_name"),
                      round_half_up(F.col("_total")).alias("total_precipitation"), "record_count")


def period_key(year, month) -> F.Column:
    """The text key '<year>|<month>' used to order and break ties in period reports."""
    return F.concat(year.cast("string"), F.lit("|"), month.cast("string"))


def period_summary(month, year, total_text) -> F.Column:
    """'<ordinal> month in <year> had the highest total precipitation of <total> hours'."""
    return F.concat(month_ordinal(month), F.lit(" month in "), year.cast("string"),
                    F.lit(" had the highest total precipitation of "), total_text, F.lit(" hours"))


def wettest_period(period: DataFrame) -> DataFrame:
    """The year-month with the highest total; ties to the smallest text key 'year|month'.

    No row when the highest total is not above 0. Planned as a top-1 (no global sort).
    """
    best = (period.filter(F.col("total_precipitation") > 0)
            .orderBy(F.col("total_precipitation").desc(),
                     period_key(F.col("year"), F.col("month")).asc())
            .limit(1))
    return best.select("year", "month", "month_name", "total_precipitation",
                       period_summary(F.col("month"), F.col("year"),
                                      fixed_text(F.col("total_precipitation"))).alias("summary"))


def wettest_month_by_district(report: DataFrame) -> DataFrame:
    """Per district, the month with the highest rounded total; ties to the month first as text."""
    pick = F.min(F.struct(
        (-F.col("total_precipitation")).alias("_neg_total"),
        F.col("month").cast("string").alias("_month_text"),
        F.col("month").alias("month"),
        F.col("total_precipitation").alias("precipitation"),
    )).alias("p")
    best = report.groupBy("district").agg(pick)
    return best.select(
        "district", F.col("p.month").alias("month"),
        month_name(F.col("p.month")).alias("month_name"),
        quarter_label(F.col("p.month")).alias("quarter_label"),
        F.col("p.precipitation").alias("precipitation"))


def top_districts_by_precipitation(report: DataFrame, k: int = 5) -> DataFrame:
    """The k districts with the largest sum of rounded monthly totals; ties by district."""
    totals = (report.groupBy("district")
              .agg(exact_sum(F.col("total_precipitation")).cast("double").alias("total")))
    top = totals.orderBy(F.col("total").desc(), F.col("district").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("district").asc()))
    return top.select(rank.alias("rank"), "district", "total")


def district_month_series(report: DataFrame) -> DataFrame:
    """Per district, its months as one list ordered by month (at most twelve elements)."""
    element = F.struct(F.col("month").alias("month"), F.col("month_name").alias("month_name"),
                       F.col("total_precipitation").alias("precipitation"),
                       F.col("mean_temperature").alias("temperature"))
    return (report.groupBy("district")
            .agg(F.sort_array(F.collect_list(element)).alias("series")))


# Reference SQL (DuckDB, over the raw tables) for the district-month report.
DISTRICT_MONTHLY_REPORT_SQL = f"""
WITH c AS ({dsql.CURATED_SQL}), s AS ({dsql.STATIONS_SQL}),
r AS (SELECT {dsql.DISTRICT_OF.format(id='c.location_id')} AS district, c.month,
        c.precipitation_hours AS p, c.temperature_2m_mean AS t
      FROM c LEFT JOIN s ON c.location_id = s.location_id
      WHERE c.temperature_2m_mean IS NOT NULL AND c.precipitation_hours IS NOT NULL),
g AS (SELECT district, month, sum({dsql.micro('p')}) AS sp, sum({dsql.micro('t')}) AS st,
        count(*) AS n FROM r GROUP BY district, month)
SELECT district, month, {dsql.MONTH_NAMES_LIST}[month] AS month_name,
  {dsql.round_ratio('sp', '1000000')} AS total_precipitation,
  {dsql.micro_mean_rounded('st', 'n')} AS mean_temperature, n AS record_count,
  district || ' had a total precipitation of ' || {dsql.fixed2(dsql.round_ratio('sp', '1000000'))}
    || ' hours with a mean temperature of ' || {dsql.fixed2(dsql.micro_mean_rounded('st', 'n'))}
    || '°C for ' || {dsql.ORDINALS_LIST}[month] || ' month' AS summary
FROM g
"""

# Reference SQL (DuckDB) for the year-month precipitation totals over all stations.
PRECIPITATION_BY_PERIOD_SQL = f"""
WITH f AS ({dsql.FEED_READINGS_SQL}),
g AS (SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
        sum({dsql.micro('precipitation_hours')}) AS sp, count(*) AS n
      FROM f WHERE obs_date IS NOT NULL AND precipitation_hours IS NOT NULL
        AND NOT isnan(precipitation_hours) AND NOT isinf(precipitation_hours)
      GROUP BY 1, 2)
SELECT year, month, {dsql.MONTH_NAMES_LIST}[month] AS month_name,
  {dsql.round_ratio('sp', '1000000')} AS total_precipitation, n AS record_count FROM g
"""

# Reference SQL (DuckDB) for the wettest year-month over all stations.
WETTEST_PERIOD_SQL = f"""
SELECT year, month, month_name, total_precipitation,
  {dsql.ORDINALS_LIST}[month] || ' month in ' || CAST(year AS VARCHAR) || ' had the highest total precipitation of '
    || {dsql.fixed2('total_precipitation')} || ' hours' AS summary
FROM ({PRECIPITATION_BY_PERIOD_SQL}) WHERE total_precipitation > 0
ORDER BY total_precipitation DESC, CAST(year AS VARCHAR) || '|' || CAST(month AS VARCHAR) LIMIT 1
"""

_REPORT = f"({DISTRICT_MONTHLY_REPORT_SQL})"

# Reference SQL (DuckDB) for the district-month report without pooling years.
DISTRICT_MONTHLY_BY_YEAR_SQL = f"""
WITH c AS ({dsql.CURATED_SQL}), s AS ({dsql.STATIONS_SQL})
SELECT {dsql.DISTRICT_OF.format(id='c.location_id')} AS district, c.year, c.month,
  CAST(sum({dsql.micro('c.precipitation_hours')}) AS DOUBLE) / 1000000 AS total_precipitation,
  CAST(sum({dsql.micro('c.temperature_2m_mean')}) AS DOUBLE) / (1000000.0 * count(*)) AS mean_temperature,
  count(*) AS record_count
FROM c LEFT JOIN s ON c.location_id = s.location_id
WHERE c.temperature_2m_mean IS NOT NULL AND c.precipitation_hours IS NOT NULL
GROUP BY 1, c.year, c.month
"""

# Reference SQL (DuckDB) for each district's wettest calendar month.
WETTEST_MONTH_BY_DISTRICT_SQL = f"""
SELECT district, month, month_name,
  ['Jan-Mar','Apr-Jun','Jul-Sep','Oct-Dec'][(month - 1) // 3 + 1] AS quarter_label,
  total_precipitation AS precipitation
FROM (SELECT *, row_number() OVER (PARTITION BY district
                                   ORDER BY total_precipitation DESC, CAST(month AS VARCHAR)) AS rn
      FROM {_REPORT}) WHERE rn = 1
"""

# Reference SQL (DuckDB) for the five districts with the most precipitation hours.
TOP_DISTRICTS_BY_PRECIPITATION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, district) AS INTEGER) AS rank, district, total
FROM (SELECT district, CAST(sum({dsql.micro('total_precipitation')}) AS DOUBLE) / 1000000 AS total
      FROM {_REPORT} GROUP BY district)
ORDER BY total DESC, district LIMIT 5
"""

# Reference SQL (DuckDB) for the report read back from key-tab-JSON text (the same rows).
DISTRICT_REPORT_ROUND_TRIP_SQL = DISTRICT_MONTHLY_REPORT_SQL

# Reference SQL (DuckDB) for the period report read back from text.
PERIOD_REPORT_ROUND_TRIP_SQL = f"""
SELECT year, month, month_name, total_precipitation AS precipitation FROM ({PRECIPITATION_BY_PERIOD_SQL})
"""

# Reference SQL (DuckDB) for the first 20 rows of the district-month report in text-key order.
REPORT_PREVIEW_SQL = f"""
SELECT * FROM {_REPORT} ORDER BY district || '|' || CAST(month AS VARCHAR) LIMIT 20
"""
