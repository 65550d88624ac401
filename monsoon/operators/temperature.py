"""Daily-maximum temperature reports: monthly means, hottest months and weekly maxima.

Nearly all of them follow from one weekly table: the raw records with a
readable date and a finite daily maximum, grouped once by (district, year,
month, week) into an exact sum, a row count and a maximum. Monthly means,
hottest months and the weekly reports read that much smaller table, so the feed
is shuffled once. (``monthly_temperature_base`` serves reports that need only
monthly figures over all stations and skips the district grouping.) Weeks are
seven-day blocks from 1 January, cut at month edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon import duckdb_sql as dsql
from monsoon.functions.calendar import month_name
from monsoon.functions.exact import exact_mean, exact_mean_of, exact_sum, round_half_up
from monsoon.functions.parsing import finite
from monsoon.operators.joins import attach_district, join_known_stations, sized_broadcast
from monsoon.sources.observations import rows_with_readable_date

WEEK_KEYS = ["district", "year", "month", "week_of_year"]


def weekly_temperature_base(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """(district, year, month, week_of_year) → ``_sum`` (exact), ``_rows``, ``_max``.

    ``district`` is the row's district when its id reads ('Unknown_<id>' when unregistered) and
    NULL when it does not; NULL districts form their own groups.
    """
    rows = rows_with_readable_date(raw).filter(finite("temperature_2m_max"))
    named = attach_district(rows, stations, id_column="_id")
    return (named.groupBy(*WEEK_KEYS)
            .agg(exact_sum(F.col("temperature_2m_max")).alias("_sum"),
                 F.count(F.lit(1)).alias("_rows"),
                 F.max("temperature_2m_max").alias("_max")))


def monthly_means_exact(base: DataFrame, keys: list[str]) -> DataFrame:
    """Monthly mean daily maximum per ``keys`` (which end in year, month), as ``_mean`` DECIMAL."""
    agg = base.groupBy(*keys).agg(F.sum("_sum").alias("_s"), F.sum("_rows").alias("record_count"))
    return agg.withColumn("_mean", exact_mean_of(F.col("_s"), F.col("record_count"))).drop("_s")


def monthly_mean_max_temp(base: DataFrame) -> DataFrame:
    """Mean daily maximum per district, year and month (rows with a readable station id)."""
    named = base.filter(F.col("district").isNotNull())
    m = monthly_means_exact(named, ["district", "year", "month"])
    return m.select("district", "year", "month", F.col("_mean").cast("double").alias("avg_max_temp"),
                    "record_count")


def monthly_mean_max_overall(base: DataFrame) -> DataFrame:
    """Mean daily maximum over all rows (any id) per year and month; not a mean of means."""
    m = monthly_means_exact(base, ["year", "month"])
    return m.select("year", "month", F.col("_mean").cast("double").alias("avg_max_temp"),
                    "record_count")


def _hottest(monthly_exact: DataFrame, group: list[str]) -> DataFrame:
    """Per group, the month with the highest exact mean; ties to the lowest month number."""
    pick = F.min(F.struct((-F.col("_mean")).alias("_neg"), F.col("month").alias("month"),
                          F.col("_mean").alias("_mean"))).alias("h")
    return (monthly_exact.groupBy(*group).agg(pick)
            .select(*group, F.col("h.month").alias("month"), F.col("h._mean").alias("_mean")))


def hottest_month_by_district(base: DataFrame) -> DataFrame:
    """For each district and year, the month with the highest mean daily maximum."""
    monthly = monthly_means_exact(base.filter(F.col("district").isNotNull()),
                                  ["district", "year", "month"])
    h = _hottest(monthly, ["district", "year"])
    return h.select("district", "year", "month", month_name(F.col("month")).alias("month_name"),
                    F.col("_mean").cast("double").alias("avg_max_temp"))


def months_at_group_max(base: DataFrame) -> DataFrame:
    """Every district-year month whose exact mean equals the district-year's highest; ties kept."""
    monthly = monthly_means_exact(base.filter(F.col("district").isNotNull()),
                                  ["district", "year", "month"])
    top = F.max("_mean").over(Window.partitionBy("district", "year"))
    return (monthly.withColumn("_top", top).filter(F.col("_mean") == F.col("_top"))
            .select("district", "year", "month", F.col("_mean").cast("double").alias("avg_max_temp")))


def monthly_temperature_base(raw: DataFrame) -> DataFrame:
    """(year, month) → ``_sum`` (exact), ``_rows`` over all readable rows, for reports that name no district."""
    rows = rows_with_readable_date(raw).filter(finite("temperature_2m_max"))
    return rows.groupBy("year", "month").agg(exact_sum(F.col("temperature_2m_max")).alias("_sum"),
                                             F.count(F.lit(1)).alias("_rows"))


def hottest_month_by_year(base: DataFrame) -> DataFrame:
    """For each year, the month with the highest overall mean daily maximum (rounded for show)."""
    h = _hottest(monthly_means_exact(base, ["year", "month"]), ["year"])
    return h.select("year", "month", month_name(F.col("month")).alias("hottest_month_name"),
                    round_half_up(F.col("_mean")).alias("avg_max_temperature_C"))


def weekly_max_local(base: DataFrame) -> DataFrame:
    """Weekly maxima inside each district's own hottest month of each year."""
    hottest = hottest_month_by_district(base).select("district", "year", "month")
    named = base.filter(F.col("district").isNotNull())
    inside = named.join(sized_broadcast(hottest), ["district", "year", "month"], "inner")
    return inside.select("district", "year", "month", month_name(F.col("month")).alias("month_name"),
                         "week_of_year", F.col("_max").alias("weekly_max_temp"),
                         F.col("_rows").alias("days_in_week"))


def _in_year_hottest_month(base: DataFrame) -> DataFrame:
    hottest = hottest_month_by_year(base).select("year", "month", "hottest_month_name")
    return base.join(sized_broadcast(hottest), ["year", "month"], "inner")


def weekly_max_by_district(base: DataFrame) -> DataFrame:
    """Weekly maxima per district (NULL district kept) inside each year's overall hottest month."""
    inside = _in_year_hottest_month(base)
    return inside.select("district", "year", "month", "hottest_month_name", "week_of_year",
                         round_half_up(F.col("_max")).alias("weekly_max_temperature_C"),
                         F.col("_rows").alias("days_in_week"))


def weekly_max_overall(base: DataFrame) -> DataFrame:
    """Roll-up of the per-district weekly maxima to year, month and week.

    The weekly table has one row per district and week, so counting its non-NULL districts is
    an exact distinct count without a distinct aggregate. ``total_days`` counts district-days.
    """
    inside = _in_year_hottest_month(base)
    return (inside.groupBy("year", "month", "hottest_month_name", "week_of_year")
            .agg(round_half_up(F.max("_max")).alias("overall_weekly_max_temperature_C"),
                 F.count("district").alias("districts_count"),
                 F.sum("_rows").alias("total_days")))


def hot_week_distribution(weekly_by_district: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Per district: weeks above ``threshold`` (strictly) and the rest, as counts and percentages.

    Uses the rounded weekly maxima; partial weeks weigh as much as full ones.
    """
    w = F.col("weekly_max_temperature_C")
    named = weekly_by_district.filter(F.col("district").isNotNull())
    agg = named.groupBy("district").agg(
        F.count_if(w > threshold).alias("weeks_above"),
        F.count_if(w <= threshold).alias("weeks_below"),
        F.count(w).alias("total_weeks"),
        exact_mean(w).alias("_mean"), F.min(w).alias("min_temperature"),
        F.max(w).alias("max_temperature"))

    def pct(name: str) -> F.Column:
        return round_half_up(exact_mean_of(F.col(name) * 100, F.col("total_weeks")), 1)

    return agg.select(
        "district",
        F.col("weeks_above").alias("weeks_above_30"), F.col("weeks_below").alias("weeks_below_30"),
        pct("weeks_above").alias("percentage_above_30"), pct("weeks_below").alias("percentage_below_30"),
        round_half_up(F.col("_mean")).alias("avg_max_temperature_C"),
        "min_temperature", "max_temperature", "total_weeks")


def hottest_month_comparison(base: DataFrame) -> DataFrame:
    """Each district's own hottest month of a year beside that year's overall hottest month."""
    local = hottest_month_by_district(base).select("district", "year", F.col("month").alias("local_month"))
    overall = hottest_month_by_year(base).select("year", F.col("month").alias("overall_month"))
    joined = local.join(sized_broadcast(overall), "year", "left")
    return joined.select("district", "year", "local_month", "overall_month",
                         (F.col("local_month") == F.col("overall_month")).alias("same_month"))


def city_temperature_stats(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Per registered station: mean, lowest and highest daily maximum (2 decimals) and rows."""
    rows = join_known_stations(curated.filter(F.col("temperature_2m_max").isNotNull()), stations)
    t = F.col("temperature_2m_max")
    agg = rows.groupBy("location_id", "district").agg(
        exact_mean(t).alias("_mean"), F.min(t).alias("_min"), F.max(t).alias("_max"),
        F.count(F.lit(1)).alias("observation_count"))
    return agg.select(F.col("district").alias("city_name"), "location_id",
                      round_half_up(F.col("_mean")).alias("avg_max_temperature"),
                      round_half_up(F.col("_min")).alias("min_temperature"),
                      round_half_up(F.col("_max")).alias("max_temperature"),
                      "observation_count")


def top_cities_by_temperature(stats: DataFrame, k: int = 10) -> DataFrame:
    """The k stations with the highest rounded mean daily maximum; ties by station id."""
    order = [F.col("avg_max_temperature").desc(), F.col("location_id").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# Reference SQL (DuckDB) for per-station daily-maximum statistics.
CITY_TEMPERATURE_STATS_SQL = f"""
WITH c AS ({dsql.CURATED_SQL}), s AS ({dsql.STATIONS_SQL})
SELECT s.district AS city_name, c.location_id,
  {dsql.micro_mean_rounded(f"sum({dsql.micro('c.temperature_2m_max')})", 'count(*)')} AS avg_max_temperature,
  round(min(c.temperature_2m_max), 2) AS min_temperature, round(max(c.temperature_2m_max), 2) AS max_temperature,
  count(*) AS observation_count
FROM c JOIN s ON c.location_id = s.location_id
WHERE c.temperature_2m_max IS NOT NULL GROUP BY s.district, c.location_id
"""

# DuckDB: raw rows with a readable date and a finite daily maximum, with their district
# (NULL when the id does not read).
_WEEKLY_ROWS_SQL = f"""
SELECT CASE WHEN f.id_read IS NULL THEN NULL ELSE {dsql.DISTRICT_OF.format(id='f.id_read')} END AS district,
  CAST(year(f.obs_date) AS INTEGER) AS year, CAST(month(f.obs_date) AS INTEGER) AS month,
  CAST((dayofyear(f.obs_date) - 1) // 7 + 1 AS INTEGER) AS week_of_year, f.temperature_2m_max AS t
FROM ({dsql.FEED_READINGS_SQL}) f LEFT JOIN ({dsql.STATIONS_SQL}) s ON f.id_read = s.location_id
WHERE f.obs_date IS NOT NULL AND f.temperature_2m_max IS NOT NULL
  AND NOT isnan(f.temperature_2m_max) AND NOT isinf(f.temperature_2m_max)
"""

# Reference SQL (DuckDB) for the overall monthly mean daily maximum.
MONTHLY_MEAN_MAX_OVERALL_SQL = f"""
SELECT year, month, CAST(sum({dsql.micro('t')}) AS DOUBLE) / (1000000.0 * count(*)) AS avg_max_temp,
  count(*) AS record_count
FROM ({_WEEKLY_ROWS_SQL}) GROUP BY year, month
"""

_HOTTEST_BY_YEAR = f"""
SELECT year, month, sm, n FROM (
  SELECT year, month, sum({dsql.micro('t')}) AS sm, count(*) AS n,
    row_number() OVER (PARTITION BY year ORDER BY CAST(sum({dsql.micro('t')}) AS DOUBLE) / count(*) DESC,
                       month) AS rn
  FROM ({_WEEKLY_ROWS_SQL}) GROUP BY year, month) WHERE rn = 1
"""

# Reference SQL (DuckDB) for each year's hottest month.
HOTTEST_MONTH_BY_YEAR_SQL = f"""
SELECT year, month, {dsql.MONTH_NAMES_LIST}[month] AS hottest_month_name,
  {dsql.micro_mean_rounded('sm', 'n')} AS avg_max_temperature_C
FROM ({_HOTTEST_BY_YEAR})
"""

# Reference SQL (DuckDB) for weekly maxima over all districts in each year's hottest month.
WEEKLY_MAX_OVERALL_SQL = f"""
SELECT w.year, w.month, {dsql.MONTH_NAMES_LIST}[w.month] AS hottest_month_name, w.week_of_year,
  round(max(w.t), 2) AS overall_weekly_max_temperature_C, count(DISTINCT w.district) AS districts_count,
  count(*) AS total_days
FROM ({_WEEKLY_ROWS_SQL}) w JOIN ({_HOTTEST_BY_YEAR}) h ON w.year = h.year AND w.month = h.month
GROUP BY w.year, w.month, w.week_of_year
"""

# Reference SQL (DuckDB) for the per-district monthly mean daily maximum.
MONTHLY_MEAN_MAX_TEMP_SQL = f"""
SELECT district, year, month, CAST(sum({dsql.micro('t')}) AS DOUBLE) / (1000000.0 * count(*)) AS avg_max_temp,
  count(*) AS record_count
FROM ({_WEEKLY_ROWS_SQL}) WHERE district IS NOT NULL GROUP BY district, year, month
"""

# Reference SQL (DuckDB) for weekly maxima per district in each year's hottest month.
WEEKLY_MAX_BY_DISTRICT_SQL = f"""
SELECT w.district, w.year, w.month, {dsql.MONTH_NAMES_LIST}[w.month] AS hottest_month_name, w.week_of_year,
  round(max(w.t), 2) AS weekly_max_temperature_C, count(*) AS days_in_week
FROM ({_WEEKLY_ROWS_SQL}) w JOIN ({_HOTTEST_BY_YEAR}) h ON w.year = h.year AND w.month = h.month
GROUP BY w.district, w.year, w.month, w.week_of_year
"""

# Reference SQL (DuckDB) for weekly maxima inside each district's own hottest month.
WEEKLY_MAX_LOCAL_SQL = f"""
WITH w AS ({_WEEKLY_ROWS_SQL}),
m AS (SELECT district, year, month, sum({dsql.micro('t')}) AS sm, count(*) AS n FROM w
      WHERE district IS NOT NULL GROUP BY district, year, month),
h AS (SELECT district, year, month FROM (
        SELECT *, row_number() OVER (PARTITION BY district, year ORDER BY CAST(sm AS DOUBLE) / n DESC, month) AS rn
        FROM m) WHERE rn = 1)
SELECT w.district, w.year, w.month, {dsql.MONTH_NAMES_LIST}[w.month] AS month_name, w.week_of_year,
  max(w.t) AS weekly_max_temp, count(*) AS days_in_week
FROM w JOIN h ON w.district = h.district AND w.year = h.year AND w.month = h.month
GROUP BY w.district, w.year, w.month, w.week_of_year
"""

_MONTHLY_BY_DISTRICT = f"""
SELECT district, year, month, sum({dsql.micro('t')}) AS sm, count(*) AS n
FROM ({_WEEKLY_ROWS_SQL}) WHERE district IS NOT NULL GROUP BY district, year, month
"""

# Reference SQL (DuckDB) for each district's hottest month of each year.
HOTTEST_MONTH_BY_DISTRICT_SQL = f"""
SELECT district, year, month, {dsql.MONTH_NAMES_LIST}[month] AS month_name,
  CAST(sm AS DOUBLE) / (1000000.0 * n) AS avg_max_temp
FROM (SELECT *, row_number() OVER (PARTITION BY district, year ORDER BY sm * 1.0 / n DESC, month) AS rn
      FROM ({_MONTHLY_BY_DISTRICT})) WHERE rn = 1
"""

# Reference SQL (DuckDB) for all months tied at their district-year maximum: each month is
# compared with its group's top month by cross-multiplying integer sums and counts (exact).
MONTHS_AT_GROUP_MAX_SQL = f"""
WITH m AS ({_MONTHLY_BY_DISTRICT}),
g AS (SELECT district, year, arg_max({{'sm': sm, 'n': n}}, sm * 1.0 / n) AS top FROM m GROUP BY district, year)
SELECT a.district, a.year, a.month, CAST(a.sm AS DOUBLE) / (1000000.0 * a.n) AS avg_max_temp
FROM m a JOIN g ON a.district = g.district AND a.year = g.year
WHERE a.sm * g.top.n = g.top.sm * a.n
"""

# Reference SQL (DuckDB) for the hot-week distribution per district.
HOT_WEEK_DISTRIBUTION_SQL = f"""
WITH w AS (SELECT district, weekly_max_temperature_C AS t FROM ({WEEKLY_MAX_BY_DISTRICT_SQL})
           WHERE district IS NOT NULL)
SELECT district, count(*) FILTER (WHERE t > 30) AS weeks_above_30, count(*) FILTER (WHERE t <= 30) AS weeks_below_30,
  {dsql.round_ratio('CAST(count(*) FILTER (WHERE t > 30) AS HUGEINT) * 100', 'CAST(count(*) AS HUGEINT)', 1)}
    AS percentage_above_30,
  {dsql.round_ratio('CAST(count(*) FILTER (WHERE t <= 30) AS HUGEINT) * 100', 'CAST(count(*) AS HUGEINT)', 1)}
    AS percentage_below_30,
  {dsql.micro_mean_rounded(f"sum({dsql.micro('t')})", 'count(*)')} AS avg_max_temperature_C,
  min(t) AS min_temperature, max(t) AS max_temperature, count(*) AS total_weeks
FROM w GROUP BY district
"""

# Reference SQL (DuckDB) comparing each district's hottest month with the year's.
HOTTEST_MONTH_COMPARISON_SQL = f"""
SELECT d.district, d.year, d.month AS local_month, y.month AS overall_month, d.month = y.month AS same_month
FROM ({HOTTEST_MONTH_BY_DISTRICT_SQL}) d LEFT JOIN ({_HOTTEST_BY_YEAR}) y ON d.year = y.year
"""

# Reference SQL (DuckDB) for the ten hottest registered stations.
TOP_CITIES_BY_TEMPERATURE_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY avg_max_temperature DESC, location_id) AS INTEGER) AS rank
FROM ({CITY_TEMPERATURE_STATS_SQL}) ORDER BY avg_max_temperature DESC, location_id LIMIT 10
"""

# Reference SQL (DuckDB) for the weekly report read back from CSV (district and value pairs).
WEEKLY_REPORT_READER_SQL = f"""
SELECT district, weekly_max_temperature_C FROM ({WEEKLY_MAX_BY_DISTRICT_SQL})
"""
