"""Shortwave radiation share: how much of a month's energy fell on bright days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon import duckdb_sql as dsql
from monsoon.functions.calendar import month_name
from monsoon.functions.exact import exact_ratio, exact_sum, round_half_up
from monsoon.operators.joins import attach_district

# Daily radiation (MJ/m²) a day must exceed, strictly, to count as bright.
RADIATION_THRESHOLD = 15.0


def radiation_share_exact(curated: DataFrame, stations: DataFrame,
                          threshold: float = RADIATION_THRESHOLD) -> DataFrame:
    """Per district, year and month: exact ``_total``, ``_above``, ``_pct`` and ``record_count``.

    The share is of energy, not of days: a day above the threshold counts in full, a day at
    exactly the threshold does not; the share is 0 unless the total is positive.
    """
    r = F.col("shortwave_radiation_sum")
    rows = attach_district(curated.filter(r.isNotNull()), stations)
    agg = rows.groupBy("district", "year", "month").agg(
        exact_sum(r).alias("_total"),
        exact_sum(F.when(r > threshold, r).otherwise(F.lit(0.0))).alias("_above"),
        F.count(F.lit(1)).alias("record_count"))
    pct = F.coalesce(exact_ratio(F.col("_above") * 100, F.col("_total")), F.lit(0))
    return agg.withColumn("_pct", pct)


def radiation_share(curated: DataFrame, stations: DataFrame,
                    threshold: float = RADIATION_THRESHOLD) -> DataFrame:
    """Unrounded monthly radiation totals and bright-day share per district."""
    e = radiation_share_exact(curated, stations, threshold)
    return e.select("district", "year", "month",
                    F.col("_total").cast("double").alias("total_radiation"),
                    F.col("_above").cast("double").alias("radiation_above_threshold"),
                    F.col("_pct").cast("double").alias("percentage_above_threshold"),
                    "record_count")


def radiation_share_report(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """The radiation share as a published report: month names, unit-bearing names, 2 decimals."""
    e = radiation_share_exact(curated, stations, RADIATION_THRESHOLD)
    return e.select("district", "year", "month", month_name(F.col("month")).alias("month_name"),
                    round_half_up(F.col("_total")).alias("total_radiation_MJ_m2"),
                    round_half_up(F.col("_above")).alias("radiation_above_15MJ_m2"),
                    round_half_up(F.col("_pct")).alias("percentage_above_15MJ"),
                    F.col("record_count").alias("days_in_month"))


# Reference SQL (DuckDB) for the unrounded monthly radiation share.
RADIATION_SHARE_SQL = f"""
WITH c AS ({dsql.CURATED_SQL}), s AS ({dsql.STATIONS_SQL}),
g AS (SELECT {dsql.DISTRICT_OF.format(id='c.location_id')} AS district, c.year, c.month,
        sum({dsql.micro('c.shortwave_radiation_sum')}) AS tot,
        sum(CASE WHEN c.shortwave_radiation_sum > 15.0 THEN {dsql.micro('c.shortwave_radiation_sum')} ELSE 0 END)
          AS above, count(*) AS n
      FROM c LEFT JOIN s ON c.location_id = s.location_id
      WHERE c.shortwave_radiation_sum IS NOT NULL GROUP BY 1, 2, 3)
SELECT district, year, month, CAST(tot AS DOUBLE) / 1000000 AS total_radiation,
  CAST(above AS DOUBLE) / 1000000 AS radiation_above_threshold,
  CASE WHEN tot > 0 THEN 100.0 * CAST(above AS DOUBLE) / CAST(tot AS DOUBLE) ELSE 0.0 END
    AS percentage_above_threshold, n AS record_count
FROM g
"""

# Reference SQL (DuckDB) for the published radiation report (two decimals, half up).
RADIATION_SHARE_REPORT_SQL = f"""
WITH c AS ({dsql.CURATED_SQL}), s AS ({dsql.STATIONS_SQL}),
g AS (SELECT {dsql.DISTRICT_OF.format(id='c.location_id')} AS district, c.year, c.month,
        sum({dsql.micro('c.shortwave_radiation_sum')}) AS tot,
        sum(CASE WHEN c.shortwave_radiation_sum > 15.0 THEN {dsql.micro('c.shortwave_radiation_sum')} ELSE 0 END)
          AS above, count(*) AS n
      FROM c LEFT JOIN s ON c.location_id = s.location_id
      WHERE c.shortwave_radiation_sum IS NOT NULL GROUP BY 1, 2, 3)
SELECT district, year, month, {dsql.MONTH_NAMES_LIST}[month] AS month_name,
  {dsql.round_ratio('tot', '1000000')} AS total_radiation_MJ_m2,
  {dsql.round_ratio('above', '1000000')} AS radiation_above_15MJ_m2,
  CASE WHEN tot > 0 THEN {dsql.round_ratio('above * 100', 'tot')} ELSE 0.0 END AS percentage_above_15MJ,
  n AS days_in_month
FROM g
"""
