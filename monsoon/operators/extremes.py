"""Extreme precipitation: the upper-quartile threshold and months above it.

The threshold is the district-month total at zero-based position
floor(0.75 × n) of the ascending totals, one rank above the usual discrete 75th
percentile when 4 divides n. It is then applied both to district-months and to
all-station year-months, two different grains: one fixed level for both series. Year-month
totals sum every station, so they exceed it far more often than district-months do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.operators.precipitation import DISTRICT_MONTHLY_REPORT_SQL, PRECIPITATION_BY_PERIOD_SQL

# Position of the threshold among ascending district-month totals, as a fraction of their count.
THRESHOLD_FRACTION = 0.75


def extreme_threshold(report: DataFrame) -> DataFrame:
    """One row: ``threshold`` (0 when there are no totals) and ``district_months`` (n).

    ``percentile_disc(1 - p)`` over descending totals picks ascending position floor(p·n).
    Its input is the district-month report, at most twelve rows per district.
    """
    totals = report.select(F.col("total_precipitation").alias("t"))
    q = 1.0 - THRESHOLD_FRACTION
    return totals.agg(
        F.coalesce(F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY t DESC)"), F.lit(0.0))
        .cast("double").alias("threshold"),
        F.count(F.lit(1)).alias("district_months"))


def extreme_events_by_district(report: DataFrame, threshold: DataFrame) -> DataFrame:
    """Per district, its months with a total strictly above the threshold (zeros kept)."""
    t = threshold.select("threshold").scalar()
    return (report.groupBy("district")
            .agg(F.count_if(F.col("total_precipitation") > t).alias("extreme_months")))


def extreme_events_by_year(period: DataFrame, threshold: DataFrame) -> DataFrame:
    """Per year, its all-station monthly totals strictly above the district-month threshold."""
    t = threshold.select("threshold").scalar()
    return (period.groupBy("year")
            .agg(F.count_if(F.col("total_precipitation") > t).alias("extreme_months")))


def approx_extreme_threshold(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The 0.75 quantile of district-month totals from a mergeable sketch, with the exact n.

    The estimate is an input total whose rank is within n / accuracy of 0.75 × n; 0 when empty.
    """
    t = F.col("total_precipitation")
    return report.agg(
        F.coalesce(F.percentile_approx(t, THRESHOLD_FRACTION, accuracy), F.lit(0.0))
        .cast("double").alias("threshold_approx"),
        F.count(F.lit(1)).alias("district_months"))


# Reference SQL (DuckDB) for the extreme threshold over the district-month report.
EXTREME_THRESHOLD_SQL = f"""
WITH r AS (SELECT total_precipitation AS t, row_number() OVER (ORDER BY total_precipitation) - 1 AS pos,
                  count(*) OVER () AS n FROM ({DISTRICT_MONTHLY_REPORT_SQL}))
SELECT coalesce((SELECT max(t) FROM r WHERE pos = floor(0.75 * n)), 0.0) AS threshold,
  (SELECT count(*) FROM r) AS district_months
"""

# Reference SQL (DuckDB) for extreme months per district and per year.
EXTREME_EVENTS_BY_DISTRICT_SQL = f"""
SELECT district, count(*) FILTER (WHERE total_precipitation > (SELECT threshold FROM ({EXTREME_THRESHOLD_SQL})))
  AS extreme_months
FROM ({DISTRICT_MONTHLY_REPORT_SQL}) GROUP BY district
"""

EXTREME_EVENTS_BY_YEAR_SQL = f"""
SELECT year, count(*) FILTER (WHERE total_precipitation > (SELECT threshold FROM ({EXTREME_THRESHOLD_SQL})))
  AS extreme_months
FROM ({PRECIPITATION_BY_PERIOD_SQL}) GROUP BY year
"""
