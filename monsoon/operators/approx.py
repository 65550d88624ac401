"""Approximate reports for very large inputs, built on mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the quantile sketch of
``percentile_approx`` combine map-side like any partial aggregate, so a skewed
group never has to gather its rows to be counted or ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.functions.exact import round_half_up
from monsoon.operators.joins import attach_district, sized_broadcast
from monsoon.sources.observations import rows_with_readable_date
from monsoon.functions.parsing import finite

# Relative standard error of the distinct-district estimate.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_districts_per_week(raw: DataFrame, stations: DataFrame, hottest: DataFrame) -> DataFrame:
    """Weekly maxima over all districts in each year's hottest month, distinct districts estimated.

    ``hottest`` holds each year's hottest month (year, month). The weekly figures come from the raw
    rows of those months, with districts counted by a HyperLogLog sketch instead of a grouping.
    """
    rows = rows_with_readable_date(raw).filter(finite("temperature_2m_max"))
    inside = rows.join(sized_broadcast(hottest.select("year", "month")), ["year", "month"], "left_semi")
    named = attach_district(inside, stations, id_column="_id")
    return named.groupBy("year", "month", "week_of_year").agg(
        round_half_up(F.max("temperature_2m_max")).alias("overall_weekly_max_temperature_C"),
        F.approx_count_distinct("district", DISTINCT_RSD).alias("districts_count_approx"),
        F.count(F.lit(1)).alias("total_days"))


def approx_temperature_quantiles(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """Per district: estimated quartiles of the daily maximum and the exact row count."""
    rows = attach_district(curated.filter(F.col("temperature_2m_max").isNotNull()), stations)
    q = F.percentile_approx("temperature_2m_max", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = rows.groupBy("district").agg(q.alias("_q"), F.count(F.lit(1)).alias("rows"))
    return agg.select("district", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"), "rows")
