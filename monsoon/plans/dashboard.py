"""The dashboard document: the published reports nested into one row.

Each section is aggregated into a single value (a map keyed by district or year,
or a ranked list) and the sections are combined as scalar subqueries, so the
document is built without joins. The sections are keyed by district or year, so
the document grows with the number of districts and years, not with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.operators import extremes, precipitation, temperature


def _map_of(df: DataFrame, key: str, value: F.Column) -> F.Column:
    section = df.agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(key), value)))))
    return section.scalar()


def dashboard_document(spark: SparkSession, report: DataFrame, period: DataFrame,
                       weekly_by_district: DataFrame) -> DataFrame:
    """One row with the six dashboard sections, built from the district-month report, the
    year-month totals and the per-district weekly maxima."""
    wettest = precipitation.wettest_month_by_district(report)
    top = precipitation.top_districts_by_precipitation(report)
    hot = temperature.hot_week_distribution(weekly_by_district)
    series = precipitation.district_month_series(report)
    threshold = extremes.extreme_threshold(report)
    by_district = extremes.extreme_events_by_district(report, threshold)
    by_year = extremes.extreme_events_by_year(period, threshold)
    top_list = top.agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "district", "total"))),
                                   lambda e: F.struct(e["district"].alias("district"),
                                                      e["total"].alias("total")))).scalar()
    hot_fields = [c for c in hot.columns if c != "district"]
    return spark.range(1).select(
        _map_of(wettest, "district", F.struct(F.col("month_name").alias("month"), F.col("month").alias("month_num"),
                                              F.col("quarter_label").alias("season"), "precipitation"))
        .alias("most_precipitous"),
        top_list.alias("top_5_districts"),
        _map_of(hot, "district", F.struct(*hot_fields)).alias("temp_analysis"),
        _map_of(series, "district", F.col("series")).alias("monthly_precip_temp"),
        _map_of(by_district, "district", F.col("extreme_months")).alias("extreme_events"),
        _map_of(by_year, "year", F.col("extreme_months")).alias("extreme_events_by_year"),
    )
