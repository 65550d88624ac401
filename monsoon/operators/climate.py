"""Combined monthly climate summaries and the seasonal evapotranspiration report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon import duckdb_sql as dsql
from monsoon.functions.calendar import season
from monsoon.functions.exact import exact_mean, exact_mean_of, exact_ratio, exact_sum
from monsoon.functions.parsing import finite, read_date_strict
from monsoon.operators.joins import attach_district, join_known_stations
from monsoon.operators.radiation import RADIATION_THRESHOLD
from monsoon.sources.observations import station_id


def district_month_climate(curated: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per district, year and month: precipitation, temperature, radiation and ET0.

    Each measure uses only its non-NULL rows; a sum or mean over no rows is NULL.
    """
    rows = attach_district(curated, stations)
    r = F.col("shortwave_radiation_sum")
    agg = rows.groupBy("district", "year", "month").agg(
        exact_sum(F.col("precipitation_hours")).alias("_ph"),
        exact_sum(F.col("precipitation_sum")).alias("_pmm"),
        exact_mean(F.col("temperature_2m_mean")).alias("_tmean"),
        exact_mean(F.col("temperature_2m_max")).alias("_tmax"),
        exact_sum(r).alias("_rad"),
        exact_sum(F.when(r > RADIATION_THRESHOLD, r).when(r.isNotNull(), F.lit(0.0))).alias("_above"),
        exact_mean(F.col("et0_fao_evapotranspiration")).alias("_et0"),
        F.count(F.lit(1)).alias("row_count"))
    share = F.when(F.col("_rad").isNotNull(),
                   F.coalesce(exact_ratio(F.col("_above") * 100, F.col("_rad")), F.lit(0)))
    return agg.select(
        "district", "year", "month",
        F.col("_ph").cast("double").alias("precipitation_hours"),
        F.col("_pmm").cast("double").alias("precipitation_mm"),
        F.col("_tmean").cast("double").alias("mean_temperature"),
        F.col("_tmax").cast("double").alias("mean_max_temperature"),
        F.col("_rad").cast("double").alias("radiation_total"),
        share.cast("double").alias("radiation_share_pct"),
        F.col("_et0").cast("double").alias("mean_et0"),
        "row_count")


def seasonal_evapotranspiration(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean daily ET0 per registered district in 'Sep-Mar' and 'Apr-Aug', years pooled.

    Dates are read strictly as M/d/yyyy; rows with other dates, unregistered stations or no
    finite ET0 are dropped. The mean is unrounded.
    """
    rows = (raw.filter(finite("et0_fao_evapotranspiration") & (F.col("date") != ""))
            .withColumn("_id", station_id(raw))
            .withColumn("_season", season(F.month(read_date_strict("date"))))
            .filter(F.col("_season").isNotNull()))
    known = join_known_stations(rows, stations, id_column="_id")
    et = F.col("et0_fao_evapotranspiration")
    agg = known.groupBy("district", F.col("_season").alias("season")).agg(
        exact_sum(et).alias("_s"), F.count(F.lit(1)).alias("record_count"))
    return agg.select("district", "season",
                      exact_mean_of(F.col("_s"), F.col("record_count")).cast("double")
                      .alias("avg_evapotranspiration"),
                      "record_count")


# Reference SQL (DuckDB) for the seasonal evapotranspiration report.
SEASONAL_EVAPOTRANSPIRATION_SQL = f"""
WITH s AS ({dsql.STATIONS_SQL}),
r AS (SELECT TRY_CAST(trim(o.location_id, {dsql.WS}) AS INTEGER) AS id, o.et0_fao_evapotranspiration AS et,
        month(try_strptime(o.date, '%m/%d/%Y')) AS m
      FROM weather_obs o
      WHERE o.et0_fao_evapotranspiration IS NOT NULL AND NOT isnan(o.et0_fao_evapotranspiration)
        AND o.date <> '' AND regexp_full_match(o.date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND regexp_full_match(trim(o.location_id, {dsql.WS}), '[+-]?[0-9]+')),
j AS (SELECT s.district, CASE WHEN r.m IN (9, 10, 11, 12, 1, 2, 3) THEN 'Sep-Mar'
                              WHEN r.m IN (4, 5, 6, 7, 8) THEN 'Apr-Aug' END AS season, r.et
      FROM r JOIN s ON r.id = s.location_id)
SELECT district, season, CAST(sum({dsql.micro('et')}) AS DOUBLE) / (1000000.0 * count(*)) AS avg_evapotranspiration,
  count(*) AS record_count
FROM j WHERE season IS NOT NULL GROUP BY district, season
"""

# Reference SQL (DuckDB) for the monthly climate summary per district.
DISTRICT_MONTH_CLIMATE_SQL = f"""
WITH c AS ({dsql.CURATED_SQL}), s AS ({dsql.STATIONS_SQL}),
g AS (SELECT {dsql.DISTRICT_OF.format(id='c.location_id')} AS district, c.year, c.month,
        sum({dsql.micro('c.precipitation_hours')}) AS ph, sum({dsql.micro('c.precipitation_sum')}) AS pmm,
        sum({dsql.micro('c.temperature_2m_mean')}) AS tm, count(c.temperature_2m_mean) AS ntm,
        sum({dsql.micro('c.temperature_2m_max')}) AS tx, count(c.temperature_2m_max) AS ntx,
        sum({dsql.micro('c.shortwave_radiation_sum')}) AS rad,
        sum(CASE WHEN c.shortwave_radiation_sum > 15.0 THEN {dsql.micro('c.shortwave_radiation_sum')}
                 WHEN c.shortwave_radiation_sum IS NOT NULL THEN 0 END) AS above,
        sum({dsql.micro('c.et0_fao_evapotranspiration')}) AS et, count(c.et0_fao_evapotranspiration) AS net,
        count(*) AS n
      FROM c LEFT JOIN s ON c.location_id = s.location_id GROUP BY 1, 2, 3)
SELECT district, year, month, CAST(ph AS DOUBLE) / 1000000 AS precipitation_hours,
  CAST(pmm AS DOUBLE) / 1000000 AS precipitation_mm,
  CASE WHEN ntm > 0 THEN CAST(tm AS DOUBLE) / (1000000.0 * ntm) END AS mean_temperature,
  CASE WHEN ntx > 0 THEN CAST(tx AS DOUBLE) / (1000000.0 * ntx) END AS mean_max_temperature,
  CAST(rad AS DOUBLE) / 1000000 AS radiation_total,
  CASE WHEN rad IS NULL THEN NULL WHEN rad > 0 THEN 100.0 * CAST(above AS DOUBLE) / CAST(rad AS DOUBLE) ELSE 0.0 END
    AS radiation_share_pct,
  CASE WHEN net > 0 THEN CAST(et AS DOUBLE) / (1000000.0 * net) END AS mean_et0, n AS row_count
FROM g
"""
