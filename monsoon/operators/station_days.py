"""Station days: one current record per station and day, and the reports built on them.

The feed delivers a day again when it is late, corrected or loaded twice. Merging those deliveries leaves at most
one row per station and calendar day, so the windows below run over one station's days and stay small even where
a station sends a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.functions.exact import EXACT_ELEMENT, exact_mean, exact_sum, round_half_up
from monsoon.operators.joins import attach_district, join_known_stations
from monsoon.sources.tables import MEASURES

HOT_ABOVE = 30.0
TREND_MEASURES = ["temperature_2m_mean", "precipitation_hours", "et0_fao_evapotranspiration"]
DAYS_PER_DECADE = 3652.5
# A comfortable day stays between these temperatures (°C) from its lowest to its highest reading.
COMFORTABLE = (10.0, 28.0)


def station_day_record(curated: DataFrame) -> DataFrame:
    """The last delivered non-null value of every column per station and day.

    Later means a greater load time, then file, then line. ``deliveries`` counts distinct lines. They are counted apart
    from the values, so the wide rows are shuffled once, and both parts combine rows before they are shuffled.
    """
    columns = ["weather_code", *MEASURES, "sunrise", "sunset"]
    days = ["location_id", "obs_date"]

    def delivered(name: str):
        delivery = F.struct("loaded_at", "src_file", "src_line", F.col(name).alias("value"))
        return F.max(F.when(F.col(name).isNotNull(), delivery)).alias(name)

    merged = curated.groupBy(*days).agg(*map(delivered, columns), F.max("loaded_at").alias("last_loaded_at"))
    lines = curated.select(*days, "src_file", "src_line").distinct().groupBy(*days).agg(F.count("*").alias("deliveries"))
    return merged.join(lines, days).select(*days, *(F.col(f"{c}.value").alias(c) for c in columns), "deliveries", "last_loaded_at")


def daily_water_deficit(days: DataFrame) -> DataFrame:
    """Running excess of evapotranspiration over precipitation (mm), never below 0, anew each April and September.

    The deficit is the running balance less its lowest value so far, with 0 as the start.
    """
    year, month = F.year("obs_date"), F.month("obs_date")
    season = F.when(month >= 9, year * 2 + 1).when(month >= 4, year * 2).otherwise(year * 2 - 1)
    rain, et0 = F.col("precipitation_sum"), F.col("et0_fao_evapotranspiration")
    so_far = Window.partitionBy("location_id", "_season").orderBy("obs_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    balance = (days.filter(rain.isNotNull() & et0.isNotNull()).withColumn("_season", season)
               .withColumn("_balance", F.sum(et0.cast(EXACT_ELEMENT) - rain.cast(EXACT_ELEMENT)).over(so_far))
               .withColumn("_lowest", F.least(F.min("_balance").over(so_far), F.lit(0))))
    return balance.select("location_id", "obs_date", rain.alias("precipitation_mm"), et0.alias("et0_mm"),
                          round_half_up(F.col("_balance") - F.col("_lowest")).alias("deficit_mm"))


def weather_spells(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Unbroken runs of hot (maximum above 30 °C) and of dry (no precipitation hours) days per station."""
    kinds = F.array_compact(F.array(F.when(F.col("temperature_2m_max") > HOT_ABOVE, "hot"),
                                    F.when(F.col("precipitation_hours") == 0, "dry")))
    marked = days.select("location_id", "obs_date", "temperature_2m_max", F.explode(kinds).alias("kind"))
    # Consecutive dates less their running number give the same date.
    number = F.row_number().over(Window.partitionBy("location_id", "kind").orderBy("obs_date"))
    spells = (marked.withColumn("_run", F.date_sub("obs_date", number)).groupBy("location_id", "kind", "_run")
              .agg(F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
                   F.count(F.lit(1)).cast("int").alias("days"), F.max("temperature_2m_max").alias("max_temperature")))
    return attach_district(spells, stations).select(
        "location_id", "district", "kind", "start_date", "end_date", "days", "max_temperature")


def district_climate_trends(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Least-squares trend per decade of each district's anomalies, seasons removed.

    An anomaly is a value less its station's mean for that calendar month. Anomalies add up to 0 within each station
    and month, so sums per station and month are enough and no day is joined back to its mean.
    """
    day = F.datediff("obs_date", F.lit("2018-07-01").cast("date"))
    values = days.select("location_id", "obs_date", F.month("obs_date").alias("_month"), day.alias("_x"),
                         F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v"))
                                             for m in TREND_MEASURES])).alias("_m"))
    x, v = F.col("_x").cast("bigint"), F.col("_m.v")
    sums = (values.filter(v.isNotNull()).groupBy("location_id", "_month", F.col("_m.measure").alias("measure"))
            .agg(F.count(v).alias("_n"), F.sum(x).alias("_sx"), F.sum(x * x).alias("_sxx"),
                 exact_sum(v).cast("double").alias("_sv"), exact_sum(x * v).cast("double").alias("_sxv"),
                 F.min("obs_date").alias("_first"), F.max("obs_date").alias("_last")))
    with_anomaly = F.sum(F.col("_sxv") - F.col("_sv") * F.col("_sx") / F.col("_n"))
    days_sum = F.sum("_sx").cast("decimal(19,0)")  # its square can exceed a long
    spread = F.sum("_sxx") - (days_sum * days_sum).cast("double") / F.sum("_n")
    slope = F.when(F.min("_first") < F.max("_last"), with_anomaly / spread)
    return attach_district(sums, stations).groupBy("district", "measure").agg(
        F.sum("_n").alias("station_days"), F.min("_first").alias("first_date"), F.max("_last").alias("last_date"),
        round_half_up(slope * DAYS_PER_DECADE, 6).alias("trend_per_decade"))


def temperate_cities(days: DataFrame, stations: DataFrame, comfortable: tuple[float, float] = COMFORTABLE) -> DataFrame:
    """Registered stations ranked by the share of comfortable days, each calendar month weighing the same.

    Ties go to the smaller difference between the warmest and the coldest month, then to the smaller id. Stations
    without readings for all twelve months keep their figures but get no rank, since a missing winter would flatter them.
    """
    lowest, highest = F.col("temperature_2m_min"), F.col("temperature_2m_max")
    known = join_known_stations(days.filter(lowest.isNotNull() & highest.isNotNull()), stations)
    pleasant = (lowest >= comfortable[0]) & (highest <= comfortable[1])
    months = known.groupBy("location_id", "district", F.month("obs_date").alias("_month")).agg(
        (F.count_if(pleasant) * 100 / F.count(F.lit(1))).alias("_share"),
        exact_mean(F.col("temperature_2m_mean")).alias("_mean"))
    cities = months.groupBy("location_id", "district").agg(
        F.count(F.lit(1)).cast("int").alias("months_covered"),
        round_half_up(F.avg("_share")).alias("comfortable_days_pct"),
        round_half_up(F.max("_mean") - F.min("_mean")).alias("yearly_range_C"))
    # One row per station is left, so ranking them in one window is small.
    whole_year = F.col("months_covered") == 12
    place = F.row_number().over(Window.partitionBy(whole_year).orderBy(
        F.desc("comfortable_days_pct"), F.asc_nulls_last("yearly_range_C"), "location_id"))
    return cities.withColumn("rank", F.when(whole_year, place))
