"""The nightly run: parse the feed once, then publish every standard report from it.

Parsing ids and dates is the costly part of every report (three regular
expressions per date). The nightly run writes a staged feed, the raw records
with their ``_id`` and ``_date`` readings, once; every report then reads the
staged Parquet table, prunes it to the few columns it needs and reuses the
readings instead of parsing again. Each output goes to its own new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monsoon.operators import climate, precipitation, radiation, temperature
from monsoon.plans import publish, reports
from monsoon.sinks.text import WRITE_MODE
from monsoon.sources.observations import with_readings
from monsoon.sources.registry import clean_locations


def stage_feed(raw: DataFrame, path: str) -> None:
    """Writes the raw records with their id and date readings (``_id``, ``_date``) as Parquet."""
    with_readings(raw).drop("_reason").write.mode(WRITE_MODE).parquet(path)


def nightly_reports(spark: SparkSession, raw: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Stages the feed and publishes the standard reports under ``out``.

    Returns one row per written output: its name, folder and row count.
    """
    stage_feed(raw, f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    stations = clean_locations(registry).checkpoint(eager=True)
    written: list[tuple[str, str, int]] = []

    counts = publish.load_feed(staged, f"{out}/load")
    written += [("curated", publish.curated_path(f"{out}/load"), counts.kept),
                ("quarantine", publish.quarantine_path(f"{out}/load"), counts.rejected)]
    curated = publish.read_curated(spark, f"{out}/load")

    counters = {c: v for _, c, v in reports.publish_district_monthly(staged, stations, f"{out}/district_monthly")
                .values}
    written.append(("district_monthly", f"{out}/district_monthly", counters["DistrictMonthlyRecords"]))

    period = precipitation.precipitation_by_period(staged).checkpoint(eager=True)
    reports.write_period_report(period, f"{out}/highest_precipitation")
    periods = period.count()
    # Only a report with periods ends in a line that names the highest one.
    written.append(("highest_precipitation", f"{out}/highest_precipitation", periods + (periods > 0)))

    csv_reports = [
        ("seasonal_evapotranspiration", climate.seasonal_evapotranspiration(staged, stations),
         ["district", "season"], False, False),
        ("top_temperate_cities", temperature.top_cities_by_temperature(
            temperature.city_temperature_stats(curated, stations)), ["rank"], False, False),
        ("radiation_share", radiation.radiation_share_report(curated, stations),
         ["district", "year", "month"], True, True),
    ]
    for name, df, order, header, single in csv_reports:
        path = f"{out}/{name}"
        written.append((name, path, publish.publish_csv(df, path, order, header, single).count()))

    weekly = reports.weekly_temperature_reports(staged, stations, f"{out}/weekly_max_temp")
    written += [(r.report, r.path, r.rows) for r in weekly.collect()]
    return spark.createDataFrame(written, "report STRING, path STRING, rows BIGINT")
