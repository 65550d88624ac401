"""Publishing jobs for the precipitation and temperature reports.

Counters are collected with ``DataFrame.observe`` on the very plans that are
written, so they cost no extra pass. Reports reuse one another as DataFrames;
the weekly job persists its shared weekly table while it writes three folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.calendar import month_name
from monsoon.functions.exact import exact_sum, round_half_up
from monsoon.operators import precipitation, temperature
from monsoon.sinks.text import CSV_DIALECT, WRITE_MODE, keyed_json_lines, write_csv_report, write_text_lines
from monsoon.sources.lines import scan_positional_lines
from monsoon.sources.observations import curate_observations
from monsoon.sources.reports import read_csv_report, read_keyed_json

REPORT_JSON_SCHEMA = ("district STRING, month INT, month_name STRING, total_precipitation DOUBLE, "
                      "mean_temperature DOUBLE, record_count BIGINT, summary STRING")
PERIOD_JSON_SCHEMA = "month_name STRING, total_precipitation DOUBLE, record_count BIGINT"
WEEKLY_CSV_SCHEMA = ("district STRING, year INT, month INT, hottest_month_name STRING, "
                     "week_of_year INT, weekly_max_temperature_C STRING, days_in_week BIGINT")


def district_key() -> F.Column:
    """The text key '<district>|<month>'."""
    return F.concat(F.col("district"), F.lit("|"), F.col("month").cast("string"))


def write_district_report(report: DataFrame, path: str, observation: Observation | None = None) -> None:
    """Writes the district-month report as key-tab-JSON lines in text-key order."""
    lines = keyed_json_lines(report, district_key(), precipitation.REPORT_COLUMNS,
                             {"total_precipitation": 2, "mean_temperature": 2})
    write_text_lines(lines, path, observation=observation)


def read_district_report(spark: SparkSession, path: str) -> DataFrame:
    """Reads key-tab-JSON district-month lines back into typed report rows."""
    return read_keyed_json(spark, path, REPORT_JSON_SCHEMA).drop("_key")


@dataclass
class Counters:
    """Job counters as (job, counter, value) triples."""
    values: list[tuple[str, str, int]]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.values, "job STRING, counter STRING, value BIGINT")


def publish_district_monthly(raw: DataFrame, stations: DataFrame, path: str) -> Counters:
    """Writes the district-month report from the raw feed and counts malformed and written rows.

    A raw record is malformed for this report when its id or date does not read or its mean
    temperature or precipitation hours is missing.
    """
    seen = Observation("district_monthly_input")
    curated = curate_observations(raw.observe(seen, F.count(F.lit(1)).alias("rows")))
    written = Observation("district_monthly_output")
    usable = Observation("district_monthly_usable")
    used = precipitation.monthly_rows(curated, stations).observe(usable, F.count(F.lit(1)).alias("rows"))
    report = precipitation.district_monthly_report_of_rows(used)
    write_district_report(report, path, observation=written)
    malformed = seen.get["rows"] - usable.get["rows"]
    return Counters([("district_monthly", "MalformedRecords", malformed),
                     ("district_monthly", "DistrictMonthlyRecords", written.get["rows"])])


def period_lines(period: DataFrame, legacy: bool = False) -> DataFrame:
    """Key-tab-JSON lines of the year-month report, then the HIGHEST line, with ``_order``.

    The legacy form writes totals unquoted as '<total> hours', which is not valid JSON.
    """
    key = F.concat(F.col("year").cast("string"), F.lit("|"), F.col("month").cast("string"))
    lines = keyed_json_lines(period, key, ["month_name", "total_precipitation", "record_count"],
                             {"total_precipitation": 2})
    best = precipitation.wettest_period(period)
    highest = keyed_json_lines(best, F.lit("HIGHEST"),
                               ["year", "month", "month_name", "total_precipitation", "summary"],
                               {"total_precipitation": 2})
    both = (lines.withColumn("_order", F.lit(0))
            .unionByName(highest.withColumn("_order", F.lit(1))))
    if legacy:
        both = both.withColumn("value", F.regexp_replace(
            "value", r'("total_precipitation":)(-?[0-9]+\.[0-9]+)', "$1$2 hours"))
    return both


def write_period_report(period: DataFrame, path: str, legacy: bool = False) -> None:
    """Writes the year-month report in text-key order with the HIGHEST line last."""
    period_lines(period, legacy).orderBy("_order", "_key").select("value").write.mode(WRITE_MODE).text(path)


def read_period_report(spark: SparkSession, path: str) -> DataFrame:
    """Reads either text form of the year-month report into (year, month, month_name, precipitation).

    Skips the HIGHEST line and lines with no tab or unreadable JSON, strips ' hours' after the
    total, takes year and month from the key; a missing total reads as 0.
    """
    text = spark.read.text(path)
    parts = text.select(F.split("value", "\t", 2).alias("_p")).filter(F.size("_p") == 2)
    keyed = parts.select(F.get("_p", 0).alias("_key"),
                         F.regexp_replace(F.get("_p", 1), r"([0-9.]+)\s+hours", "$1").alias("_raw"))
    keyed = keyed.filter((F.col("_key") != "HIGHEST") & F.col("_key").rlike(r"^[0-9]+\|[0-9]+$")
                         & F.get_json_object("_raw", "$").isNotNull())
    parsed = keyed.select("_key", F.from_json("_raw", PERIOD_JSON_SCHEMA).alias("_j"))
    k = F.split("_key", r"\|")
    return parsed.select(F.get(k, 0).cast("int").alias("year"), F.get(k, 1).cast("int").alias("month"),
                         F.col("_j.month_name").alias("month_name"),
                         F.coalesce(F.col("_j.total_precipitation"), F.lit(0.0)).alias("precipitation"),
                         F.col("_j.record_count").alias("record_count"))


def line_district_report(scanned: DataFrame, stations: DataFrame) -> DataFrame:
    """The district-month report over positionally scanned lines (``valid_monthly`` lines)."""
    valid = (scanned.filter("valid_monthly").withColumn("year", F.year("obs_date"))
             .withColumn("month", F.month("obs_date")))
    return precipitation.district_monthly_report(valid, stations)


def line_period_report(scanned: DataFrame) -> DataFrame:
    """The year-month precipitation totals over positionally scanned lines (``valid_period`` lines)."""
    period = (scanned.filter("valid_period")
              .groupBy(F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
              .agg(exact_sum(F.col("precipitation_hours")).alias("_t"), F.count(F.lit(1)).alias("record_count")))
    return period.select("year", "month", month_name(F.col("month")).alias("month_name"),
                         round_half_up(F.col("_t")).alias("total_precipitation"), "record_count")


def line_report_counters(lines: DataFrame, stations: DataFrame, monthly_path: str,
                         period_path: str) -> Counters:
    """Writes the two line-based reports and returns their counters.

    Malformed lines are counted on the scan feeding each report; the district-month records
    are counted on the report as it is written.
    """
    scanned = scan_positional_lines(lines)
    monthly_in, monthly_out, period_in = (Observation("monthly_in"), Observation("monthly_out"),
                                          Observation("period_in"))
    monthly_rows = scanned.observe(monthly_in, F.count_if(~F.col("valid_monthly")).alias("bad"))
    write_district_report(line_district_report(monthly_rows, stations), monthly_path, observation=monthly_out)
    period_rows = scanned.observe(period_in, F.count_if(~F.col("valid_period")).alias("bad"))
    write_period_report(line_period_report(period_rows), period_path)
    return Counters([
        ("district_monthly", "MalformedRecords", monthly_in.get["bad"]),
        ("district_monthly", "DistrictMonthlyRecords", monthly_out.get["rows"]),
        ("highest_precipitation", "MalformedRecords", period_in.get["bad"]),
    ])


def weekly_temperature_reports(raw: DataFrame, stations: DataFrame, base_path: str) -> DataFrame:
    """Writes the hottest months, weekly maxima per district and overall as three CSV folders.

    Returns one row per written report: its name, folder and row count.
    """
    base = temperature.weekly_temperature_base(raw, stations).persist()
    try:
        reports = [
            ("hottest_months_summary", temperature.hottest_month_by_year(base), ["year"]),
            ("district_weekly_temps", temperature.weekly_max_by_district(base),
             ["district", "year", "month", "week_of_year"]),
            ("overall_weekly_temps", temperature.weekly_max_overall(base), ["year", "month", "week_of_year"]),
        ]
        written = []
        for name, df, order in reports:
            seen = Observation(name)
            path = f"{base_path}/{name}"
            write_csv_report(df, path, order, single_file=True, observation=seen)
            written.append((name, path, seen.get["rows"]))
    finally:
        base.unpersist()
    return raw.sparkSession.createDataFrame(written, "report STRING, path STRING, rows BIGINT")


def weekly_report_round_trip(raw: DataFrame, stations: DataFrame, path: str) -> DataFrame:
    """Writes the per-district weekly report as CSV parts and reads every part back.

    Returns (district, weekly_max_temperature_C) for rows whose value reads as a number; a NULL
    district is written empty and reads back as NULL.
    """
    # Checkpointed: the hottest months and the weeks in them both read the weekly table.
    weekly = temperature.weekly_max_by_district(
        temperature.weekly_temperature_base(raw, stations).checkpoint(eager=True))
    weekly.write.mode(WRITE_MODE).options(header=True, **CSV_DIALECT).csv(path)
    back = read_csv_report(raw.sparkSession, path, WEEKLY_CSV_SCHEMA)
    value = F.col("weekly_max_temperature_C").try_cast("double")
    return back.select("district", value.alias("weekly_max_temperature_C")).filter(
        F.col("weekly_max_temperature_C").isNotNull())
