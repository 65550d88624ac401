"""Written reports read back equal, and landed-line readers behave as specified."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from monsoon import jobs, workspace
from monsoon.plans import reports
from monsoon.sources import catalog, lines, tables


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_district_report_round_trip(spark, sf_mid):
    _same(jobs.district_report_round_trip(spark, sf_mid), jobs.district_monthly_report(spark, sf_mid))


def test_period_report_both_forms(spark, sf_mid):
    from monsoon.operators.precipitation import precipitation_by_period
    period = precipitation_by_period(tables.observations(spark, sf_mid))
    out = workspace.run_dir(spark, "test-period")
    reports.write_period_report(period, f"{out}/json")
    reports.write_period_report(period, f"{out}/legacy", legacy=True)
    valid = reports.read_period_report(spark, f"{out}/json")
    legacy = reports.read_period_report(spark, f"{out}/legacy")
    _same(valid, legacy)
    _same(valid, period.select("year", "month", "month_name", F.col("total_precipitation").alias("precipitation"),
                               "record_count"))
    text = spark.read.text(f"{out}/legacy").collect()
    assert text[-1].value.startswith("HIGHEST\t") and " hours" in text[0].value
    keys = [r.value.split("\t")[0] for r in spark.read.text(f"{out}/json").collect()][:-1]
    assert keys == sorted(keys)


def test_keyed_json_reader_skips_bad_lines(spark):
    path = workspace.run_dir(spark, "test-keyed")
    # Made-up lines: one good record, then lines without a pipe, without a tab, and with broken JSON.
    rows = ["A|1\t{\"district\": \"A\", \"month\": 1, \"record_count\": 3}", "A1\t{\"month\": 1}",
            "A|1 {\"month\": 1}", "A|2\t{broken"]
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(path)
    got = reports.read_district_report(spark, path).collect()
    assert [(r.district, r.month, r.record_count) for r in got] == [("A", 1, 3)]


def test_weekly_report_reader_reads_all_parts(spark, sf_mid):
    back = jobs.weekly_report_reader(spark, sf_mid)
    expected = jobs.weekly_max_by_district(spark, sf_mid).select("district", "weekly_max_temperature_C")
    _same(back, expected)


def test_weekly_temperature_reports_write_three_folders(spark, sf_small):
    rows = {r.report: r for r in jobs.weekly_temperature_reports(spark, sf_small).collect()}
    assert set(rows) == {"hottest_months_summary", "district_weekly_temps", "overall_weekly_temps"}
    hottest = spark.read.option("header", True).csv(rows["hottest_months_summary"].path)
    assert hottest.count() == rows["hottest_months_summary"].rows == jobs.hottest_month_by_year(spark, sf_small).count()


def test_ingest_counters_law(spark, sf_small):
    scanned = jobs.scan_positional_lines(spark, sf_small)
    counters = {(r.job, r.counter): r.value for r in jobs.ingest_counters(spark, sf_small).collect()}
    assert counters[("district_monthly", "MalformedRecords")] == scanned.filter(~F.col("valid_monthly")).count()
    assert counters[("highest_precipitation", "MalformedRecords")] == scanned.filter(~F.col("valid_period")).count()
    data_lines = tables.landed_lines(spark, sf_small).filter("line_no > 1").count()
    assert scanned.count() == data_lines
    assert counters[("district_monthly", "DistrictMonthlyRecords")] > 0


def test_positional_scan_rules(spark):
    # Made-up landed lines covering short, blank, padded, CR-ended and trailing-comma records.
    full = "7,1/2/2020,0,30.0,20.0,25.0,1,1,1,1,1,1,1,3.00,1,1,1,1,1,a,b"
    rows = [("f", 1, "location_id,date"), ("f", 2, full), ("f", 3, full + "\r"), ("f", 4, "   "),
            ("f", 5, "7,1/2/2020,0,30.0"), ("f", 6, " 8 ,1/2/2020,0,1,1,NaN,1,1,1,1,1,1,1,4,,,"),
            ("f", 7, "9,13/13/2021,0,1,1,20,1,1,1,1,1,1,1,2"), ("f", 8, "x,1/2/2020,0,1,1,20,1,1,1,1,1,1,1,2")]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, line string")
    got = {r.line_no: (r.location_id, r.valid_monthly, r.valid_period) for r in lines.scan_positional_lines(df).collect()}
    assert got == {2: (7, True, True), 3: (7, True, True), 4: (None, False, False), 5: (7, False, False),
                   6: (8, False, True), 7: (9, False, False), 8: (None, False, True)}


def test_headers_and_measure_by_substring(spark):
    # Made-up headers: plain, with units and a byte-order mark, and CR-ended.
    rows = [("a", 1, "location_id,date,temperature_2m_max (°C),shortwave_radiation_sum (MJ/m²)"),
            ("a", 2, " 5 ,1/2/2020,30.5,12.25"), ("a", 3, ""),
            ("b", 1, "\ufefflocation_id,date,shortwave_radiation_sum,temperature_2m_max\r"),
            ("b", 2, "6,2/2/2020,n/a,29.0\r"), ("b", 3, "7,3/2/2020")]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, line string")
    heads = {(r.src_file, r.position): (r.raw_name, r.column_name, r.unit)
             for r in lines.normalize_headers(df).collect()}
    assert heads[("a", 2)] == ("temperature_2m_max (°C)", "temperature_2m_max", "°C")
    assert heads[("b", 0)] == ("location_id", "location_id", None)
    assert heads[("b", 3)] == ("temperature_2m_max", "temperature_2m_max", None)
    got = {(r.src_file, r.line_no): (r.location_id, r.date, r.value)
           for r in lines.scan_measure(df, "shortwave_radiation_sum").collect()}
    assert got == {("a", 2): (5, "1/2/2020", 12.25), ("b", 2): (6, "2/2/2020", None), ("b", 3): (7, "3/2/2020", None)}
    with pytest.raises(lines.MissingMeasureError, match="rain_sum"):
        lines.scan_measure(df, "rain_sum")


def test_register_weather_tables_is_idempotent(spark, sf_small):
    first = jobs.register_weather_tables(spark, sf_small)
    n = first.count()
    second = jobs.register_weather_tables(spark, sf_small)
    assert second.count() == n
    blank = tables.landed_lines(spark, sf_small).filter("line_no > 1").filter(
        lines.is_blank(F.col("line"))).count()
    assert n == tables.landed_lines(spark, sf_small).filter("line_no > 1").count() - blank
    assert second.filter(F.isnan("temperature_2m_max")).count() == 0


def test_declared_tables_show_lines_that_land_later(spark):
    folder = workspace.run_dir(spark, "declared")
    database = f"later_{uuid.uuid4().hex[:8]}"
    land = lambda rows: spark.createDataFrame(rows, "src_file string, line_no long, line string").write.mode("append").parquet(f"{folder}/lines")
    stations = ", ".join(f"CAST(NULL AS STRING) AS {name}" for name in tables.REGISTRY_FIELDS)
    spark.sql(f"SELECT {stations}").write.parquet(f"{folder}/stations")
    land([("a", 1, "location_id,date"), ("a", 2, "7,1/2/2020,3, 1.5 ,x,NaN\r"), ("a", 3, " \r"), ("a", 4, None)])
    observations, _ = catalog.register_weather_tables(spark, f"{folder}/lines", f"{folder}/stations", database)
    first = spark.sql(f"SELECT * FROM {observations}").collect()
    assert [(r.location_id, r.temperature_2m_max, r.temperature_2m_min, r.sunset) for r in first] == [("7", 1.5, None, None)]
    land([("b", 1, "location_id,date"), ("b", 2, "8,1/3/2020")])
    assert catalog.register_weather_tables(spark, f"{folder}/lines", f"{folder}/stations", database)[0] == observations
    assert sorted(r.location_id for r in spark.sql(f"SELECT * FROM {observations}").collect()) == ["7", "8"]


def test_registry_csv_reader_and_canonical_names(spark):
    import os
    import tempfile

    from monsoon.sources.lines import with_canonical_names
    from monsoon.sources.registry import clean_locations, read_registry_csv
    folder = tempfile.mkdtemp(prefix="run-")
    # A made-up registry file with CRLF line ends, a padded id, a bad number and a repeated id.
    with open(os.path.join(folder, "registry.csv"), "w", newline="") as f:
        f.write("location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation,"
                "city_name\r\n0,1,2,3,0,UTC,UTC,Alpha\r\n 1 ,1,2,x,0,UTC,UTC,Beta[1] \r\n0,1,2,3,0,UTC,UTC,Other")
    registry = read_registry_csv(spark, folder)
    assert [r.src_line for r in registry.orderBy("src_line").collect()] == [2, 3, 4]
    names = {r.location_id: r.district for r in clean_locations(registry).collect()}
    assert names == {0: "Alpha", 1: "Beta[1]"}
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "`sunshine_duration (s)` double, "
                               "`\ufeffprecipitation_hours (h)` double, wind_speed double")
    assert with_canonical_names(df).columns == ["sunshine_duration", "precipitation_hours", "wind_speed"]
