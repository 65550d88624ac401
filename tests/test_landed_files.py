"""Landed text files: line numbers, columns by name, live SQL tables, registry records. All file contents are made up."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from monsoon.plans import publish
from monsoon.sources.landed_files import declare_live_tables, read_lines, seasonal_report_sql
from monsoon.sources.lines import read_feed_csv
from monsoon.sources.registry import read_registry_csv, scan_locations
from monsoon.sources.tables import FEED_FIELDS, REGISTRY_FIELDS
from monsoon.workspace import run_dir


@pytest.fixture
def small_splits(spark):
    """Files are read in splits of a few hundred bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "10"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def record(**values) -> dict:
    return dict.fromkeys(FEED_FIELDS, "") | {"location_id": "7", "date": "1/2/2020"} | values


def as_lines(rows: list[dict], columns: list[str]) -> str:
    return "\n".join([",".join(columns), *(",".join(row[c] for c in columns) for row in rows)]) + "\n"


def test_line_numbers_count_every_line_of_large_files(spark, tmp_path, small_splits):
    for name, n in (("a", 900), ("b", 3), ("c", 0)):
        (tmp_path / f"{name}.csv").write_text("".join("\n" if i % 5 == 3 else f"{i},x\r\n" for i in range(1, n + 1)))
    rows = read_lines(spark, str(tmp_path)).collect()
    assert len(rows) == 903 and all(r.line == ("" if r.line_no % 5 == 3 else f"{r.line_no},x\r") for r in rows)
    feed = read_feed_csv(spark, str(tmp_path)).collect()
    assert {r.src_line for r in feed} == {i for i in range(2, 901) if i % 5 != 3} and all(int(r.location_id) == r.src_line for r in feed)


def test_columns_are_found_by_name(spark, tmp_path):
    rows = [record(temperature_2m_max=" 21.5 ", weather_code='"3"', sunrise=""), record(location_id="x"), record(date="soon"),
            record(rain_sum="NaN", location_id='" 8"'), record(precipitation_sum="1,5"[:1])]
    reordered = FEED_FIELDS[::-1]
    loaded = []
    for name, columns in (("plain", FEED_FIELDS), ("reordered", reordered)):
        folder = tmp_path / name
        folder.mkdir()
        text = as_lines(rows, columns).replace("temperature_2m_max,", "temperature_2m_max (°C) ,", 1)
        (folder / "f.csv").write_text("﻿" + text + " \r\n", encoding="utf-8")
        out = run_dir(spark, "landed-test")
        counts = publish.load_landed_files(spark, str(folder), out)
        assert (counts.read, counts.kept, counts.rejected) == (5, 3, 2)
        loaded.append([r.asDict() for r in publish.read_curated(spark, out).drop("src_file", "loaded_at").orderBy("src_line").collect()])
        assert {(r.src_line, r.reason) for r in publish.read_quarantine(spark, out).collect()} == {(3, "bad_id"), (4, "bad_date")}
    assert loaded[0] == loaded[1]
    first, second, _ = loaded[0]
    assert (first["temperature_2m_max"], first["weather_code"], first["sunrise"], second["location_id"], second["rain_sum"]) == (21.5, "3", None, 8, None)


def test_first_of_equal_names_counts_and_missing_columns_are_null(spark, tmp_path):
    (tmp_path / "f.csv").write_text("date,location_id,rain_sum,rain_sum\n1/2/2020,5,1.5,2.5,9\n")
    out = run_dir(spark, "landed-test")
    publish.load_landed_files(spark, str(tmp_path), out)
    row = publish.read_curated(spark, out).first()
    assert (row.location_id, row.rain_sum, row.precipitation_sum, row.src_line) == (5, 1.5, None, 2)


def test_live_tables_show_files_that_land_later(spark, tmp_path, sf_small):
    database = f"live_{uuid.uuid4().hex[:8]}"
    landing, registry = tmp_path / "landing", f"{sf_small}/locations.parquet"
    landing.mkdir()
    station = spark.read.parquet(registry).filter("location_id = '7'").first().location_id

    def land(name: str, et0: list[str]) -> None:
        (landing / name).write_text(as_lines([record(location_id=station, et0_fao_evapotranspiration=e) for e in et0], FEED_FIELDS))

    land("a.csv", ["2", "n/a"])
    declare_live_tables(spark, str(landing), registry, database)
    first = spark.sql(seasonal_report_sql(database)).collect()
    assert [(r.season, r.avg_evapotranspiration, r.record_count) for r in first] == [("Sep-Mar", 2.0, 1)]
    land("b.csv", ["4", "6"])
    declare_live_tables(spark, str(landing), registry, database)
    second = spark.sql(seasonal_report_sql(database)).collect()
    assert [(r.season, r.avg_evapotranspiration, r.record_count) for r in second] == [("Sep-Mar", 4.0, 3)]
    assert {(r.line_no) for r in spark.table(f"{database}.weather_data").collect()} == {2, 3}


def test_registry_text_comes_back_as_written(spark, tmp_path):
    names = ['a "b", c', "two\nlines", " outer ", "back\\slash", "Été", None]
    rows = [(str(i), "1.5", None, None, "20700", "Asia/Kathmandu", "+0545", name) for i, name in enumerate(names)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} STRING" for c in REGISTRY_FIELDS))
    folder = str(tmp_path / "registry")
    table.repartition(3).write.options(header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder)
    assert sorted(map(tuple, scan_locations(spark, folder).collect()), key=str) == sorted(rows, key=str)


def test_registry_lines_are_numbered_as_in_the_file(spark, tmp_path):
    (tmp_path / "r.csv").write_text(",".join(REGISTRY_FIELDS) + "\n1,,,,,,,A\n\n2,,,,,,,\"B, C\"\n")
    rows = read_registry_csv(spark, str(tmp_path)).select("location_id", "city_name", "src_line").orderBy("src_line").collect()
    assert [tuple(r) for r in rows] == [("1", "A", 2), ("2", "B, C", 4)]
