"""Published reports give back every district name exactly, whatever characters it holds."""

from __future__ import annotations

import uuid

import pytest

from monsoon import workspace
from monsoon.operators import precipitation
from monsoon.plans import publish, reports
from monsoon.sources.lines import read_feed_csv
from monsoon.sources.observations import curate_observations
from monsoon.sources.registry import clean_locations
from tests.fixture import FEED_FIELDS, raw_frame, registry_frame

# Made-up names that text formats tend to break.
NAMES = ["Plain", "Tab\tbed", "Line\nbreak", "Return\rcarriage", "Both\r\nends", 'Quo"ted', '"', "Back\\slash", "End\\", "Pi|pe",
         "Com,ma", 'End\\",', " padded ", ""]


def test_csv_reports_keep_names(spark):
    rows = [(name, 2020, 1.5) for name in NAMES] + [(None, 2021, None)]
    report = spark.createDataFrame(rows, "district STRING, year INT, total DOUBLE")
    for header in (True, False):
        back = publish.publish_csv(report, workspace.run_dir(spark, "names"), ["district"], header, single_file=False)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_keyed_json_reports_keep_names(spark):
    rows = [(name, 3, "March", 2.25, 20.5, 4, f"In {name}") for name in NAMES]
    report = spark.createDataFrame(rows, reports.REPORT_JSON_SCHEMA)
    path = workspace.run_dir(spark, "names")
    reports.write_district_report(report, path)
    assert sorted(map(tuple, reports.read_district_report(spark, path).collect())) == sorted(rows)


@pytest.mark.parametrize("unit, mark, end", [("", "", "\n"), (" (unit)", "", "\r\n"), ("", "﻿", "\n")])
def test_feed_read_from_csv_files(spark, tmp_path, unit, mark, end):
    raw = raw_frame(spark)
    lines = [mark + ",".join(FEED_FIELDS[:2] + [f"{name}{unit}" for name in FEED_FIELDS[2:]])]
    lines += [",".join("" if row[name] is None else str(row[name]) for name in FEED_FIELDS) for row in raw.collect()]
    folder = tmp_path / uuid.uuid4().hex
    folder.mkdir()
    for name, part in (("a.csv", lines[:5]), ("b.csv", lines[:1] + lines[5:])):
        (folder / name).write_bytes((end.join(part) + end).encode())
    feed = read_feed_csv(spark, str(folder))
    assert feed.columns == raw.columns
    report = precipitation.district_monthly_report(curate_observations(feed), clean_locations(registry_frame(spark)))
    found = {(r.district, r.month): (r.total_precipitation, r.mean_temperature, r.record_count) for r in report.collect()}
    assert found == {("Alpha", 2): (10.0, 27.0, 2), ("Alpha", 10): (10.0, 27.0, 1), ("Beta[1]", 5): (2.0, 16.0, 1),
                     ("Unknown_9", 5): (1.0, 20.0, 1)}
