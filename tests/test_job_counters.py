"""Counters collected while jobs write: they must add up to the rows read and written."""

from __future__ import annotations

from pyspark.sql import functions as F

from monsoon import workspace
from monsoon.operators.precipitation import district_monthly_report
from monsoon.plans import publish, reports
from monsoon.sources import tables
from monsoon.sources.observations import curate_observations
from monsoon.sources.registry import clean_locations


def test_load_counts_add_up(spark, sf_small):
    raw = tables.observations(spark, sf_small)
    out = workspace.run_dir(spark, "test-load")
    counts = publish.load_feed(raw, out)
    assert counts.read == raw.count() == counts.kept + counts.rejected
    assert publish.read_curated(spark, out).count() == counts.kept
    assert publish.read_quarantine(spark, out).count() == counts.rejected


def test_district_report_counters(spark, sf_small):
    raw = tables.observations(spark, sf_small)
    stations = clean_locations(tables.registry(spark, sf_small))
    path = workspace.run_dir(spark, "test-district")
    counters = {c: v for _, c, v in reports.publish_district_monthly(raw, stations, path).values}
    report = district_monthly_report(curate_observations(raw), stations)
    assert counters["DistrictMonthlyRecords"] == report.count()
    used = report.agg(F.sum("record_count")).first()[0]
    assert counters["MalformedRecords"] == raw.count() - used
    lines = [r.value for r in spark.read.text(path).collect()]
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys) and len(lines) == report.count()
