"""The nightly run publishes the same reports as the stand-alone jobs, from one parse of the feed."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrameWriter

from monsoon import jobs
from monsoon.plans import publish, reports
from monsoon.sources import tables
from monsoon.sources.observations import is_staged
from monsoon.workspace import run_dir


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_nightly_outputs_equal_stand_alone_reports(spark, sf_small):
    written = {r.report: r for r in jobs.nightly_reports(spark, sf_small).collect()}
    assert set(written) >= {"curated", "quarantine", "district_monthly", "highest_precipitation",
                            "seasonal_evapotranspiration", "top_temperate_cities", "radiation_share",
                            "hottest_months_summary", "district_weekly_temps", "overall_weekly_temps"}
    load = written["curated"].path.rsplit("/", 1)[0]
    _same(publish.read_curated(spark, load), jobs.curated_observations(spark, sf_small))
    _same(publish.read_quarantine(spark, load), jobs.observation_rejects(spark, sf_small))
    _same(reports.read_district_report(spark, written["district_monthly"].path),
          jobs.district_monthly_report(spark, sf_small))
    period = reports.read_period_report(spark, written["highest_precipitation"].path)
    _same(period.withColumnRenamed("precipitation", "total_precipitation"),
          jobs.precipitation_by_period(spark, sf_small).select(*period.withColumnRenamed(
              "precipitation", "total_precipitation").columns))
    seasonal = jobs.seasonal_evapotranspiration(spark, sf_small)
    _same(spark.read.schema(seasonal.schema).csv(written["seasonal_evapotranspiration"].path), seasonal)
    weekly = jobs.weekly_max_by_district(spark, sf_small)
    _same(spark.read.schema(weekly.schema).option("header", True).csv(written["district_weekly_temps"].path),
          weekly)
    staged = spark.read.parquet(load.rsplit("/", 1)[0] + "/staged")
    assert is_staged(staged) and staged.count() == tables.observations(spark, sf_small).count()
    assert staged.filter(F.col("_date").isNull()).count() > 0


def test_the_load_writes_both_tables_without_sorting(spark, sf_small, monkeypatch):
    """Spark sorts a task's rows by partition unless the task may keep a file of each partition open."""
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (seen.append(int(spark.conf.get(setting))), write(*a, **k))[1])
    before, raw = spark.conf.get(setting), tables.observations(spark, sf_small)
    counts = publish.load_feed(raw, run_dir(spark, "load"))
    assert seen == [2] and spark.conf.get(setting) == before
    assert counts.kept and counts.rejected and counts.read == raw.count()
