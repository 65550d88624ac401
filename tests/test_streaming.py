"""Streaming building blocks: micro-batch outputs are written at most once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from monsoon import workspace
from monsoon.operators.precipitation import precipitation_by_period, wettest_period
from monsoon.sources.observations import curate_observations, observation_rejects
from monsoon.streaming import feed
from tests.fixture import raw_frame


@pytest.fixture
def written(monkeypatch):
    """The plans of the micro-batch outputs, in the order they are written."""
    plans, write = [], feed.write_batch_once

    def noted(df, folder):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, folder)
    monkeypatch.setattr(feed, "write_batch_once", noted)
    return plans


def _landed(spark, run):
    """Made-up feed rows, each delivered twice, some without an id or date, landed as files."""
    rows = raw_frame(spark)
    no_id, no_date = rows.withColumn("location_id", F.lit(None).cast("string")), rows.withColumn("date", F.lit(None).cast("string"))
    rows.union(rows).union(no_id).union(no_date).coalesce(2).write.parquet(f"{run}/landing")
    return spark.read.parquet(f"{run}/landing")


def _same_rows(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_replayed_batch_is_not_written_twice(spark):
    out = workspace.run_dir(spark, "test-batches")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    feed.write_batch_once(first, feed.batch_folder(out, 7))
    replay = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    feed.write_batch_once(replay, feed.batch_folder(out, 7))
    feed.write_batch_once(spark.createDataFrame([(9, "z")], "id int, v string"), feed.batch_folder(out, 8))
    got = sorted(tuple(r) for r in feed.read_loaded(spark, out).collect())
    assert got == [(1, "a"), (2, "b"), (9, "z")]


def test_latest_published_picks_the_newest_batch(spark):
    out = workspace.run_dir(spark, "test-published")
    for batch, value in ((1, "old"), (12, "new"), (3, "mid")):
        feed.write_batch_once(spark.createDataFrame([(value,)], "v string"), feed.batch_folder(out, batch))
    assert [r.v for r in feed.latest_published(spark, out).collect()] == ["new"]


def test_period_totals_survive_a_restart(spark, sf_small):
    from monsoon.sources import tables
    raw = tables.read_table(spark, sf_small, "weather_obs")
    run = workspace.run_dir(spark, "test-stream")
    landing, checkpoint, reports = f"{run}/landing", f"{run}/checkpoint", f"{run}/reports"
    # Two arrival waves split by load time; each wave is appended to the landing folder.
    cut = raw.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    raw.filter(F.col("loaded_at") <= cut).write.parquet(landing, mode="append")
    feed.start_period_totals(spark, landing, raw.schema, reports, checkpoint).awaitTermination()
    raw.filter(F.col("loaded_at") > cut).write.parquet(landing, mode="append")
    feed.start_period_totals(spark, landing, raw.schema, reports, checkpoint).awaitTermination()
    published = feed.latest_published(spark, reports, "totals")
    batch = precipitation_by_period(raw)
    assert published.exceptAll(batch).count() == 0 and batch.exceptAll(published).count() == 0


def test_load_reads_ids_and_dates_once_for_both_outputs(spark, written):
    run = workspace.run_dir(spark, "test-load")
    raw = _landed(spark, run)
    feed.start_observation_load(spark, f"{run}/landing", raw.schema, f"{run}/curated", f"{run}/quarantine",
                                f"{run}/checkpoint").awaitTermination()
    assert _same_rows(feed.read_loaded(spark, f"{run}/curated"), curate_observations(raw))
    assert _same_rows(feed.read_loaded(spark, f"{run}/quarantine"), observation_rejects(raw))
    assert len(written) == 2
    for plan in written:
        above, kept, _ = plan.partition("InMemoryRelation")
        assert kept and "regexp_replace" not in above


def test_wettest_period_comes_from_the_totals_already_computed(spark, written):
    run = workspace.run_dir(spark, "test-periods")
    raw = _landed(spark, run)
    feed.start_period_totals(spark, f"{run}/landing", raw.schema, f"{run}/reports", f"{run}/checkpoint",
                             files_per_batch=1).awaitTermination()
    totals = precipitation_by_period(raw)
    assert _same_rows(feed.latest_published(spark, f"{run}/reports", "totals"), totals)
    assert _same_rows(feed.latest_published(spark, f"{run}/reports", "wettest"), wettest_period(totals))
    assert len(written) == 4 and all("InMemoryRelation" in plan for plan in written)
