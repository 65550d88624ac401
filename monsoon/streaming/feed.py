"""Continuous loading and reporting of the observation feed with Structured Streaming.

Delivered feed files land in a folder as Parquet; each job reads that folder as
a file stream and records its progress and aggregate state in a checkpoint
folder, so a stopped job resumes where it stopped.

* The load appends every micro-batch to its own ``<table>/batch=<id>`` folder.
  A batch replayed after a failure finds its committed folder (``_SUCCESS``)
  and skips it, or rewrites its own half-written folder, so no row is ever
  written twice.
* The reports keep running totals in the state store (exact DECIMAL sums, no
  watermark, so late rows for old months are never dropped; the groups are
  district × month and year × month, a bounded state) and publish the complete
  report of every micro-batch to ``<reports>/batch=<id>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from monsoon.operators import precipitation
from monsoon.sources.observations import curate_observations, observation_rejects, with_readings

LOAD_COLUMNS = ["location_id", "obs_date", "src_file", "src_line", "loaded_at"]


def feed_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """The landed feed folder as a stream of raw records, oldest files first; each batch takes all new files by default."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id:010d}"


def _committed(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def write_batch_once(df: DataFrame, folder: str) -> None:
    """Writes one micro-batch output to its own folder, at most once.

    A committed folder means a replay of an already written batch: skip it. Otherwise any
    content is this batch's own failed attempt, which is replaced.
    """
    if not _committed(df.sparkSession, folder):
        df.write.mode("overwrite").parquet(folder)


def _run(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_observation_load(spark: SparkSession, landing_dir: str, schema: StructType, curated_dir: str,
                           quarantine_dir: str, checkpoint_dir: str, available_now: bool = True,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Starts the continuous load: curated rows and quarantined rejects, one folder per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept with their id and date readings, which both outputs use.
        records = with_readings(batch).drop("_reason").persist()
        try:
            write_batch_once(curate_observations(records), batch_folder(curated_dir, batch_id))
            write_batch_once(observation_rejects(records), batch_folder(quarantine_dir, batch_id))
        finally:
            records.unpersist()

    stream = feed_stream(spark, landing_dir, schema, files_per_batch)
    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint_dir, available_now)


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """All batches appended by the continuous load, read back as one table."""
    return spark.read.parquet(table_dir).drop("batch")


def start_district_monthly(spark: SparkSession, landing_dir: str, schema: StructType, stations: DataFrame,
                           reports_dir: str, checkpoint_dir: str, available_now: bool = True,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Starts the continuously updated district-month report (complete report per batch).

    The batch report's own definition runs as a stateful aggregation: exact DECIMAL sums and
    counts live in the state store, and rounding and sentences are applied to the result.
    """
    rows = precipitation.monthly_rows(curate_observations(feed_stream(spark, landing_dir, schema,
                                                                      files_per_batch)), stations)
    report = precipitation.district_monthly_report_of_rows(rows)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, batch_folder(reports_dir, batch_id))

    writer = report.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint_dir, available_now)


def start_period_totals(spark: SparkSession, landing_dir: str, schema: StructType, reports_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Starts the continuously updated year-month totals; republishes the wettest period per batch."""
    totals = precipitation.precipitation_by_period(feed_stream(spark, landing_dir, schema, files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(reports_dir, batch_id)
        # Computing the totals again would load and save the whole aggregate state again.
        batch.persist()
        try:
            write_batch_once(batch, f"{folder}/totals")
            write_batch_once(precipitation.wettest_period(batch), f"{folder}/wettest")
        finally:
            batch.unpersist()

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint_dir, available_now)


def start_ingest_counters(spark: SparkSession, landing_dir: str, schema: StructType, reports_dir: str,
                          checkpoint_dir: str, available_now: bool = True,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Starts the counters of the continuous load: rows read, kept and rejected (by reason) of each delivered file.

    The counts live in the state store, so they go on after a restart; every batch publishes all of them.
    """
    read = with_readings(feed_stream(spark, landing_dir, schema, files_per_batch))
    reason = F.col("_reason")
    counters = read.groupBy("src_file").agg(
        F.count("*").alias("rows_read"), F.count_if(reason.isNull()).alias("rows_kept"),
        F.count_if(reason == "bad_id").alias("bad_id"), F.count_if(reason == "bad_date").alias("bad_date"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, batch_folder(reports_dir, batch_id))

    return _run(counters.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_dir, available_now)


def latest_published(spark: SparkSession, reports_dir: str, part: str = "") -> DataFrame:
    """The newest completely written report under ``reports_dir`` (optionally one ``part`` of it)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(reports_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    suffix = f"/{part}" if part else ""
    names = sorted(name for name in (s.getPath().getName() for s in fs.listStatus(root))
                   if name.startswith("batch=") and _committed(spark, f"{reports_dir}/{name}{suffix}"))
    if not names:
        raise FileNotFoundError(f"nothing published under {reports_dir}")
    return spark.read.parquet(f"{reports_dir}/{names[-1]}{suffix}")
