"""Publishing jobs: each writes a report in its published format and returns what it wrote.

Returning the rows read back from the written output means the caller sees
exactly what was published, and every run exercises the sink and its reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from monsoon.sinks.text import WRITE_MODE, write_csv_report
from monsoon.sources.landed_files import read_lines
from monsoon.sources.lines import named_lines
from monsoon.sources.observations import (CURATED_COLUMNS, CURATED_SCHEMA, REJECT_SCHEMA,
                                          curated_projection, with_readings)
from monsoon.sources.reports import read_csv_report


@dataclass
class LoadCounts:
    """Rows read from the feed, kept as curated rows and quarantined."""
    read: int
    kept: int
    rejected: int


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def load_feed(raw: DataFrame, out: str) -> LoadCounts:
    """Writes the curated observation table and the quarantine of rejected rows in one pass.

    Both land in the new Parquet folder ``out``, as its partitions ``table=curated`` and
    ``table=quarantine`` (read them with :func:`read_curated` and :func:`read_quarantine`). Ids
    and dates are read once per record; the counts are observed on the write itself. Each task
    keeps a file of both partitions open, so it writes rows as they come and never sorts them.
    """
    readings = with_readings(raw)
    ok = F.col("_reason").isNull()
    delivered = [F.when(~ok, F.col("location_id")).alias("delivered_location_id"),
                 F.when(~ok, F.col("date")).alias("delivered_date"),
                 F.col("_reason").alias("reason"),
                 F.when(ok, F.lit("curated")).otherwise(F.lit("quarantine")).alias("table")]
    both = curated_projection(readings, delivered)
    seen = Observation("load")
    counted = both.observe(seen, F.count_if(F.col("table") == "curated").alias("kept"),
                           F.count_if(F.col("table") == "quarantine").alias("rejected"))
    conf, setting = raw.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, max(2, int(before)))
    try:
        counted.write.mode(WRITE_MODE).partitionBy("table").parquet(out)
    finally:
        conf.set(setting, before)
    k, r = seen.get["kept"], seen.get["rejected"]
    return LoadCounts(read=k + r, kept=k, rejected=r)


def load_landed_files(spark: SparkSession, landing: str, out: str) -> LoadCounts:
    """Loads the CSV files in folder ``landing`` like :func:`load_feed`, each file's columns found by its header."""
    return load_feed(named_lines(read_lines(spark, landing)), out)


def curated_path(out: str) -> str:
    return f"{out}/table=curated"


def quarantine_path(out: str) -> str:
    return f"{out}/table=quarantine"


def read_curated(spark: SparkSession, out: str) -> DataFrame:
    """The curated table written by :func:`load_feed` into ``out`` (empty when nothing was kept)."""
    if path_exists(spark, curated_path(out)):
        return spark.read.parquet(curated_path(out)).select(*CURATED_COLUMNS)
    return spark.createDataFrame([], CURATED_SCHEMA)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine written by :func:`load_feed` into ``out`` (empty when nothing was rejected)."""
    if not path_exists(spark, quarantine_path(out)):
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.parquet(quarantine_path(out)).select(
        "src_file", "src_line", F.col("delivered_location_id").alias("location_id"),
        F.col("delivered_date").alias("date"), "reason")


def publish_csv(df: DataFrame, path: str, order: list[str], header: bool, single_file: bool) -> DataFrame:
    """Writes ``df`` as CSV ordered by ``order`` and returns the rows read back, typed as ``df``."""
    write_csv_report(df, path, order, header=header, single_file=single_file)
    return read_csv_report(df.sparkSession, path, df.schema, header)
