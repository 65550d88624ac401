"""Intermediate results as tables in the cluster's shared folder: they cut lineage and have known sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from monsoon.workspace import run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as a table in the shared folder; its shuffle files go as soon as it is complete."""
    spark, folder = frame.sparkSession, run_dir(frame.sparkSession, name)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        frame.write.parquet(folder)
    finally:
        spark.conf.set(setting, before)
    return spark.read.parquet(folder)
