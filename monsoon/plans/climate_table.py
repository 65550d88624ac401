"""The published district-month climate table, kept up to date as deliveries arrive.

Each update writes the months it touches as a new version and records the deliveries that went into it. Readers take
each month's newest recorded version, so an update shows at once and whole, and no file is ever changed or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.operators.climate import district_month_climate
from monsoon.plans.publish import path_exists
from monsoon.sources.observations import curate_observations

DELIVERY = ["src_file", "loaded_at"]


def _recorded(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries that the table at ``path`` holds, with the ``version`` that took them in."""
    if path_exists(spark, f"{path}/deliveries"):
        return spark.read.parquet(f"{path}/deliveries")
    return spark.createDataFrame([], "src_file STRING, loaded_at TIMESTAMP, version STRING")


def refresh_climate_table(raw: DataFrame, stations: DataFrame, path: str) -> str | None:
    """Brings the table in folder ``path`` up to date with all deliveries of ``raw``; creates it if it's absent.

    A delivery is a file with its load time and arrives whole. Only months with a usable row from a new delivery are
    computed and written. Returns the new version's name, or None if ``raw`` holds no new delivery.
    """
    spark = raw.sparkSession
    known = _recorded(spark, path)
    new = raw.select(*DELIVERY).distinct().join(known, DELIVERY, "left_anti").persist()
    try:
        if new.isEmpty():
            return None
        number = known.agg(F.max(F.substring("version", 2, 8).cast("int"))).first()[0] or 0
        version = f"v{number + 1:08d}-{uuid.uuid4().hex[:8]}"
        curated = curate_observations(raw)
        # At most twelve rows for each year that a date can name.
        touched = F.broadcast(curated.join(new, DELIVERY, "left_semi").select("year", "month").distinct())
        months = district_month_climate(curated.join(touched, ["year", "month"], "left_semi"), stations)
        (months.repartition("year", "month").withColumn("version", F.lit(version))
         .write.mode("append").partitionBy("version", "year", "month").parquet(f"{path}/months"))
        new.withColumn("version", F.lit(version)).write.mode("append").parquet(f"{path}/deliveries")
        return version
    finally:
        new.unpersist()


def read_climate_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows, with the ``version`` that last wrote their month."""
    written = _recorded(spark, path).select("version").distinct()
    rows = spark.read.parquet(f"{path}/months").join(F.broadcast(written), "version", "left_semi")
    newest = F.max("version").over(Window.partitionBy("year", "month"))
    return rows.withColumn("_newest", newest).filter("version = _newest").drop("_newest")
