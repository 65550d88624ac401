"""The station dimension built from the raw registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from monsoon import duckdb_sql as dsql
from monsoon.functions.parsing import read_integer, trimmed
from monsoon.sources.landed_files import read_lines
from monsoon.sources.tables import REGISTRY_FIELDS

STATION_COLUMNS = [
    "location_id", "district", "latitude", "longitude", "elevation",
    "utc_offset_seconds", "timezone",
]


def clean_locations(registry: DataFrame) -> DataFrame:
    """One row per integer station id; the earliest registry line (src_file, src_line) wins.

    Ids that are not base-10 integers after trimming are dropped. ``district`` is the winning
    row's ``city_name`` without surrounding white space; case, inner spaces and non-ASCII
    letters are kept. The pick is an aggregate (min of a struct led by the line position), so
    it combines map-side and never gathers a station's rows in one place.
    """
    keyed = (registry
             .withColumn("_id", read_integer("location_id"))
             .filter(F.col("_id").isNotNull()))
    winner = F.min(F.struct(
        F.col("src_file"), F.col("src_line"),
        trimmed("city_name").alias("district"),
        "latitude", "longitude", "elevation", "utc_offset_seconds", "timezone",
    )).alias("w")
    return (keyed.groupBy("_id").agg(winner)
            .select(F.col("_id").alias("location_id"),
                    *[F.col(f"w.{c}").alias(c) for c in STATION_COLUMNS[1:]]))


# Reference SQL (DuckDB, over the raw ``locations`` view) for the station dimension.
CLEAN_LOCATIONS_SQL = dsql.STATIONS_SQL


_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in REGISTRY_FIELDS])


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Station registry CSV files with a header, read as their eight declared columns, all as text.

    Numbers are read as text so that a malformed coordinate never fails the read. ``src_file`` is the file's path and
    ``src_line`` the line's number in it, blank lines counted. Each record is one line.
    """
    body = read_lines(spark, path).filter((F.col("line_no") > 1) & (trimmed("line") != ""))
    record = F.from_csv(F.regexp_replace("line", "\r\\z", ""), ", ".join(f"{name} STRING" for name in REGISTRY_FIELDS))
    return body.select(record.alias("_r"), "src_file", F.col("line_no").alias("src_line")).select("_r.*", "src_file", "src_line")


def scan_locations(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the registry CSV files under ``path`` as text, its id named ``loc_id``; nothing is dropped or trimmed.

    Quotes are doubled inside quoted fields, which may hold commas and line breaks. Empty text is NULL.
    """
    text = spark.read.schema(_TEXT_SCHEMA).options(header=True, multiLine=True, escape='"', recursiveFileLookup=True).csv(path)
    return text.select(*(F.nullif(name, F.lit("")).alias("loc_id" if name == "location_id" else name) for name in REGISTRY_FIELDS))
