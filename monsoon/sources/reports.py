"""Readers of written reports: key-tab-JSON lines and CSV report folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from monsoon.sinks.text import CSV_DIALECT

# Stands for an empty text while a CSV report is read, since Spark would take it for NULL.
_EMPTY = "\0"


def read_keyed_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows of '<key>\\t<JSON>' lines; lines with no '|' in the key, no tab or bad JSON are skipped.

    Adds ``_key`` (the text before the tab) beside the JSON fields. JSON escapes its own tabs, so the
    last tab of a line ends the key, which may hold tabs itself.
    """
    text = spark.read.text(path)
    parts = text.select(F.split("value", r"\t(?=[^\t]*$)").alias("_p"))
    keyed = parts.filter((F.size("_p") == 2) & F.get("_p", 0).contains("|"))
    parsed = keyed.select(F.get("_p", 0).alias("_key"), F.get("_p", 1).alias("_raw"))
    valid = parsed.filter(F.get_json_object("_raw", "$").isNotNull())
    return valid.select("_key", F.from_json("_raw", schema).alias("_j")).select("_key", "_j.*")


def read_csv_report(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """Every part file of a published CSV report, typed by ``schema``; texts may hold line breaks."""
    rows = spark.read.schema(schema).options(header=header, multiLine=True, emptyValue=_EMPTY, **CSV_DIALECT).csv(path)
    texts = {f.name for f in rows.schema if isinstance(f.dataType, StringType)}
    return rows.select(*(F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c)
                         for c in rows.columns))
