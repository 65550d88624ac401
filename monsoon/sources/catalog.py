"""SQL tables over stored lines of landed files and the station registry.

Both tables are views that read the stored files anew for each query. They are created only if absent, so a second run
changes nothing, lines that land later are seen at once, and the landed input is only read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from monsoon.sources.landed_files import data_rows_sql
from monsoon.sources.tables import REGISTRY_FIELDS

# A change in parsing or columns gets a new version, so views that an earlier version declared are not taken for these.
LAYOUT_VERSION = 2


def register_weather_tables(spark: SparkSession, lines: str, registry: str, database: str) -> tuple[str, str]:
    """Creates ``database`` with tables ``observations`` and ``stations`` if absent, and returns their qualified names.

    ``lines`` is a Parquet table of landed lines (``src_file``, ``line_no``, ``line``), ``registry`` one of stations.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    observations, stations = f"{database}.observations", f"{database}.stations"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {observations} AS {data_rows_sql(f'parquet.`{lines}`')}")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {stations} AS SELECT {', '.join(REGISTRY_FIELDS)} FROM parquet.`{registry}`")
    return observations, stations
