"""Text files as they land in a folder: lines with their true numbers, and SQL tables that always show the files present.

A large file is read in several splits. Each split's lines are counted first; the counts of the splits before it then
give every line its number in the file, blank lines included, without sorting or gathering a file anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.functions.parsing import STRICT_DATE_SQL, TRIM_SQL
from monsoon.sources.tables import FEED_FIELDS, MEASURES

# Lines of the text files under {path}: file, 1-based number and text without the line feed. The two readings of the
# files in this query are one relation, so row positions in them agree.
LINES_SQL = """
WITH lines AS (
  SELECT value AS line, _metadata.file_path AS src_file, _metadata.file_block_start AS split,
    monotonically_increasing_id() AS at
  FROM text.`{path}` WITH (`lineSep` = '\\n', `recursiveFileLookup` = 'true')),
splits AS (SELECT src_file, split, min(at) AS first, count(*) AS n FROM lines GROUP BY src_file, split),
shifts AS (
  SELECT src_file, split, first - coalesce(sum(n) OVER (
    PARTITION BY src_file ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS shift FROM splits)
SELECT src_file, at - shift + 1 AS line_no, line FROM lines JOIN shifts USING (src_file, split)
"""


def _number_sql(field: str) -> str:
    """The finite decimal number that ``field`` holds after trimming, else NULL."""
    text = TRIM_SQL.format(x=field)
    value = f"try_cast({text} AS DOUBLE)"
    return (f"CASE WHEN {text} RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$' "
            f"AND abs({value}) < double('Infinity') THEN {value} END")


def data_rows_sql(lines: str) -> str:
    """The feed's declared columns of each data line of table ``lines``, by position."""
    columns = ", ".join(f"{_number_sql(f'get(f, {i})') if name in MEASURES else f'get(f, {i})'} AS {name}" for i, name in enumerate(FEED_FIELDS))
    return f"""SELECT src_file, line_no, {columns} FROM (
      SELECT src_file, line_no, split(regexp_replace(line, '\\r\\\\z', ''), ',', -1) AS f FROM {lines}
      WHERE line_no > 1 AND {TRIM_SQL.format(x="line")} <> '')"""


_STATION_ID = "CASE WHEN " + TRIM_SQL.format(x="location_id") + " RLIKE '^[+-]?[0-9]+$' THEN try_cast(" + TRIM_SQL.format(x="location_id") + " AS INT) END"



def seasonal_report_sql(database: str) -> str:
    """A report for SQL users of the live tables: mean daily evapotranspiration per district and season, years pooled.

    A station's first registry line names its district. Dates are read strictly as M/d/yyyy.
    """
    return f"""
WITH stations AS (
  SELECT id, min(struct(src_file, src_line, {TRIM_SQL.format(x="city_name")} AS district)).district AS district
  FROM (SELECT {_STATION_ID} AS id, * FROM {database}.location_data) WHERE id IS NOT NULL GROUP BY id),
days AS (
  SELECT {_STATION_ID} AS id, et0_fao_evapotranspiration AS et0, month({STRICT_DATE_SQL.format(x="date")}) AS month
  FROM {database}.weather_data WHERE et0_fao_evapotranspiration IS NOT NULL)
SELECT district, CASE WHEN month BETWEEN 4 AND 8 THEN 'Apr-Aug' ELSE 'Sep-Mar' END AS season,
  CAST(sum(CAST(et0 AS DECIMAL(20, 6))) AS DOUBLE) / count(*) AS avg_evapotranspiration, count(*) AS record_count
FROM days JOIN stations USING (id) WHERE month IS NOT NULL GROUP BY 1, 2
"""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``src_file, line_no, line, landed_at`` of every line of the text files in folder ``path``, subfolders included.

    Only a line feed ends a line, so a carriage return before it stays in the text.
    """
    meta = F.col("_metadata")
    lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(path).select(
        F.col("value").alias("line"), meta["file_path"].alias("src_file"), meta["file_block_start"].alias("split"),
        meta["file_modification_time"].alias("landed_at"), F.monotonically_increasing_id().alias("at"))
    earlier = Window.partitionBy("src_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("src_file", "split").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "src_file", "split", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("shift"))
    return lines.join(splits, ["src_file", "split"]).select("src_file", (F.col("at") - F.col("shift") + 1).alias("line_no"), "line", "landed_at")


def declare_live_tables(spark: SparkSession, landing: str, registry: str, database: str = "weather_db") -> None:
    """Creates ``database`` with tables ``weather_data`` and ``location_data``, each only if absent.

    ``weather_data`` shows the data lines of the CSV files in folder ``landing`` as the feed's 21 columns, by position, with
    file and line number. ``location_data`` shows the registry, Parquet files at ``registry``. Both are views that list
    their files anew for each query, so files that land later are seen without declaring or refreshing anything.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.landed_lines AS {LINES_SQL.format(path=landing)}")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.weather_data AS {data_rows_sql(f'{database}.landed_lines')}")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.location_data AS SELECT * FROM parquet.`{registry}`")
