"""SQL calendar functions over raw date text.

``register_calendar_functions`` adds parseYear, parseMonth, parseDayOfYear and
parseWeekOfYear to a session as SQL functions (not Python UDFs), so SQL over raw
tables can read dates with the standard reading and Catalyst still optimises and
compiles them. Each returns INT and NULL for text that does not read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from monsoon.functions.parsing import STANDARD_DATE_SQL

# Function name and its INT result over the standard reading ``{date}`` of the argument.
CALENDAR_FUNCTIONS = {
    "parseYear": "year({date})",
    "parseMonth": "month({date})",
    "parseDayOfYear": "dayofyear({date})",
    "parseWeekOfYear": "CAST(floor((dayofyear({date}) - 1) / 7) AS INT) + 1",
}


def register_calendar_functions(spark: SparkSession) -> list[str]:
    """Registers the calendar functions as temporary SQL functions; returns their names."""
    date = STANDARD_DATE_SQL.format(x="d")
    for name, body in CALENDAR_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(d STRING) RETURNS INT "
                  f"RETURN {body.format(date=date)}")
    return list(CALENDAR_FUNCTIONS)
