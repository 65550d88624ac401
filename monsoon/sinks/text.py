"""Report writers.

Ordered reports are written with a global sort, so part files follow key order
and no single task has to hold the whole report. ``single_file`` is for small,
already aggregated reports that must land as one CSV file.

Writers never delete: a target folder must not exist yet (``WRITE_MODE``). Jobs
publish each run into a fresh folder, so a new report never replaces data the
caller did not ask this run to create.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def keyed_json_lines(df: DataFrame, key: Column, value_columns: list[str],
                     decimals: dict[str, int] | None = None) -> DataFrame:
    """Lines '<key>\\t<JSON object of value_columns>' with ``_key`` kept for ordering.

    Columns named in ``decimals`` are written as JSON numbers with that many decimals. Line breaks in
    a key are written as ``\\n`` and ``\\r``, so that each row stays on one line; the JSON has the exact text.
    """
    key = F.replace(F.replace(key, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    decimals = decimals or {}
    fields = [F.col(c).cast(f"decimal(38,{decimals[c]})").alias(c) if c in decimals else F.col(c)
              for c in value_columns]
    return df.select(key.alias("_key"),
                     F.concat(key, F.lit("\t"), F.to_json(F.struct(*fields))).alias("value"))


# CSV dialect of published reports: quotes inside a field are doubled, backslashes and outer blanks
# are ordinary characters, an empty text is "" and NULL is an empty field.
CSV_DIALECT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# Save mode of every writer: fail rather than delete an existing folder.
WRITE_MODE = "errorifexists"


def _observed(df: DataFrame, observation: Observation | None) -> DataFrame:
    # Observed after the sort: the sort's sampling pass re-reads its input, so metrics
    # observed before it would be counted twice.
    if observation is None:
        return df
    return df.observe(observation, F.count(F.lit(1)).alias("rows"))


def write_text_lines(lines: DataFrame, path: str, order_by: list[str] | None = None,
                     observation: Observation | None = None) -> None:
    """Writes the ``value`` column as text lines in key order into the new folder ``path``.

    ``observation``, when given, receives the number of lines written as ``rows``.
    """
    ordered = lines.orderBy(*(order_by or ["_key"])).select("value")
    _observed(ordered, observation).write.mode(WRITE_MODE).text(path)


def write_csv_report(df: DataFrame, path: str, order: list[str], header: bool = True,
                     single_file: bool = False, observation: Observation | None = None) -> None:
    """Writes a CSV report ordered by ``order`` into the new folder ``path``.

    ``observation``, when given, receives the number of rows written as ``rows``.
    """
    out = _observed(df.orderBy(*order), observation)
    if single_file:
        out = out.coalesce(1)
    out.write.mode(WRITE_MODE).options(header=header, **CSV_DIALECT).csv(path)
