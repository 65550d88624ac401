"""Readings of raw feed text as typed values.

Every reading gives NULL for text it cannot read; none raises under ANSI mode.
The standard date reading is written once as Spark SQL text, so the same rules
back the DataFrame API and the SQL functions registered by
:mod:`monsoon.functions.sql_functions`. Each reading refers to its input text at
most twice, so the expressions stay small when Catalyst inlines them into
filters and aggregates, and whole-stage code generation compiles them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed by "trimming": space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\u000b\u000c\r"

TRIM_SQL = "btrim({x}, ' \\t\\n\\u000B\\u000C\\r')"

# Ranges of a one- or two-digit month (1-12) and day (1-31), and a four-digit year.
_MONTH = "(0?[1-9]|1[0-2])"
_DAY = "(0?[1-9]|[12][0-9]|3[01])"
_YEAR = "([0-9]{{4}})"

# Trimmed text rewritten to a marked 'Dyyyy-M-d' form by three anchored rewrites tried in
# order: M/d/yyyy, then d/M/yyyy, then yyyy-M-d. The first rewrite that matches wins; later
# ones cannot match its output. A letter D of the text itself is removed first, so only rewritten
# text has the mark.
_MARKED = (
    "regexp_replace(regexp_replace(regexp_replace(translate(" + TRIM_SQL + ", 'Dd', '??'), "
    "'^" + _MONTH + "/" + _DAY + "/" + _YEAR + "$', 'D$3-$1-$2'), "
    "'^" + _DAY + "/" + _MONTH + "/" + _YEAR + "$', 'D$3-$2-$1'), "
    "'^" + _YEAR + "-" + _MONTH + "-" + _DAY + "$', 'D$1-$2-$3')"
)
_MARKED_PATTERN = "'\\'D\\'yyyy-M-d'"

# The standard date reading of text {x}: a real calendar date reads as itself; a day past the
# month's end (2/30/2015) reads as the month's last day (2015-02-28); anything else is NULL.
STANDARD_DATE_SQL = (
    "coalesce(try_to_date(" + _MARKED + ", " + _MARKED_PATTERN + "), "
    "last_day(try_to_date(regexp_replace(" + _MARKED + ", '-[0-9]{{1,2}}$', '-1'), "
    + _MARKED_PATTERN + ")))"
)

# The strict reading of text {x}: M/d/yyyy only, no surrounding spaces, a real calendar date.
STRICT_DATE_SQL = (
    "CASE WHEN {x} RLIKE '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$' "
    "THEN try_to_date({x}, 'M/d/yyyy') END"
)


def _column(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def trimmed(column: str | Column) -> Column:
    """The text without surrounding white space."""
    return F.btrim(_column(column), F.lit(WHITESPACE))


def read_integer(column: str | Column) -> Column:
    """The text as an INT when it is a base-10 integer (optional sign) after trimming, else NULL."""
    t = trimmed(column)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def read_number(column: str | Column) -> Column:
    """The text as a DOUBLE when it is a finite decimal number after trimming, else NULL."""
    t = trimmed(column)
    value = t.try_cast("double")
    return F.when(t.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
                  & (F.abs(value) < F.lit(float("inf"))), value)


def read_date(column: str) -> Column:
    """The standard date reading of text column ``column`` (see ``STANDARD_DATE_SQL``)."""
    return F.expr(STANDARD_DATE_SQL.format(x=f"`{column}`"))


def with_standard_date(df: DataFrame, text: str | Column, out: str) -> DataFrame:
    """Adds DATE column ``out``: the standard reading of ``text`` (a column name or Column).

    M/d/yyyy, else d/M/yyyy, else yyyy-M-d after trimming; month and day have one or two
    digits and the year four; the first reading with month 1-12 and day 1-31 wins.
    """
    if isinstance(text, str):
        return df.withColumn(out, read_date(text))
    tmp = f"_{out}_text"
    return df.withColumn(tmp, text).withColumn(out, read_date(tmp)).drop(tmp)


def read_date_strict(column: str) -> Column:
    """The strict M/d/yyyy reading of a text column; NULL for anything else."""
    return F.expr(STRICT_DATE_SQL.format(x=f"`{column}`"))


def nan_to_null(column: str) -> Column:
    """A DOUBLE column with NaN replaced by NULL."""
    c = F.col(column)
    return F.when(~F.isnan(c), c)


def finite(column: str) -> Column:
    """True when a DOUBLE column holds a finite number (not NULL, NaN or infinite)."""
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
