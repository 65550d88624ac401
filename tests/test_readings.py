"""Readings of raw text: station ids, numbers, the standard and strict date readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from monsoon.functions.calendar import week_of_year
from monsoon.functions.parsing import read_date, read_date_strict, read_integer, read_number
from monsoon.functions.sql_functions import register_calendar_functions

D = dt.date

DATES = [
    ("1/2/2010", D(2010, 1, 2)), ("13/2/2010", D(2010, 2, 13)), ("2/30/2011", D(2011, 2, 28)),
    (" 02/05/2021 ", D(2021, 2, 5)), ("2021-5-14", D(2021, 5, 14)), ("2021-05-04", D(2021, 5, 4)),
    ("13/13/2021", None), ("7/4/19", None), ("n/a", None), ("", None), (None, None),
    ("2015-2-32", None), ("0/5/2015", None), ("31/12/2020", D(2020, 12, 31)),
    ("2/29/2020", D(2020, 2, 29)), ("2/29/2021", D(2021, 2, 28)), ("4/31/2022", D(2022, 4, 30)),
    ("12/12/2012x", None), ("2012-12-1", D(2012, 12, 1)), ("\t3/4/2016\r", D(2016, 3, 4)),
    ("31/4/2022", D(2022, 4, 30)), ("001/2/2010", None), ("1/2/20100", None),
]


def test_standard_date_reading(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "d string")
    got = [r[0] for r in df.select(read_date("d")).collect()]
    assert got == [e for _, e in DATES]


def test_strict_reading_accepts_only_real_month_first_dates(spark):
    cases = [("1/2/2010", D(2010, 1, 2)), ("2/30/2011", None), (" 1/2/2010", None),
             ("13/2/2010", None), ("2021-5-14", None), ("12/31/2020", D(2020, 12, 31))]
    df = spark.createDataFrame([(t,) for t, _ in cases], "d string")
    assert [r[0] for r in df.select(read_date_strict("d")).collect()] == [e for _, e in cases]


def test_integer_and_number_readings(spark):
    cases = [(" 12 ", 12, 12.0), ("+5", 5, 5.0), ("-3", -3, -3.0), ("1.5", None, 1.5), ("12a", None, None),
             ("NA", None, None), ("", None, None), (None, None, None), ("99999999999", None, 99999999999.0),
             ("007", 7, 7.0), ("NaN", None, None), ("Infinity", None, None), ("1,5", None, None),
             ("-", None, None), ("3.00", None, 3.0), ("1e3", None, 1000.0)]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "d string")
    rows = df.select(read_integer("d"), read_number("d")).collect()
    assert [(r[0], r[1]) for r in rows] == [(i, n) for _, i, n in cases]


def test_weeks_are_blocks_from_first_of_january(spark):
    days = [D(2021, 1, 1), D(2021, 1, 7), D(2021, 1, 8), D(2020, 12, 31), D(2021, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(week_of_year(F.col("d"))).collect()] == [1, 1, 2, 53, 53]


def test_sql_functions_agree_with_dataframe_readings(spark, sf_mid):
    from monsoon import jobs
    sql = jobs.calendar_sql_functions(spark, sf_mid)
    base = sql.withColumn("_d", read_date("date"))
    mismatched = base.filter(
        ~F.equal_null(F.col("year"), F.year("_d")) | ~F.equal_null(F.col("month"), F.month("_d"))
        | ~F.equal_null(F.col("day_of_year"), F.dayofyear("_d"))
        | ~F.equal_null(F.col("week_of_year"), week_of_year(F.col("_d"))))
    assert mismatched.count() == 0
    assert set(register_calendar_functions(spark)) == {"parseYear", "parseMonth", "parseDayOfYear",
                                                       "parseWeekOfYear"}


def test_calendar_parts_and_curated_layout(spark, sf_small):
    from monsoon import jobs
    from monsoon.functions.calendar import with_calendar_parts
    from monsoon.sources.observations import CURATED_COLUMNS
    df = with_calendar_parts(spark.createDataFrame([(D(2021, 12, 31),)], "obs_date date"))
    assert tuple(df.first()) == (D(2021, 12, 31), 2021, 12, 365, 53)
    assert jobs.curated_observations(spark, sf_small).columns == CURATED_COLUMNS
