"""The positional line scan against an independent Python statement of its rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from monsoon.sources.lines import scan_positional_lines
from tests.test_date_property import expected as expected_date

WS = " \t\n\x0b\x0c\r"
NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def _number(text):
    t = text.strip(WS)
    if NUMBER.fullmatch(t):
        value = float(t)
        return value if abs(value) != float("inf") else None
    return None


def _integer(text):
    t = text.strip(WS)
    if re.fullmatch(r"[+-]?[0-9]+", t):
        value = int(t)
        return value if -2**31 <= value < 2**31 else None
    return None


def expected(line: str):
    text = line[:-1] if line.endswith("\r") else line
    fields = text.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    fields = [f.strip(WS) for f in fields] or [""]

    def field(i):
        return fields[i] if i < len(fields) else None

    ident = _integer(field(0)) if field(0) is not None else None
    day = expected_date(field(1))
    mean = _number(field(5)) if field(5) is not None else None
    hours = _number(field(13)) if field(13) is not None else None
    ok = len(fields) >= 14 and day is not None and hours is not None
    return ident, day, mean, hours, ok and ident is not None and mean is not None, ok


def _lines():
    value = st.sampled_from(["", " ", "7", " 12 ", "x", "1.5", "3.00", "NaN", "-", "2/3/2020", "13/2/2020",
                             "2020-2-30", "24", "+4", "1e3"])
    return st.builds(lambda parts, cr, tail: ",".join(parts) + tail + ("\r" if cr else ""),
                     st.lists(value, min_size=0, max_size=22), st.booleans(),
                     st.sampled_from(["", ",", ",,", " "]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_lines(), min_size=1, max_size=40))
def test_positional_scan_matches_rules(spark, lines):
    rows = [("f", 1, "header")] + [("f", i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, line string")
    got = {r.line_no: (r.location_id, r.obs_date, r.temperature_2m_mean, r.precipitation_hours,
                       r.valid_monthly, r.valid_period)
           for r in scan_positional_lines(df).collect()}
    assert got == {i + 2: expected(line) for i, line in enumerate(lines)}
