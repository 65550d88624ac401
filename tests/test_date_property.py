"""The standard date reading against an independent Python statement of its rules."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from monsoon.functions.parsing import read_date


def expected(text: str | None) -> dt.date | None:
    """M/d/yyyy, else d/M/yyyy, else yyyy-M-d; month 1-12, day 1-31; clamp to the month's end."""
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\x0c\r")
    readings = []
    parts = t.split("/")
    if len(parts) == 3 and all(p.isascii() and p.isdigit() for p in parts) \
            and 1 <= len(parts[0]) <= 2 and 1 <= len(parts[1]) <= 2 and len(parts[2]) == 4:
        a, b, y = (int(p) for p in parts)
        readings += [(y, a, b), (y, b, a)]
    parts = t.split("-")
    if len(parts) == 3 and all(p.isascii() and p.isdigit() for p in parts) \
            and len(parts[0]) == 4 and 1 <= len(parts[1]) <= 2 and 1 <= len(parts[2]) <= 2:
        y, m, d = (int(p) for p in parts)
        readings.append((y, m, d))
    for y, m, d in readings:
        if 1 <= m <= 12 and 1 <= d <= 31 and y >= 1:
            return dt.date(y, m, min(d, calendar.monthrange(y, m)[1]))
    return None


def _texts():
    num = st.integers(min_value=0, max_value=40)
    year = st.integers(min_value=1, max_value=2999)
    pad = st.sampled_from(["", " ", "\t", "\r"])

    def slashed(a, b, y, z1, z2, p):
        fa = f"{a:02d}" if z1 else str(a)
        fb = f"{b:02d}" if z2 else str(b)
        return f"{p}{fa}/{fb}/{y:04d}{p}"

    def dashed(y, m, d, z, p):
        month = f"{m:02d}" if z else str(m)
        return f"{p}{y:04d}-{month}-{d}{p}"

    return st.one_of(
        st.builds(slashed, num, num, year, st.booleans(), st.booleans(), pad),
        st.builds(dashed, year, num, num, st.booleans(), pad),
        st.text(alphabet="0123456789/- ", max_size=12),
        st.none())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_texts(), min_size=1, max_size=60))
def test_standard_reading_matches_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(read_date("d")).collect()]
    assert got == [expected(t) for t in texts]
