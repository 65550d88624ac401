"""Reports do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

import pytest

from monsoon import jobs

REPORTS = ["curated_observations", "delivery_lag_by_file", "resent_observations", "precipitation_by_period",
           "seasonal_evapotranspiration", "scan_positional_lines", "weekly_max_by_district"]


def _rows(spark, sf, name):
    return sorted(map(repr, getattr(jobs, name)(spark, sf).collect()))


@pytest.mark.parametrize("key,values", [("spark.sql.ansi.enabled", ["true", "false"]),
                                        ("spark.sql.session.timeZone", ["UTC", "America/Los_Angeles"])])
def test_same_rows_under_other_settings(spark, sf_small, key, values):
    before = spark.conf.get(key)
    try:
        results = []
        for value in values:
            spark.conf.set(key, value)
            results.append({name: _rows(spark, sf_small, name) for name in REPORTS})
        assert results[0] == results[1]
    finally:
        spark.conf.set(key, before)
