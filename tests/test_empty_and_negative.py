"""Edge cases: an empty feed, and half-up rounding of negative means."""

from __future__ import annotations

import datetime as dt

import pytest

from monsoon.operators import climate, extremes, precipitation, profiling, radiation, temperature
from monsoon.sources.observations import curate_observations, observation_rejects
from monsoon.sources.registry import clean_locations
from tests.fixture import FEED_FIELDS, RAW_SCHEMA, raw_frame, registry_frame


@pytest.fixture(scope="module")
def empty(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    return raw, clean_locations(registry_frame(spark))


def test_reports_over_an_empty_feed(empty):
    raw, stations = empty
    curated = curate_observations(raw)
    report = precipitation.district_monthly_report(curated, stations)
    period = precipitation.precipitation_by_period(raw)
    base = temperature.weekly_temperature_base(raw, stations)
    for df in (curated, observation_rejects(raw), report, period, precipitation.wettest_period(period),
               climate.seasonal_evapotranspiration(raw, stations), radiation.radiation_share(curated, stations),
               temperature.hottest_month_by_year(base), temperature.weekly_max_overall(base),
               profiling.station_coverage(curated, stations), profiling.duplicate_observations(raw)):
        assert df.count() == 0
    threshold = extremes.extreme_threshold(report).first()
    assert (threshold.threshold, threshold.district_months) == (0.0, 0)
    assert profiling.date_range(curated).first() == (None, None)
    assert all(r.null_count == 0 for r in profiling.null_counts(raw).collect())


def test_negative_means_round_half_up_away_from_zero(spark):
    stations = clean_locations(registry_frame(spark))
    base = raw_frame(spark).limit(0)
    # Made-up winter rows at one station: mean temperatures average to exactly -2.345.
    rows = []
    for line, mean in enumerate([-2.34, -2.35, -2.34, -2.35], start=2):
        rows.append(("0", "1/5/2022", -1.0, mean, 0.0, 1.0, 0.5, line))
    records = []
    for ident, date, tmax, tmean, hours, rad, et0, line in rows:
        values = {f: None for f in FEED_FIELDS}
        values.update(location_id=ident, date=date, temperature_2m_max=tmax, temperature_2m_mean=tmean,
                      precipitation_hours=hours, shortwave_radiation_sum=rad, et0_fao_evapotranspiration=et0)
        records.append(tuple(values[f] for f in FEED_FIELDS) + ("winter.csv", line, dt.datetime(2022, 2, 1)))
    raw = base.unionByName(spark.createDataFrame(records, RAW_SCHEMA))
    row = precipitation.district_monthly_report(curate_observations(raw), stations).first()
    assert row.mean_temperature == -2.35
    assert "mean temperature of -2.35°C" in row.summary


def test_load_of_an_empty_feed(spark, empty):
    from monsoon import workspace
    from monsoon.plans import publish
    raw, _ = empty
    out = workspace.run_dir(spark, "test-empty-load")
    counts = publish.load_feed(raw, out)
    assert (counts.read, counts.kept, counts.rejected) == (0, 0, 0)
    assert publish.read_curated(spark, out).count() == 0 and publish.read_quarantine(spark, out).count() == 0
