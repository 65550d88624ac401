"""Reports over the hand-made eight-row feed against worked-out answers."""

from __future__ import annotations

import pytest

from monsoon.operators import climate, extremes, precipitation, radiation, temperature
from monsoon.sources.observations import curate_observations, observation_rejects
from monsoon.sources.registry import clean_locations
from tests.fixture import raw_frame, registry_frame


@pytest.fixture(scope="module")
def feed(spark):
    raw = raw_frame(spark)
    stations = clean_locations(registry_frame(spark))
    return raw, curate_observations(raw), stations


def test_rejects_check_id_before_date(feed):
    raw, _, _ = feed
    got = sorted((r.location_id, r.date, r.reason) for r in observation_rejects(raw).collect())
    assert got == [("1", "13/13/2021", "bad_date"), ("x", "6/1/2021", "bad_id")]


def test_district_monthly_report(feed):
    _, curated, stations = feed
    got = {(r.district, r.month): (r.total_precipitation, r.mean_temperature, r.record_count)
           for r in precipitation.district_monthly_report(curated, stations).collect()}
    assert got == {("Alpha", 2): (10.0, 27.0, 2), ("Alpha", 10): (10.0, 27.0, 1),
                   ("Beta[1]", 5): (2.0, 16.0, 1), ("Unknown_9", 5): (1.0, 20.0, 1)}
    row = precipitation.district_monthly_report(curated, stations).filter("district = 'Alpha' AND month = 2").first()
    assert row.summary == ("Alpha had a total precipitation of 10.00 hours with a mean temperature of "
                           "27.00°C for 2nd month")


def test_period_totals_count_rows_with_bad_ids(feed):
    raw, _, _ = feed
    got = {(r.year, r.month): r.total_precipitation
           for r in precipitation.precipitation_by_period(raw).collect()}
    assert got == {(2021, 2): 10.0, (2021, 5): 6.0, (2021, 6): 5.0, (2021, 10): 10.0}


def test_wettest_period_breaks_ties_by_text_key(feed):
    raw, _, _ = feed
    best = precipitation.wettest_period(precipitation.precipitation_by_period(raw)).collect()
    assert [(b.year, b.month) for b in best] == [(2021, 10)]
    assert best[0].summary == "10th month in 2021 had the highest total precipitation of 10.00 hours"


def test_wettest_month_by_district_prefers_month_first_as_text(feed):
    _, curated, stations = feed
    report = precipitation.district_monthly_report(curated, stations)
    alpha = precipitation.wettest_month_by_district(report).filter("district = 'Alpha'").first()
    assert (alpha.month, alpha.quarter_label) == (10, "Oct-Dec")


def test_hottest_month_by_year_takes_lowest_month_on_ties(feed):
    raw, _, stations = feed
    base = temperature.weekly_temperature_base(raw, stations)
    rows = temperature.hottest_month_by_year(base).collect()
    assert [(r.year, r.month, r.avg_max_temperature_C) for r in rows] == [(2021, 2, 31.0)]


def test_weekly_max_by_district_and_hot_weeks(feed):
    raw, _, stations = feed
    base = temperature.weekly_temperature_base(raw, stations)
    weekly = temperature.weekly_max_by_district(base)
    got = sorted((r.district, r.week_of_year, r.weekly_max_temperature_C, r.days_in_week)
                 for r in weekly.collect())
    assert got == [("Alpha", 5, 30.0, 1), ("Alpha", 6, 32.0, 1)]
    dist = temperature.hot_week_distribution(weekly).first()
    assert (dist.weeks_above_30, dist.weeks_below_30, dist.percentage_above_30,
            dist.percentage_below_30) == (1, 1, 50.0, 50.0)


def test_radiation_share(feed):
    _, curated, stations = feed
    got = {(r.district, r.month): (r.total_radiation, r.radiation_above_threshold, r.percentage_above_threshold)
           for r in radiation.radiation_share(curated, stations).collect()}
    assert got == {("Alpha", 2): (40.0, 25.0, 62.5), ("Alpha", 10): (0.0, 0.0, 0.0),
                   ("Beta[1]", 5): (40.0, 30.0, 75.0), ("Unknown_9", 5): (16.0, 16.0, 100.0)}


def test_seasonal_evapotranspiration_uses_strict_dates(feed):
    raw, _, stations = feed
    got = [(r.district, r.season, r.avg_evapotranspiration, r.record_count)
           for r in climate.seasonal_evapotranspiration(raw, stations).collect()]
    assert got == [("Alpha", "Sep-Mar", 3.0, 3)]


def test_extremes(feed):
    raw, curated, stations = feed
    report = precipitation.district_monthly_report(curated, stations)
    threshold = extremes.extreme_threshold(report)
    assert threshold.first().threshold == 10.0
    assert all(r.extreme_months == 0 for r in extremes.extreme_events_by_district(report, threshold).collect())
    period = precipitation.precipitation_by_period(raw)
    assert all(r.extreme_months == 0 for r in extremes.extreme_events_by_year(period, threshold).collect())
