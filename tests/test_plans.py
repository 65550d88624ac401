"""Plan shape: broadcast dimension joins, pruned scans, partial aggregation, no Python evaluation."""

from __future__ import annotations

import pytest

from monsoon.operators import climate, precipitation, radiation, station_days, temperature
from monsoon.sources import tables
from monsoon.sources.observations import curate_observations
from monsoon.sources.registry import clean_locations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, sf_small):
    raw = tables.read_table(spark, sf_small, "weather_obs")
    return raw, curate_observations(raw), clean_locations(tables.registry(spark, sf_small))


def test_reports_broadcast_the_station_dimension(inputs):
    raw, curated, stations = inputs
    for df in (precipitation.district_monthly_report(curated, stations),
               radiation.radiation_share(curated, stations),
               climate.seasonal_evapotranspiration(raw, stations),
               temperature.weekly_temperature_base(raw, stations)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert "EvalPython" not in plan


def test_scan_reads_only_needed_columns_and_aggregates_partially(inputs):
    raw, curated, stations = inputs
    plan = _plan(precipitation.district_monthly_report(curated, stations))
    assert "ReadSchema: struct<location_id:string,date:string,temperature_2m_mean:double,precipitation_hours:double>" in plan
    assert "partial_sum" in plan


def test_wettest_period_is_a_top_one_not_a_global_sort(inputs):
    raw, _, _ = inputs
    plan = _plan(precipitation.wettest_period(precipitation.precipitation_by_period(raw)))
    assert "TakeOrderedAndProject" in plan


def test_station_days_shuffle_the_measures_once(inputs):
    plan = _plan(station_days.station_day_record(inputs[1]))
    assert sum("partial_max" in line for line in plan.splitlines()) == 1
