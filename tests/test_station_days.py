"""Station days, the reports on them and the models per period, against plain-Python answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from monsoon import jobs
from monsoon.operators import modelling, station_days
from monsoon.sources import tables
from monsoon.sources.observations import curate_observations
from tests.fixture import FEED_FIELDS, RAW_SCHEMA


@pytest.fixture(scope="module")
def days(spark, sf_small):
    return jobs.station_day_record(spark, sf_small).toPandas()


def test_a_correction_replaces_values_but_its_gaps_erase_nothing(spark):
    # Made-up deliveries of one day: a first one, its exact copy, and a later correction with a gap.
    def delivery(file, line, loaded, **values):
        row = {f: None for f in FEED_FIELDS} | {"location_id": "3", "date": "5/1/2020"} | values
        return tuple(row[f] for f in FEED_FIELDS) + (file, line, dt.datetime(2020, loaded, 1))
    first = delivery("b.csv", 2, 6, temperature_2m_max=20.0, rain_sum=1.0)
    later = delivery("a.csv", 9, 7, temperature_2m_max=25.0, sunrise="06:00")
    raw = spark.createDataFrame([later, first, first], RAW_SCHEMA)
    (row,) = station_days.station_day_record(curate_observations(raw)).collect()
    assert (row.temperature_2m_max, row.rain_sum, row.sunrise, row.precipitation_sum) == (25.0, 1.0, "06:00", None)
    assert (row.deliveries, row.last_loaded_at) == (2, dt.datetime(2020, 7, 1))


def test_station_days_equal_the_last_values(spark, sf_small, days):
    rows = jobs.curated_observations(spark, sf_small).toPandas().sort_values(["loaded_at", "src_file", "src_line"])
    columns = ["temperature_2m_max", "rain_sum", "et0_fao_evapotranspiration", "weather_code"]
    expected = rows.groupby(["location_id", "obs_date"])[columns].last().sort_index()
    got = days.set_index(["location_id", "obs_date"])[columns].sort_index()
    pd.testing.assert_frame_equal(got, expected, check_dtype=False)


def test_water_deficit_equals_a_day_by_day_count(spark, sf_small, days):
    got = {(r.location_id, r.obs_date): r.deficit_mm for r in jobs.daily_water_deficit(spark, sf_small).collect()}
    usable = days.dropna(subset=["precipitation_sum", "et0_fao_evapotranspiration"]).sort_values(["location_id", "obs_date"])
    deficit, before = 0.0, None
    for r in usable.itertuples():
        season = (r.location_id, (r.obs_date.year * 12 + r.obs_date.month - 4) // 12, r.obs_date.month in range(4, 9))
        deficit = max(0.0, (deficit if season == before else 0.0) + r.et0_fao_evapotranspiration - r.precipitation_sum)
        before = season
        assert abs(got.pop((r.location_id, r.obs_date)) - deficit) < 0.00501
    assert not got


def test_spells_equal_a_day_by_day_search(spark, sf_small, days):
    got = {(r.location_id, r.kind, r.start_date, r.end_date, r.days) for r in jobs.weather_spells(spark, sf_small).collect()}
    expected = set()
    for kind, chosen in (("hot", days[days.temperature_2m_max > 30]), ("dry", days[days.precipitation_hours == 0])):
        dates = set(zip(chosen.location_id, chosen.obs_date))
        for station, start in dates:
            if (station, start - dt.timedelta(1)) not in dates:
                end = start
                while (station, end + dt.timedelta(1)) in dates:
                    end += dt.timedelta(1)
                expected.add((station, kind, start, end, (end - start).days + 1))
    assert got == expected and {k for _, k, *_ in got} == {"hot", "dry"}


def test_trends_equal_a_fit_of_the_anomalies(spark, sf_small, days):
    names = {r.location_id: r.district for r in jobs.clean_locations(spark, sf_small).collect()}
    days = days.assign(district=[names.get(i) or f"Unknown_{i}" for i in days.location_id],
                       month=[d.month for d in days.obs_date], x=[d.toordinal() - 736000 for d in days.obs_date])
    got = {(r.district, r.measure): r for r in jobs.district_climate_trends(spark, sf_small).collect()}
    for measure in station_days.TREND_MEASURES:
        usable = days.dropna(subset=[measure])
        usable = usable.assign(a=usable[measure] - usable.groupby(["location_id", "month"])[measure].transform("mean"))
        for district, part in usable.groupby("district"):
            row = got.pop((district, measure))
            assert row.station_days == len(part)
            if part.x.nunique() == 1:
                assert row.trend_per_decade is None
            else:
                x = part.x - part.x.mean()
                assert abs(row.trend_per_decade - (x * part.a).sum() / (x * x).sum() * 3652.5) < 1e-5
    assert not got


def _fit(rows, columns, label):
    x = np.column_stack([np.ones(len(rows)), rows[columns]])
    beta, _, rank, _ = np.linalg.lstsq(x, rows[label], rcond=None)
    return beta if rank == 4 else None


def test_monthly_models_equal_least_squares(spark, sf_mid):
    table = jobs.curated_observations(spark, sf_mid).toPandas().assign(sun=lambda d: d.sunshine_duration / 3600)
    columns, label = ["precipitation_hours", "sun", "wind_speed_10m_max"], "et0_fao_evapotranspiration"
    table = table.dropna(subset=[*columns, label])
    models = jobs.monthly_et_models(spark, sf_mid).collect()
    assert [m.month for m in models] == list(range(1, 13))
    for m in models:
        rows = table[table.month == m.month]
        beta = _fit(rows, columns, label)
        error = rows[label] - np.column_stack([np.ones(len(rows)), rows[columns]]) @ beta
        assert m.rows == len(rows) and np.allclose([m.intercept, m.b_precipitation, m.b_sunshine, m.b_wind], beta, atol=1e-8)
        assert abs(m.rmse - np.sqrt((error ** 2).mean())) < 1e-8 and abs(m.r2 - 1 + (error ** 2).sum() / (rows[label].var(ddof=0) * len(rows))) < 1e-8
        assert m.equation.startswith(f"ET = {m.intercept:.4f}") and m.equation.endswith("*wind_speed")


def test_backtest_learns_from_earlier_years_only(spark, sf_mid):
    table = modelling.et_training_table(tables.observations(spark, sf_mid), extra=["year"]).toPandas()
    got = {r.year: r for r in jobs.et_yearly_backtest(spark, sf_mid).collect()}
    assert sorted(got) == sorted(table.year.unique())[1:]
    for year, r in got.items():
        train, test = table[table.year < year], table[table.year == year]
        error = test[modelling.LABEL] - np.column_stack([np.ones(len(test)), test[modelling.FEATURES]]) @ _fit(train, modelling.FEATURES, modelling.LABEL)
        assert (r.train_rows, r.test_rows) == (len(train), len(test))
        assert abs(r.rmse - np.sqrt((error ** 2).mean())) < 1e-8 and abs(r.mae - error.abs().mean()) < 1e-8


def test_residual_quartiles_interpolate(spark):
    resid = spark.createDataFrame([(float(v), None) for v in (4, 1, 3, 2, 2, 9)], "error double, pct_error double")
    got = [tuple(r) for r in modelling.residual_quartiles(resid).collect()]
    assert got == [("error", 6, 2.0, 2.5, 3.75), ("pct_error", 0, None, None, None)]


def test_same_station_days_from_repeated_and_reordered_rows(spark, sf_small, days):
    rows = jobs.curated_observations(spark, sf_small)
    twice = station_days.station_day_record(rows.union(rows).orderBy(F.rand(1)))
    assert twice.exceptAll(jobs.station_day_record(spark, sf_small)).count() == 0 and twice.count() == len(days)


def test_comfort_ranks_need_a_whole_year(spark):
    # Station 1 is mild all year, 2 too hot in half of the months, 3 only reports in May, 4 is not registered.
    rows = [(i, dt.date(2020, m, 1), 12.0, 35.0 if i == 2 and m > 6 else 20.0, 15.0 + m * i)
            for i in (1, 2, 3, 4) for m in range(1, 13) if i != 3 or m == 5]
    days = spark.createDataFrame(rows, "location_id INT, obs_date DATE, temperature_2m_min DOUBLE, "
                                       "temperature_2m_max DOUBLE, temperature_2m_mean DOUBLE")
    stations = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "location_id INT, district STRING")
    got = sorted(tuple(r) for r in station_days.temperate_cities(days, stations).collect())
    assert got == [(1, "A", 12, 100.0, 11.0, 1), (2, "B", 12, 50.0, 22.0, 2), (3, None, 1, 100.0, 0.0, None)]
