"""Climate table updates, climate zones, exact ranks and day records against plain versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import pathlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from monsoon.operators import climate_zones, modelling, quantiles, station_days
from monsoon.operators.climate import district_month_climate
from monsoon.plans.climate_table import read_climate_table, refresh_climate_table
from monsoon.sources import tables
from monsoon.sources.observations import curate_observations
from monsoon.sources.registry import clean_locations


def files_of(folder: pathlib.Path) -> dict[str, str]:
    return {str(f): hashlib.sha256(f.read_bytes()).hexdigest() for f in folder.rglob("*") if f.is_file()}


def test_updates_write_only_touched_months(spark, sf_small, tmp_path):
    raw, stations = tables.observations(spark, sf_small), clean_locations(tables.registry(spark, sf_small))
    path = tmp_path / "climate"
    cutoff = F.lit("2024-06-01").cast("timestamp")
    first = refresh_climate_table(raw.filter(F.col("loaded_at") < cutoff), stations, str(path))
    before = files_of(path)
    second = refresh_climate_table(raw, stations, str(path))
    after = files_of(path)
    assert first and second and before.items() <= after.items()
    touched = {tuple(r) for r in curate_observations(raw.filter(F.col("loaded_at") >= cutoff)).select("year", "month").distinct().collect()}
    table = read_climate_table(spark, str(path))
    assert {(r.year, r.month) for r in table.filter(F.col("version") == second).collect()} == touched
    expected = district_month_climate(curate_observations(raw), stations)
    got = table.select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert refresh_climate_table(raw, stations, str(path)) is None and files_of(path) == after


def test_zones_are_close_to_the_best_grouping(spark):
    rnd = random.Random(2)
    for n, zones in ((8, 3), (9, 2)):
        rows = [(i, "d", *(rnd.gauss(10 * (i % zones), 4) for _ in range(3)), 1.0) for i in range(n)]
        table = spark.createDataFrame(rows, "location_id int, district string, " + ", ".join(f"{c} double" for c in climate_zones.PROFILE))
        got = {r.location_id: r.zone for r in climate_zones.climate_zones(table, zones).collect()}
        points = np.array([r[2:] for r in rows])
        spread = points.std(0, ddof=1)
        points = (points - points.mean(0)) / np.where(spread > 0, spread, 1)

        def cost(labels) -> float:
            labels = np.array(labels)
            return sum(((points[labels == z] - points[labels == z].mean(0)) ** 2).sum() for z in set(labels))

        assert cost([got[i] for i in range(n)]) <= 1.25 * min(map(cost, itertools.product(range(zones), repeat=n))) + 1e-9
        warmth = [np.mean([r[2] for r in rows if got[r[0]] == z]) for z in range(1, zones + 1)]
        assert set(got.values()) == set(range(1, zones + 1)) and warmth == sorted(warmth, reverse=True)
    few = climate_zones.climate_zones(table.limit(2), 5).collect()
    assert sorted(r.zone for r in few) == [1, 2]
    assert climate_zones.climate_zones(table.limit(0), 5).count() == 0


@pytest.mark.parametrize("band_rows", [40, 100_000])
def test_exact_ranks_of_several_columns(spark, monkeypatch, band_rows):
    monkeypatch.setattr(quantiles, "BAND_ROWS", band_rows)
    monkeypatch.setattr(quantiles, "ACCURACY", 100)
    rnd = random.Random(3)
    rows = [(rnd.choice([5.0, 5.0, rnd.random() * 9]), rnd.gauss(0, 1), None) for _ in range(3000)] + [(None, 1e9, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    ordered = [sorted(r[i] for r in rows if r[i] is not None) for i in range(3)]
    ranks = {"a": [0, 700, 1500, 2999], "b": [0, 1, 2000, 3000, 3001], "c": [0]}
    expected = {c: [values[k] if k < len(values) else None for k in ranks[c]] for c, values in zip("abc", ordered)}
    assert quantiles.values_at_column_ranks(df, ranks, dict(zip("abc", map(len, ordered)))) == expected


def test_blocks_of_equal_rows_do_not_change_the_split(spark, monkeypatch):
    rows = spark.range(2500).select((F.col("id") % 3).cast("double").alias("x"), F.lit(None).cast("int").alias("y"))
    whole = sorted(map(tuple, modelling.split_labels(rows).collect()), key=str)
    monkeypatch.setattr(modelling, "COPY_BLOCK", 7)
    assert sorted(map(tuple, modelling.split_labels(rows).collect()), key=str) == whole and len(whole) == 2500


def test_trend_of_many_station_days_fits_its_types(spark):
    measures = station_days.TREND_MEASURES
    day = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 366).cast("int"))
    days = spark.range(4_000_000).select((F.col("id") % 50).cast("int").alias("location_id"), day.alias("obs_date"),
                                         *(F.lit(1.5).alias(m) for m in measures))
    stations = spark.range(50).select(F.col("id").cast("int").alias("location_id"), F.lit("one").alias("district"))
    rows = station_days.district_climate_trends(days, stations).collect()
    assert len(rows) == len(measures) and all(r.station_days == 4_000_000 and r.trend_per_decade == 0 for r in rows)


def test_day_record_merges_many_deliveries(spark):
    loaded = dt.datetime(2024, 1, 1)
    rows = [(f"f{i % 3}", i % 40, loaded + dt.timedelta(days=i % 3), float(i % 40) if i % 3 < 2 else None) for i in range(600)]
    raw = spark.createDataFrame(rows, "src_file string, src_line long, loaded_at timestamp, temperature_2m_max double")
    empty = {m: F.lit(None).cast("double") for m in tables.MEASURES if m != "temperature_2m_max"}
    curated = raw.withColumns(empty | {"location_id": F.lit(7), "obs_date": F.lit("2024-01-01").cast("date")}
                              | {c: F.lit("x") for c in ("weather_code", "sunrise", "sunset")})
    record = station_days.station_day_record(curated).first()
    assert (record.temperature_2m_max, record.deliveries, record.rain_sum) == (39.0, len({r[:2] for r in rows}), None)
    assert record.last_loaded_at == loaded + dt.timedelta(days=2)
