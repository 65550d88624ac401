"""Laws that tie reports together, and brute-force checks of reports without reference SQL."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from monsoon import jobs
from monsoon.sources import tables


@pytest.fixture(scope="module")
def odd(spark):
    from tests.conftest import data_root
    import os
    return os.path.join(data_root(), "odd")


def test_curated_plus_rejects_is_the_feed(spark, sf_mid):
    raw = tables.observations(spark, sf_mid).count()
    assert jobs.curated_observations(spark, sf_mid).count() + jobs.observation_rejects(spark, sf_mid).count() == raw


def test_attach_district_keeps_multiplicity(spark, odd):
    assert jobs.attach_district(spark, odd).count() == jobs.curated_observations(spark, odd).count()


def test_yearly_sums_roll_up_to_pooled_report(spark, sf_mid):
    by_year = jobs.district_monthly_by_year(spark, sf_mid).groupBy("district", "month").agg(
        F.sum("total_precipitation").alias("t"), F.sum("record_count").alias("n"))
    pooled = jobs.district_monthly_report(spark, sf_mid)
    joined = pooled.join(by_year, ["district", "month"], "full")
    bad = joined.filter((F.round("t", 2) != F.col("total_precipitation")) | (F.col("n") != F.col("record_count"))
                        | F.col("t").isNull() | F.col("total_precipitation").isNull())
    assert bad.count() == 0


def test_weekly_overall_is_roll_up_of_weekly_by_district(spark, sf_mid):
    by_district = jobs.weekly_max_by_district(spark, sf_mid)
    roll = by_district.groupBy("year", "month", "week_of_year").agg(
        F.max("weekly_max_temperature_C").alias("mx"), F.count("district").alias("nd"),
        F.sum("days_in_week").alias("days"))
    overall = jobs.weekly_max_overall(spark, sf_mid)
    joined = overall.join(roll, ["year", "month", "week_of_year"], "full")
    bad = joined.filter((F.col("mx") != F.col("overall_weekly_max_temperature_C"))
                        | (F.col("nd") != F.col("districts_count")) | (F.col("days") != F.col("total_days"))
                        | F.col("mx").isNull() | F.col("total_days").isNull())
    assert bad.count() == 0


def test_hottest_month_is_within_ties_and_comparison_is_consistent(spark, sf_mid):
    hottest = jobs.hottest_month_by_district(spark, sf_mid)
    ties = jobs.months_at_group_max(spark, sf_mid)
    assert hottest.join(ties, ["district", "year", "month"], "left_anti").count() == 0
    assert ties.select("district", "year").distinct().count() == hottest.count()
    comparison = jobs.hottest_month_comparison(spark, sf_mid)
    assert comparison.count() == hottest.count()
    assert comparison.filter(F.col("same_month") != (F.col("local_month") == F.col("overall_month"))).count() == 0


def test_extreme_threshold_matches_sorted_position(spark, odd):
    totals = sorted(r.total_precipitation for r in jobs.district_monthly_report(spark, odd).collect())
    row = jobs.extreme_threshold(spark, odd).first()
    assert row.district_months == len(totals)
    assert row.threshold == totals[math.floor(0.75 * len(totals))]
    by_district = {r.district: r.extreme_months for r in jobs.extreme_events_by_district(spark, odd).collect()}
    expected = Counter(r.district for r in jobs.district_monthly_report(spark, odd).collect()
                       if r.total_precipitation > row.threshold)
    assert all(by_district[d] == expected.get(d, 0) for d in by_district)


def test_approximate_reports_within_allowed_error(spark, sf_mid):
    totals = sorted(r.total_precipitation for r in jobs.district_monthly_report(spark, sf_mid).collect())
    n = len(totals)
    est = jobs.approx_extreme_threshold(spark, sf_mid).first().threshold_approx
    ranks = [i + 1 for i, v in enumerate(totals) if v == est]
    assert any(abs(r - 0.75 * n) <= 0.01 * n + 1 for r in ranks)
    exact = {(r.year, r.month, r.week_of_year): r.districts_count for r in jobs.weekly_max_overall(spark, sf_mid).collect()}
    for r in jobs.approx_districts_per_week(spark, sf_mid).collect():
        e = exact[(r.year, r.month, r.week_of_year)]
        assert abs(r.districts_count_approx - e) <= 0.05 * e and (e == 0 or r.districts_count_approx >= 1)


def test_approx_quantiles_are_ordered_input_values(spark, sf_mid):
    from monsoon.operators.joins import attach_district
    named = attach_district(jobs.curated_observations(spark, sf_mid), jobs.clean_locations(spark, sf_mid))
    values = (named.filter(F.col("temperature_2m_max").isNotNull())
              .select("district", "temperature_2m_max").toPandas())
    for r in jobs.approx_temperature_quantiles(spark, sf_mid).collect():
        col = sorted(values.loc[values.district == r.district, "temperature_2m_max"])
        assert r.p25 <= r.p50 <= r.p75 and r.rows == len(col)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(col) if x == v]
            assert any(abs(k - q * len(col)) <= 0.01 * len(col) + 1 for k in ranks)


def test_null_counts_and_duplicates_brute_force(spark, odd):
    import pyarrow.parquet as pq
    arrow = pq.read_table(f"{odd}/weather_obs.parquet")
    got = {r.column_name: r.null_count for r in jobs.null_counts(spark, odd).collect()}
    assert got == {c: arrow.column(c).null_count for c in arrow.column_names}
    raw = tables.read_table(spark, odd, "weather_obs").toPandas()
    keyed = raw.astype(str).apply(tuple, axis=1)
    counts = Counter(keyed)
    expected = Counter()
    for key, n in counts.items():
        if n >= 2:
            row = dict(zip(raw.columns, key))
            expected[(row["src_file"], int(row["src_line"]))] += n
    got = Counter({(r.src_file, r.src_line): r.copies for r in jobs.duplicate_observations(spark, odd).collect()})
    assert got == expected


def test_station_coverage_brute_force(spark, odd):
    cur = jobs.curated_observations(spark, odd).select("location_id", "obs_date").toPandas()
    g = cur.groupby("location_id")["obs_date"]
    expected = {k: (len(v), v.nunique(), v.min(), v.max()) for k, v in g}
    got = {r.location_id: (r.row_count, r.distinct_days, r.first_date, r.last_date)
           for r in jobs.station_coverage(spark, odd).collect()}
    assert got == expected


def test_resent_and_delivery_lag_brute_force(spark, odd):
    cur = jobs.curated_observations(spark, odd).select("location_id", "obs_date", "src_file").toPandas()
    files = cur.groupby(["location_id", "obs_date"])["src_file"].nunique()
    expected = {k for k, v in files.items() if v >= 2}
    got = {(r.location_id, r.obs_date) for r in jobs.resent_observations(spark, odd).collect()}
    assert got == expected
    lag = jobs.delivery_lag_by_file(spark, odd)
    raw_files = tables.read_table(spark, odd, "weather_obs").select("src_file").distinct().count()
    assert lag.count() == raw_files
    assert lag.filter(F.col("readable_rows") > F.col("rows")).count() == 0


def test_correlations_are_symmetric_and_bounded(spark, sf_mid):
    m = {(r.x, r.y): r.r for r in jobs.correlation_matrix(spark, sf_mid).collect()}
    assert len(m) == 16
    for (x, y), r in m.items():
        assert r == m[(y, x)] and -1.0 <= r <= 1.0
        if x == y:
            assert r == 1.0
    may = jobs.et_training_table(spark, sf_mid).toPandas()
    assert abs(m[("sunshine_hours", "evapotranspiration")]
               - may["sunshine_hours"].corr(may["evapotranspiration"])) < 1e-9
    ranked = [r.column_name for r in jobs.target_correlations(spark, sf_mid).orderBy("rank").collect()]
    assert ranked[0] == "evapotranspiration"


def test_constant_column_correlation_is_null(spark):
    from monsoon.operators.modelling import correlation_matrix
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0), (1.0, 3.0, 1.0, 5.0), (1.0, 4.0, 2.0, 7.0)],
                               "precipitation_hours DOUBLE, sunshine_hours DOUBLE, wind_speed DOUBLE, "
                               "evapotranspiration DOUBLE")
    m = {(r.x, r.y): r.r for r in correlation_matrix(df).collect()}
    assert m[("precipitation_hours", "precipitation_hours")] is None
    assert m[("precipitation_hours", "wind_speed")] is None


def test_monthly_et_correlations_brute_force(spark, sf_mid):
    cur = jobs.curated_observations(spark, sf_mid).select(
        "month", "precipitation_hours", "sunshine_duration", "wind_speed_10m_max",
        "et0_fao_evapotranspiration").toPandas().dropna()
    for r in jobs.monthly_et_correlations(spark, sf_mid).collect():
        part = cur[cur.month == r.month]
        assert r.rows == len(part)
        assert abs(r.r_sunshine - part["et0_fao_evapotranspiration"].corr(part["sunshine_duration"])) < 1e-9


def test_describe_and_low_et_profile(spark, sf_mid):
    may = jobs.et_training_table(spark, sf_mid).toPandas()
    d = {r.column_name: r for r in jobs.describe_columns(spark, sf_mid).collect()}
    for c in may.columns:
        assert d[c]["count"] == len(may) and abs(d[c]["mean"] - may[c].mean()) < 1e-9
        assert abs(d[c].stddev - may[c].std()) < 1e-9
    low = may[may.evapotranspiration < 1.5]
    p = jobs.low_et_profile(spark, sf_mid).first()
    assert p.rows == len(low) and abs(p.mean_et - low.evapotranspiration.mean()) < 1e-12


def test_repartitioned_input_changes_no_report(spark, sf_mid):
    from monsoon.operators.precipitation import district_monthly_report
    from monsoon.sources.observations import curate_observations
    from monsoon.sources.registry import clean_locations
    raw = tables.read_table(spark, sf_mid, "weather_obs")
    stations = clean_locations(tables.registry(spark, sf_mid))
    a = district_monthly_report(curate_observations(raw), stations)
    b = district_monthly_report(curate_observations(raw.repartition(13, "date")), stations)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_top_lists(spark, sf_mid):
    top = jobs.top_cities_by_temperature(spark, sf_mid).orderBy("rank").collect()
    stats = sorted(jobs.city_temperature_stats(spark, sf_mid).collect(),
                   key=lambda r: (-r.avg_max_temperature, r.location_id))
    assert [r.location_id for r in top] == [r.location_id for r in stats[:10]]
    districts = jobs.top_districts_by_precipitation(spark, sf_mid).orderBy("rank").collect()
    report = pd.DataFrame([r.asDict() for r in jobs.district_monthly_report(spark, sf_mid).collect()])
    sums = report.groupby("district")["total_precipitation"].sum().round(2)
    expected = sorted(sums.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5]
    assert [(r.district, r.total) for r in districts] == [(d, t) for d, t in expected]


def test_hottest_month_from_feed_equals_weekly_table_derivation(spark, odd):
    from monsoon.operators import temperature
    from monsoon.sources.registry import clean_locations
    direct = jobs.hottest_month_by_year(spark, odd)
    via_weeks = temperature.hottest_month_by_year(temperature.weekly_temperature_base(
        tables.observations(spark, odd), clean_locations(tables.registry(spark, odd))))
    assert direct.exceptAll(via_weeks).count() == 0 and via_weeks.exceptAll(direct).count() == 0
