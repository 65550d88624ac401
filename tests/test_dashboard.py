"""The dashboard document nests the reports it is built from, unchanged."""

from __future__ import annotations

from monsoon import jobs


def test_dashboard_sections_equal_their_reports(spark, sf_small):
    doc = jobs.dashboard_document(spark, sf_small).first()
    wettest = {r.district: (r.month_name, r.month, r.quarter_label, r.precipitation)
               for r in jobs.wettest_month_by_district(spark, sf_small).collect()}
    assert {d: tuple(v) for d, v in doc.most_precipitous.items()} == wettest
    top = [(r.district, r.total) for r in jobs.top_districts_by_precipitation(spark, sf_small).orderBy("rank").collect()]
    assert [(e.district, e.total) for e in doc.top_5_districts] == top
    hot = {r.district: tuple(r)[1:] for r in jobs.hot_week_distribution(spark, sf_small).collect()}
    assert {d: tuple(v) for d, v in doc.temp_analysis.items()} == hot
    series = {r.district: [tuple(e) for e in r.series] for r in jobs.district_month_series(spark, sf_small).collect()}
    assert {d: [tuple(e) for e in v] for d, v in doc.monthly_precip_temp.items()} == series
    assert dict(doc.extreme_events) == {r.district: r.extreme_months
                                        for r in jobs.extreme_events_by_district(spark, sf_small).collect()}
    assert dict(doc.extreme_events_by_year) == {r.year: r.extreme_months
                                                for r in jobs.extreme_events_by_year(spark, sf_small).collect()}
