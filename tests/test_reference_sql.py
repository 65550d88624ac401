"""Reports against their DuckDB reference SQL on the sf0.01 tables and the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from monsoon import jobs
from monsoon.operators import climate, extremes, modelling, precipitation, profiling, radiation, temperature
from monsoon.sources import lines, observations, registry
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_root

CASES = [
    ("curated_observations", jobs.curated_observations, observations.CURATED_OBSERVATIONS_SQL),
    ("observation_rejects", jobs.observation_rejects, observations.OBSERVATION_REJECTS_SQL),
    ("clean_locations", jobs.clean_locations, registry.CLEAN_LOCATIONS_SQL),
    ("district_monthly_report", jobs.district_monthly_report, precipitation.DISTRICT_MONTHLY_REPORT_SQL),
    ("precipitation_by_period", jobs.precipitation_by_period, precipitation.PRECIPITATION_BY_PERIOD_SQL),
    ("seasonal_evapotranspiration", jobs.seasonal_evapotranspiration,
     climate.SEASONAL_EVAPOTRANSPIRATION_SQL),
    ("radiation_share", jobs.radiation_share, radiation.RADIATION_SHARE_SQL),
    ("city_temperature_stats", jobs.city_temperature_stats, temperature.CITY_TEMPERATURE_STATS_SQL),
    ("monthly_mean_max_overall", jobs.monthly_mean_max_overall, temperature.MONTHLY_MEAN_MAX_OVERALL_SQL),
    ("hottest_month_by_year", jobs.hottest_month_by_year, temperature.HOTTEST_MONTH_BY_YEAR_SQL),
    ("weekly_max_overall", jobs.weekly_max_overall, temperature.WEEKLY_MAX_OVERALL_SQL),
    ("weekly_max_by_district", jobs.weekly_max_by_district, temperature.WEEKLY_MAX_BY_DISTRICT_SQL),
    ("weekly_max_local", jobs.weekly_max_local, temperature.WEEKLY_MAX_LOCAL_SQL),
    ("monthly_mean_max_temp", jobs.monthly_mean_max_temp, temperature.MONTHLY_MEAN_MAX_TEMP_SQL),
    ("wettest_period", jobs.wettest_period, precipitation.WETTEST_PERIOD_SQL),
    ("extreme_threshold", jobs.extreme_threshold, extremes.EXTREME_THRESHOLD_SQL),
    ("date_range", jobs.date_range, profiling.DATE_RANGE_SQL),
    ("station_coverage", jobs.station_coverage, profiling.STATION_COVERAGE_SQL),
    ("resent_observations", jobs.resent_observations, profiling.RESENT_OBSERVATIONS_SQL),
    ("delivery_lag_by_file", jobs.delivery_lag_by_file, profiling.DELIVERY_LAG_BY_FILE_SQL),
    ("et_training_table", jobs.et_training_table, modelling.ET_TRAINING_TABLE_SQL),
    ("district_monthly_by_year", jobs.district_monthly_by_year, precipitation.DISTRICT_MONTHLY_BY_YEAR_SQL),
    ("wettest_month_by_district", jobs.wettest_month_by_district, precipitation.WETTEST_MONTH_BY_DISTRICT_SQL),
    ("top_districts_by_precipitation", jobs.top_districts_by_precipitation,
     precipitation.TOP_DISTRICTS_BY_PRECIPITATION_SQL),
    ("district_report_round_trip", jobs.district_report_round_trip, precipitation.DISTRICT_REPORT_ROUND_TRIP_SQL),
    ("period_report_round_trip", jobs.period_report_round_trip, precipitation.PERIOD_REPORT_ROUND_TRIP_SQL),
    ("extreme_events_by_district", jobs.extreme_events_by_district, extremes.EXTREME_EVENTS_BY_DISTRICT_SQL),
    ("extreme_events_by_year", jobs.extreme_events_by_year, extremes.EXTREME_EVENTS_BY_YEAR_SQL),
    ("hottest_month_by_district", jobs.hottest_month_by_district, temperature.HOTTEST_MONTH_BY_DISTRICT_SQL),
    ("months_at_group_max", jobs.months_at_group_max, temperature.MONTHS_AT_GROUP_MAX_SQL),
    ("hot_week_distribution", jobs.hot_week_distribution, temperature.HOT_WEEK_DISTRIBUTION_SQL),
    ("hottest_month_comparison", jobs.hottest_month_comparison, temperature.HOTTEST_MONTH_COMPARISON_SQL),
    ("top_cities_by_temperature", jobs.top_cities_by_temperature, temperature.TOP_CITIES_BY_TEMPERATURE_SQL),
    ("weekly_report_reader", jobs.weekly_report_reader, temperature.WEEKLY_REPORT_READER_SQL),
    ("radiation_share_report", jobs.radiation_share_report, radiation.RADIATION_SHARE_REPORT_SQL),
    ("district_month_climate", jobs.district_month_climate, climate.DISTRICT_MONTH_CLIMATE_SQL),
    ("attach_district", jobs.attach_district, observations.ATTACH_DISTRICT_SQL),
    ("calendar_sql_functions", jobs.calendar_sql_functions, observations.CALENDAR_SQL_FUNCTIONS_SQL),
    ("null_counts", jobs.null_counts, profiling.NULL_COUNTS_SQL),
    ("duplicate_observations", jobs.duplicate_observations, profiling.DUPLICATE_OBSERVATIONS_SQL),
    ("monthly_et_correlations", jobs.monthly_et_correlations, profiling.MONTHLY_ET_CORRELATIONS_SQL),
    ("describe_columns", jobs.describe_columns, modelling.DESCRIBE_COLUMNS_SQL),
    ("low_et_profile", jobs.low_et_profile, modelling.LOW_ET_PROFILE_SQL),
    ("scan_positional_lines", jobs.scan_positional_lines, lines.SCAN_POSITIONAL_LINES_SQL),
    ("ingest_counters", jobs.ingest_counters, lines.INGEST_COUNTERS_SQL),
    ("normalize_headers", jobs.normalize_headers, lines.NORMALIZE_HEADERS_SQL),
    ("scan_measure", jobs.scan_measure, lines.SCAN_MEASURE_SQL),
    ("register_weather_tables", jobs.register_weather_tables, lines.REGISTER_WEATHER_TABLES_SQL),
    ("correlation_matrix", jobs.correlation_matrix, modelling.CORRELATION_MATRIX_SQL),
    ("target_correlations", jobs.target_correlations, modelling.TARGET_CORRELATIONS_SQL),
    ("standardize_features", jobs.standardize_features, modelling.STANDARDIZE_FEATURES_SQL),
    ("report_preview", jobs.report_preview, precipitation.REPORT_PREVIEW_SQL),
    ("line_district_monthly_report", jobs.line_district_monthly_report, lines.LINE_DISTRICT_MONTHLY_REPORT_SQL),
    ("line_precipitation_by_period", jobs.line_precipitation_by_period, lines.LINE_PRECIPITATION_BY_PERIOD_SQL),
    ("station_month_completeness", jobs.station_month_completeness, profiling.STATION_MONTH_COMPLETENESS_SQL),
]

TABLES = ["weather_obs", "locations", "weather_lines", "et_scenarios"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, run, sql):
    base = os.path.join(data_root(), folder)
    expected = rows_of_sql(duck(base, TABLES), sql)
    actual = rows_of_spark(run(spark, base))
    assert_same_rows(actual, expected)
