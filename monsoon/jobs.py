"""Runnable reports over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``weather_obs``, ``locations``, ``weather_lines``, ``et_scenarios``) and returns
the report as a DataFrame. Jobs whose reports must also be written put them in
a fresh run folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon import workspace
from monsoon.functions import sql_functions
from monsoon.plans import dashboard, nightly, publish, reports
from monsoon.operators import (approx, climate, extremes, modelling, period_models, precipitation, profiling,
                               radiation, station_days, temperature)
from monsoon.operators import climate_zones as zoning
from monsoon.operators.joins import attach_district as _attach
from monsoon.sources import catalog, lines, tables
from monsoon.sources.observations import curate_observations
from monsoon.sources.registry import clean_locations as _clean


def _curated(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate_observations(tables.observations(spark, base_dir))


def _stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(tables.registry(spark, base_dir))


def _weekly_base(spark: SparkSession, base_dir: str) -> DataFrame:
    # Checkpointed to the shared folder: the weekly table is small, is read several times by
    # one report (months, then weeks), and must not be recomputed from the feed each time.
    workspace.shared_dir(spark)
    base = temperature.weekly_temperature_base(tables.observations(spark, base_dir),
                                               _stations(spark, base_dir))
    return base.checkpoint(eager=True)


def _district_report(spark: SparkSession, base_dir: str) -> DataFrame:
    # Checkpointed: the report is tiny (at most twelve rows per district) and several reports
    # read it more than once (thresholds, rankings, the dashboard), which would otherwise
    # rescan the whole feed for each use.
    workspace.shared_dir(spark)
    report = precipitation.district_monthly_report(_curated(spark, base_dir), _stations(spark, base_dir))
    return report.checkpoint(eager=True)


# --- loading -------------------------------------------------------------------------------

def _load(spark: SparkSession, base_dir: str) -> str:
    out = workspace.run_dir(spark, "load")
    publish.load_feed(tables.observations(spark, base_dir), out)
    return out


def curated_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, validated observation rows (usable station id and date), as written by the load.

    The load writes the curated table and the quarantine in one pass, with their counts.
    """
    return publish.read_curated(spark, _load(spark, base_dir))


def observation_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw observation rows the load quarantines, with 'bad_id' or 'bad_date', as written."""
    return publish.read_quarantine(spark, _load(spark, base_dir))


def clean_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station dimension: one row per integer station id, first registry line wins."""
    return _stations(spark, base_dir)


def attach_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """The district of every curated observation, 'Unknown_<id>' for unregistered stations."""
    named = _attach(_curated(spark, base_dir), _stations(spark, base_dir))
    return named.select("src_file", "src_line", "location_id", "obs_date", "district")


# --- precipitation -------------------------------------------------------------------------

def district_monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precipitation hours and mean temperature per district and calendar month, years pooled.

    Published as key-tab-JSON lines in text-key order with its job counters; returns the
    published rows.
    """
    path = workspace.run_dir(spark, "district-monthly")
    reports.publish_district_monthly(tables.observations(spark, base_dir), _stations(spark, base_dir), path)
    return reports.read_district_report(spark, path)


def district_monthly_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precipitation hours and mean temperature per district, year and month."""
    return precipitation.district_monthly_by_year(_curated(spark, base_dir), _stations(spark, base_dir))


def _period(spark: SparkSession, base_dir: str) -> DataFrame:
    # Checkpointed like the district report: twelve rows a year, read by several reports.
    workspace.shared_dir(spark)
    return precipitation.precipitation_by_period(tables.observations(spark, base_dir)).checkpoint(eager=True)


def precipitation_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precipitation hours over all stations per year and month.

    Published as key-tab-JSON lines in text-key order with the HIGHEST line last; returns the
    published rows.
    """
    path = workspace.run_dir(spark, "period-report")
    reports.write_period_report(_period(spark, base_dir), path)
    back = reports.read_period_report(spark, path)
    return back.select("year", "month", "month_name", F.col("precipitation").alias("total_precipitation"),
                       "record_count")


def wettest_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The year and month with the most precipitation hours over all stations."""
    return precipitation.wettest_period(_period(spark, base_dir))


def wettest_month_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each district's calendar month with the most precipitation hours."""
    return precipitation.wettest_month_by_district(_district_report(spark, base_dir))


def top_districts_by_precipitation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five districts with the most precipitation hours over their months."""
    return precipitation.top_districts_by_precipitation(_district_report(spark, base_dir))


def district_month_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each district's month-ordered precipitation and temperature series."""
    return precipitation.district_month_series(_district_report(spark, base_dir))


# --- evapotranspiration, radiation, combined climate ---------------------------------------

def seasonal_evapotranspiration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily ET0 per registered district in the Sep-Mar and Apr-Aug seasons."""
    report = climate.seasonal_evapotranspiration(tables.observations(spark, base_dir),
                                                 _stations(spark, base_dir))
    return publish.publish_csv(report, workspace.run_dir(spark, "seasonal-et"), ["district", "season"],
                               header=False, single_file=False)


def radiation_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly radiation per district and the share received on days above 15 MJ/m²."""
    return radiation.radiation_share(_curated(spark, base_dir), _stations(spark, base_dir))


def radiation_share_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The radiation share with month names, unit-bearing columns and two decimals."""
    report = radiation.radiation_share_report(_curated(spark, base_dir), _stations(spark, base_dir))
    return publish.publish_csv(report, workspace.run_dir(spark, "radiation-share"),
                               ["district", "year", "month"], header=True, single_file=True)


def district_month_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """One climate summary row per district, year and month."""
    return climate.district_month_climate(_curated(spark, base_dir), _stations(spark, base_dir))


# --- temperature ---------------------------------------------------------------------------

def city_temperature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily-maximum statistics of every registered station."""
    return temperature.city_temperature_stats(_curated(spark, base_dir), _stations(spark, base_dir))


def top_cities_by_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten registered stations with the highest mean daily maximum, published in rank order."""
    top = temperature.top_cities_by_temperature(city_temperature_stats(spark, base_dir))
    return publish.publish_csv(top, workspace.run_dir(spark, "top-cities"), ["rank"], header=False,
                               single_file=False)


def monthly_mean_max_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily maximum per district, year and month."""
    return temperature.monthly_mean_max_temp(_weekly_base(spark, base_dir))


def monthly_mean_max_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily maximum over all stations per year and month."""
    return temperature.monthly_mean_max_overall(
        temperature.monthly_temperature_base(tables.observations(spark, base_dir)))


def hottest_month_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each district's hottest month of each year."""
    return temperature.hottest_month_by_district(_weekly_base(spark, base_dir))


def months_at_group_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """All district-year months tied for the highest mean daily maximum."""
    return temperature.months_at_group_max(_weekly_base(spark, base_dir))


def _one_csv(spark: SparkSession, report: DataFrame, name: str, order: list[str]) -> DataFrame:
    return publish.publish_csv(report, workspace.run_dir(spark, name), order, header=True, single_file=True)


def hottest_month_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each year's hottest month over all stations, published as one CSV file."""
    months = temperature.monthly_temperature_base(tables.observations(spark, base_dir))
    return _one_csv(spark, temperature.hottest_month_by_year(months), "hottest-months", ["year"])


def weekly_max_local(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly maxima inside each district's own hottest month, published as one CSV file."""
    return _one_csv(spark, temperature.weekly_max_local(_weekly_base(spark, base_dir)), "weekly-local",
                    ["district", "year", "month", "week_of_year"])


def _weekly_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    return temperature.weekly_max_by_district(_weekly_base(spark, base_dir))


def weekly_max_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly maxima per district inside each year's overall hottest month, as one CSV file."""
    return _one_csv(spark, _weekly_by_district(spark, base_dir), "weekly-by-district",
                    ["district", "year", "month", "week_of_year"])


def weekly_max_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly maxima over all districts inside each year's overall hottest month, as one CSV file."""
    return _one_csv(spark, temperature.weekly_max_overall(_weekly_base(spark, base_dir)), "weekly-overall",
                    ["year", "month", "week_of_year"])


def hot_week_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district, hottest-month weeks above and below 30 °C."""
    return temperature.hot_week_distribution(_weekly_by_district(spark, base_dir))


def hottest_month_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where a district's own hottest month differs from the year's overall hottest month."""
    return temperature.hottest_month_comparison(_weekly_base(spark, base_dir))


# --- extremes ------------------------------------------------------------------------------

def extreme_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upper-quartile district-month precipitation total."""
    return extremes.extreme_threshold(_district_report(spark, base_dir))


def extreme_events_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district, its months above the extreme threshold."""
    report = _district_report(spark, base_dir)
    return extremes.extreme_events_by_district(report, extremes.extreme_threshold(report))


def extreme_events_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, its all-station months above the district-month extreme threshold."""
    report = _district_report(spark, base_dir)
    return extremes.extreme_events_by_year(_period(spark, base_dir), extremes.extreme_threshold(report))


def approx_extreme_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based estimate of the extreme threshold."""
    return extremes.approx_extreme_threshold(_district_report(spark, base_dir))


def approx_districts_per_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly maxima in each year's hottest month with estimated distinct district counts."""
    # Checkpointed: one row a year, else computed from the feed again for each use.
    workspace.shared_dir(spark)
    raw = tables.observations(spark, base_dir)
    hottest = temperature.hottest_month_by_year(temperature.monthly_temperature_base(raw)).checkpoint(eager=True)
    return approx.approx_districts_per_week(raw, _stations(spark, base_dir), hottest)


def approx_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated quartiles of the daily maximum per district."""
    return approx.approx_temperature_quantiles(_curated(spark, base_dir), _stations(spark, base_dir))


# --- profiles ------------------------------------------------------------------------------

def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per column of the raw feed."""
    return profiling.null_counts(tables.observations(spark, base_dir))


def date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last curated observation date."""
    return profiling.date_range(_curated(spark, base_dir))


def station_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: rows, distinct days, repeated days, first and last date."""
    return profiling.station_coverage(_curated(spark, base_dir), _stations(spark, base_dir))


def station_month_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and month: the share of calendar days with at least one curated observation."""
    return profiling.station_month_completeness(_curated(spark, base_dir), _stations(spark, base_dir))


def duplicate_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows delivered more than once with identical content."""
    return profiling.duplicate_observations(tables.observations(spark, base_dir))


def resent_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-days delivered in more than one file."""
    return profiling.resent_observations(_curated(spark, base_dir))


def delivery_lag_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: size, readable rows and arrival lag."""
    return profiling.delivery_lag_by_file(tables.observations(spark, base_dir))


def monthly_et_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar month: correlation of ET0 with precipitation hours, sunshine and wind."""
    return profiling.monthly_et_correlations(_curated(spark, base_dir))


# --- modelling -----------------------------------------------------------------------------

def _may(spark: SparkSession, base_dir: str) -> DataFrame:
    return modelling.et_training_table(tables.observations(spark, base_dir))


def et_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The May modelling table: three features and the ET0 label, no gaps."""
    return _may(spark, base_dir)


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of the four model columns."""
    return modelling.describe_columns(_may(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of every pair of model columns."""
    return modelling.correlation_matrix(_may(spark, base_dir))


def target_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model columns ranked by correlation with evapotranspiration."""
    return modelling.target_correlations(modelling.correlation_matrix(_may(spark, base_dir)))


def low_et_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean conditions on May days with evapotranspiration below 1.5 mm."""
    return modelling.low_et_profile(_may(spark, base_dir))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The May features centred and scaled to unit sample deviation."""
    # Checkpointed: the scaler reads the May rows once to fit and once to scale.
    workspace.shared_dir(spark)
    return modelling.standardize_features(_may(spark, base_dir).checkpoint(eager=True))


def train_validation_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The May rows labelled 'train' (80%) or 'validation' (20%), seed 42."""
    return modelling.split_labels(_may(spark, base_dir))


def _linear(spark: SparkSession, base_dir: str) -> modelling.EtModels:
    workspace.shared_dir(spark)
    return modelling.fit_et_models(_may(spark, base_dir), trees=())


def _all_models(spark: SparkSession, base_dir: str,
                trees: tuple[str, ...] = ("random_forest", "boosted_trees")) -> modelling.EtModels:
    workspace.shared_dir(spark)
    return modelling.fit_et_models(_may(spark, base_dir), trees=trees)


def linear_model_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients per standardised and per raw unit, and training RMSE."""
    return modelling.linear_model_summary(_linear(spark, base_dir))


def linear_validation_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation May rows scored by the linear model."""
    return modelling.linear_validation_scores(_linear(spark, base_dir))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, R² and MAE of the linear model on validation rows."""
    return modelling.regression_metrics(modelling.linear_validation_scores(_linear(spark, base_dir)))


def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per validation row: actual, predicted and errors of the linear model."""
    return modelling.residuals(modelling.linear_validation_scores(_linear(spark, base_dir)))


def residual_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of the linear model's validation residuals."""
    scored = modelling.linear_validation_scores(_linear(spark, base_dir))
    return modelling.residual_summary(modelling.residuals(scored))


def residual_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of the linear model's actual, predicted and error values on validation rows."""
    return modelling.residual_quartiles(residuals(spark, base_dir).checkpoint(eager=True))


def monthly_et_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """One linear evapotranspiration model per calendar month, with its equation as text."""
    return period_models.monthly_et_models(_curated(spark, base_dir))


def et_yearly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the May model, fitted on earlier years, predicts each following year."""
    workspace.shared_dir(spark)
    return period_models.et_yearly_backtest(tables.observations(spark, base_dir))


def random_forest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation May rows scored by the random forest."""
    return modelling.tree_validation_scores(_all_models(spark, base_dir, ("random_forest",)),
                                            "random_forest")


def boosted_trees_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation May rows scored by the gradient-boosted trees."""
    return modelling.tree_validation_scores(_all_models(spark, base_dir, ("boosted_trees",)),
                                            "boosted_trees")


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature importances of the forest and boosted models."""
    return modelling.feature_importances(_all_models(spark, base_dir))


def et_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation metrics of the linear, forest and boosted models, best flagged."""
    return modelling.model_comparison(_all_models(spark, base_dir))


def predict_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear and forest predictions for every what-if scenario, with target checks."""
    models = _all_models(spark, base_dir, ("random_forest",))
    return modelling.predict_scenarios(models, tables.scenarios(spark, base_dir))


def required_precipitation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scenario, the precipitation hours at which the linear model meets the target."""
    terms = _linear(spark, base_dir).linear_terms
    return modelling.required_precipitation(terms, tables.scenarios(spark, base_dir))


# --- station days --------------------------------------------------------------------------

def station_day_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated, late and corrected deliveries merged into one record per station and day."""
    return station_days.station_day_record(_curated(spark, base_dir))


def daily_water_deficit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's running water deficit through the season, for irrigation planning."""
    return station_days.daily_water_deficit(station_day_record(spark, base_dir))


def weather_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken runs of hot or dry days at each station."""
    return station_days.weather_spells(station_day_record(spark, base_dir), _stations(spark, base_dir))


def district_climate_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend per decade of temperature, precipitation and evapotranspiration per district, seasons removed."""
    return station_days.district_climate_trends(station_day_record(spark, base_dir), _stations(spark, base_dir))


def temperate_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered stations ranked by how comfortable their temperatures are through the year."""
    return station_days.temperate_cities(station_day_record(spark, base_dir), _stations(spark, base_dir))


def climate_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered stations in five climate zones by their average weather."""
    profiles = zoning.station_profiles(station_day_record(spark, base_dir), _stations(spark, base_dir))
    workspace.shared_dir(spark)
    return zoning.climate_zones(profiles.checkpoint())  # read by every start


# --- landed lines, catalog tables and SQL functions ----------------------------------------

def scan_positional_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines read by field position, each marked valid or malformed per report."""
    return lines.scan_positional_lines(tables.landed_lines(spark, base_dir))


def ingest_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counters of the two line-based reports, collected while they are written."""
    out = workspace.run_dir(spark, "line-reports")
    counters = reports.line_report_counters(tables.landed_lines(spark, base_dir), _stations(spark, base_dir),
                                            f"{out}/district_monthly", f"{out}/highest_precipitation")
    return counters.to_frame(spark)


def scan_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortwave radiation from landed lines, found by header substring."""
    return lines.scan_measure(tables.landed_lines(spark, base_dir), "shortwave_radiation_sum")


def normalize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical column names and units of every landed file's header."""
    return lines.normalize_headers(tables.landed_lines(spark, base_dir))


def register_weather_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed observation and station tables declared for SQL, created only when absent."""
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:10]
    database = f"monsoon_weather_v{catalog.LAYOUT_VERSION}_{tag}"
    folder = base_dir.rstrip("/")
    obs_table, _ = catalog.register_weather_tables(spark, f"{folder}/weather_lines.parquet", f"{folder}/locations.parquet", database)
    return spark.table(obs_table)


def calendar_sql_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four SQL calendar functions applied to every raw date."""
    sql_functions.register_calendar_functions(spark)
    view = f"raw_observations_{uuid.uuid4().hex[:8]}"
    tables.observations(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT src_file, src_line, date, parseYear(date) AS year, parseMonth(date) AS month, "
                     f"parseDayOfYear(date) AS day_of_year, parseWeekOfYear(date) AS week_of_year "
                     f"FROM {view}")


# --- written reports read back -------------------------------------------------------------

def district_report_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The district-month report written as key-tab-JSON and read back."""
    path = workspace.run_dir(spark, "district-monthly")
    reports.write_district_report(_district_report(spark, base_dir), path)
    return reports.read_district_report(spark, path)


def period_report_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The year-month report written in both text forms and both read back.

    The two readings are merged without duplicates: when they agree (as they must) the result
    is each of them; a disagreement shows up as extra rows.
    """
    period = _period(spark, base_dir)
    out = workspace.run_dir(spark, "period-report")
    reports.write_period_report(period, f"{out}/json")
    reports.write_period_report(period, f"{out}/legacy", legacy=True)
    both = (reports.read_period_report(spark, f"{out}/json")
            .unionByName(reports.read_period_report(spark, f"{out}/legacy")))
    return both.drop("record_count").distinct()


def weekly_report_reader(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-district weekly report written as CSV parts and read back for the dashboard."""
    path = workspace.run_dir(spark, "weekly-report")
    return reports.weekly_report_round_trip(tables.observations(spark, base_dir), _stations(spark, base_dir),
                                            path)


def weekly_temperature_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly temperature job: three report folders written; one row per report."""
    path = workspace.run_dir(spark, "weekly-temperature")
    return reports.weekly_temperature_reports(tables.observations(spark, base_dir),
                                              _stations(spark, base_dir), path)


# --- dashboard and previews ----------------------------------------------------------------

def dashboard_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard document: six report sections nested in one row."""
    return dashboard.dashboard_document(spark, _district_report(spark, base_dir), _period(spark, base_dir),
                                        _weekly_by_district(spark, base_dir))


def report_preview(spark: SparkSession, base_dir: str, rows: int = 20) -> DataFrame:
    """The first rows of the district-month report in text-key order ('district|month')."""
    report = _district_report(spark, base_dir)
    key = F.concat(F.col("district"), F.lit("|"), F.col("month").cast("string"))
    return report.orderBy(key).limit(rows)


def line_district_monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The district-month report built from landed lines read by field position."""
    scanned = lines.scan_positional_lines(tables.landed_lines(spark, base_dir))
    return reports.line_district_report(scanned, _stations(spark, base_dir))


def line_precipitation_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-month precipitation totals built from landed lines read by field position."""
    return reports.line_period_report(lines.scan_positional_lines(tables.landed_lines(spark, base_dir)))


def nightly_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nightly run: the feed parsed once, then every standard report published from it."""
    out = workspace.run_dir(spark, "nightly")
    return nightly.nightly_reports(spark, tables.observations(spark, base_dir), tables.registry(spark, base_dir),
                                   out)
