"""Column layout of the raw observation feed and readers of its Parquet form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The sixteen measures of a feed record, in feed order (fields 3 to 18).
MEASURES = [
    "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
    "apparent_temperature_max", "apparent_temperature_min", "apparent_temperature_mean",
    "daylight_duration", "sunshine_duration",
    "precipitation_sum", "rain_sum", "precipitation_hours",
    "wind_speed_10m_max", "wind_gusts_10m_max", "wind_direction_10m_dominant",
    "shortwave_radiation_sum", "et0_fao_evapotranspiration",
]

# The 21 fields of a feed record, in order.
FEED_FIELDS = ["location_id", "date", "weather_code", *MEASURES, "sunrise", "sunset"]

# Declared columns of the station registry.
REGISTRY_FIELDS = [
    "location_id", "latitude", "longitude", "elevation", "utc_offset_seconds",
    "timezone", "timezone_abbreviation", "city_name",
]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw daily-observation feed (``weather_obs``)."""
    return read_table(spark, base_dir, "weather_obs")


def registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw station registry (``locations``)."""
    return read_table(spark, base_dir, "locations")


def landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physical lines of landed CSV files (``weather_lines``)."""
    return read_table(spark, base_dir, "weather_lines")


def scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """What-if conditions for the evapotranspiration model (``et_scenarios``)."""
    return read_table(spark, base_dir, "et_scenarios")
