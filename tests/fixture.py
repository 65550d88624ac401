"""A small hand-made feed and registry with worked-out expected reports.

All rows are made up for the tests. They exercise exact thresholds, month-first and
day-first dates, text-order ties, an unknown station, a bad id and a bad date.
"""

from __future__ import annotations

import datetime as dt

from monsoon.sources.tables import FEED_FIELDS, MEASURES

__all__ = ["FEED_FIELDS", "RAW_SCHEMA", "REGISTRY_SCHEMA", "ROWS", "raw_frame", "registry_frame"]

RAW_SCHEMA = ", ".join(
    [f"{c} {'DOUBLE' if c in MEASURES else 'STRING'}" for c in FEED_FIELDS]
    + ["src_file STRING", "src_line BIGINT", "loaded_at TIMESTAMP"])

REGISTRY_SCHEMA = ("location_id STRING, latitude DOUBLE, longitude DOUBLE, elevation DOUBLE, "
                   "utc_offset_seconds INT, timezone STRING, timezone_abbreviation STRING, city_name STRING, "
                   "src_file STRING, src_line BIGINT")

# (id, date, max temperature, mean temperature, precipitation hours, radiation, ET0)
ROWS = [
    ("0", "2/1/2021", 30.0, 26.0, 4.0, 15.0, 3.0),
    ("0", "02/05/2021", 32.0, 28.0, 6.0, 25.0, 5.0),
    ("0", "10/1/2021", 31.0, 27.0, 10.0, 0.0, 1.0),
    ("1", "13/5/2021", 20.0, 16.0, 2.0, 10.0, 2.0),
    ("1", "2021-5-14", 22.0, None, 3.0, 30.0, 4.0),
    ("9", "5/1/2021", 24.0, 20.0, 1.0, 16.0, 1.5),
    ("x", "6/1/2021", 25.0, 21.0, 5.0, None, 2.0),
    ("1", "13/13/2021", 40.0, 35.0, 24.0, 20.0, 6.0),
]

LOADED = dt.datetime(2021, 11, 1, 12, 0, 0)


def raw_frame(spark):
    records = []
    for line, (ident, date, tmax, tmean, hours, rad, et0) in enumerate(ROWS, start=2):
        values = {f: None for f in FEED_FIELDS}
        values.update(location_id=ident, date=date, temperature_2m_max=tmax, temperature_2m_mean=tmean,
                      precipitation_hours=hours, shortwave_radiation_sum=rad, et0_fao_evapotranspiration=et0)
        records.append(tuple(values[f] for f in FEED_FIELDS) + ("feed-1.csv", line, LOADED))
    return spark.createDataFrame(records, RAW_SCHEMA)


def registry_frame(spark):
    rows = [("0", 1.0, 2.0, 3.0, 0, "UTC", "UTC", "Alpha", "registry.csv", 2),
            ("1", 1.0, 2.0, 3.0, 0, "UTC", "UTC", "Beta[1]", "registry.csv", 3),
            ("2", 1.0, 2.0, 3.0, 0, "UTC", "UTC", "Gamma", "registry.csv", 4)]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)
