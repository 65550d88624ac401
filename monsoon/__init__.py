"""monsoon: daily weather-station analytics on Apache Spark.

The package turns a raw daily-observation feed and a station registry into
district, calendar and model reports. Every operator is a function from
DataFrames to DataFrames, so Catalyst sees the whole plan; readers and writers
sit at the edges in ``sources`` and ``sinks``; end-to-end jobs that write
several outputs live in ``plans``; incremental versions live in ``streaming``.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
