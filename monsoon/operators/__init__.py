"""Report operators: functions from DataFrames to report DataFrames.

* ``joins`` — size-checked broadcast joins to the station dimension.
* ``precipitation`` — district-month and year-month totals, wettest periods and months, rankings.
* ``temperature`` — monthly means of daily maxima, hottest months, weekly maxima, station statistics.
* ``radiation`` and ``climate`` — radiation share, monthly climate summary, seasonal ET0.
* ``extremes`` — the upper-quartile threshold and months above it.
* ``profiling`` — completeness, coverage, duplicates, re-sends, delivery lag, correlations.
* ``approx`` — sketch-based variants (HyperLogLog, quantile sketches).
* ``quantiles`` — exact order statistics without gathering a column in one task.
* ``modelling`` — the May evapotranspiration table, MLlib models, metrics and scenarios.
"""
