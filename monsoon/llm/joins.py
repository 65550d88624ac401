"""Joins whose keys may be held by a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key held by more than one in this many of all rows counts as frequent, so there are at most as many frequent keys.
FREQUENT = 20_000
SALTS = 64


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], count: str, spread: list[str]) -> DataFrame:
    """``rows`` joined with ``counted``, a stored table with one row for each key and the number of ``rows`` that hold it.

    Frequent keys are found by a broadcast of at most ``FREQUENT`` rows. Their rows are dealt over ``SALTS`` tasks by the
    columns ``spread``, so no task gets all rows of one key.
    """
    total = counted.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * FREQUENT > total
    marks = F.broadcast(counted.filter(frequent).select(*keys, F.lit(True).alias("_frequent")))
    dealt = rows.join(marks, keys, "left").withColumn("_salt", F.when(F.col("_frequent"), F.pmod(F.hash(*spread), F.lit(SALTS))).otherwise(0))
    salted = counted.withColumn("_salt", F.explode(F.when(frequent, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(salted, [*keys, "_salt"]).drop("_salt", "_frequent")
