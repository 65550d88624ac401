"""The train/validation split depends on the rows alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from monsoon.operators.modelling import split_labels
from monsoon.operators.profiling import duplicate_observations
from monsoon.sources.lines import without_cr


def _labels(table):
    return sorted(map(tuple, split_labels(table).collect()))


def test_labels_do_not_depend_on_partitions_or_order(spark):
    rows = spark.range(2000).select((F.col("id") % 900).cast("double").alias("x"), (F.col("id") % 7).alias("y"))
    labels = _labels(rows)
    assert labels == _labels(rows.repartition(7)) == _labels(rows.orderBy(F.desc("x")).coalesce(1))
    assert 0.75 < sum(r[-1] == "train" for r in labels) / 2000 < 0.85


def test_equal_rows_are_drawn_independently(spark):
    labels = [r[-1] for r in _labels(spark.range(1000).select(F.lit(1.0).alias("x")))]
    assert 0.7 < labels.count("train") / 1000 < 0.9


def test_nulls_in_different_columns_are_no_copies(spark):
    raw = spark.createDataFrame([("f", 1, None, 5), ("f", 1, 5, None)], "src_file string, src_line long, a int, b int")
    assert duplicate_observations(raw).count() == 0


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",)], "line string")
    assert [r[0] for r in lines.select(without_cr(F.col("line"))).collect()] == ["a\r", "b", "c"]
